"""Detect doublets: two cells captured as one (based on Wolock, Lopez and Klein 2019).

Doublets are simulated from pairs of cells in the same sample and embedded like real cells. A real
cell with many simulated doublets among its neighbours is likely a doublet itself.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, pmod, struct, transform

from cytoweave.functions.arrays import outer_zip
from cytoweave.functions.scalars import or_zero
from cytoweave.matrix import CellMatrix
from cytoweave.operators.neighbors import find_nearest_neighbors
from cytoweave.operators.ordering import add_group_row_index
from cytoweave.sources.scratch import materialize


def simulate_doublets(
    counts: CellMatrix, sample_col: str, order_col: str
) -> CellMatrix:
    """Add each cell's counts to those of the next cell in its sample by `order_col`, wrapping around at the end.

    A doublet inherits the cell_pos and cell_id of its first cell. Samples with only one cell produce no doublets.
    """
    indexed = add_group_row_index(
        counts.rows, [sample_col], [order_col], "place"
    ).where("group_size > 1")
    indexed = indexed.withColumn("ring", struct(sample_col))
    successors = indexed.select(
        "ring", pmod(col("place") - 1, "group_size"), struct("indices", "data")
    )
    paired = indexed.join(
        successors.toDF("ring", "place", "next").hint("merge"), ["ring", "place"]
    )
    paired = paired.withColumn(
        "entries", outer_zip(("indices", "data"), ("next.indices", "next.data"))
    )
    summed_counts = transform(
        "entries", lambda entry: or_zero(entry["left"]) + or_zero(entry["right"])
    )
    rows = paired.select(
        "cell_pos",
        "cell_id",
        col("entries.index").alias("indices"),
        summed_counts.alias("data"),
    )
    return CellMatrix(rows, counts.genes)


def compute_doublet_scores(
    cells: DataFrame, doublets: DataFrame, n_neighbors: int, recall: float, seed: int
) -> DataFrame:
    """Return (cell_pos, cell_id, doublet_score): the fraction of doublets among each cell's nearest neighbours.

    Both inputs are embedded points with non-negative cell_pos. Distance ties are broken in favour of real cells.
    """
    cells = materialize(cells)
    (doublet_offset,) = cells.agg(or_zero(F.max("cell_pos")) + 1).first()
    reindexed_doublets = doublets.select(col("cell_pos") + doublet_offset, "vec")
    all_points = cells.select("cell_pos", "vec").union(
        materialize(reindexed_doublets.toDF("cell_pos", "vec"))
    )
    neighbors = find_nearest_neighbors(
        cells, all_points, n_neighbors, recall=recall, seed=seed
    )
    scores = neighbors.groupBy("src").agg(
        avg((col("dst") >= doublet_offset).cast("int"))
    )
    return cells.select("cell_pos", "cell_id").join(
        scores.toDF("cell_pos", "doublet_score"), "cell_pos", "left"
    )
