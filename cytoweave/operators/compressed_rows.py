"""Represent graphs as square matrices in compressed sparse row (CSR) format, as single-machine tools do.

The CSR arrays are flat tables with one row per element, so a high-degree node's row can span many tasks and files.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, expr, sort_array, struct

from cytoweave.functions.arrays import or_empty
from cytoweave.operators.edges import with_endpoint_attributes
from cytoweave.operators.ordering import add_row_index

# Chunk size for expanding a row's offset range into entry positions.
_PIECE = 10_000


def index_cells(cells: DataFrame, **graphs: DataFrame) -> DataFrame:
    """Return the cells with `row_no`, plus <name>_start and <name>_length for each materialized edge table."""
    axis = cells.select("cell_pos", "cell_id")
    for name, entries in graphs.items():
        lengths = entries.groupBy("src").count().toDF("cell_pos", f"{name}_length")
        axis = axis.join(lengths, "cell_pos", "left").fillna(0, [f"{name}_length"])
    return add_row_index(
        axis,
        ["cell_pos"],
        "row_no",
        **{f"{name}_start": col(f"{name}_length") for name in graphs},
    )


def index_entries(axis: DataFrame, entries: DataFrame) -> DataFrame:
    """Convert directed edges (src, dst, value) to (row_no, index, value, pos), with `pos` in row-major order."""
    indexed = with_endpoint_attributes(
        entries.toDF("src", "dst", "value"), axis, "cell_pos", "row_no"
    )
    indexed = indexed.selectExpr("src_row_no AS row_no", "dst_row_no AS index", "value")
    return add_row_index(indexed, ["row_no", "index"], "pos")


def row_offsets(axis: DataFrame, name: str) -> DataFrame:
    """Return a graph's CSR row offsets as (pos, offset): the start of each row, plus the end of the last."""
    end_offsets = axis.selectExpr(
        "row_no + 1 AS pos", f"{name}_start + {name}_length AS offset"
    )
    return end_offsets.union(
        axis.sparkSession.range(1, numPartitions=1).select("id", "id")
    )


def expand_row_offsets(offsets: DataFrame) -> DataFrame:
    """Expand CSR row offsets into one (row_no, pos) row per entry. This is the inverse of `row_offsets`."""
    spans = offsets.toDF("row_no", "start").join(
        offsets.selectExpr("pos - 1 AS row_no", "offset AS stop"), "row_no"
    )
    chunks = spans.where("start < stop").withColumn(
        "start", explode(expr(f"sequence(start, stop - 1, {_PIECE})"))
    )
    positions = expr(f"sequence(start, least(start + {_PIECE}, stop) - 1)")
    return chunks.repartition("start").select("row_no", explode(positions).alias("pos"))


def gather_rows(axis: DataFrame, **graphs: DataFrame) -> DataFrame:
    """Collect each graph's indexed entries into <name>_start, <name>_indices and <name>_data, one record per cell.

    This is the only representation that holds a high-degree node's entire row in a single record.
    """
    for name, entries in graphs.items():
        per_row = entries.groupBy("row_no").agg(
            sort_array(collect_list(struct("index", "value"))).alias("run")
        )
        array_cols = {
            f"{name}_indices": or_empty("run.index"),
            f"{name}_data": or_empty("run.value"),
        }
        axis = (
            axis.join(per_row.hint("merge"), "row_no", "left")
            .withColumns(array_cols)
            .drop("run")
        )
    columns = [
        f"{name}_{suffix}" for name in graphs for suffix in ("start", "indices", "data")
    ]
    return axis.select("row_no", "cell_id", *columns)
