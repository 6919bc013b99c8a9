"""The cell-by-gene matrix shared by all pipeline stages.

The number of cells is unbounded, so cells always stay distributed. The number of genes is bounded by
the organism and is validated when the axis is loaded. Each cell therefore fits in one small row, and
scaling, gene selection and projection need no shuffle.
"""

import hashlib
import json
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, inline

from cytoweave.functions.arrays import zip_named
from cytoweave.sources.scratch import materialize_with_count

# The gene axis is collected to the driver and broadcast, so this session setting limits its length.
MAX_GENES_SETTING = "spark.cytoweave.maxGenes"
DEFAULT_MAX_GENES = 500_000


@dataclass(frozen=True, eq=False)
class GeneAxis:
    """The ordered genes of a matrix: their source table `keys` in ascending order, and their `ids`.

    A gene's `gene_no` is its 0-based index on the axis.
    """

    keys: np.ndarray
    ids: list[str]

    @classmethod
    def load(
        cls, genes: DataFrame, key_col: str, gene_id_col: str = "gene_id"
    ) -> "GeneAxis":
        max_genes = int(
            genes.sparkSession.conf.get(MAX_GENES_SETTING, str(DEFAULT_MAX_GENES))
        )
        table = genes.select(key_col, gene_id_col).limit(max_genes + 1).toArrow()
        if table.num_rows > max_genes:
            raise ValueError(
                f"the matrix has more than {max_genes} genes; raise {MAX_GENES_SETTING} to allow that"
            )
        table = table.sort_by(key_col)
        return cls(
            np.asarray(table[key_col], dtype=np.int64), table[gene_id_col].to_pylist()
        )

    def __len__(self) -> int:
        return len(self.ids)

    def digest(self) -> str:
        """Hash the ordered gene IDs. Two axes have the same digest iff each gene_no maps to the same gene."""
        return hashlib.sha256(json.dumps(self.ids).encode()).hexdigest()

    def take(self, gene_nos: Iterable[int]) -> "GeneAxis":
        indices = sorted(gene_nos)
        return GeneAxis(self.keys[indices], [self.ids[gene_no] for gene_no in indices])

    def frame(
        self, spark: SparkSession, **extra_columns: np.ndarray | pa.Array
    ) -> DataFrame:
        """Return a DataFrame of (gene_no, gene_key, gene_id) plus one column per keyword argument."""
        columns = {
            "gene_no": np.arange(len(self), dtype=np.int32),
            "gene_key": self.keys,
            "gene_id": pa.array(self.ids, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(1)

    def describe(self, df: DataFrame) -> DataFrame:
        """Add gene_key and gene_id with a broadcast join on gene_no."""
        return df.join(broadcast(self.frame(df.sparkSession)), "gene_no")


@dataclass(frozen=True, eq=False)
class CellMatrix:
    """A sparse matrix with one row per cell, including empty cells.

    `rows` has a unique sort key `cell_pos`, a `cell_id`, the ascending gene `indices` and their nonzero
    values in `data`. Any other columns are annotations and are passed through.
    `n_cells` is set when the row count is known without a scan.
    """

    rows: DataFrame
    genes: GeneAxis
    n_cells: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def count_cells(self) -> int:
        return self.rows.count() if self.n_cells is None else self.n_cells

    def materialized(self) -> "CellMatrix":
        """Return a materialized copy, so that multiple passes do not recompute the matrix."""
        rows, n_cells = materialize_with_count(self.rows)
        return CellMatrix(rows, self.genes, n_cells)

    def where(self, condition: Column) -> "CellMatrix":
        return CellMatrix(self.rows.where(condition), self.genes)

    def with_rows(self, rows: DataFrame) -> "CellMatrix":
        """Return a copy with `rows` replaced. The cells and genes must stay the same."""
        return replace(self, rows=rows)

    def with_data(self, data: Column) -> "CellMatrix":
        return self.with_rows(self.rows.withColumn("data", data))

    def numeric_rows(self, *passthrough_cols: str) -> DataFrame:
        """Select only the numeric inputs and `passthrough_cols`, since Spark cannot prune columns for Python tasks."""
        return self.rows.select(
            *passthrough_cols,
            *[
                name
                for name in ("indices", "data", "depth")
                if name in self.rows.columns
            ],
        )

    def entries(self, *passthrough_cols: str, **layers: str) -> DataFrame:
        """Return one row (*passthrough_cols, gene_no, value) per nonzero entry; `layers` names extra arrays to explode."""
        return self.rows.select(
            *passthrough_cols,
            inline(zip_named(gene_no="indices", value="data", **layers)),
        )

    def named_entries(self, *passthrough_cols: str, **layers: str) -> DataFrame:
        """Return `entries` with the gene_key and gene_id columns added."""
        return self.genes.describe(self.entries(*passthrough_cols, **layers))
