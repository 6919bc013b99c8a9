"""Read raw count entries and build a cleaned count matrix from them."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoweave.functions.scalars import is_positive
from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.operators.packing import pack_entries
from cytoweave.sources.tables import read_table

COUNTS_LAYER = "counts"


@dataclass(frozen=True, eq=False)
class RawCounts:
    """Sparse entries (cell_idx, gene_idx, layer, cnt) and the cell and gene axes they reference.

    An entry is valid if its layer is exactly 'counts', its cnt is finite and positive, and both its cell
    and its gene exist on the axes. Valid entries are summed per cell and gene, including exact duplicates.
    """

    entries: DataFrame
    cells: DataFrame
    genes: GeneAxis

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "RawCounts":
        """Read the raw_counts, cells and genes tables from a folder."""
        genes = GeneAxis.load(read_table(spark, folder, "genes"), "gene_idx")
        return cls(
            read_table(spark, folder, "raw_counts"), read_cells(spark, folder), genes
        )

    def where(self, condition: Column) -> "RawCounts":
        return replace(self, entries=self.entries.where(condition))

    def require_counts_layer(self) -> None:
        if self.entries.where(col("layer") == COUNTS_LAYER).isEmpty():
            raise ValueError(f"the raw matrix has no layer {COUNTS_LAYER!r}")

    def matrix(
        self,
        cells_df: DataFrame | None = None,
        *,
        keep_empty: bool = True,
        **values: Column,
    ) -> CellMatrix:
        """Build the count matrix for `cells_df` (all cells by default), keeping its columns as annotations.

        Each expression in `values` is summed per cell and gene into an array column named after its keyword.
        """
        valid_df = self.entries.where(
            (col("layer") == COUNTS_LAYER)
            & is_positive("cnt")
            & col("cell_idx").isNotNull()
            & col("gene_idx").isNotNull()
        )
        values = {
            name: expr.cast("double")
            for name, expr in {"data": col("cnt"), **values}.items()
        }
        cells_df = self.cells if cells_df is None else cells_df
        packed_df = pack_entries(
            valid_df.withColumns(values), cells_df, self.genes, list(values), keep_empty
        )
        return CellMatrix(packed_df, self.genes)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cell axis and its annotations, using barcode as cell_id and cell_idx as cell_pos."""
    cells_df = read_table(spark, folder, "cells")
    return cells_df.withColumnRenamed("barcode", "cell_id").withColumn(
        "cell_pos", col("cell_idx")
    )
