"""Matrix reshaping: gene subsetting, sparse/dense conversion, offsets and gene-major ordering."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    expr,
    lit,
    raise_error,
    size,
    struct,
    transform,
    when,
)

from cytoweave.functions.arrays import literal_array
from cytoweave.functions.arrow import (
    split_dense_batches,
    build_output_schema,
    to_dense,
    to_vectors,
)
from cytoweave.functions.scalars import or_zero
from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.operators.ordering import add_row_index


def subset_genes(matrix: CellMatrix, gene_nos: Iterable[int]) -> CellMatrix:
    """Select the given genes and reindex them from 0 in gene order. Keep all cells and drop any counts layer."""
    selected_genes = sorted(gene_nos)
    new_indices = np.full(len(matrix.genes), -1)
    new_indices[selected_genes] = np.arange(len(selected_genes))
    lookup = literal_array(new_indices, "int")
    rows = matrix.rows.withColumn(
        "renumbered", transform("indices", lambda gene_no: lookup[gene_no])
    )
    filtered_cols = {
        "indices": array_remove("renumbered", -1),
        "data": expr("filter(data, (value, place) -> renumbered[place] >= 0)"),
    }
    return CellMatrix(
        rows.withColumns(filtered_cols).drop("renumbered", "counts"),
        matrix.genes.take(selected_genes),
        matrix.n_cells,
    )


def to_dense_rows(matrix: CellMatrix) -> DataFrame:
    """Replace each row's sparse `indices` and `data` arrays with a dense vector `vec`."""
    n_genes = len(matrix.genes)
    passthrough_cols = [
        name for name in matrix.rows.columns if name not in ("indices", "data")
    ]

    def densify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_dense_batches(batches, n_genes):
            yield batch.select(passthrough_cols).append_column(
                "vec", to_vectors(to_dense(batch, n_genes))
            )

    return matrix.rows.mapInArrow(
        densify_batches,
        build_output_schema(matrix.rows, passthrough_cols, "vec array<double>"),
    )


def from_dense_rows(rows: DataFrame, genes: GeneAxis) -> CellMatrix:
    """Build a sparse matrix from rows that hold one value per gene in `vec`."""
    length_error = raise_error(lit(f"a dense row must have {len(genes)} values"))
    validated_vec = when(
        size("vec") == len(genes), col("vec").cast("array<double>")
    ).otherwise(length_error)
    indexed_entries = transform(
        validated_vec,
        lambda value, index: struct(index.alias("index"), value.alias("value")),
    )
    nonzero_entries = F.filter(indexed_entries, lambda entry: entry["value"] != 0)
    sparse_cols = {"indices": col("entries.index"), "data": col("entries.value")}
    return CellMatrix(
        rows.withColumn("entries", nonzero_entries)
        .withColumns(sparse_cols)
        .drop("vec", "entries"),
        genes,
    )


def with_offsets(matrix: CellMatrix, order_by: list[str]) -> CellMatrix:
    """Index cells from 0, sorted by `order_by`, and add `first_entry`, the entry count of all preceding cells."""
    rows = add_row_index(matrix.rows, order_by, "cell_pos", first_entry=size("indices"))
    return matrix.with_rows(rows)


def to_gene_major_entries(matrix: CellMatrix) -> DataFrame:
    """Return (entry_no, gene_no, cell_no, value), indexed from 0 by gene and then by cell.

    A gene's entries can span multiple tasks, so a gene detected in every cell does not cause skew.
    """
    cells = add_row_index(
        matrix.rows.select("cell_pos", "indices", "data"), ["cell_pos"], "cell_no"
    )
    return add_row_index(
        matrix.with_rows(cells).entries("cell_no"), ["gene_no", "cell_no"], "entry_no"
    )


def compute_gene_offsets(entries: DataFrame, genes: GeneAxis) -> DataFrame:
    """Return the gene axis with each gene's `n_entries` and its `first_entry` offset in gene-major order."""
    entry_counts = entries.groupBy("gene_no").agg(count("*").alias("n_entries"))
    gene_axis = genes.frame(entries.sparkSession).join(entry_counts, "gene_no", "left")
    gene_axis = gene_axis.withColumn("n_entries", or_zero("n_entries"))
    return gene_axis.withColumn(
        "first_entry",
        F.sum("n_entries").over(Window.orderBy("gene_no")) - col("n_entries"),
    )
