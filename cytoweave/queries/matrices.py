"""Queries on a stored matrix: id resolution, entry extraction and reshaping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from cytoweave.operators import dispersion
from cytoweave.operators.alignment import both_layers, unmatched
from cytoweave.operators.gene_stats import top_genes
from cytoweave.operators.joins import prepare_lookup
from cytoweave.operators.reshape import (
    to_gene_major_entries,
    compute_gene_offsets,
    subset_genes,
    to_dense_rows,
)
from cytoweave.queries.inputs import N_SELECTED_IN_PANEL, create_run
from cytoweave.session import run_concurrently
from cytoweave.sources.matrix_output import gene_annotation, write_genes, write_matrix
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.stored_matrix import (
    StoredMatrix,
    resolve_cell_ids,
    resolve_gene_ids,
)
from cytoweave.sources.tables import read_table


def resolve_axis_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the id of every stored gene and cell with its origin, a duplicate flag and gene annotation."""
    genes = resolve_gene_ids(read_table(spark, folder, "matrix_genes")).withColumn(
        "axis", lit("gene")
    )
    cells = resolve_cell_ids(read_table(spark, folder, "matrix_cells")).withColumn(
        "axis", lit("cell")
    )
    axis_ids = genes.withColumns(gene_annotation("id")).unionByName(
        cells, allowMissingColumns=True
    )
    duplicate_ids = prepare_lookup(
        axis_ids.groupBy("axis", "id").count().where("count > 1")
    )
    return axis_ids.join(duplicate_ids, ["axis", "id"], "left").select(
        "axis",
        "pos",
        "id",
        "origin",
        col("count").isNotNull().alias("is_repeated"),
        "name",
        "feature_type",
        "genome",
    )


def unpack_stored_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nonzero entries of valid rows with their ids, and quarantine invalid rows with a reason."""
    stored = StoredMatrix.read(spark, folder)
    report = create_run(spark).draft("report")
    report.set_aside(stored.unsound())
    report.publish()
    entries = stored.sound().named_entries("cell_pos", "cell_id")
    return entries.select(
        "cell_pos", col("gene_key").alias("gene_pos"), "cell_id", "gene_id", "value"
    )


def transpose_by_gene(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored matrix in gene-major order, with per-gene offsets for fast single-gene reads."""
    matrix = StoredMatrix.read(spark, folder).sound()
    entries, n_cells = run_concurrently(
        spark, lambda: to_gene_major_entries(matrix), matrix.count_cells
    )
    draft = create_run(spark).draft("by_gene")
    draft.write_all(
        entries=entries.orderBy("entry_no"),
        genes=compute_gene_offsets(entries, matrix.genes),
    )
    published = draft.publish(n_cells=n_cells, n_genes=len(matrix.genes)).read(
        "entries"
    )
    return matrix.genes.describe(published).select(
        "entry_no", col("gene_key").alias("gene_pos"), "cell_no", "value"
    )


def align_raw_to_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Align raw counts with stored values on the stored axes, and report unmatched cells and genes."""
    matrix = StoredMatrix.read(spark, folder).sound()
    raw = RawCounts.read(spark, folder)
    report = create_run(spark).draft("report")
    report.set_aside(unmatched(matrix, raw), table="unmatched")
    report.publish()
    return both_layers(matrix, raw).withColumnRenamed("gene_key", "gene_pos")


def dense_selected_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the top genes by dispersion as one dense vector per cell, then republish them in sparse form."""
    matrix = StoredMatrix.read(spark, folder).sound()
    selected = subset_genes(
        matrix, top_genes(dispersion.rank_log_values(matrix), N_SELECTED_IN_PANEL)
    )
    run = create_run(spark)
    dense_draft = run.draft("dense")
    sparse_draft = run.draft("sparse")
    write_genes(dense_draft, selected.genes)
    shape = dense_draft.write("cells", to_dense_rows(selected), n_cells=count("*"))
    vectors = dense_draft.publish(**shape).read("cells")
    write_matrix(sparse_draft, selected.with_rows(vectors))
    nonzero_counts = (
        sparse_draft.publish()
        .read("cells")
        .select("cell_pos", size("indices").alias("n_nonzero"))
    )
    return vectors.select("cell_pos", "vec").join(nonzero_counts, "cell_pos")
