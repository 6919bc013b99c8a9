"""Queries that load, audit, normalise, compress and merge raw counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cytoweave.operators.count_audit import audit_entries, find_unusable_entries
from cytoweave.operators.normalize import compute_depth_metrics
from cytoweave.operators.profiles import summarize_depths
from cytoweave.operators.reshape import with_offsets
from cytoweave.plans.incremental import changed_entries, merge_delivery
from cytoweave.plans.side_jobs import filter_job
from cytoweave.plans.stages import normalize_stage
from cytoweave.queries.inputs import (
    NORMALIZE,
    is_before_cutoff,
    create_run,
    load_raw_and_kept_cells,
)
from cytoweave.session import run_concurrently
from cytoweave.sources.kept_cells import (
    reindex_in_list_order,
    select_kept_cells,
    classify_lines,
)
from cytoweave.sources.matrix_market import read_matrix_market, write_matrix_market
from cytoweave.sources.matrix_output import read_matrix, write_matrix
from cytoweave.sources.raw_counts import RawCounts, read_cells
from cytoweave.sources.tables import read_table

OUTLIER_MADS = 5


def load_count_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned counts of all cells by cell_id and gene_id, with the number of source rows per entry.

    The matrix is published with its full cell and gene axes; invalid rows in the counts layer are quarantined.
    """
    raw = RawCounts.read(spark, folder)
    raw.require_counts_layer()
    counts = raw.matrix(
        raw.cells.select("cell_idx", "cell_pos", "cell_id"), n_rows=lit(1)
    )
    draft = create_run(spark).draft("counts")
    run_concurrently(
        spark,
        lambda: write_matrix(draft, counts),
        lambda: draft.set_aside(find_unusable_entries(raw)),
    )
    entries = read_matrix(draft.publish()).named_entries("cell_id", n_rows="n_rows")
    return entries.select(
        "cell_id", "gene_id", col("value").alias("cnt"), col("n_rows").cast("bigint")
    )


def audit_raw_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid and invalid raw entries per input sample, broken down by rejection reason."""
    return audit_entries(RawCounts.read(spark, folder), "sample_id")


def filter_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write a kept list that excludes empty cells and per-sample outliers, and return each cell's QC status."""
    cells = filter_job(
        create_run(spark), RawCounts.read(spark, folder), OUTLIER_MADS
    ).read("cells")
    return cells.select("cell_id", "sample_id", "depth", "n_genes", "status")


def read_kept_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Match each id on the kept list against the cell axis and index the kept cells in list order."""
    kept_lines = read_table(spark, folder, "kept_lines")
    kept_cells = reindex_in_list_order(
        select_kept_cells(
            kept_lines, read_cells(spark, folder).select("cell_idx", "cell_id")
        )
    )
    cell_pos = when(col("status") == "kept", col("cell_pos"))
    return classify_lines(kept_lines, kept_cells).select(
        "line_no", "cell_id", "cell_idx", "status", cell_pos.alias("cell_pos")
    )


def normalize_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the normalise stage and return the log-normalised values."""
    raw = RawCounts.read(spark, folder)
    kept_lines = read_table(spark, folder, "kept_lines")
    matrix = read_matrix(normalize_stage(create_run(spark), raw, kept_lines, NORMALIZE))
    return matrix.named_entries("cell_id", "cell_pos").select(
        "cell_id", "gene_id", "cell_pos", "value"
    )


def cell_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's depth, detected gene count and scale factor, to check filtering and normalisation."""
    raw, kept_cells = load_raw_and_kept_cells(spark, folder)
    cells = raw.cells.join(
        kept_cells.select("cell_idx", "first_line"), "cell_idx", "left"
    )
    depths = compute_depth_metrics(
        raw.matrix(
            cells.selectExpr("cell_idx", "cell_id", "first_line IS NOT NULL AS kept")
        )
    )
    return depths.drop("cell_idx")


def approx_sample_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate depth quantiles and gene coverage per sample, to detect failed samples before a full run."""
    raw = RawCounts.read(spark, folder)
    counts = raw.matrix(raw.cells.select("cell_idx", "sample_id"))
    return summarize_depths(
        counts, "sample_id", {"depth_p05": 0.05, "depth_p50": 0.5, "depth_p95": 0.95}
    )


def pack_by_cell(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the kept cells' counts in compressed sparse row (CSR) form, with each row's global offset."""
    raw, kept_cells = load_raw_and_kept_cells(spark, folder)
    csr_matrix = with_offsets(
        raw.matrix(kept_cells.select("cell_idx", "cell_id", "first_line")),
        ["first_line", "cell_idx"],
    )
    draft = create_run(spark).draft("packed")
    write_matrix(
        draft,
        csr_matrix.with_rows(
            csr_matrix.rows.select(
                "cell_pos", "cell_id", "first_entry", "indices", "data"
            )
        ),
    )
    return draft.publish().read("cells")


def exchange_matrix_market(spark: SparkSession, folder: str) -> DataFrame:
    """Export the count matrix in Matrix Market format for single-machine tools, then read it back."""
    raw = RawCounts.read(spark, folder)
    draft = create_run(spark).draft("mtx")
    write_matrix_market(
        draft, raw.matrix(raw.cells.select("cell_idx", "cell_pos", "cell_id"))
    )
    imported_matrix = read_matrix_market(spark, draft.publish().folder).matrix()
    return imported_matrix.named_entries("cell_id").selectExpr(
        "cell_id", "gene_id", "value AS cnt"
    )


def merge_new_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Store the pre-cutoff counts, incrementally merge the later counts, and return the changed entries."""
    raw, kept_cells = load_raw_and_kept_cells(spark, folder)
    path = create_run(spark).path("normalized")
    merge_delivery(
        spark,
        path,
        "established",
        raw.where(is_before_cutoff("counted_at")),
        kept_cells,
    )
    return changed_entries(
        merge_delivery(
            spark, path, "later", raw.where(~is_before_cutoff("counted_at")), kept_cells
        )
    )
