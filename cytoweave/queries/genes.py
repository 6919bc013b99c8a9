"""Queries for highly variable genes, marker genes and expression profiles."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cytoweave.operators import dispersion
from cytoweave.operators.gene_stats import compute_top_k_overlap
from cytoweave.operators.profiles import find_markers, aggregate_pseudobulk
from cytoweave.operators.residuals import rank_by_residuals
from cytoweave.plans.parameters import Select
from cytoweave.plans.stages import select_stage
from cytoweave.queries.inputs import (
    BY_DISPERSION,
    BY_RESIDUALS,
    N_SELECTED,
    N_SELECTED_IN_PANEL,
    load_kept_counts,
    create_run,
)
from cytoweave.sources.matrix_output import read_matrix
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.stored_matrix import StoredMatrix

COMPARED_LIST_SIZES = (100, 200, 500, 1000, 2000)
MARKERS_PER_TYPE = 25

_IS_SELECTED = f"rank <= {N_SELECTED} AS selected"


def select_dispersion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the selection stage by dispersion on the stored matrix and return the selected entries."""
    return _select_in_panel(spark, folder, BY_DISPERSION, raw=None)


def select_residuals_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the selection stage on the raw counts that match the stored matrix and return the selected entries."""
    return _select_in_panel(spark, folder, BY_RESIDUALS, RawCounts.read(spark, folder))


def _select_in_panel(
    spark: SparkSession, folder: str, base_parameters: Select, raw: RawCounts | None
) -> DataFrame:
    parameters = replace(base_parameters, number_selected=N_SELECTED_IN_PANEL)
    output = select_stage(
        create_run(spark), StoredMatrix.read(spark, folder), parameters, raw
    )
    entries = read_matrix(output).named_entries("cell_pos")
    return entries.selectExpr(
        "cell_pos", "gene_key AS gene_pos", "gene_no AS new_pos", "value"
    )


def dispersion_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each gene's mean, variance, bin, standardised dispersion and rank over the kept cells."""
    ranking = dispersion.rank_counts(load_kept_counts(spark, folder))
    return ranking.selectExpr(
        "gene_id",
        "mean",
        "variance",
        "log_dispersion",
        "bin",
        "score",
        "rank",
        _IS_SELECTED,
    )


def residual_variances(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genes by the variance of their clipped Pearson residuals over the kept cells."""
    ranking = rank_by_residuals(load_kept_counts(spark, folder).materialized())
    return ranking.selectExpr(
        "gene_id", "total", "score AS residual_variance", "rank", _IS_SELECTED
    )


def selector_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the top-k genes of the two selection flavors by overlap and fraction of counts covered, for each k."""
    counts = load_kept_counts(spark, folder).materialized()
    overlap = compute_top_k_overlap(
        dispersion.rank_counts(counts), rank_by_residuals(counts), COMPARED_LIST_SIZES
    )
    return overlap.toDF(
        "number_selected", "n_shared", "jaccard", "dispersion_share", "residual_share"
    )


def select_across_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genes by the number of samples in which they are highly variable, to exclude between-sample variation."""
    ranking = dispersion.rank_across_groups(
        load_kept_counts(spark, folder, "sample_id"), "sample_id", N_SELECTED
    )
    return ranking.selectExpr("gene_id", "votes", "mean_rank", "rank", _IS_SELECTED)


def marker_genes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top marker genes for each annotated cell type versus all other annotated cells."""
    return find_markers(
        load_kept_counts(spark, folder, "cell_type"), "cell_type", MARKERS_PER_TYPE
    )


def pseudobulk_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate counts into one pseudobulk profile per sample and cell type, for comparisons between samples."""
    group_cols = ["sample_id", "cell_type"]
    return aggregate_pseudobulk(
        load_kept_counts(spark, folder, *group_cols), group_cols
    )
