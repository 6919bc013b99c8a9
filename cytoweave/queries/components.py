"""Queries for PCA and gene covariance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoweave.operators import dispersion
from cytoweave.operators.covariance import pairwise_covariance, spectrum_by_group
from cytoweave.operators.gene_stats import top_genes
from cytoweave.operators.normalize import log_normalize
from cytoweave.operators.pca import fit_on_sample, fit_pca, max_components, project
from cytoweave.operators.reshape import subset_genes
from cytoweave.operators.residuals import fit_noise, rank_by_residuals, with_depth
from cytoweave.plans.stages import pca_stage
from cytoweave.queries.inputs import (
    EXACT_PCA,
    N_COMPONENTS,
    N_SELECTED,
    RANDOMIZED_PCA,
    SEED,
    is_before_cutoff,
    load_kept_counts,
    create_run,
    explode_components,
)
from cytoweave.session import run_concurrently
from cytoweave.sources.pca_output import read_model, build_variance_df, write_model
from cytoweave.sources.stored_matrix import StoredMatrix

REPORTED_COMPONENTS = 50
COMPONENTS_PER_SAMPLE = 5

# Sampling fraction and approximate minimum number of cells for a sampled fit.
SAMPLED_SHARE, LEAST_SAMPLED = 0.1, 3000


def pca_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PCA stage with the exact solver on the stored matrix and return the scores."""
    scores = pca_stage(
        create_run(spark), StoredMatrix.read(spark, folder), EXACT_PCA
    ).read("scores")
    return explode_components(scores, ["cell_pos", "cell_id"], "score")


def pca_randomized_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the PCA stage with the seeded randomised solver and return the loadings and scores."""
    run = create_run(spark)
    scores = pca_stage(run, StoredMatrix.read(spark, folder), RANDOMIZED_PCA).read(
        "scores"
    )
    return _union_loadings_and_scores(run.open("loadings").read("genes"), scores)


def pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the gene loadings of the top components, to show which genes drive them."""
    draft = create_run(spark).draft("loadings")
    write_model(draft, fit_pca(StoredMatrix.read(spark, folder).sound(), N_COMPONENTS))
    return explode_components(
        draft.publish().read("genes"),
        [col("gene_key").alias("gene_pos"), "gene_id"],
        "loading",
    )


def pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the explained variance of each top component, to help choose how many to keep."""
    matrix = StoredMatrix.read(spark, folder).sound()
    n_components = min(
        REPORTED_COMPONENTS, max_components(matrix.count_cells(), len(matrix.genes))
    )
    return build_variance_df(spark, fit_pca(matrix, n_components))


def pca_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PCA scores with genes scaled to unit variance, so that all genes are weighted equally."""
    matrix = StoredMatrix.read(spark, folder).sound()
    return explode_components(
        project(matrix, fit_pca(matrix, N_COMPONENTS, unit_variance=True)),
        ["cell_pos"],
        "score",
    )


def pca_sampled_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit PCA on a random sample of cells and project all cells, as a fast approximation for large matrices.

    The sampled cell ids are published with the model.
    """
    matrix = StoredMatrix.read(spark, folder).sound()
    fraction = max(SAMPLED_SHARE, LEAST_SAMPLED / max(1, matrix.count_cells()))
    model, sample = fit_on_sample(matrix, N_COMPONENTS, fraction, SEED)
    draft = create_run(spark).draft("loadings")
    sampled_cells = sample.rows.select("cell_pos", "cell_id")
    run_concurrently(
        spark,
        lambda: write_model(draft, model),
        lambda: draft.write("sample", sampled_cells),
    )
    return _union_loadings_and_scores(
        draft.publish(share=min(1.0, fraction), seed=SEED).read("genes"),
        project(matrix, model),
    )


def project_new_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a PCA model on cells assayed before the cutoff, then project newer cells without refitting."""
    matrix = StoredMatrix.read(spark, folder).sound()
    draft = create_run(spark).draft("loadings")
    write_model(
        draft, fit_pca(matrix.where(is_before_cutoff("assayed_at")), N_COMPONENTS)
    )
    scores = project(
        matrix.where(~is_before_cutoff("assayed_at")), read_model(draft.publish())
    )
    return explode_components(scores, ["cell_pos"], "score")


def residual_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PCA scores from the clipped Pearson residuals of the most variable genes instead of log values."""
    counts = with_depth(load_kept_counts(spark, folder)).materialized()
    noise_model = fit_noise(counts)
    selected_genes = top_genes(rank_by_residuals(counts, noise_model), N_SELECTED)
    selected_counts = subset_genes(counts, selected_genes)
    residuals_fn = noise_model.take(selected_genes).dense_residuals
    model = fit_pca(selected_counts, N_COMPONENTS, values=residuals_fn)
    return explode_components(
        project(selected_counts, model, residuals_fn), ["cell_id"], "score"
    )


def pca_per_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the top component variances per sample on a shared gene selection, to detect outlier samples."""
    counts = load_kept_counts(spark, folder, "sample_id").materialized()
    selected_genes = top_genes(dispersion.rank_counts(counts), N_SELECTED)
    return spectrum_by_group(
        subset_genes(log_normalize(counts), selected_genes),
        "sample_id",
        COMPONENTS_PER_SAMPLE,
    )


def gene_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute covariance, correlation and co-occurrence for every pair of genes in the stored matrix."""
    return pairwise_covariance(StoredMatrix.read(spark, folder).sound())


def _union_loadings_and_scores(loadings: DataFrame, scores: DataFrame) -> DataFrame:
    genes = loadings.selectExpr("'gene' AS axis", "gene_key AS pos", "vec")
    return explode_components(
        genes.union(scores.selectExpr("'cell'", "cell_pos", "vec")),
        ["axis", "pos"],
        "value",
    )
