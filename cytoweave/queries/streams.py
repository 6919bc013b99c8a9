"""The streaming jobs, backfilled from archived tables in several batches with a restart in between."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoweave.functions.scalars import denoise
from cytoweave.operators.centres import compute_group_centres
from cytoweave.operators.pca import fit_from_moments
from cytoweave.queries.inputs import (
    N_COMPONENTS,
    N_SELECTED_IN_PANEL,
    load_annotated_points,
    create_run,
    explode_components,
    load_raw_and_kept_cells,
)
from cytoweave.sources.embedding import EmbeddingText
from cytoweave.sources.matrix_output import read_matrix
from cytoweave.sources.outputs import open_output
from cytoweave.sources.pca_output import write_model
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.scratch import materialize
from cytoweave.sources.stored_matrix import StoredMatrix
from cytoweave.streaming import jobs
from cytoweave.streaming.replay import replay


def stream_normalize_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all count entries, rescaling each cell as its depth grows, and return the normalised matrix."""
    (raw, kept_cells), path = load_raw_and_kept_cells(spark, folder), create_run(
        spark
    ).path("normalized")
    kept_cells = materialize(kept_cells.select("cell_idx", "cell_pos", "cell_id"))
    replay(
        spark,
        folder,
        "raw_counts",
        lambda df: jobs.normalize_stream(replace(raw, entries=df), kept_cells, path),
    )
    entries = read_matrix(open_output(spark, path)).named_entries(
        "cell_id", cnt="counts"
    )
    return entries.select("cell_id", "gene_id", "cnt", "value")


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the count data and return its volume, invalid entries and molecule totals by day and sample."""
    raw = RawCounts.read(spark, folder)
    path = create_run(spark).path("daily_counts")
    replay(
        spark,
        folder,
        "raw_counts",
        lambda df: jobs.track_daily_totals(replace(raw, entries=df), path),
    )
    return open_output(spark, path).read("totals")


def stream_gene_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all normalised cells and return gene statistics with the dispersion-based selection."""
    genes = StoredMatrix.read(spark, folder).genes
    path = create_run(spark).path("gene_selection")
    track = partial(
        jobs.track_gene_selection, number_selected=N_SELECTED_IN_PANEL, path=path
    )
    replay(spark, folder, "matrix_cells", lambda df: track(StoredMatrix(df, genes)))
    ranking = open_output(spark, path).read("ranking")
    return ranking.selectExpr(
        "gene_key AS gene_pos", "n_cells", "mean", "variance", "score", "selected"
    )


def stream_incremental_pca(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and publish an exact PCA in a single pass over the streamed cells."""
    genes = StoredMatrix.read(spark, folder).genes
    run = create_run(spark)
    path = run.path("moments")
    replay(
        spark,
        folder,
        "matrix_cells",
        lambda df: jobs.track_pca_moments(StoredMatrix(df, genes), path),
    )
    draft = run.draft("loadings")
    write_model(
        draft,
        fit_from_moments(run.open("moments").read("moments"), genes, N_COMPONENTS),
    )
    model = draft.publish()
    gene_columns = [
        col("gene_key").alias("gene_pos"),
        denoise("mean").alias("gene_mean"),
    ]
    loadings = explode_components(model.read("genes"), gene_columns, "loading").join(
        model.read("variance"), "pc"
    )
    return loadings.select("gene_pos", "pc", "loading", "gene_mean", "variance")


def stream_assign_types(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one centroid per cell type from pre-cutoff data, then assign each streamed cell to the nearest."""
    run = create_run(spark)
    reference_points = load_annotated_points(spark, folder).where("is_established")
    draft = run.draft("centres")
    draft.write(
        "centres", compute_group_centres(reference_points, "cell_type", N_COMPONENTS)
    )
    assign = partial(
        jobs.assign_stream_to_centres,
        centres=draft.publish().read("centres"),
        path=run.path("assignments"),
    )
    replay(
        spark,
        folder,
        "embedding_lines",
        lambda df: assign(EmbeddingText(df, N_COMPONENTS)),
    )
    assignments = run.open("assignments").read("assignments")
    return assignments.selectExpr(
        "cell_id", "cell_pos AS line_no", "match AS assigned_type", "distance"
    )


def stream_validate_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all PCA results, accepting or rejecting each, and return the error counts per tool."""
    path = create_run(spark).path("validation")
    replay(spark, folder, "pca_outputs", lambda df: jobs.route_pca_results(df, path))
    return open_output(spark, path).read("tally")


def stream_phase_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Replay all phase events and report each phase's duration and which phases never finished."""
    path = create_run(spark).path("phase_durations")
    replay(spark, folder, "phase_events", lambda df: jobs.track_phases(df, path))
    return open_output(spark, path).read("phases")
