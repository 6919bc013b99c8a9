"""Queries that compare cell type labels and predict missing ones."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoweave.functions.scalars import denoise
from cytoweave.operators import spreading
from cytoweave.operators.cell_typing import (
    accuracy_by_label,
    fit_type_model,
    predict_types,
    predict_by_knn_vote,
)
from cytoweave.operators.clusters import compute_label_agreement
from cytoweave.queries.inputs import (
    load_annotated_points,
    is_before_cutoff,
    load_kept_counts,
    create_run,
    load_stored_graph,
)
from cytoweave.session import run_concurrently
from cytoweave.sources.matrix_output import write_genes
from cytoweave.sources.raw_counts import read_cells

N_VOTING_NEIGHBORS = 15

# One wrong neighbour can flip a close vote, so label transfer uses a higher recall than graph construction.
LABEL_TRANSFER_RECALL = 0.99


def label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the agreement (ARI, NMI) between curated cell types and sort gates, overall and per sample."""
    compute_agreement = partial(
        compute_label_agreement, read_cells(spark, folder), "cell_type", "sort_gate"
    )
    overall_scores = compute_agreement([]).selectExpr(
        "'all' AS scope", "bigint(NULL) AS sample_id", "*"
    )
    scores = overall_scores.union(
        compute_agreement(["sample_id"]).selectExpr("'sample'", "*")
    )
    return scores.withColumns({metric: denoise(metric) for metric in ("ari", "nmi")})


def spread_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Fill in missing cell types by label propagation over the weighted graph."""
    return spreading.propagate_labels(
        *load_stored_graph(spark, folder), "cell_type"
    ).withColumnRenamed("cell_pos", "cell_idx")


def transfer_labels(
    spark: SparkSession, folder: str, recall: float = LABEL_TRANSFER_RECALL
) -> DataFrame:
    """Transfer cell types from annotated pre-cutoff cells to all other embedded cells by kNN vote."""
    points = load_annotated_points(spark, folder)
    is_reference = col("is_established") & col("cell_type").isNotNull()
    predictions = predict_by_knn_vote(
        points.where(~is_reference),
        points.where(is_reference),
        "cell_type",
        N_VOTING_NEIGHBORS,
        recall,
    )
    return predictions.selectExpr(
        "cell_id", "winner AS predicted_type", "share AS vote_share"
    )


def classify_cell_types(spark: SparkSession, folder: str) -> DataFrame:
    """Train a cell type classifier on annotated pre-cutoff cells and predict types for all other kept cells.

    Also publishes the model, the predictions and the accuracy per annotated type.
    """
    counts = load_kept_counts(spark, folder, "cell_type", "captured_at").materialized()
    is_training = is_before_cutoff("captured_at") & col("cell_type").isNotNull()
    run = create_run(spark)
    model_draft = run.draft("type_model")
    result_draft = run.draft("types")
    run_concurrently(
        spark,
        lambda: model_draft.write(
            "types", fit_type_model(counts.where(is_training), "cell_type")
        ),
        lambda: write_genes(model_draft, counts.genes),
    )
    result_draft.write(
        "predictions",
        predict_types(counts.where(~is_training), model_draft.publish().read("types")),
    )
    result_draft.write(
        "accuracy", accuracy_by_label(result_draft.read("predictions"), "cell_type")
    )
    predictions = result_draft.publish().read("predictions")
    return predictions.selectExpr(
        "cell_id", "cell_type", "match AS predicted_type", "confidence"
    )
