"""Predict cell types from annotated cells, using a k-NN majority vote or a naive Bayes expression model."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, log1p

from cytoweave.functions.arrow import list_lengths, list_values, to_lists, to_matrix
from cytoweave.functions.sparse import as_matrices
from cytoweave.matrix import CellMatrix
from cytoweave.operators.clusters import majority_vote
from cytoweave.operators.gene_stats import (
    CELL_COUNT_SENTINEL,
    merge_gene_sums,
    gene_sums,
)
from cytoweave.operators.joins import look_up
from cytoweave.operators.matching import find_best_match
from cytoweave.operators.neighbors import find_nearest_neighbors
from cytoweave.sources.scratch import materialize

# Average smoothing pseudocount per gene, distributed according to the pooled expression profile. This keeps
# a type with few cells from being ruled out by genes that were not observed in its training data.
PRIOR_PER_GENE = 2.0


def predict_by_knn_vote(
    targets: DataFrame,
    annotated: DataFrame,
    label_col: str,
    n_neighbors: int,
    recall: float = 1.0,
) -> DataFrame:
    """Add the most frequent label among each target's nearest annotated points as `winner`, with its vote `share`."""
    neighbors = find_nearest_neighbors(targets, annotated, n_neighbors, recall=recall)
    neighbor_labels = look_up(
        neighbors,
        annotated.select(col("cell_pos").alias("dst"), label_col),
        "dst",
        "src",
    )
    return targets.join(
        majority_vote(neighbor_labels, "src", label_col).withColumnRenamed(
            "src", "cell_pos"
        ),
        "cell_pos",
        "left",
    )


def fit_type_model(counts: CellMatrix, label_col: str) -> DataFrame:
    """Fit multinomial naive Bayes on ln(1 + count) and return (label, log_prior, log_shares) rows.

    The log transform prevents a few highly expressed genes from dominating (Rennie et al. 2003).
    Training is a single aggregation over the labelled cells.
    """
    n_genes = len(counts.genes)
    sums = materialize(
        gene_sums(counts.where(col(label_col).isNotNull()), [label_col], log1p("value"))
    )

    def sum_by_gene(table: pa.Table) -> np.ndarray:
        return np.bincount(
            np.asarray(table["gene_no"]) - CELL_COUNT_SENTINEL,
            np.asarray(table["total"]),
            n_genes + 1,
        )[1:]

    pooled = sum_by_gene(merge_gene_sums(sums).toArrow()) + 1
    pseudocounts = PRIOR_PER_GENE * n_genes * pooled / pooled.sum()

    def fit_profile(table: pa.Table) -> pa.Table:
        smoothed = sum_by_gene(table) + pseudocounts
        n_cells = np.max(table["n_nonzero"])
        log_probs = np.log(smoothed / smoothed.sum())
        return pa.table(
            {
                "label": table[label_col][:1],
                "log_prior": [np.log(n_cells)],
                "log_shares": [log_probs],
            }
        )

    return sums.groupBy(label_col).applyInArrow(
        fit_profile, "label string, log_prior double, log_shares array<double>"
    )


def predict_types(counts: CellMatrix, model: DataFrame) -> DataFrame:
    """Return the cell annotations with the most likely type as `match` and its probability as `confidence`."""
    n_genes = len(counts.genes)

    def negative_joint_log_likelihood(
        batch: pa.RecordBatch, page: pa.Table
    ) -> np.ndarray:
        log_counts = to_lists(
            list_lengths(batch["data"]), np.log1p(list_values(batch["data"]))
        )
        blocks = as_matrices(
            pa.record_batch({"indices": batch["indices"], "data": log_counts}), n_genes
        )
        log_likelihood = np.vstack(
            [block @ to_matrix(page["log_shares"]).T for block in blocks]
        )
        return -(log_likelihood + np.asarray(page["log_prior"]))

    return find_best_match(
        counts.rows, model, n_genes, negative_joint_log_likelihood
    ).drop("indices", "data", "cost")


def accuracy_by_label(predictions: DataFrame, label_col: str) -> DataFrame:
    """For each non-null label, return `n_cells` and `accuracy`, the fraction whose `match` equals the label."""
    is_correct = col("match").eqNullSafe(col(label_col)).cast("double")
    labelled = predictions.where(col(label_col).isNotNull())
    return labelled.groupBy(label_col).agg(
        count("*").alias("n_cells"), avg(is_correct).alias("accuracy")
    )
