"""Tests for approximate and model-based analyses on full tables against brute-force references."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from numpy.testing import assert_allclose

from cytoweave.queries import annotation, counts
from tests import brute_force
from tests.support import collect_sorted_tuples


def compute_recall(neighbor_rows, tables, k):
    """Return the fraction of (cell_id, neighbor_id, distance) rows within the true k-th neighbor distance.

    Also assert that each cell has k distinct neighbors and that the distances are correct.
    """
    ids, vectors = tables.points()
    index_by_id = {cell_id: idx for idx, cell_id in enumerate(ids)}
    pairs = {(src, dst) for src, dst, _ in neighbor_rows if src != dst}
    assert Counter(src for src, _ in pairs) == dict.fromkeys(ids, k)
    sources, targets = (
        np.array([index_by_id[row[endpoint]] for row in neighbor_rows])
        for endpoint in (0, 1)
    )
    distances = np.array([row[2] for row in neighbor_rows])
    assert_allclose(
        distances,
        np.linalg.norm(vectors[sources] - vectors[targets], axis=1),
        rtol=1e-12,
    )
    kth_distances = np.array(
        [
            distance
            for *_, distance, rank in brute_force.neighbor_lists(vectors, k)
            if rank == k
        ]
    )
    return np.mean(distances <= kth_distances[sources] * (1 + 1e-12))


def test_transferred_labels_match_exact_knn_vote(spark, tables):
    ids, vectors = tables.points()
    cell_types = dict(
        zip(
            *tables.columns(
                "SELECT barcode, cell_type FROM cells WHERE captured_at < '2024-03-01'"
            )
        )
    )
    reference_indices = [
        idx for idx, cell_id in enumerate(ids) if cell_types.get(cell_id) is not None
    ]
    expected = []
    reference_vectors = vectors[reference_indices]
    for cell_id, vector in zip(ids, vectors):
        if cell_types.get(cell_id) is None:
            nearest = np.argsort(
                brute_force.pairwise_distances([vector], reference_vectors)[0],
                kind="stable",
            )[:15]
            votes = Counter(cell_types[ids[reference_indices[idx]]] for idx in nearest)
            neg_vote_count, top_label = min((-n, label) for label, n in votes.items())
            expected.append((cell_id, top_label, -neg_vote_count / len(nearest)))
    assert collect_sorted_tuples(
        annotation.transfer_labels(spark, tables.folder, recall=1)
    ) == sorted(expected)
    approximate = collect_sorted_tuples(
        annotation.transfer_labels(spark, tables.folder)
    )
    assert (
        np.mean(
            [
                approx_row[:2] == exact_row[:2]
                for approx_row, exact_row in zip(
                    approximate, sorted(expected), strict=True
                )
            ]
        )
        >= 0.99
    )


def test_classifier_accuracy_meets_nearest_centroid_baseline_within_tolerance(
    spark, tables
):
    ids, values = tables.matrix(
        "dense JOIN kept USING (cell_idx)", "value", "barcode", "gene_idx"
    )
    train_predicate = "cell_type IS NOT NULL AND (captured_at < '2024-03-01') IS TRUE"
    cell_types, train_mask = map(
        np.array,
        tables.columns(
            f"SELECT cell_type, {train_predicate} FROM kept ORDER BY barcode"
        ),
    )
    rows = collect_sorted_tuples(annotation.classify_cell_types(spark, tables.folder))
    assert [row[:2] for row in rows] == list(
        zip(np.array(ids)[~train_mask], cell_types[~train_mask])
    )
    labels = np.unique(cell_types[train_mask])
    assert all(row[2] in labels and 0 <= row[3] <= 1 for row in rows)

    holdout_mask = [row[1] is not None for row in rows]
    centroids = [
        values[train_mask & (cell_types == label)].mean(axis=0) for label in labels
    ]
    baseline_preds = labels[
        brute_force.pairwise_distances(centroids, values[~train_mask]).argmin(axis=0)
    ]
    model_preds = [row[2] for row in rows]
    accuracy, baseline = (
        np.mean((preds == cell_types[~train_mask])[holdout_mask])
        for preds in (model_preds, baseline_preds)
    )
    assert sum(holdout_mask) < 100 or accuracy >= baseline - 0.03


def test_label_propagation_matches_breadth_first_reference(spark, tables):
    labels = dict(zip(*tables.columns("SELECT cell_idx, cell_type FROM cells")))
    expected = brute_force.spread(labels, zip(*tables.columns("FROM edges")))
    assert (
        collect_sorted_tuples(annotation.spread_labels(spark, tables.folder))
        == expected
    )


def test_sample_summary_quantiles_are_within_rank_error(spark, tables):
    from_clause = "FROM cells LEFT JOIN counts USING (cell_idx)"
    depths_by_sample = defaultdict(list)
    depth_query = f"SELECT sample_id, coalesce(sum(cnt), 0) {from_clause} GROUP BY sample_id, cell_idx"
    for sample, depth in zip(*tables.columns(depth_query)):
        depths_by_sample[sample].append(depth)
    n_genes_by_sample = dict(
        zip(
            *tables.columns(
                f"SELECT sample_id, count(DISTINCT gene_idx) {from_clause} GROUP BY 1"
            )
        )
    )
    rows = collect_sorted_tuples(counts.approx_sample_summary(spark, tables.folder))
    expected_counts = {
        sample: (len(depths), n_genes_by_sample[sample])
        for sample, depths in depths_by_sample.items()
    }
    assert {row[0]: (row[1], row[5]) for row in rows} == expected_counts
    for sample, _, *quantiles, _ in rows:
        depths = np.array(depths_by_sample[sample])
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            assert (
                value in depths
                and np.mean(depths < value) <= probability + 0.01
                and np.mean(depths <= value) >= probability - 0.01
            )
