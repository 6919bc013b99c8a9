"""Tests for neighbor search, edge weights and centroids on degenerate and extreme point sets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, rand

from cytoweave.operators import centres, matching, neighbor_recall, weights
from cytoweave.operators.centres import (
    compute_group_centres,
    with_kmeans_groups,
    with_nearest_centre,
    with_silhouette,
)
from cytoweave.operators.neighbors import find_nearest_neighbors, search_neighbors
from cytoweave.operators.weights import WEIGHT_FUNCTIONS
from cytoweave.sources.scratch import materialize
from tests import brute_force
from tests.support import make_edges_frame, make_points_frame, collect_sorted_tuples


def make_point_sets():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 4))
    return {
        "a third are copies": np.where(
            rng.random((600, 1)) < 1 / 3, vectors[0], vectors
        ),
        "all are copies": np.ones((60, 3)),
        "ties on a grid": rng.integers(0, 7, (600, 3)).astype(float),
        "far outliers": vectors * np.where(np.arange(600)[:, None] < 12, 1e9, 1),
        "far from the origin": vectors + 1e8,
        "fewer than a list": vectors[:4],
        "one": vectors[:1],
        "none": vectors[:0],
    }


@pytest.mark.parametrize("name", make_point_sets())
def test_sliced_and_sharded_search_matches_brute_force(spark, name):
    vectors = make_point_sets()[name]
    points = make_points_frame(spark, vectors)
    assert collect_sorted_tuples(
        find_nearest_neighbors(points, points, 6, slice_rows=20)
    ) == sorted(brute_force.neighbor_lists(vectors, 6))


def compute_recall(neighbor_rows, vectors, k):
    kth_distances = {
        src: distance for src, _, distance, _ in brute_force.neighbor_lists(vectors, k)
    }
    return np.mean(
        [distance <= kth_distances[src] for src, _, distance, _ in neighbor_rows]
    )


def test_approximate_search_returns_k_neighbors_deterministically_and_estimates_recall(
    spark,
):
    vectors = np.random.default_rng(1).normal(size=(1500, 8))
    points = make_points_frame(spark, vectors)
    search = search_neighbors(points, points, 10, seed=3, recall=0.7)
    shuffled = points.repartition(5, rand(0))
    actual = collect_sorted_tuples(search.lists)
    assert actual == collect_sorted_tuples(
        find_nearest_neighbors(shuffled, shuffled, 10, seed=3, recall=0.7)
    )
    assert len({row[:2] for row in actual}) == len(actual) == 15_000
    assert 0.7 < compute_recall(actual, vectors, 10) < 0.99
    assert search.recall == pytest.approx(compute_recall(actual, vectors, 10), abs=0.03)


@pytest.mark.parametrize(
    "name", ["a third are copies", "far outliers", "fewer than a list"]
)
def test_patch_search_meets_target_recall_on_degenerate_inputs(
    spark, monkeypatch, name
):
    monkeypatch.setattr("cytoweave.operators.neighbors.FIRST_LOOK", 1)
    vectors = make_point_sets()[name]
    points = make_points_frame(spark, vectors)
    actual = collect_sorted_tuples(
        find_nearest_neighbors(points, points, 6, recall=0.95, slice_rows=80)
    )
    assert (
        len({row[:2] for row in actual})
        == len(actual)
        == len(vectors) * min(6, len(vectors) - 1)
    )
    assert compute_recall(actual, vectors, 6) >= 0.95


def test_search_expands_until_target_recall_is_met(spark, monkeypatch):
    monkeypatch.setattr(neighbor_recall, "_SAFETY", 8)
    points = make_points_frame(spark, np.random.default_rng(1).normal(size=(800, 8)))
    assert search_neighbors(points, points, 10, recall=0.98).recall >= 0.98


def test_candidates_per_query_grow_at_most_3x_for_10x_points(spark):
    rng = np.random.default_rng(0)
    centroids = 10 * rng.normal(size=(12, 20))
    searches = []
    for n_points in (10_000, 100_000):
        vectors = centroids[np.arange(n_points) % 12] + rng.normal(size=(n_points, 20))
        points = materialize(make_points_frame(spark, vectors))
        searches.append(
            search_neighbors(points.where("cell_pos % 25 = 0"), points, 14, recall=0.9)
        )
    assert min(search.recall for search in searches) >= 0.9
    assert searches[1].candidates_per_query <= 3 * searches[0].candidates_per_query


@pytest.mark.parametrize("row_limit", [1000, 5], ids=["in rows", "by aggregation"])
@pytest.mark.parametrize("flavor", WEIGHT_FUNCTIONS)
def test_weights_with_varied_neighbor_counts_ties_and_zero_distances(
    spark, flavor, row_limit
):
    rng = np.random.default_rng(2)
    distance_lists = [
        rng.uniform(1, 3, 300),
        rng.uniform(1, 3, 14) * 1e-8,
        [2.0],
        [0.0] * 7,
        [0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0],
        [1.0, 1.0, 1.0, 1.0, 1.0001, 9.0],
        [1.0, 1.00001, 1.00002, 1.00003, 1.00004, 1.00005],
        [1.0, 1.000000001, 1.000000002, 50.0, 60.0, 70.0, 80.0],
    ]
    neighbor_rows = [
        (src, dst + (dst >= src), float(d))
        for src, distances in enumerate(distance_lists)
        for dst, d in enumerate(distances)
    ]
    weights_df = WEIGHT_FUNCTIONS[flavor](
        make_edges_frame(spark, neighbor_rows, "distance"), row_limit=row_limit
    )
    expected = brute_force.WEIGHTINGS[flavor](neighbor_rows)
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(weights_df)
    } == pytest.approx(expected, abs=1e-10)


@pytest.mark.parametrize("row_limit", [1000, 2], ids=["in rows", "by aggregation"])
def test_fuzzy_weights_raise_when_bandwidth_does_not_converge(
    spark, monkeypatch, row_limit
):
    monkeypatch.setattr(weights, "NEWTON_STEPS", 1)
    neighbors_df = make_edges_frame(
        spark, [(0, dst, float(dst**2)) for dst in range(1, 9)], "distance"
    )
    with pytest.raises(Exception, match="has not settled"):
        weights.compute_fuzzy_weights(neighbors_df, row_limit=row_limit).collect()


def make_labelled_points(spark, vectors, labels):
    return make_points_frame(spark, vectors).withColumn(
        "kind", lit(labels)[col("cell_pos").cast("int")].cast("string")
    )


@pytest.mark.parametrize("page_values", [1000, 2], ids=["one page", "paged"])
def test_centroids_and_silhouettes_with_ties_and_singleton_groups(
    spark, monkeypatch, page_values
):
    monkeypatch.setattr(matching, "PAGE_VALUES", page_values)
    points = make_labelled_points(
        spark, [[-1], [1], [10], [10], [30], [5]], ["b", "b", "é", "Z", "c", None]
    )
    nearest = with_nearest_centre(points, compute_group_centres(points, "kind", 1), 1)
    assert collect_sorted_tuples(nearest, "cell_pos", "match", "distance") == list(
        zip(range(6), "bbZZcZ", [1, 1, 0, 0, 0, 5])
    )
    assert collect_sorted_tuples(
        with_silhouette(points, "kind", 1), "cell_pos", "match", "silhouette"
    ) == [
        (0, "Z", (121 - 4) / 121),
        (1, "Z", (81 - 4) / 81),
        (2, "Z", 0),
        (3, "é", 0),
        (4, "Z", 0),
    ]


def test_match_is_null_without_candidate_centroids(spark):
    points = make_labelled_points(spark, [[0], [1]], ["a", "a"])
    assert (
        collect_sorted_tuples(with_silhouette(points, "kind", 1), "match", "silhouette")
        == [(None, 0)] * 2
    )
    empty_centroids = compute_group_centres(points.limit(0), "kind", 1)
    assert (
        collect_sorted_tuples(
            with_nearest_centre(points, empty_centroids, 1), "match", "distance"
        )
        == [(None, None)] * 2
    )


def test_kmeans_is_independent_of_partitioning_and_handles_few_distinct_points(spark):
    points = make_points_frame(spark, np.random.default_rng(0).normal(size=(300, 3)))
    first, second = (
        collect_sorted_tuples(
            with_kmeans_groups(points.repartition(n), 5, seed=1), "cell_pos", "group"
        )
        for n in (1, 7)
    )
    assert first == second
    grouped = with_kmeans_groups(make_points_frame(spark, [[0], [0], [4]]), 5, seed=0)
    groups = [group for _, group in collect_sorted_tuples(grouped, "cell_pos", "group")]
    assert groups[0] == groups[1] != groups[2]


def test_kmeans_iterates_until_cost_converges(spark, monkeypatch):
    monkeypatch.setattr(centres, "KMEANS_ITERATIONS", 1)
    vectors = np.random.default_rng(0).normal(size=(120, 2))
    grouped = with_kmeans_groups(make_points_frame(spark, vectors), 4, seed=0)
    groups = np.array(
        [group for _, group in collect_sorted_tuples(grouped, "cell_pos", "group")]
    )
    squared_distances = (
        brute_force.pairwise_distances(
            [vectors[groups == group].mean(axis=0) for group in range(4)], vectors
        )
        ** 2
    )
    assert (
        squared_distances.min(axis=0).sum()
        >= (1 - centres.KMEANS_TOLERANCE) * squared_distances[groups, range(120)].sum()
    )
