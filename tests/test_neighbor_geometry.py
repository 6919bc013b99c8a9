"""Tests that candidate pruning never drops a true neighbor, at any coordinate scale."""

from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cytoweave.functions.arrow import to_vectors
from cytoweave.operators.neighbor_geometry import (
    Buckets,
    LocalKnnSearch,
    Patches,
    fit_pivots,
    find_nearest_pivots,
    find_candidate_buckets,
)
from tests.brute_force import neighbor_lists

deterministic_settings = settings(max_examples=200, deadline=None, derandomize=True)


@st.composite
def point_clusters(draw):
    """Generate point clusters whose widths, separation and shared offset each span many orders of magnitude."""
    rng = np.random.default_rng(draw(st.integers(0, 1000)))
    dimensions = draw(st.sampled_from([1, 2, 20, 100]))
    n_clusters = draw(st.integers(1, 4))
    widths = 10.0 ** np.array([draw(st.integers(-12, 2)) for _ in range(n_clusters)])
    centroids = rng.normal(size=(n_clusters, dimensions)) * 10.0 ** draw(
        st.integers(-3, 9)
    )
    cluster_ids = rng.integers(0, n_clusters, 80)
    noise = rng.normal(size=(80, dimensions)).round(draw(st.sampled_from([0, 12])))
    offset = draw(st.sampled_from([0, 1e6]))
    scale = 10.0 ** draw(st.integers(-40, 40))
    return (centroids[cluster_ids] + noise * widths[cluster_ids, None] + offset) * scale


@deterministic_settings
@given(point_clusters(), st.booleans())
def test_single_precision_prefilter_preserves_exact_neighbors(vectors, has_radius):
    expected = [row[:3] for row in neighbor_lists(vectors, 5)]
    radii = [row[2] if has_radius else np.inf for row in expected[4::5]]
    points = pa.table(
        {"cell_pos": np.arange(80), "vec": to_vectors(vectors), "radius": radii}
    )
    search = LocalKnnSearch(points, points, 5)
    patches = Patches.learn(vectors)
    assert (
        list(zip(*search.among_all()))
        == list(zip(*search.among_nearby(patches, patches.numbers, 80)))
        == expected
    )


def test_query_searches_exactly_the_unvisited_patches_in_range():
    vectors = np.random.default_rng(0).normal(size=(400, 3))
    points = pa.table(
        {"cell_pos": range(400), "vec": to_vectors(vectors), "radius": [0.8] * 400}
    )
    patches = Patches.learn(vectors)
    candidate_mask = (
        np.linalg.norm(vectors[:, None] - patches.centres[patches.numbers], axis=2)
        <= 0.9 * 0.8
    )
    visited_patch_ids = np.where(np.arange(400) % 2, patches.numbers, -1)
    candidate_mask &= visited_patch_ids[:, None] != patches.numbers
    candidates = [
        row[:3]
        for row in neighbor_lists(vectors, 399)
        if candidate_mask[row[:2]] and row[2] <= 0.8
    ]
    expected = [
        row
        for src, src_rows in groupby(candidates, lambda row: row[0])
        for row in list(src_rows)[:5]
    ]
    assert (
        list(
            zip(
                *LocalKnnSearch(points, points, 5).among_reached(
                    patches, visited_patch_ids, 1, 0.9
                )
            )
        )
        == expected
    )


@deterministic_settings
@given(point_clusters())
def test_candidate_buckets_contain_every_true_neighbor(vectors):
    pivots = fit_pivots(vectors, 8)
    bucket_ids = find_nearest_pivots(vectors, pivots)
    true_neighbors = neighbor_lists(vectors, 5)
    bucket_radii = np.full(len(pivots), -np.inf)
    np.maximum.at(
        bucket_radii, bucket_ids, np.linalg.norm(vectors - pivots[bucket_ids], axis=1)
    )
    buckets = Buckets(
        pivots,
        bucket_radii,
        slices=np.full(len(pivots), 2),
        residents=np.bincount(bucket_ids),
    )
    for src, dst, distance, _ in true_neighbors[::3]:
        (candidate_buckets,) = find_candidate_buckets(
            vectors[[src]], np.array([distance]), bucket_ids[src], buckets, 1.0
        ).to_pylist()
        assert bucket_ids[dst] in candidate_buckets
