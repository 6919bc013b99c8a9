"""Tests for peak memory usage of the neighbor search with large or numerous buckets."""

import numpy as np
import pyarrow as pa

from cytoweave.functions.arrow import to_vectors
from cytoweave.operators.neighbor_geometry import LocalKnnSearch, Patches
from tests.test_task_memory import measure_peak_memory


def points(vectors, radius):
    ids = np.arange(len(vectors))
    return pa.table(
        {
            "cell_pos": ids,
            "vec": to_vectors(vectors),
            "radius": np.full(len(ids), radius),
        }
    )


def assert_patch_neighbors_exact_within_memory(n_members, radius, count, megabytes):
    vectors = np.random.default_rng(0).normal(size=(n_members, 20))
    queries = points(vectors[:3000], radius)
    members = points(vectors, 0.0)
    search = LocalKnnSearch(queries, members, count)
    patches = Patches(vectors, np.arange(n_members) // 12)
    actual, peak_mb = measure_peak_memory(
        lambda: search.among_reached(patches, np.full(3000, -1), 512, 8.5 / radius)
    )
    np.testing.assert_equal(actual, LocalKnnSearch(queries, members, count).among_all())
    assert peak_mb < megabytes


def test_peak_memory_is_bounded_with_many_patches():
    assert_patch_neighbors_exact_within_memory(
        n_members=24_000, radius=3.0, count=14, megabytes=40
    )


def test_peak_memory_is_bounded_with_large_query_radii():
    vectors = np.random.default_rng(0).normal(size=(2412, 20))
    vectors[2400:] += 20
    queries = points(vectors[:2400], 5.8)
    members = points(vectors, 0.0)
    search = LocalKnnSearch(queries, members, 30)
    patches = Patches(vectors, np.arange(2412) // 12)
    actual, peak_mb = measure_peak_memory(
        lambda: search.among_reached(patches, np.full(2400, -1), 512, 3.0)
    )
    np.testing.assert_equal(actual, LocalKnnSearch(queries, members, 30).among_all())
    assert search.n_compared == 2400 * 2400 and peak_mb < 40
