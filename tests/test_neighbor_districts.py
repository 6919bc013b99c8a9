"""Tests that queries are shuffled once per bucket group and streamed through each task in batches."""

import math

import numpy as np
import pyarrow as pa

from cytoweave.operators import neighbors
from cytoweave.operators.neighbor_geometry import (
    split_by_bucket_group,
    assign_bucket_groups,
)
from tests import brute_force
from tests.support import make_points_frame, override_spark_conf, collect_sorted_tuples


def test_query_is_routed_once_per_bucket_group():
    pivots = np.array([[0.0], [50.0], [1.0], [51.0], [2.0], [1.5]])
    bucket_groups = assign_bucket_groups(
        pivots, np.array([10, 10, 10, 10, 10, math.inf]), 30
    )
    assert bucket_groups.tolist() == [0, 1, 0, 1, 0, 5]
    candidate_buckets = pa.array([[0, 1, 2, 3, 4, 5], [3]], pa.list_(pa.int32()))
    assert split_by_bucket_group(candidate_buckets, bucket_groups).to_pylist() == [
        [[0, 2, 4], [1, 3], [5]],
        [[3]],
    ]


def test_neighbors_are_independent_of_bucket_groups_and_batch_size(spark, monkeypatch):
    vectors = np.random.default_rng(0).normal(size=(1200, 8))
    points = make_points_frame(spark, vectors)
    monkeypatch.setattr(neighbors, "FIRST_LOOK", 40)
    approximate = collect_sorted_tuples(
        neighbors.find_nearest_neighbors(points, points, 5, recall=0.9, slice_rows=140)
    )
    monkeypatch.setattr(neighbors, "LEAST_DISTRICTS", 1)
    monkeypatch.setattr(neighbors, "VISITORS_PER_MEMBER", 1)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        assert (
            collect_sorted_tuples(
                neighbors.find_nearest_neighbors(
                    points, points, 5, recall=0.9, slice_rows=140
                )
            )
            == approximate
        )
        exact = collect_sorted_tuples(
            neighbors.find_nearest_neighbors(points, points, 5, slice_rows=140)
        )
    assert exact == sorted(brute_force.neighbor_lists(vectors, 5))


def test_queries_are_yielded_before_next_batch_is_read():
    row = {
        "district": 0,
        "slice": 0,
        "shard": 0,
        "bucket": 3,
        "cell_pos": 0,
        "vec": [0.0],
        "radius": 1.0,
        "patch": -1,
    }
    member_batch = pa.RecordBatch.from_pylist([row | {"is_member": True}])
    query_batch = pa.RecordBatch.from_pylist(
        [row | {"is_member": False, "cell_pos": 1, "home": 2, "to_visit": [3]}]
    )
    input_batches = iter([member_batch, *[query_batch] * 9])
    queries, members = next(neighbors._iter_query_member_batches(input_batches))
    assert (queries["cell_pos"].to_pylist(), members["cell_pos"].to_pylist()) == (
        [1],
        [0],
    )
    assert len(list(input_batches)) == 8
