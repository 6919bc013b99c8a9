"""Tests against hand-computed results on small inputs with ties, nulls and a hub node."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from cytoweave.functions.scalars import is_positive
from cytoweave.operators import joins
from cytoweave.operators.compressed_rows import (
    gather_rows,
    index_cells,
    index_entries,
    expand_row_offsets,
    row_offsets,
)
from cytoweave.operators.dispersion import rank_across_groups
from cytoweave.operators.edges import to_bidirectional_edges, with_endpoint_attributes
from cytoweave.operators.gene_stats import compute_top_k_overlap
from cytoweave.operators.graph_reports import (
    audit_edges,
    compute_cell_degrees,
    compute_density_by_n_neighbors,
    compute_neighborhood_mixing,
)
from cytoweave.operators.normalize import compute_depth_metrics
from cytoweave.operators.profiles import aggregate_pseudobulk
from cytoweave.queries import matrices
from cytoweave.sources.tables import SCHEMAS, table_path
from tests.support import (
    make_cell_matrix,
    make_edges_frame,
    override_spark_conf,
    collect_sorted_tuples,
)

# Cell 0 is a hub, cell 4 has no annotations, and cell 50 is isolated.
CELLS = [
    (0, "a", "x"),
    (1, "a", "x"),
    (2, "a", "y"),
    (3, "b", "y"),
    (4, None, None),
    (50, "b", "x"),
]
EDGES = [(0, 1, 1.0), (0, 2, 1.0), (0, 3, 2.0), (0, 4, 4.0), (1, 2, 1.0)]
NEIGHBOR_LISTS = [
    (0, 1, 1.0),
    (0, 2, 1.0),
    (0, 3, 2.0),
    (0, 4, 3.0),
    (1, 0, 1.0),
    (2, 0, 1.0),
    (2, 1, 0.0),
    (3, 4, 5.0),
]


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(pos, f"c{pos}", *labels) for pos, *labels in CELLS]
    return spark.createDataFrame(
        rows, "cell_pos bigint, cell_id string, kind string, batch string"
    ).coalesce(1)


def make_matrix_with_samples(spark, dense, samples):
    matrix = make_cell_matrix(spark, np.array(dense, float))
    return matrix.with_rows(
        matrix.rows.withColumn("sample", lit(samples)[col("cell_pos").cast("int")])
    )


def test_cell_degrees(spark, cells):
    degrees_df = compute_cell_degrees(
        cells,
        make_edges_frame(spark, NEIGHBOR_LISTS, "distance"),
        make_edges_frame(spark, EDGES),
    )
    assert collect_sorted_tuples(
        degrees_df, "cell_pos", "degree", "strength", "listed_by", "n_mutual"
    ) == [
        (0, 4, 8, 2, 2),
        (1, 2, 2, 2, 1),
        (2, 2, 2, 1, 1),
        (3, 1, 2, 1, 0),
        (4, 1, 4, 2, 0),
        (50, 0, 0, 0, 0),
    ]


def test_mixing_ignores_neighbors_without_annotations(spark, cells):
    mixing_df = compute_neighborhood_mixing(
        cells, make_edges_frame(spark, NEIGHBOR_LISTS, "distance"), "kind", "batch"
    )
    assert collect_sorted_tuples(mixing_df) == [
        (0, 4, 2 / 3, 9 / 5),
        (1, 1, 1, 1),
        (2, 2, 1, 1),
        (3, 1, None, None),
    ]


def test_density_breaks_ties_by_lowest_cell_position(spark, cells):
    density_df = compute_density_by_n_neighbors(
        cells, make_edges_frame(spark, NEIGHBOR_LISTS, "distance"), [2, 5]
    )
    assert collect_sorted_tuples(density_df) == [
        (2, 3, 1, 7 / 4, 2, 3, 3),
        (5, 6, 2, 14 / 8, 2, 2, 5),
    ]


def test_audit_assigns_each_row_to_one_category(spark, cells):
    # Synthetic defects: a duplicate, asymmetric weights, a missing reverse edge, a self-loop,
    # unknown endpoints and invalid weights.
    valid_rows = [
        (0, 1, 0.5),
        (0, 1, 0.25),
        (1, 0, 0.5),
        (0, 2, 0.5),
        (2, 0, 0.75),
        (0, 3, 1.0),
    ]
    rows = [
        *valid_rows,
        (4, 4, 1.0),
        (9, 9, 1.0),
        (0, 9, None),
        (3, 0, None),
        (4, 0, math.nan),
    ]
    weights_df = spark.createDataFrame(rows, SCHEMAS["stored_weights"])
    actual = (
        audit_edges(weights_df, cells, col("weight"), is_positive("weight"))
        .first()
        .asDict()
    )
    expected_counts = {
        "n_rows": 11,
        "n_unknown": 2,
        "n_loops": 1,
        "n_bad": 2,
        "n_pairs": 5,
        "n_repeats": 1,
    }
    assert actual == expected_counts | {"n_one_way": 1, "n_unequal": 2, "n_empty": 3}


def test_compressed_rows_with_hub_split_into_chunks(spark, cells, monkeypatch):
    monkeypatch.setattr("cytoweave.operators.compressed_rows._PIECE", 3)
    edges = to_bidirectional_edges(make_edges_frame(spark, EDGES))
    cell_index = index_cells(cells, conn=edges)
    entries = index_entries(cell_index, edges)
    offsets = row_offsets(cell_index, "conn")
    assert collect_sorted_tuples(offsets) == list(enumerate([0, 4, 6, 8, 9, 10, 10]))
    assert collect_sorted_tuples(expand_row_offsets(offsets)) == collect_sorted_tuples(
        entries, "row_no", "pos"
    )
    rows = collect_sorted_tuples(gather_rows(cell_index, conn=entries))
    assert rows[0] == (0, "c0", 0, [1, 2, 3, 4], [1, 1, 2, 4]) and rows[-1] == (
        5,
        "c50",
        10,
        [],
        [],
    )


def test_skewed_endpoint_join_balances_partitions_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    edges = spark.range(150_000).selectExpr(
        "id AS src", "if(id % 3 = 0, 0, id - 1) AS dst"
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = with_endpoint_attributes(
            edges, spark.range(150_000).selectExpr("id", "-id AS value"), "id", "value"
        )
        partition_sizes = [
            n
            for _, n in joined.where("dst_value = -dst")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 1.4 * 150_000 / 8


def test_depth_metrics_with_empty_cell_and_tied_counts(spark):
    depths = compute_depth_metrics(
        make_cell_matrix(spark, np.array([[0, 0, 0], [2, 0, 2], [0, 0.5, 0]]))
    )
    assert collect_sorted_tuples(
        depths, "depth", "n_genes", "scale_factor", "top_share"
    ) == [
        (0, 0, None, None),
        (0.5, 1, 20_000, 1),
        (4, 2, 2500, 0.5),
    ]


def test_pseudobulk_includes_empty_cells_and_null_sample(spark):
    profiles = aggregate_pseudobulk(
        make_matrix_with_samples(spark, [[1, 3], [0, 0], [0, 5]], [None, None, "s"]),
        ["sample"],
    )
    assert collect_sorted_tuples(profiles) == [
        pytest.approx((None, "g0", 2, 1, 1, math.log(2501) / 2)),
        pytest.approx((None, "g1", 2, 1, 3, math.log(7501) / 2)),
        pytest.approx(("s", "g1", 1, 1, 5, math.log(10_001))),
    ]


def test_gene_varying_only_between_samples_gets_no_votes(spark):
    # Every cell has depth 10. Genes 0 and 1 vary in both samples and tie, as each is the only gene in its bin.
    dense = [[1, 5, 4], [0, 6, 4], [0, 8, 2], [1, 7, 2]]
    ranked = rank_across_groups(
        make_matrix_with_samples(spark, dense, [None, None, "s", "s"]), "sample", 3
    )
    assert collect_sorted_tuples(ranked, "gene_no", "votes", "mean_rank", "rank") == [
        (0, 2, 1, 1),
        (1, 2, 2, 2),
        (2, 0, None, 3),
    ]


def test_top_k_overlap_of_two_rankings(spark):
    first = spark.createDataFrame([(0, 1), (1, 2), (2, 3)], "gene_no int, rank int")
    second = spark.createDataFrame(
        [(0, 3, 0.0), (1, 1, 6.0), (2, 2, 2.0)], "gene_no int, rank int, total double"
    )
    overlap = compute_top_k_overlap(first, second, [1, 2, 9])
    assert collect_sorted_tuples(overlap) == [
        (1, 0, 0, 0, 0.75),
        (2, 1, 1 / 3, 0.75, 1),
        (9, 3, 1, 1, 1),
    ]


def test_layers_align_by_name_with_duplicate_cell_ids(spark, tmp_path):
    tables = {
        "genes": [(0, "x"), (1, "y")],
        "cells": [(7, "a", *[None] * 5)],
        "raw_counts": [
            (7, gene, "counts", count, None, None)
            for gene, count in [(0, 1.0), (0, 2.0), (1, None)]
        ],
        "matrix_genes": [(0, None, "y"), (5, "x", None)],
        "matrix_cells": [
            (0, b"a", [0], [0.5], None),
            (1, b"a", [5], [1.5], None),
            (2, b"other", [0], [1.0], None),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            table_path(tmp_path, name)
        )
    aligned = matrices.align_raw_to_stored(spark, str(tmp_path))
    assert collect_sorted_tuples(aligned, "cell_pos", "gene_pos", "cnt", "value") == [
        (0, 0, 0, 0.5),
        (0, 5, 3, 0),
        (1, 5, 3, 1.5),
    ]
