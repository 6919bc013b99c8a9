"""Tests for cell type prediction and per-group summaries on small synthetic datasets."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cytoweave.operators import matching
from cytoweave.operators.cell_typing import (
    accuracy_by_label,
    fit_type_model,
    predict_types,
    predict_by_knn_vote,
)
from cytoweave.operators.clusters import with_stability
from cytoweave.operators.profiles import summarize_depths, find_markers
from tests.support import (
    make_cell_matrix,
    make_edges_frame,
    make_points_frame,
    collect_sorted_tuples,
)


def with_kind_column(df, labels):
    return df.withColumn("kind", lit(labels)[col("cell_pos").cast("int")])


def make_annotated_matrix(spark, dense, labels):
    matrix = make_cell_matrix(spark, np.array(dense, float))
    return matrix.with_rows(with_kind_column(matrix.rows, labels))


def test_predicts_held_out_types_and_majority_class_for_empty_cell(spark, monkeypatch):
    rng = np.random.default_rng(0)
    type_ids = np.tile([0, 1, 1, 2], 30)
    dense = rng.poisson(rng.gamma(0.5, 3, (3, 50))[type_ids])
    dense[-1] = 0
    counts = make_annotated_matrix(
        spark, dense, [*("aBç"[type_id] for type_id in type_ids[:-1]), None]
    )
    model = fit_type_model(counts.where(col("cell_pos") < 80), "kind")
    held_out = counts.where(col("cell_pos") >= 80)
    predictions_df = predict_types(held_out, model)
    assert collect_sorted_tuples(accuracy_by_label(predictions_df, "kind")) == [
        ("B", 20, 1.0),
        ("a", 10, 1.0),
        ("ç", 9, 1.0),
    ]
    rows = collect_sorted_tuples(predictions_df, "cell_pos", "match", "confidence")
    assert rows[-1] == pytest.approx((119, "B", 0.5))

    monkeypatch.setattr(matching, "PAGE_VALUES", 100)
    paged_rows = collect_sorted_tuples(
        predict_types(held_out, model), "cell_pos", "match", "confidence"
    )
    assert paged_rows == [pytest.approx(row) for row in rows]


def test_knn_vote_breaks_ties_by_smallest_label_and_returns_null_without_neighbors(
    spark,
):
    reference_df = with_kind_column(
        make_points_frame(spark, [[0], [1], [1], [9]]), ["b", "a", "z", "z"]
    )
    query_df = make_points_frame(spark, [[0.1], [8]], first=10)
    assert collect_sorted_tuples(
        predict_by_knn_vote(query_df, reference_df, "kind", 2), "winner", "share"
    ) == [("a", 0.5), ("a", 0.5)]
    assert collect_sorted_tuples(
        predict_by_knn_vote(query_df, reference_df, "kind", 15), "winner", "share"
    ) == [("z", 0.5), ("z", 0.5)]
    assert (
        collect_sorted_tuples(
            predict_by_knn_vote(query_df, reference_df.limit(0), "kind", 2),
            "winner",
            "share",
        )
        == [(None, None)] * 2
    )


def test_depth_summary_handles_empty_cells_null_group_and_multiple_gene_bitmaps(spark):
    dense = np.zeros((5, 40_000))
    dense[0, [0, 32_768]], dense[1, [0, 39_999]] = 1, 4
    summary_df = summarize_depths(
        make_annotated_matrix(spark, dense, [None, None, None, "x", "x"]),
        "kind",
        {"low": 0.05, "middle": 0.5},
    )
    assert collect_sorted_tuples(summary_df) == [(None, 3, 0, 2, 3), ("x", 2, 0, 0, 0)]


def test_markers_skip_unlabelled_cells_and_singleton_types(spark):
    dense = [[5, 1, 0], [9, 1, 0], [0, 1, 1], [0, 0, 0], [0, 0, 7], [1, 0, 0]]
    markers_df = find_markers(
        make_annotated_matrix(spark, dense, ["a", "a", "b", "b", "lone", None]),
        "kind",
        1,
    )
    expected = [("a", "g0", 0, 1), pytest.approx(("b", "g2", np.log(10001) / 3, 0.5))]
    assert (
        collect_sorted_tuples(markers_df, "kind", "gene_id", "mean_out", "share_in")
        == expected
    )


def test_stability_is_weighted_fraction_of_edges_where_labellings_agree(spark):
    rows = [(0, "a", "x"), (1, "a", "x"), (2, "a", "y"), (3, "b", "z"), (4, "c", "w")]
    cells_df = spark.createDataFrame(
        rows, "cell_pos bigint, first string, second string"
    )
    stability_df = with_stability(
        cells_df,
        make_edges_frame(spark, [(0, 1, 1.0), (0, 2, 2.0), (0, 3, 5.0)]),
        ["first", "second"],
    )
    assert collect_sorted_tuples(stability_df, "cell_pos", "stability") == [
        (0, 0.75),
        (1, 1),
        (2, 0),
        (3, 1),
        (4, 1),
    ]
