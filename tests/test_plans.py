"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import numpy as np
import pytest

from cytoweave.operators import clusters, joins
from cytoweave.operators.normalize import log_normalize
from cytoweave.operators.pca import fit_pca, project
from cytoweave.operators.reshape import subset_genes
from cytoweave.plans.stages import normalize_stage
from cytoweave.queries import inputs, monitoring
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.stored_matrix import StoredMatrix
from tests.support import (
    make_cell_matrix,
    make_gene_axis,
    override_spark_conf,
    collect_sorted_tuples,
)


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with override_spark_conf(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange\b", plan))


def test_raw_entries_use_filter_pushdown_and_shuffle_once(spark, tables, plan_of):
    plan = plan_of(log_normalize(RawCounts.read(spark, tables.folder).matrix()).rows)
    assert "EqualTo(layer,counts)" in plan and "GreaterThan(cnt,0.0)" in plan
    assert (
        "ReadSchema: struct<cell_idx:bigint,gene_idx:bigint,layer:string,cnt:double>"
        in plan
    )
    assert count_shuffles(plan) == 2, "one for the cell axis and one for the runs"


def test_validation_gene_selection_and_projection_do_not_shuffle(
    spark, tables, plan_of
):
    selected = subset_genes(make_cell_matrix(spark, np.eye(5)), [0, 2, 3])
    assert count_shuffles(plan_of(project(selected, fit_pca(selected, 2)))) == 0
    assert (
        count_shuffles(
            plan_of(
                StoredMatrix.read(spark, tables.folder).sound().named_entries("cell_id")
            )
        )
        == 0
    )
    assert (
        count_shuffles(plan_of(monitoring.pca_output_verdicts(spark, tables.folder)))
        == 0
    )


def test_ids_are_partially_deduplicated_before_shuffle(spark, tables, plan_of):
    plan = plan_of(inputs.load_embedding_text(spark, tables.folder).points())
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 160)
    wide_df = spark.range(1).selectExpr("id", "repeat('x', 200) AS name")
    assert "Broadcast" not in plan_of(
        spark.range(99).join(joins.prepare_lookup(wide_df), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(99).join(joins.with_join_hint(wide_df, 1), "id")
    )
    assert "Broadcast" in plan_of(
        spark.range(99).join(joins.prepare_lookup(spark.range(10)), "id")
    )
    assert "Broadcast" not in plan_of(
        spark.range(99).join(joins.prepare_lookup(spark.range(11)), "id")
    )


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "SALTED_ROWS", 7)
    skewed_df = spark.range(200).selectExpr("if(id < 100, 0, id) AS key", "id")
    lookup_df = spark.range(150).selectExpr("id AS key", "-id AS value")
    for how in ("inner", "left"):
        assert collect_sorted_tuples(
            joins.salted_join(skewed_df, lookup_df, "key", "id", how)
        ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


def test_high_cardinality_cluster_labeling_matches_window_labeling(spark, monkeypatch):
    members_df = spark.range(300).selectExpr(
        "int(id % 2) AS graph", "string(id) AS cell_id", "id * id % 37 AS part"
    )
    window_labels = collect_sorted_tuples(clusters.label_by_size(members_df, "part"))
    monkeypatch.setattr(clusters, "WINDOW_GROUPS", 5)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1)
    assert (
        collect_sorted_tuples(clusters.label_by_size(members_df, "part"))
        == window_labels
    )


def test_normalize_stage_scans_cells_once_to_match_kept_list(spark, run):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    cells_df = spark.range(6).selectExpr("id AS cell_idx", "string(id) AS cell_id")
    entries_df = spark.range(6).selectExpr(
        "id AS cell_idx", "id % 2 AS gene_idx", "'counts' AS layer", "1D AS cnt"
    )
    raw_counts = RawCounts(
        entries_df, cells_df.mapInArrow(count_rows, cells_df.schema), make_gene_axis(2)
    )
    lines_df = spark.range(4).selectExpr("id AS line_no", "string(6 - id) AS line")
    output = normalize_stage(run, raw_counts, lines_df, inputs.NORMALIZE)
    assert dict(collect_sorted_tuples(output.read("cells"), "cell_pos", "cell_id")) == {
        0: "5",
        1: "4",
        2: "3",
    }
    assert dict(
        collect_sorted_tuples(output.read("set_aside"), "cell_id", "reason")
    ) == {"6": "unknown"}
    assert rows_read.value == 6
