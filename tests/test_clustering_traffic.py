"""Tests for the data shuffled and broadcast during clustering."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cytoweave.operators import clusters, joins
from cytoweave.operators import leiden as clustering
from tests.support import make_edges_frame, collect_sorted_tuples
from tests.test_graph_operators import (
    make_four_clique_graph,
    group_nodes_by_label,
    make_neighbor_graph,
)


@pytest.fixture
def broadcasts(monkeypatch):
    """Record the DataFrames passed to F.broadcast, in call order."""
    broadcast_dfs = []
    original_broadcast = broadcast

    def record_broadcast(df):
        broadcast_dfs.append(df)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    return broadcast_dfs


def test_node_attributes_are_shuffled_once_per_block_not_per_edge(spark, monkeypatch):
    shuffled_dfs = []
    original_group_by_block = clustering.by_block

    def record_shuffle(df, *args, **kwargs):
        shuffled_dfs.append(df)
        return original_group_by_block(df, *args, **kwargs)

    monkeypatch.setattr(clustering, "by_block", record_shuffle)
    cliques, edges = make_four_clique_graph()
    communities_df = clustering.leiden(make_edges_frame(spark, edges), passes=1)
    assert (
        group_nodes_by_label(
            dict(collect_sorted_tuples(communities_df, "node", "community"))
        )
        == cliques
    )
    edge_columns = {
        name for df in shuffled_dfs if "dst" in df.columns for name in df.columns
    }
    assert edge_columns == {
        "graph",
        "block",
        "src",
        "dst",
        "weight",
        "dst_label",
        "dst_label_mass",
    }


def test_salted_shuffle_and_broadcast_joins_produce_same_communities(
    spark, monkeypatch
):
    edges_df = make_edges_frame(
        spark, make_neighbor_graph(80) + [(-1, leaf, 0.1) for leaf in range(60)]
    )
    expected = collect_sorted_tuples(clustering.leiden(edges_df, passes=1))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 800)
    monkeypatch.setattr(joins, "SALTED_ROWS", 20)
    monkeypatch.setattr(clustering, "BLOCK_LINKS", 30)
    assert collect_sorted_tuples(clustering.leiden(edges_df, passes=1)) == expected


def test_cumulative_node_broadcasts_stay_within_budget(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = broadcast

    def record_broadcast(df):
        broadcast_sizes.append(df.count() * 8 * (len(df.columns) + 1))
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    pairs = [(2 * i, 2 * i + 1) for i in range(100)]
    communities_df = clustering.leiden(
        make_edges_frame(spark, [(*pair, 1.0) for pair in pairs]), passes=1
    )
    assert group_nodes_by_label(
        dict(collect_sorted_tuples(communities_df, "node", "community"))
    ) == set(map(frozenset, pairs))
    assert sum(broadcast_sizes) <= joins.BROADCAST_BYTES


def test_no_pass_broadcast_joins_nodes_to_edges(spark, monkeypatch):
    broadcast_columns = set()
    original_broadcast = broadcast

    def record_broadcast(df):
        broadcast_columns.update(df.columns)
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", record_broadcast)
    cliques, edges = make_four_clique_graph()
    communities_df = clustering.leiden(
        make_edges_frame(spark, edges), objective="CPM", resolution=0.01, passes=2
    )
    assert (
        group_nodes_by_label(
            dict(collect_sorted_tuples(communities_df, "node", "community"))
        )
        == cliques
    )
    assert not broadcast_columns & {"src", "dst"}


def test_two_levels_leave_broadcast_budget_for_thirty_more(
    spark, monkeypatch, broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 64_000)
    pairs = [(2 * i, 2 * i + 1) for i in range(100)]
    edges_df = make_edges_frame(spark, [(*pair, 1.0) for pair in pairs])
    communities_df = clustering.leiden(
        edges_df, objective="CPM", resolution=0.01, passes=2
    )
    assert group_nodes_by_label(
        dict(collect_sorted_tuples(communities_df, "node", "community"))
    ) == set(map(frozenset, pairs))
    assert (
        16 * sum(df.count() * 8 * (len(df.columns) + 1) for df in broadcasts)
        <= joins.BROADCAST_BYTES
    )


@pytest.mark.parametrize(
    ("repeats", "sent"), [(1, "total"), (2, "total"), (20, "_n_salts")]
)
def test_group_aggregates_are_broadcast_if_group_count_fits_budget_else_salted(
    spark, monkeypatch, broadcasts, repeats, sent
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2400)
    monkeypatch.setattr(joins, "SALTED_ROWS", 7)
    skewed_df = spark.range(100).selectExpr("if(id < 90, 0, id) AS key", "id")
    totals_df = joins.with_group_aggregates(
        skewed_df, ["key"], "id", [F.sum("id").alias("total")], 100, repeats
    )
    assert dict(collect_sorted_tuples(totals_df, "id", "total")) == {
        row_id: sum(range(90)) if row_id < 90 else row_id for row_id in range(100)
    }
    assert {name for df in broadcasts for name in df.columns} == {"key", sent}


def test_cells_join_communities_without_broadcast(spark, monkeypatch, capsys):
    cells_df = spark.range(50).selectExpr("string(id % 2) AS graph", "id AS cell_pos")
    communities_df = spark.range(40).selectExpr(
        "string(id % 2) AS graph", "id AS node", "id % 4 AS community"
    )
    monkeypatch.setattr(clusters, "leiden", lambda edges: communities_df)
    monkeypatch.setattr(clusters, "label_by_size", lambda members, group: members)
    clustered_df = clusters.cluster_cells(cells_df, None)
    assert dict(collect_sorted_tuples(clustered_df, "cell_pos", "community")) == {
        pos: pos % 4 if pos < 40 else pos for pos in range(50)
    }
    clustered_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_label_resolution_skips_hot_key_broadcast_when_parts_fit_in_block(
    spark, monkeypatch, broadcasts
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "SALTED_ROWS", 2)

    def make_level_partition(nodes_df, part_size):
        columns = [
            "0 AS graph",
            "id AS node",
            f"id div {part_size} * {part_size} AS part",
            "0 AS label",
            f"{part_size} AS volume",
        ]
        return clustering._LevelPartition(
            nodes_df.selectExpr(*columns), None, nodes_df.count(), None
        )

    labels_df = clustering._resolve_cell_labels(
        [
            make_level_partition(spark.range(50), 10),
            make_level_partition(spark.range(0, 40, 10), 20),
        ],
        block_links=10,
    )
    expected = {(node, node // 20 * 20, node // 10 * 10) for node in range(50)}
    assert set(collect_sorted_tuples(labels_df, "node", "label", "home")) == expected
    assert not broadcasts
