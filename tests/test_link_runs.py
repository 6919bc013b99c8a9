"""Packed links: their round trip, their shards, and the clustering that is built on them."""

import numpy as np
import pytest

from cytoweave.functions.segments import stable_argsort
from cytoweave.operators import joins, link_runs
from cytoweave.operators import leiden as clustering
from cytoweave.operators.link_runs import (
    EDGE_COLUMN_TYPES,
    EDGES_PER_CHUNK,
    LinkRuns,
    Shards,
    decode_edge_chunks,
    encode_edge_chunks,
)
from tests.support import make_edges_frame, collect_sorted_tuples
from tests.test_graph_operators import (
    make_four_clique_graph,
    group_nodes_by_label,
    make_neighbor_graph,
)


@pytest.mark.parametrize("unit", [1, 2**50, 2**51, 2**60])
def test_a_stable_order_keeps_equal_keys_in_place(unit):
    keys = np.random.default_rng(0).integers(-7, 8, 1000) * unit
    np.testing.assert_array_equal(stable_argsort(keys), np.argsort(keys, kind="stable"))


@pytest.mark.parametrize(
    ("n_links", "n_runs"),
    [(0, 0), (1, 1), (3 * EDGES_PER_CHUNK, 3), (3 * EDGES_PER_CHUNK + 1, 4)],
)
def test_runs_give_back_the_links_of_each_block(n_links, n_runs):
    src = np.arange(n_links)
    links = {"src": src, "dst": -src * 2**40, "weight": src / 7}
    runs = encode_edge_chunks(links, src % 3)
    assert len(runs) == n_runs
    for block in range(3):
        found = decode_edge_chunks(
            runs.filter(np.asarray(runs["block"]) == block), EDGE_COLUMN_TYPES
        )
        np.testing.assert_equal(
            found, {name: values[block::3] for name, values in links.items()}
        )


def test_the_links_of_a_crowded_node_are_spread_evenly():
    sizes = np.bincount(
        Shards(8, [-1]).of_links(np.full(8000, -1), 8 * np.arange(8000))
    )
    assert sizes.max() < 1200


def test_links_meet_both_their_ends_whatever_the_ids(spark):
    hub = -(2**63)
    leaves = [-5, 0, 2**31 - 1, 2**40, 2**63 - 1]
    shards = Shards(3, [-(2**63)])
    edges = make_edges_frame(
        spark, [(hub, leaf, 0.5) for leaf in [*leaves, 77]]
    ).selectExpr("9L AS graph", "*")
    nodes = spark.createDataFrame(
        [(9, node, node) for node in [hub, *leaves]],
        "graph bigint, node bigint, id bigint",
    )
    joined = LinkRuns.pack(edges, shards, 1).leaving(nodes, shards).unpacked(nodes)
    expected = [
        (*ends, *ends) for leaf in leaves for ends in ((hub, leaf), (leaf, hub))
    ]
    assert collect_sorted_tuples(joined, "src", "dst", "src_id", "dst_id") == sorted(
        expected
    )


def test_links_reach_their_blocks_in_far_fewer_rows_than_there_are_edges(
    spark, monkeypatch
):
    dealt, by_block = [], clustering.by_block

    def recording(rows, *args, **derived):
        dealt.append(rows)
        return by_block(rows, *args, **derived)

    monkeypatch.setattr(clustering, "by_block", recording)
    cliques, edges = make_four_clique_graph()
    found = clustering.leiden(make_edges_frame(spark, edges), passes=1)
    assert (
        group_nodes_by_label(dict(collect_sorted_tuples(found, "node", "community")))
        == cliques
    )
    assert (
        max(rows.count() for rows in dealt if "dst" in rows.columns)
        <= clustering.CELL_BLOCKS
    )


def test_communities_do_not_depend_on_the_shards(spark, monkeypatch):
    edges = make_edges_frame(
        spark, make_neighbor_graph(40) + [(-1, leaf, 0.1) for leaf in range(160)]
    )
    expected = collect_sorted_tuples(
        clustering.leiden(edges, passes=1, block_links=150)
    )
    monkeypatch.setattr(link_runs, "SHARD_LINKS", 150)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 800)
    monkeypatch.setattr(clustering, "BLOCK_LINKS", 10)
    assert (
        collect_sorted_tuples(clustering.leiden(edges, passes=1, block_links=150))
        == expected
    )
