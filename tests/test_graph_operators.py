"""Tests for connected components, label propagation and Leiden on chains, hubs and disconnected graphs."""

from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, rand

from cytoweave.operators.clusters import compute_label_agreement, cluster_cells
from cytoweave.operators.components import connected_components
from cytoweave.operators.leiden import leiden
from cytoweave.operators.spreading import propagate_labels
from tests import brute_force
from tests.brute_force import Objective
from tests.support import make_edges_frame, override_spark_conf, collect_sorted_tuples


def make_neighbor_graph(n_points, seed=0):
    vectors = np.random.default_rng(seed).normal(size=(n_points, 3))
    weights = brute_force.fuzzy_weights(brute_force.neighbor_lists(vectors, 8))
    return [(*pair, float(weight)) for pair, weight in weights.items()]


def group_nodes_by_label(labels):
    return {
        frozenset(node for node in labels if labels[node] == label)
        for label in set(labels.values())
    }


def make_cells_frame(spark, labels):
    rows = [(pos, f"c{pos}", label) for pos, label in labels.items()]
    return spark.createDataFrame(rows, "cell_pos bigint, cell_id string, kind string")


def test_components_of_long_chain_hub_and_isolated_pairs_in_small_blocks(spark):
    edges = [(a, b, 1.0) for a, b in pairwise(range(3000))] + [
        (2**40, 5000 + leaf, 1.0) for leaf in range(1500)
    ]
    edges += [(-2 * i - 2, -2 * i - 1, 1.0) for i in range(50)]
    actual = dict(
        collect_sorted_tuples(
            connected_components(make_edges_frame(spark, edges), block_edges=200),
            "node",
            "component",
        )
    )
    assert group_nodes_by_label(actual) == group_nodes_by_label(
        brute_force.components(edges)
    )


@pytest.mark.parametrize(
    "piece_links", [10_000, 150], ids=["all pieces fit", "one piece is too large"]
)
def test_labels_propagate_along_long_chains(spark, piece_links):
    edges = make_neighbor_graph(120) + [
        (a, b, 0.5) for a, b in pairwise([0, *range(200, 261), 1])
    ]
    edges += [(300, 301, 1.0), (400, 403, 0.1), (401, 403, 0.2), (402, 403, 0.3)]
    labels = dict.fromkeys([*brute_force.adjacency(edges), 999]) | {
        0: "b",
        1: "B",
        400: "z",
        401: "z",
        402: "y",
    }
    propagated_df = propagate_labels(
        make_cells_frame(spark, labels),
        make_edges_frame(spark, edges),
        "kind",
        2,
        piece_links,
    )
    assert collect_sorted_tuples(propagated_df) == brute_force.spread(labels, edges)


@pytest.mark.parametrize(
    ("objective", "resolution"),
    [("RBConfiguration", 1.0), ("CPM", 0.3), ("Modularity", 500.0)],
)
def test_planted_cliques_are_recovered_exactly(spark, objective, resolution):
    cliques = [range(10 * i, 10 * i + 5 + i) for i in range(5)]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(first[0], second[1], 0.2) for first, second in pairwise(cliques)]
    cells_df = make_cells_frame(
        spark, dict.fromkeys([*brute_force.adjacency(edges), 99])
    )
    clustered_df = cluster_cells(
        cells_df,
        make_edges_frame(spark, edges),
        objective=objective,
        resolution=resolution,
        seed=4,
    )
    expected = [
        (cell, str(4 - i)) for i, clique in enumerate(cliques) for cell in clique
    ]
    assert collect_sorted_tuples(clustered_df, "cell_pos", "cluster") == [
        *expected,
        (99, "5"),
    ]


def test_communities_depend_on_seed_but_not_row_order_or_partitioning(spark):
    edges_df = make_edges_frame(spark, make_neighbor_graph(500))
    baseline = collect_sorted_tuples(leiden(edges_df, seed=7))
    with override_spark_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            collect_sorted_tuples(leiden(edges_df.repartition(5, rand(1)), seed=7))
            == baseline
        )
    assert collect_sorted_tuples(leiden(edges_df, seed=8)) != baseline


@pytest.mark.parametrize("potts", [False, True], ids=["modularity with hubs", "potts"])
def test_multi_block_quality_is_close_to_sequential_leiden(spark, potts):
    edges = make_neighbor_graph(500)
    if not potts:
        edges += [(-1, 1000 + leaf, 0.3) for leaf in range(600)] + [
            (-2, 2000 + leaf, 0.3) for leaf in range(500)
        ]
        edges += [(-2, -1, 400.0)]
    objective = Objective(edges, 0.05 if potts else 1.0, potts)
    options = {"objective": "CPM", "resolution": 0.05} if potts else {}
    labels = dict(
        collect_sorted_tuples(
            leiden(make_edges_frame(spark, edges), block_links=300, **options),
            "node",
            "community",
        )
    )
    assert labels.keys() == objective.adjacent.keys()
    assert objective.is_connected(labels)
    assert objective.best_merge(labels) <= 1e-4
    assert objective.quality(labels) >= 0.97 * objective.quality(
        objective.sequential_leiden()
    )


def test_agreement_of_degenerate_labellings(spark):
    cases = {
        "crossed": ("aabb", "xyxy", (4, -0.5, 0.0)),
        "distinct": ("abc", "xyz", (3, 1.0, 1.0)),
        "one cell": ("a", "x", (1, None, None)),
        "one side uniform": ("aaaa", "xxyy", (4, 0.0, 0.0)),
        "renamed": ("aabbb", "yyxxx", (5, 1.0, 1.0)),
        "uniform": ("aaa", "xxx", (3, 1.0, 1.0)),
    }
    rows = [
        (name, *pair)
        for name, (labels_a, labels_b, _) in cases.items()
        for pair in [*zip(labels_a, labels_b), ("a", None)]
    ]
    scores_df = compute_label_agreement(
        spark.createDataFrame(rows, "name string, a string, b string"),
        "a",
        "b",
        ["name"],
    )
    for name, *actual in collect_sorted_tuples(scores_df):
        assert actual == pytest.approx(cases.pop(name)[2], abs=1e-12)
    assert not cases


def make_four_clique_graph():
    cliques = [range(10 * i, 10 * i + 10) for i in range(4)]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    inter_clique_edges = [
        (a, b, 0.001) for a, b in combinations(range(0, 40, 3), 2) if b - a > 9
    ]
    return set(map(frozenset, cliques)), edges + inter_clique_edges


@pytest.mark.parametrize("island", [1e8, 1e38])
def test_disconnected_heavy_edge_does_not_affect_potts_communities(spark, island):
    cliques, edges = make_four_clique_graph()
    communities_df = leiden(
        make_edges_frame(spark, [*edges, (50, 51, island)]),
        objective="CPM",
        resolution=0.01,
        passes=1,
    )
    assert group_nodes_by_label(
        dict(collect_sorted_tuples(communities_df, "node", "community"))
    ) == cliques | {frozenset((50, 51))}


def test_graphs_with_different_weight_scales_are_clustered_independently(spark):
    cliques, edges = make_four_clique_graph()
    graphs_df = make_edges_frame(spark, edges).selectExpr(
        "stack(2, 'light', 1e-30, 'heavy', 1e30) AS (graph, unit)", "*"
    )
    actual = collect_sorted_tuples(
        leiden(graphs_df.withColumn("weight", col("weight") * col("unit")), passes=1)
    )
    for graph in ("light", "heavy"):
        assert (
            group_nodes_by_label(
                {node: community for name, node, community in actual if name == graph}
            )
            == cliques
        )


def test_oversized_hub_merges_leaves_only_while_quality_improves(spark):
    edges = [(-1, leaf, 1.0) for leaf in range(900)]
    communities_df = leiden(
        make_edges_frame(spark, edges),
        objective="CPM",
        resolution=0.01,
        passes=1,
        block_links=300,
    )
    labels = dict(collect_sorted_tuples(communities_df, "node", "community"))
    objective = Objective(edges, 0.01, potts=True)
    assert objective.is_connected(labels) and objective.best_merge(labels) <= 1e-9
    assert objective.quality(labels) >= 0.95 * (100 - 0.01 * 101 * 100 / 2)
