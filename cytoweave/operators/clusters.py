"""Assign cluster labels from graph communities, and compare clusterings with each other and with annotations."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    log,
    row_number,
    try_divide,
    when,
)

from cytoweave.functions.scalars import or_zero, top_label
from cytoweave.operators.edges import (
    ensure_graph_column,
    to_bidirectional_edges,
    with_endpoint_attributes,
)
from cytoweave.operators.joins import SkewJoiner
from cytoweave.operators.leiden import leiden
from cytoweave.operators.ordering import add_group_row_index
from cytoweave.sources.scratch import materialize, materialize_with_count

# Maximum number of groups to rank with a window function. Larger inputs use a distributed sort.
WINDOW_GROUPS = 50_000


def cluster_cells(cells: DataFrame, edges: DataFrame, **options: Any) -> DataFrame:
    """Add each cell's `graph`, `cluster` label and cluster `size`. Cells without edges form singleton clusters.

    `options` are passed to `leiden`.
    """
    # Force a sort-merge join: community IDs compress so well that Spark would broadcast them for a million cells.
    communities = leiden(edges, **options).hint("merge")
    members = ensure_graph_column(cells).join(
        communities.withColumnRenamed("node", "cell_pos"), ["graph", "cell_pos"], "left"
    )
    return label_by_size(
        members.withColumn("community", coalesce("community", "cell_pos")), "community"
    )


def label_by_size(members: DataFrame, group_col: str) -> DataFrame:
    """Replace `group_col` with a `cluster` label and its `size`.

    Within each graph, labels are '0', '1', ... in descending order of size, with ties broken by minimum cell_id.
    """
    members = materialize(ensure_graph_column(members))
    groups = members.groupBy("graph", group_col).agg(
        count("*").alias("size"), F.min("cell_id").alias("least_id")
    )
    groups, n_groups = materialize_with_count(groups)
    sort_keys = [desc("size"), "least_id", group_col]
    if n_groups <= WINDOW_GROUPS:
        ranked = groups.withColumn(
            "number",
            row_number().over(Window.partitionBy("graph").orderBy(*sort_keys)) - 1,
        )
    else:
        ranked = add_group_row_index(groups, ["graph"], sort_keys, "number")
    cluster_lookup = ranked.select(
        "graph", group_col, col("number").alias("cluster"), "size"
    )
    labelled = SkewJoiner(members, ["graph", group_col], "cell_id").look_up(
        cluster_lookup, n_groups
    )
    return labelled.withColumn("cluster", col("cluster").cast("string")).drop(group_col)


def pivot_cluster_labels(labelled: DataFrame, graphs: Sequence[int]) -> DataFrame:
    """Pivot to one row per (cell_pos, cell_id), with a `cluster_<graph>` label column for each graph."""

    def build_label_column(graph: int) -> Column:
        cluster_id = F.max(when(col("graph") == graph, col("cluster").cast("bigint")))
        return cluster_id.cast("string").alias(f"cluster_{graph}")

    return labelled.groupBy("cell_pos", "cell_id").agg(*map(build_label_column, graphs))


def majority_vote(rows: DataFrame, group_col: str, label: str) -> DataFrame:
    """Return each group's most frequent non-null label as `winner`, with its vote `share`. Ties go to the smallest label."""
    votes = (
        rows.where(col(label).isNotNull())
        .groupBy(group_col, label)
        .agg(count("*").alias("votes"))
    )
    return votes.groupBy(group_col).agg(
        top_label(label, "votes").alias("winner"),
        (F.max("votes") / F.sum("votes")).alias("share"),
    )


def with_stability(
    cells: DataFrame, edges: DataFrame, label_cols: Sequence[str]
) -> DataFrame:
    """Add `stability`, the fraction of a cell's edge weight cut by either all labellings or none (1 if it has no edges)."""
    n_uncut = sum(
        (col(f"src_{name}") == col(f"dst_{name}")).cast("int") for name in label_cols
    )
    flagged_edges = with_endpoint_attributes(
        edges, cells, "cell_pos", *label_cols
    ).select(
        "src", "dst", "weight", n_uncut.isin(0, len(label_cols)).alias("is_stable")
    )
    stable_weight = F.sum(when(col("is_stable"), col("weight")).otherwise(0.0))
    stability = to_bidirectional_edges(flagged_edges).groupBy(
        col("src").alias("cell_pos")
    )
    stability = stability.agg((stable_weight / F.sum("weight")).alias("stability"))
    return cells.join(stability, "cell_pos", "left").fillna(1.0, ["stability"])


def compute_label_agreement(
    cells: DataFrame, first: str, second: str, groups: Sequence[str]
) -> DataFrame:
    """Compute the agreement between two labellings within each group, over the `n_cells` that have both labels.

    `ari` is the adjusted Rand index and `nmi` is the mutual information normalized by the mean entropy.
    Both are derived from the contingency table, so cell pairs are never enumerated.
    """
    labelled = cells.dropna(subset=[first, second])
    grouping_sets = [[*groups, first, second], [*groups, first], [*groups, second]]
    contingency = labelled.groupBy(*groups, first, second).count()
    counts = contingency.groupingSets(grouping_sets, *groups, first, second).agg(
        F.sum("count").alias("size")
    )
    size = col("size")
    grouping_filters = {"a": col(second).isNull(), "b": col(first).isNull()}
    grouping_filters["joint"] = ~(grouping_filters["a"] | grouping_filters["b"])
    terms = {
        "cells": size,
        "labels": lit(1),
        "pairs": size * ((size - 1) / 2),
        "logs": size * log(size),
    }
    sums = counts.groupBy(*groups).agg(
        *[
            F.sum(when(condition, term)).alias(f"{grouping}_{name}")
            for grouping, condition in grouping_filters.items()
            for name, term in terms.items()
        ]
    )

    n = or_zero("joint_cells")
    both_single_cluster = (col("a_labels") == 1) & (col("b_labels") == 1)
    both_all_singletons = (col("a_labels") == n) & (col("b_labels") == n)
    expected_pairs = try_divide(col("a_pairs") * col("b_pairs"), n * ((n - 1) / 2))
    ari = try_divide(
        col("joint_pairs") - expected_pairs,
        (col("a_pairs") + col("b_pairs")) / 2 - expected_pairs,
    )
    entropy = {
        grouping: log(n) - col(f"{grouping}_logs") / n for grouping in grouping_filters
    }
    nmi = try_divide(
        entropy["a"] + entropy["b"] - entropy["joint"],
        (entropy["a"] + entropy["b"]) / 2,
    )
    return sums.select(
        *groups,
        n.alias("n_cells"),
        when(n < 2, None)
        .when(both_single_cluster | both_all_singletons, 1.0)
        .otherwise(ari)
        .alias("ari"),
        when(n < 2, None).when(both_single_cluster, 1.0).otherwise(nmi).alias("nmi"),
    )
