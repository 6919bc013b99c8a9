"""Propagate known labels through a weighted graph, one hop at a time.

Each hop joins the newly labelled cells (the frontier) to the directed edges (links) into unlabelled cells.
This is efficient for the large early frontiers, but a long unlabelled chain would cost one Spark job per
cell. Every few hops, the remaining graph is therefore split into connected components, which are
independent. Components that fit in a task are hash-partitioned into buckets and labelled in memory,
where a hop is a few array operations on the frontier's compressed sparse rows.
"""

import math
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from cytoweave.functions.scalars import hash_bucket, top_label
from cytoweave.functions.segments import (
    segment_argmax,
    expand_ranges,
    sum_by_index_pair,
)
from cytoweave.operators.components import connected_components
from cytoweave.operators.edges import to_bidirectional_edges
from cytoweave.operators.joins import SkewJoiner, look_up
from cytoweave.sources.scratch import materialize, materialize_with_count

# Round summed weights to this many decimals so that summation order cannot affect the chosen label.
VOTE_DECIMALS = 9

HOPS_BETWEEN_SPLITS = 8
MAX_COMPONENT_EDGES = 1_000_000

_LABELLED_CELL_SCHEMA = "cell_pos bigint, label string, hops int"


def propagate_labels(
    cells: DataFrame,
    edges: DataFrame,
    label_col: str,
    hops_between_splits: int = HOPS_BETWEEN_SPLITS,
    max_component_edges: int = MAX_COMPONENT_EDGES,
) -> DataFrame:
    """Return (cell_pos, label, hops) for all cells; `label` and `hops` are null for unreachable cells.

    In each hop, every unlabelled cell adjacent to a labelled one takes the label with the highest total
    edge weight, breaking ties by the smallest label. Labels never change once assigned.
    """
    initial_labels = cells.select(
        "cell_pos", col(label_col).cast("string").alias("label"), lit(0).alias("hops")
    )
    unlabelled = initial_labels.where("label IS NULL").select("cell_pos")
    frontier = initial_labels.where("label IS NOT NULL")
    links, n_links = materialize_with_count(
        look_up(
            to_bidirectional_edges(edges),
            _select_as_endpoint("dst", unlabelled),
            "dst",
            "src",
        )
    )
    src_joiner = SkewJoiner(links, "src", "dst")
    labelled_dfs = []
    recent_frontiers = []
    for hop in count(1):
        frontier, frontier_size = materialize_with_count(
            _expand_frontier(src_joiner, frontier, recent_frontiers, hop)
        )
        labelled_dfs.append(frontier)
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        if frontier_size and hop % hops_between_splits == 0:
            visited = _select_as_endpoint("dst", reduce(DataFrame.union, labelled_dfs))
            links = materialize(look_up(links, visited, "dst", "src", "left_anti"))
            component_labels, links, n_links = _label_small_components(
                links, frontier, hop, max_component_edges
            )
            src_joiner = SkewJoiner(links, "src", "dst")
            labelled_dfs = [
                materialize(reduce(DataFrame.union, [*labelled_dfs, component_labels]))
            ]
        if not frontier_size or not n_links:
            break
    propagated = unlabelled.join(
        reduce(DataFrame.union, labelled_dfs), "cell_pos", "left"
    )
    return initial_labels.where("label IS NOT NULL").union(propagated)


def _select_as_endpoint(endpoint: str, cells: DataFrame, *extra_cols: str) -> DataFrame:
    return cells.select(col("cell_pos").alias(endpoint), *extra_cols)


def _expand_frontier(
    links: SkewJoiner, frontier: DataFrame, recent_frontiers: list[DataFrame], hop: int
) -> DataFrame:
    """Label the frontier's unlabelled neighbours.

    Neighbours that are already labelled can only come from the last two hops, so only those are anti-joined.
    """
    votes = links.join(_select_as_endpoint("src", frontier, "label")).groupBy(
        "dst", "label"
    )
    votes = votes.agg(F.round(F.sum("weight"), VOTE_DECIMALS).alias("support"))
    if recent_frontiers:
        votes = votes.join(
            _select_as_endpoint("dst", reduce(DataFrame.union, recent_frontiers)),
            "dst",
            "left_anti",
        )
    top_labels = votes.groupBy(col("dst").alias("cell_pos")).agg(
        top_label("label", "support").alias("label")
    )
    return top_labels.withColumn("hops", lit(hop))


def _label_small_components(
    links: DataFrame, frontier: DataFrame, completed_hops: int, max_component_edges: int
) -> tuple[DataFrame, DataFrame, int]:
    """Label the cells of small connected components.

    Returns the labelled cells, the links into the remaining reachable components, and the count of those links.
    """
    links_with_labels = materialize(
        look_up(
            links, _select_as_endpoint("src", frontier, "label"), "src", "dst", "left"
        )
    )
    components = connected_components(
        links_with_labels.where("label IS NULL AND src < dst")
    ).selectExpr("node AS dst", "component")
    component_links = look_up(
        links_with_labels, components, "dst", "src", "left"
    ).withColumn("component", coalesce("component", "dst"))
    component_links, n_links = materialize_with_count(
        component_links.withColumn("link", xxhash64("src", "dst"))
    )
    component_sizes = component_links.groupBy("component").agg(
        F.count("*").alias("n_links"), F.count("label").alias("n_offers")
    )
    reachable = look_up(
        component_links, component_sizes.where("n_offers > 0"), "component", "link"
    )
    is_small = col("n_links") <= max_component_edges
    n_buckets = max(
        math.ceil(n_links / max_component_edges),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    buckets = reachable.where(is_small).groupBy(hash_bucket(n_buckets, "component"))
    labelled = buckets.applyInArrow(
        _propagate_within_components, _LABELLED_CELL_SCHEMA
    ).withColumn("hops", col("hops") + completed_hops)
    return labelled, *materialize_with_count(
        reachable.where(~is_small).select(*links.columns)
    )


def _propagate_within_components(links: pa.Table) -> pa.Table:
    """Propagate labels through whole components in memory. Links from the frontier carry the seed labels."""
    links = links.sort_by([("src", "ascending"), ("dst", "ascending")])
    cells, endpoints = np.unique(
        [np.asarray(links["src"]), np.asarray(links["dst"])], return_inverse=True
    )
    (src, dst), weights = endpoints.reshape(2, -1), np.asarray(links["weight"])
    degrees = np.bincount(src, minlength=len(cells))
    label_names = pc.unique(links["label"]).drop_null().sort()
    offsets = np.cumsum(degrees) - degrees
    labels = np.full(len(cells), -1)
    hops = np.zeros(len(cells), np.int32)
    labels[src] = pc.index_in(links["label"], label_names).fill_null(-1)

    frontier, hop = np.flatnonzero(labels >= 0), 0
    while len(
        active_links := _filter_edges_to_unlabelled(
            expand_ranges(offsets[frontier], degrees[frontier])[1], dst, labels
        )
    ):
        target_cells, candidate_labels, support = sum_by_index_pair(
            dst[active_links], labels[src[active_links]], weights[active_links]
        )
        best_indices = segment_argmax(target_cells, support.round(VOTE_DECIMALS))
        frontier = target_cells[best_indices]
        hop = hop + 1
        labels[frontier], hops[frontier] = candidate_labels[best_indices], hop
    return pa.table(
        {
            "cell_pos": cells[hops > 0],
            "label": label_names.take(labels[hops > 0]),
            "hops": hops[hops > 0],
        }
    )


def _filter_edges_to_unlabelled(
    links: np.ndarray, dst: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return links[labels[dst[links]] < 0]
