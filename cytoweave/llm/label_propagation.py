"""Balanced label propagation (Ugander and Backstrom, 2013): reduce the edge cut subject to shard capacities.

In each sweep, every node proposes a move to the shard that holds most of its neighbors. Moves are accepted
in descending order of gain, first into spare capacity and then as balanced swaps between two shards. Updates
are synchronous, so two neighbors could swap shards indefinitely. To prevent this, a node follows only
neighbors with lower ids in even sweeps, and only those with higher ids in odd sweeps. Like any local search,
this converges to a local optimum, which may not be the global one.

High-degree nodes are salted, and proposals are ranked in range partitions. Only one count per shard is
collected to the driver.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cytoweave.functions.arrays import literal_array
from cytoweave.functions.scalars import or_zero
from cytoweave.operators.joins import SkewJoiner, prepare_lookup
from cytoweave.operators.ordering import add_row_index
from cytoweave.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

MAX_SWEEPS = 30

# Stop once two consecutive sweeps together reduce the cut by at most this fraction of the total edge weight.
MIN_GAIN = 0.01


def propagate_shards(
    edges: DataFrame,
    capacity: np.ndarray,
    max_sweeps: int = MAX_SWEEPS,
    min_gain: float = MIN_GAIN,
) -> DataFrame:
    """Return (node, shard) assignments for the endpoints of the undirected `edges` (src, dst, integer weight).

    Node i starts in shard i modulo the number of shards, and this initial assignment must respect `capacity`.
    Every later assignment respects it too, and the one with the lowest cut weight is returned.
    """
    valid_edges = edges.where("src != dst AND weight > 0")
    directed_edges = valid_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (node, neighbor)", "weight"
    )
    directed_edges, totals = materialize_with_metrics(
        directed_edges, weight=or_zero(F.sum("weight"))
    )
    neighbor_joiner = SkewJoiner(directed_edges, "neighbor", "node")
    assignments = (
        directed_edges.select("node")
        .distinct()
        .withColumn("shard", pmod("node", lit(len(capacity))).cast("int"))
    )

    cut_weights, assignment_history = [], []
    for sweep in range(max_sweeps + 1):
        proposals, metrics = materialize_with_metrics(
            _propose_moves(neighbor_joiner, assignments, sweep),
            cut=or_zero(F.sum("cut")),
            n_asking=count_if(col("gain") > 0),
        )
        assignments = proposals.select("node", "shard")
        cut_weights.append(metrics["cut"])
        assignment_history.append(assignments)
        log.info(
            "after %d sweeps, links of weight %d out of %d are cut",
            sweep,
            cut_weights[-1] // 2,
            totals["weight"] // 2,
        )
        converged = (
            sweep >= 2
            and cut_weights[-3] - cut_weights[-1] <= min_gain * totals["weight"]
        )
        if converged or not cut_weights[-1] or sweep == max_sweeps:
            break
        if metrics["n_asking"]:
            assignments = _apply_moves(
                proposals, capacity - compute_shard_loads(assignments, len(capacity))
            )
    return assignment_history[int(np.argmin(cut_weights))]


def compute_shard_loads(assignments: DataFrame, n_shards: int) -> np.ndarray:
    loads = np.zeros(n_shards, np.int64)
    for shard, n_nodes in assignments.groupBy("shard").count().collect():
        loads[shard] = n_nodes
    return loads


def _propose_moves(
    neighbor_joiner: SkewJoiner, assignments: DataFrame, sweep: int
) -> DataFrame:
    """Return each node's current shard, its `cut` weight, its proposed `target` shard and the `gain` from moving."""
    is_eligible = (
        col("neighbor") < col("node")
        if sweep % 2 == 0
        else col("neighbor") > col("node")
    )
    shard_weights = neighbor_joiner.join(
        assignments.toDF("neighbor", "target")
    ).groupBy("node", "target")
    shard_weights = shard_weights.agg(
        F.sum("weight").alias("pull"), bool_or(is_eligible).alias("is_led")
    )
    is_cross_shard = col("target") != col("shard")
    candidate = struct("pull", xxhash64("node", "target").alias("lot"), "target")
    node_stats = shard_weights.join(assignments.hint("merge"), "node").groupBy(
        "node", "shard"
    )
    node_stats = node_stats.agg(
        F.sum(when(is_cross_shard, col("pull")).otherwise(0)).alias("cut"),
        F.sum(when(is_cross_shard, 0).otherwise(col("pull"))).alias("held"),
        F.max(when(is_cross_shard & col("is_led"), candidate)).alias("best"),
    )
    return node_stats.select(
        "node",
        "shard",
        "cut",
        "best.target",
        (or_zero("best.pull") - col("held")).alias("gain"),
    )


def _apply_moves(proposals: DataFrame, spare_capacity: np.ndarray) -> DataFrame:
    """Apply the proposed moves that fit within their quota and return the updated assignments."""
    group_keys = ["target", "shard", "gain"]
    moves = add_row_index(
        proposals.where("gain > 0").select("node", *group_keys),
        [*group_keys, "node"],
        "place",
    )
    demand = moves.groupBy(*group_keys).agg(
        F.min("place").alias("first"), count("*").alias("wanted")
    )
    limits = _with_quota(demand, spare_capacity).select(
        *group_keys, (col("first") + col("quota")).alias("limit")
    )
    new_shard = when(col("place") < col("limit"), col("target")).otherwise(col("shard"))
    updated = moves.join(prepare_lookup(limits), group_keys).select(
        "node", new_shard.alias("shard")
    )
    return updated.union(proposals.where("gain <= 0").select("node", "shard"))


def _with_quota(demand: DataFrame, spare_capacity: np.ndarray) -> DataFrame:
    """Add `quota`: the number of `wanted` moves per (target, shard, gain) that spare capacity or swaps allow."""

    def allocate(requested: Column, supply: Column, *partition_cols: str) -> Column:
        preceding = (
            Window.partitionBy(*partition_cols)
            .orderBy(desc("gain"), "shard")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return greatest(
            least(requested, supply - or_zero(F.sum(requested).over(preceding))), lit(0)
        )

    free_slots = literal_array(spare_capacity, "bigint")[col("target")]
    allocated = demand.withColumn(
        "quota", allocate(col("wanted"), free_slots, "target")
    )
    unmet_demand = col("wanted") - col("quota")
    to_higher_shard = col("shard") < col("target")
    shard_pair = Window.partitionBy(
        least("shard", "target"), greatest("shard", "target")
    )
    flows = [
        F.sum(when(direction, unmet_demand).otherwise(0)).over(shard_pair)
        for direction in (to_higher_shard, ~to_higher_shard)
    ]
    with_swaps = allocated.withColumn("exchanges", least(*flows))
    return with_swaps.withColumn(
        "quota",
        col("quota") + allocate(unmet_demand, col("exchanges"), "target", "shard"),
    )
