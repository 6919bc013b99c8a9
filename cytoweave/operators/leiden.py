"""Leiden community detection (Traag, Waltman and van Eck 2019) on a distributed graph.

Every level of the algorithm runs the same steps:

1. Optimize. Communities are hash-partitioned into blocks of bounded size. Each block receives its nodes and
   their edges, joined with the destination's label and label mass. Within a block, nodes move to better
   communities and are merged into connected subcommunities, called parts.
2. Coarsen. A join and an aggregation turn the parts into the nodes of the next level. A part that no
   merge would improve has converged and is removed from the graph with all its edges.
3. Merge across blocks. Aggregations handle anything too large for a block: a hub moves to its best label,
   and the nodes of an oversized community are merged along their edges.

Edges stay encoded in chunks throughout (see `link_runs`), so a shuffle moves one row per chunk, not per edge.

Levels repeat until no node is left, so communities are connected and no two gain by merging. Each further
pass restarts from single cells with the communities found so far, which refines their boundaries.

Every random choice comes from a seeded hash, and sums are rounded to a fixed number of significant bits, well
above their floating-point error. The result is therefore independent of row order, partitioning and the cluster.
"""

import logging
import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from cytoweave.arguments import require_choice, require_integer
from cytoweave.functions.scalars import (
    hash_bucket,
    or_zero,
    seeded_fraction,
    round_to_significant_bits,
)
from cytoweave.functions.segments import factorize_keys, run_starts, sum_by_index_pair
from cytoweave.operators.block_moves import ANCHOR_SHARE, MEMBERS_SCHEMA, optimize_block
from cytoweave.operators.edges import (
    ensure_graph_column,
    to_bidirectional_edges,
    by_block,
)
from cytoweave.operators.joins import (
    SkewJoiner,
    fits_broadcast,
    with_join_hint,
    with_group_aggregates,
)
from cytoweave.operators.link_runs import (
    EDGE_COLUMN_TYPES,
    LinkRuns,
    EdgeArrays,
    Shards,
    decode_edge_chunks,
    concat_group_results,
    filter_edges_in_place,
    edge_chunk_schema,
    encode_edge_chunks,
)
from cytoweave.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Default number of passes per objective; the Potts objective (CPM) has many more boundaries to refine.
OBJECTIVES = {"RBConfiguration": 2, "CPM": 4, "Modularity": 2}

# Average number of links per block, and the maximum that one community or node may contribute.
# A link is a directed edge, so each undirected edge counts twice.
BLOCK_LINKS = 2**17

# Minimum number of blocks at the first level, where the nodes are individual cells.
CELL_BLOCKS = 8

# Fraction of nodes sampled as founders, the centres of the initial communities.
FOUNDER_SHARE = 0.5

# Approximate number of lookup joins across all levels and passes of one clustering.
# Broadcasts go through the driver, so they share one size budget.
LOOKUPS = 128

# A merge must gain more than this fraction of the edge weight between the two nodes.
_MIN_GAIN = 1e-5

_NODE = ["graph", "node"]
_LABEL = ["graph", "label"]

# Column types of the edges used in block optimization, and of inter-part edges before aggregation.
_LABELLED_LINK_TYPES = EDGE_COLUMN_TYPES | {
    "dst_label": "bigint",
    "dst_label_mass": "double",
}
_INTER_PART_LINK_TYPES = EDGE_COLUMN_TYPES | {"dst_mass": "double"}


def _effective_broadcast_rows(n_rows: int) -> int:
    """Scale a lookup table's row count to account for the broadcast budget shared by all lookups."""
    return n_rows * LOOKUPS


def _collect_hub_nodes(node: str) -> Column:
    """Return an aggregate collecting the nodes with degree above `BLOCK_LINKS`. There are fewer hubs than blocks."""
    return collect_set(when(col("degree") > BLOCK_LINKS, col(node)))


@dataclass(frozen=True, eq=False)
class _Level:
    """One level's edges (graph, src, dst, weight) and nodes (graph, node, label, mass, volume, scale, home, degree).

    Nodes also carry their community's total mass (`label_mass`) and total degree (`load`). `volume` is the
    total degree of the cells within a node. Nodes that share a `home` are co-located when their community is
    too large for a block. The joins filter out edges of converged nodes. `n_links` is the directed edge count
    of the largest graph. `shards` salts the edges of skewed nodes, including converged ones.
    """

    links: LinkRuns
    nodes: DataFrame
    shards: Shards
    n_graphs: int
    n_nodes: int
    n_links: int
    max_degree: int
    max_load: int

    @classmethod
    def of(
        cls, links: LinkRuns | DataFrame, nodes: DataFrame, n_graphs: int, at_most: int
    ) -> "_Level":
        """Build a level: filter nodes on `can_gain`, add per-label totals, materialize and collect metrics.

        `at_most` is an upper bound on the node count. If `links` is a plain edge DataFrame, it is
        encoded into as many shards as the largest graph needs.
        """
        skewed_nodes = []
        if not fits_broadcast(nodes, _effective_broadcast_rows(at_most)):
            nodes, metrics = materialize_with_metrics(
                nodes, n_open=count_if("can_gain"), crowded=_collect_hub_nodes("node")
            )
            at_most = metrics["n_open"]
            skewed_nodes = metrics["crowded"]
        nodes = nodes.where("can_gain")
        label_aggs = [
            round_to_significant_bits(F.sum("mass")).alias("label_mass"),
            F.sum("degree").alias("load"),
        ]
        nodes, metrics = materialize_with_metrics(
            with_group_aggregates(
                nodes.drop("label_mass", "load"),
                _LABEL,
                "node",
                label_aggs,
                at_most,
                repeats=LOOKUPS,
            ),
            n_nodes=count("*"),
            n_links=or_zero(F.sum("degree")),
            max_degree=or_zero(F.max("degree")),
            max_load=or_zero(F.max("load")),
        )
        if n_graphs > 1 and metrics["n_nodes"]:
            (metrics["n_links"],) = (
                nodes.groupBy("graph")
                .agg(F.sum("degree").alias("n"))
                .agg(F.max("n"))
                .first()
            )
        shards = Shards.holding(metrics["n_links"], skewed_nodes)
        encoded_edges = (
            links
            if isinstance(links, LinkRuns)
            else LinkRuns.pack(links, shards, n_graphs)
        )
        return cls(encoded_edges, nodes, shards, n_graphs, **metrics)

    def links_from(self, nodes: DataFrame, *attributes: str) -> LinkRuns:
        """Return the outgoing edges of `nodes`, sharded by `dst`, with each attribute as src_<attribute>."""
        return self.links.leaving(nodes.select(*_NODE, *attributes), self.shards)


@dataclass(frozen=True, eq=False)
class _LevelPartition:
    """A level's node-to-`part` assignments, its part-to-node edges, and the sharding of the parts.

    `has_giant` flags skew: a part may have more nodes than fit in a block.
    """

    members: DataFrame
    links: LinkRuns
    n_members: int
    shards: Shards
    has_giant: bool = False

    def look_up(self, parts: DataFrame, n_parts: int) -> DataFrame:
        """Drop the members' label and left join them with `parts` on (graph, part)."""
        members = self.members.drop("label")
        join_keys = ["graph", "part"]
        if self.has_giant:
            return SkewJoiner(members, join_keys, "node").look_up(
                parts, _effective_broadcast_rows(n_parts), "left"
            )
        return members.join(
            with_join_hint(parts, _effective_broadcast_rows(n_parts)), join_keys, "left"
        )


def leiden(
    edges: DataFrame,
    *,
    objective: str = "RBConfiguration",
    resolution: Column | float = 1.0,
    seed: Column | int = 0,
    passes: int | None = None,
    block_links: int = BLOCK_LINKS,
) -> DataFrame:
    """Detect communities and return (graph, node, community) for every node with an edge of positive weight.

    'RBConfiguration' is modularity with a resolution parameter, 'Modularity' fixes that resolution at 1, and
    'CPM' applies the resolution as a penalty for every pair of cells in a community. For several graphs in
    one table, `resolution` and `seed` may be expressions of the `graph` column.
    """
    require_choice("objective", objective, OBJECTIVES)
    passes = OBJECTIVES[objective] if passes is None else passes
    require_integer("passes", passes, 1)
    # Key each graph by a hash of its name and seed. This key also seeds all random choices within the graph.
    derived_columns = {
        "name": col("graph"),
        "graph": xxhash64("graph", lit(seed).cast("bigint")),
        "resolution": lit(resolution),
        "weight": round_to_significant_bits("weight"),
    }
    edges = (
        ensure_graph_column(edges)
        .where("weight > 0")
        .select("graph", "src", "dst", "weight")
    )
    edges, n_edges = materialize_with_count(edges.withColumns(derived_columns))
    if not n_edges:
        return edges.selectExpr("name AS graph", "src AS node", "src AS community")
    graphs = edges.groupBy("graph", "name", "resolution").agg(
        round_to_significant_bits(F.sum("weight")).alias("total_weight")
    )
    graphs, n_graphs = materialize_with_count(graphs)

    links = to_bidirectional_edges(edges.select("graph", "src", "dst", "weight"))
    initial_nodes = _initialize_nodes(
        links, with_join_hint(graphs.drop("name"), n_graphs), objective
    )
    cell_level = _Level.of(edges, initial_nodes, n_graphs, at_most=2 * n_edges)
    labels = _resolve_cell_labels(
        _run_leiden_pass(cell_level, 0, block_links), block_links
    )
    for pass_index in range(1, passes):
        relabelled = cell_level.nodes.drop("label", "home").join(
            with_join_hint(labels, _effective_broadcast_rows(cell_level.n_nodes)), _NODE
        )
        level = _Level.of(cell_level.links, relabelled, n_graphs, cell_level.n_nodes)
        labels = _resolve_cell_labels(
            _run_leiden_pass(level, pass_index, block_links), block_links
        )
    return labels.join(graphs, "graph").selectExpr(
        "name AS graph", "node", "label AS community"
    )


def _initialize_nodes(links: DataFrame, graphs: DataFrame, objective: str) -> DataFrame:
    """Build the node table, labelling each cell with its nearest founder so the first blocks co-locate neighbours."""

    def random_fraction(node: str) -> Column:
        return seeded_fraction(col("graph"), node)

    # The jitter is below the weights' significant bits, so it only breaks ties.
    founder_score = when(
        random_fraction("dst") < FOUNDER_SHARE,
        col("weight") * (1 + random_fraction("dst") * 2**-24),
    )
    nodes = links.groupBy("graph", col("src").alias("node")).agg(
        round_to_significant_bits(F.sum("weight")).alias("strength"),
        count("*").alias("degree"),
        max_by("dst", founder_score).alias("founder"),
    )
    mass, scale = {
        "RBConfiguration": (
            col("strength"),
            col("resolution") / (2 * col("total_weight")),
        ),
        "Modularity": (col("strength"), 1.0 / (2 * col("total_weight"))),
        "CPM": (lit(1.0), col("resolution").cast("double")),
    }[objective]
    return nodes.join(graphs, "graph").select(
        *_NODE,
        coalesce(
            when(random_fraction("node") >= FOUNDER_SHARE, col("founder")), "node"
        ).alias("label"),
        mass.alias("mass"),
        col("degree").alias("volume"),
        scale.alias("scale"),
        col("node").alias("home"),
        "degree",
        lit(True).alias("can_gain"),
    )


def _run_leiden_pass(
    level: _Level, pass_index: int, block_links: int
) -> list[_LevelPartition]:
    """Run one pass from cells to communities and return the partition of each level."""
    partitions = []

    def level_seed() -> Column:
        return xxhash64("graph", lit(pass_index), lit(len(partitions)))

    while level.n_nodes:
        n_blocks = max(
            math.ceil(level.n_links / block_links), 1 if partitions else CELL_BLOCKS
        )
        log.info(
            "pass %d: %d nodes with %d links in %d blocks",
            pass_index + 1,
            level.n_nodes,
            level.n_links,
            n_blocks,
        )
        partitions.append(
            _optimize_blocks(
                level, level_seed(), n_blocks, block_links, has_moved=bool(partitions)
            )
        )
        if n_blocks == 1:
            break
        level = _coarsen_graph(level, partitions[-1])
        if level.max_degree > block_links:
            level = _reassign_hubs(level, level_seed(), block_links)
        if level.max_load > block_links:
            partitions.append(_merge_across_blocks(level, level_seed(), block_links))
            level = _coarsen_graph(level, partitions[-1])
    return partitions


def _optimize_blocks(
    level: _Level, seed: Column, n_blocks: int, block_links: int, has_moved: bool
) -> _LevelPartition:
    """Optimize all blocks in parallel. Hubs are excluded from the blocks and remain singleton parts."""
    shards = level.shards

    def encode_by_block(links: EdgeArrays) -> pa.Table:
        return encode_edge_chunks(
            {name: links[name] for name in _LABELLED_LINK_TYPES}, links["src_bound_for"]
        )

    def process_block(nodes: pa.Table, chunks: pa.Table) -> pa.Table:
        if not len(chunks):
            return pa.table({})
        members, part_edges = optimize_block(
            nodes, decode_edge_chunks(chunks, _LABELLED_LINK_TYPES)
        )
        return concat_group_results(
            chunks,
            members,
            encode_edge_chunks(
                part_edges, shards.of_links(part_edges["dst"], part_edges["src"])
            ),
        )

    is_anchor = seeded_fraction(seed, lit("anchor"), "label") < ANCHOR_SHARE
    nodes = level.nodes.withColumn(
        "label_mass", when(is_anchor, -col("label_mass")).otherwise(col("label_mass"))
    )
    block_key = when(col("load") <= block_links, col("label")).otherwise(col("home"))
    block_nodes = nodes.where(col("degree") <= block_links).select(
        *_NODE,
        "mass",
        "volume",
        "scale",
        "label",
        "label_mass",
        hash_bucket(n_blocks, seed, block_key).alias("block"),
    )
    # Shuffle a node's attributes to its block once instead of repeating them on each of its edges.
    dst_nodes = nodes.select(*_NODE, col("label").cast("bigint"), "label_mass")
    outgoing_edges = level.links_from(
        block_nodes.withColumnRenamed("block", "bound_for"), "bound_for"
    )
    links = outgoing_edges.join(
        dst_nodes, encode_by_block, edge_chunk_schema(_LABELLED_LINK_TYPES)
    )
    n_groups = n_blocks * level.n_graphs
    blocks = by_block(
        block_nodes, n_groups, seed=seed, has_moved=lit(has_moved)
    ).cogroup(by_block(links, n_groups))
    rows = materialize(
        blocks.applyInArrow(
            process_block,
            f"graph bigint, {MEMBERS_SCHEMA}, {edge_chunk_schema(EDGE_COLUMN_TYPES)}",
        )
    )
    members = rows.where("node IS NOT NULL").drop("block", *EDGE_COLUMN_TYPES)
    part_edges = LinkRuns.among(rows, shards, "dst", level.n_graphs)
    if level.max_degree > block_links:
        hubs = level.nodes.where(col("degree") > block_links)
        members = members.union(
            hubs.withColumn("part", col("node")).select(*members.columns)
        )
        part_edges = part_edges.union(level.links_from(hubs))
    return _LevelPartition(members, part_edges, level.n_nodes, shards)


def _aggregate_edges(links: EdgeArrays, shards: Shards) -> tuple[pa.Table, pa.Table]:
    """Sum a shard's edge weights per pair of parts. Return per-part (node, degree, density) and the edge chunks."""
    (src_ids, src), (dst_ids, dst) = factorize_keys(links["src"]), factorize_keys(
        links["dst"]
    )
    masses = np.empty(len(dst_ids))
    masses[dst] = links["dst_mass"]
    src, dst, weights = sum_by_index_pair(src, dst, links["weight"])
    weights = round_to_significant_bits(weights)
    starts = run_starts(src)
    densities = np.maximum.reduceat(weights / masses[dst], starts)
    nodes = pa.table(
        {
            "node": src_ids,
            "degree": np.diff(starts, append=len(src)),
            "density": densities,
        }
    )
    src, dst = src_ids[src], dst_ids[dst]
    return nodes, encode_edge_chunks(
        {"src": src, "dst": dst, "weight": weights}, shards.of_links(src, dst)
    )


def _coarsen_graph(level: _Level, parts: _LevelPartition) -> _Level:
    """Build the next level, whose nodes are the parts that could still gain from a merge."""
    shards = parts.shards

    def encode_inter_part_edges(links: EdgeArrays) -> pa.Table:
        links["dst"] = links.pop("dst_part")
        filter_edges_in_place(links, links["src"] != links["dst"])
        return encode_edge_chunks(links, shards.of_links(links["src"], links["dst"]))

    chunks = parts.links.join(
        parts.members.select(*_NODE, "part", "mass"),
        encode_inter_part_edges,
        edge_chunk_schema(_INTER_PART_LINK_TYPES),
    )
    inter_part_edges = LinkRuns(
        chunks, _INTER_PART_LINK_TYPES, shards, "src", level.n_graphs
    )
    schema = f"node bigint, degree bigint, density double, {edge_chunk_schema(EDGE_COLUMN_TYPES)}"
    rows = materialize(
        inter_part_edges.map_shards(partial(_aggregate_edges, shards=shards), schema)
    )

    degrees = rows.where("node IS NOT NULL").groupBy(*_NODE)
    degrees = degrees.agg(
        F.sum("degree").alias("degree"), F.max("density").alias("density")
    )
    representatives = parts.members.where("node = part").withColumnRenamed(
        "part", "home"
    )
    representatives = with_join_hint(
        representatives.withColumn("mass", round_to_significant_bits("mass")),
        _effective_broadcast_rows(parts.n_members),
    )
    can_gain = (1 - _MIN_GAIN) * col("density") > col("scale") * col("mass")
    nodes = (
        degrees.join(representatives, _NODE)
        .withColumn("can_gain", can_gain)
        .drop("density")
    )
    return _Level.of(
        LinkRuns.among(rows, shards, "src", level.n_graphs),
        nodes,
        level.n_graphs,
        parts.n_members,
    )


def _reassign_hubs(level: _Level, seed: Column, block_links: int) -> _Level:
    """Assign each hub its best-scoring label. For adjacent hubs, a seeded hash decides which may join the other."""
    hubs = level.nodes.where(col("degree") > block_links)
    links = level.links_from(hubs).unpacked(
        level.nodes.select(*_NODE, "label", "label_mass", "degree")
    )
    label_weights = links.groupBy(
        "graph", col("src").alias("node"), "dst_label", "dst_label_mass"
    ).agg(
        round_to_significant_bits(F.sum("weight")).alias("pull"),
        (F.max("dst_degree") > block_links).alias("has_hub"),
    )
    cost = col("scale") * col("mass")
    is_current_label = col("dst_label") == col("label")
    can_move = ~is_current_label & (
        ~col("has_hub") | (xxhash64(seed, "dst_label") > xxhash64(seed, "label"))
    )
    candidate = struct(
        (col("pull") - cost * col("dst_label_mass")).alias("fit"), "dst_label"
    )
    n_hubs = level.n_graphs * level.n_links // block_links
    hub_scores = (
        SkewJoiner(label_weights, _NODE, "dst_label")
        .look_up(hubs, n_hubs)
        .groupBy(*hubs.columns)
    )
    internal_weight = F.sum(when(is_current_label, col("pull")))
    hub_scores = hub_scores.agg(
        F.max(when(can_move, candidate)).alias("best"), internal_weight.alias("held")
    )

    current_score = or_zero("held") - cost * (col("label_mass") - col("mass"))
    new_label = when(
        col("best.fit") > greatest(current_score, lit(0.0)), col("best.dst_label")
    )
    moves = hub_scores.select(
        *_NODE, new_label.when(current_score < 0, xxhash64(seed, "node")).alias("moved")
    )
    nodes = level.nodes.join(with_join_hint(materialize(moves), n_hubs), _NODE, "left")
    nodes = nodes.withColumn("label", coalesce("moved", "label")).drop("moved")
    return replace(
        _Level.of(level.links, nodes, level.n_graphs, level.n_nodes),
        shards=level.shards,
    )


def _merge_across_blocks(
    level: _Level, seed: Column, block_links: int
) -> _LevelPartition:
    """In communities larger than a block, sample centre nodes and merge their neighbours into them.

    Nodes that join the same centre also incur a pairwise penalty, so each centre accepts only the
    fraction of its candidates that maximizes the gain.
    """
    large_community_nodes = level.nodes.where(col("load") > block_links)
    is_centre = seeded_fraction(seed, lit("centre"), "node") < 0.75 * col("degree") / (
        col("degree") + 16
    )
    outgoing_edges = level.links_from(
        large_community_nodes.where(~is_centre), "label", "mass", "scale"
    )
    edges_to_centres = outgoing_edges.unpacked(
        large_community_nodes.where(is_centre).select(*_NODE, "label", "mass")
    )

    gain = col("weight") - col("src_scale") * col("src_mass") * col("dst_mass")
    candidate_edges = edges_to_centres.where(
        (col("src_label") == col("dst_label")) & (gain > 0)
    )
    candidates = candidate_edges.groupBy("graph", "src", "src_mass", "src_scale")
    candidates = candidates.agg(
        F.max(struct(gain.alias("gain"), col("dst").alias("part"))).alias("best")
    )
    candidates = materialize(
        candidates.selectExpr(
            "graph", "src AS node", "src_mass AS mass", "src_scale AS scale", "best.*"
        )
    )

    pairwise_penalty = F.max("scale") * (
        round_to_significant_bits(F.sum("mass")) ** 2
        - round_to_significant_bits(F.sum(col("mass") ** 2))
    )
    total_gain = round_to_significant_bits(F.sum("gain"))
    acceptance_rates = candidates.groupBy("graph", "part").agg(
        (total_gain / greatest(total_gain, pairwise_penalty)).alias("share")
    )
    accepted = SkewJoiner(candidates, ["graph", "part"], "node").look_up(
        acceptance_rates, _effective_broadcast_rows(level.n_nodes)
    )
    accepted = accepted.where(
        seeded_fraction(seed, lit("admission"), "node") < col("share")
    ).select(*_NODE, "part")

    accepted = with_join_hint(accepted, _effective_broadcast_rows(level.n_nodes))
    members = materialize(
        level.nodes.join(accepted, _NODE, "left").withColumn(
            "part", coalesce("part", "node")
        )
    )
    part_totals = members.groupBy("graph", "part").agg(
        *[F.sum(name).alias(name) for name in ("mass", "volume", "degree")]
    )
    members = SkewJoiner(
        members.select(*_NODE, "part", "label", "scale"), ["graph", "part"], "node"
    )
    members = members.look_up(
        part_totals.withColumn("mass", round_to_significant_bits("mass")),
        _effective_broadcast_rows(level.n_nodes),
    )
    members, metrics = materialize_with_metrics(
        members, crowded=_collect_hub_nodes("part")
    )
    part_chunks = level.links_from(members, "part").rows.withColumn(
        "src", col("src_part")
    )
    part_edges = LinkRuns.among(part_chunks, level.shards, "dst", level.n_graphs)
    shards = replace(level.shards, **metrics)
    return _LevelPartition(
        members.drop("degree"),
        part_edges,
        level.n_nodes,
        shards,
        has_giant=bool(shards.crowded),
    )


def _resolve_cell_labels(
    partitions: list[_LevelPartition], block_links: int
) -> DataFrame:
    """Return each cell's final part as `label` and its largest enclosing part that fits in a block as `home`."""
    default_home = when(col("volume") <= block_links, col("part"))
    labels = partitions[-1].members.select(
        *_NODE, col("part").alias("label"), default_home.alias("home")
    )
    for finer, coarser in zip(partitions[-2::-1], partitions[::-1]):
        joined = finer.look_up(
            labels.withColumnRenamed("node", "part"), coarser.n_members
        )
        inherited_columns = {
            "label": coalesce("label", "part"),
            "home": coalesce("home", default_home),
        }
        labels = joined.withColumns(inherited_columns).select(
            *_NODE, *inherited_columns
        )
    return labels.withColumn("home", coalesce("home", "node"))
