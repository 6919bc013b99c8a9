"""Compute connected components by iterative graph contraction.

Each task contracts the local components in its block of edges. Each node then merges into its local
component with the lowest hash rank, and the remaining edges between components form the next, smaller
graph. Hash ranks shrink even a chain of consecutive IDs by a constant factor per step, so the number
of steps is logarithmic in the graph's size rather than proportional to its diameter.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from cytoweave.functions.arrow import BLOCK_ENTRIES, build_output_schema
from cytoweave.functions.scalars import hash_bucket
from cytoweave.operators.edges import ensure_graph_column, by_block
from cytoweave.operators.joins import salted_join
from cytoweave.sources.scratch import materialize, materialize_with_count

BLOCK_EDGES = 2_000_000
FIRST_STEP_BLOCKS = 8


def connected_components(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Return (graph, node, component) for every node with an edge. A component's ID is one of its node IDs."""
    edges, n_edges = materialize_with_count(
        ensure_graph_column(edges).select("graph", "src", "dst")
    )
    mappings = []
    while n_edges or not mappings:
        n_blocks = max(
            math.ceil(n_edges / block_edges), 1 if mappings else FIRST_STEP_BLOCKS
        )
        star_edges = materialize(_contract_blocks(edges, n_blocks, step=len(mappings)))
        if n_blocks == 1:
            mappings.append(
                star_edges.selectExpr("graph", "src AS node", "dst AS component")
            )
            break
        mapping = star_edges.groupBy("graph", col("src").alias("node")).agg(
            min_by("dst", "rank").alias("component")
        )
        mappings.append(materialize(mapping))
        edges, n_edges = materialize_with_count(
            _contract_star_edges(star_edges, mappings[-1].hint("merge"))
        )

    components = mappings.pop()
    for fine_mapping in reversed(mappings):
        coarse_mapping = components.toDF("graph", "component", "merged")
        joined = salted_join(
            fine_mapping, coarse_mapping, ["graph", "component"], "node", "left"
        )
        components = joined.selectExpr(
            "graph", "node", "coalesce(merged, component) AS component"
        )
    return components


def with_components(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each cell's `graph` and `component`. Cells without edges form singleton components."""
    components = connected_components(edges).withColumnRenamed("node", "cell_pos")
    joined = ensure_graph_column(cells).join(components, ["graph", "cell_pos"], "left")
    return joined.withColumn("component", coalesce("component", "cell_pos"))


def merge_roots(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Return the union-find roots after merging the (2, n) node `pairs`. A root is its component's smallest node."""
    roots, pairs = roots.copy(), roots[pairs]
    while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
        np.minimum.at(roots, pairs.max(axis=0), pairs.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        pairs = roots[pairs]
    return roots


def _contract_star_edges(star_edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to components and drop self-loops. A star's many edges are deduplicated before joining on its centre."""
    for endpoint in ("src", "dst"):
        relabelled = star_edges.join(
            mapping.withColumnRenamed("node", endpoint), ["graph", endpoint]
        ).withColumn(endpoint, col("component"))
        star_edges = relabelled.select("graph", "src", "dst").distinct()
    return star_edges.where("src != dst")


def _contract_blocks(edges: DataFrame, n_blocks: int, step: int) -> DataFrame:
    """Return (graph, src, dst, rank) edges from each node to the lowest-rank node of its component within each block."""
    ranked = edges.withColumns(
        {
            "block": hash_bucket(n_blocks, "src", "dst"),
            "src_rank": xxhash64(lit(step), "src"),
            "dst_rank": xxhash64(lit(step), "dst"),
        }
    )
    schema = build_output_schema(
        edges, ["graph"], "src bigint, dst bigint, rank bigint"
    )
    return by_block(ranked, n_blocks).applyInArrow(_contract_block, schema)


def _contract_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches)
    ranks, nodes, pairs = _index_block_nodes(chain([first_batch], batches))
    roots = merge_roots(np.arange(len(nodes), dtype=np.int32), pairs)
    for start in range(0, len(nodes), BLOCK_ENTRIES):
        batch_nodes = nodes[start : start + BLOCK_ENTRIES]
        batch_roots = roots[start : start + BLOCK_ENTRIES]
        graph = pa.repeat(first_batch["graph"][0], len(batch_nodes))
        yield pa.record_batch(
            {
                "graph": graph,
                "src": batch_nodes,
                "dst": nodes[batch_roots],
                "rank": ranks[batch_roots],
            }
        )


def _index_block_nodes(
    batches: Iterable[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's sorted distinct ranks, the matching node IDs, and its edges as a (2, n) array of node indices.

    Only the ranks are sorted across the whole block. Edges are reindexed and released one batch at a time.
    """
    buffered = [
        [
            np.stack([batch[f"src{suffix}"], batch[f"dst{suffix}"]])
            for suffix in ("_rank", "")
        ]
        for batch in batches
    ]
    ranks = np.concatenate([endpoint_ranks.ravel() for endpoint_ranks, _ in buffered])
    ranks.sort()
    ranks = ranks[np.append(True, ranks[1:] != ranks[:-1])]
    nodes, pairs = np.empty(len(ranks), np.int64), []
    while buffered:
        endpoint_ranks, endpoints = buffered.pop()
        unique_ranks, inverse = np.unique(endpoint_ranks, return_inverse=True)
        pairs.append(
            np.searchsorted(ranks, unique_ranks).astype(np.int32)[
                inverse.reshape(2, -1)
            ]
        )
        nodes[pairs[-1]] = endpoints
    return ranks, nodes, np.hstack(pairs)
