"""Helpers shared by the graph operators.

Iterative operators accept several independent graphs in one table, identified by a `graph` column,
so that a parameter sweep runs one set of Spark jobs rather than one per value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from cytoweave.functions.scalars import hash_bucket
from cytoweave.operators.joins import SkewJoiner, fits_broadcast, materialize_lookup
from cytoweave.session import choose_task_count
from cytoweave.sources.scratch import materialize


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions using a single scan."""
    forward = struct(col("src"), col("dst"))
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(inline(array(forward, backward)), *other_cols)


def group_by_node_pair(edges: DataFrame, *extra_keys: str) -> GroupedData:
    """Group directed edges by their unordered pair of endpoints, normalised to src < dst."""
    return edges.groupBy(
        *extra_keys,
        least("src", "dst").alias("src"),
        greatest("src", "dst").alias("dst"),
    )


def with_endpoint_attributes(
    edges: DataFrame,
    nodes: DataFrame,
    node_key: str,
    *attributes: str,
    how: str = "inner",
    n_nodes: int | None = None,
) -> DataFrame:
    """Join node attributes onto both endpoints of each edge as src_<attribute> and dst_<attribute>.

    Small node tables are broadcast; otherwise the edges of high-degree nodes are salted. If both tables
    are already materialized, pass `n_nodes` to skip materializing and measuring them.
    """
    graph_cols = (
        ["graph"] if "graph" in edges.columns and "graph" in nodes.columns else []
    )
    nodes = nodes.select(*graph_cols, node_key, *attributes)
    nodes, can_broadcast = (
        materialize_lookup(nodes)
        if n_nodes is None
        else (nodes, fits_broadcast(nodes, n_nodes))
    )
    joined = edges = (
        edges if can_broadcast or n_nodes is not None else materialize(edges)
    )
    for endpoint, other_endpoint in (("dst", "src"), ("src", "dst")):
        join_keys = [*graph_cols, endpoint]
        endpoint_attrs = nodes.toDF(
            *join_keys, *[f"{endpoint}_{name}" for name in attributes]
        )
        if can_broadcast:
            joined = joined.join(broadcast(endpoint_attrs), join_keys, how)
        else:
            joined = SkewJoiner(joined, join_keys, other_endpoint, source=edges).join(
                endpoint_attrs, how
            )
    return joined


def filter_same_label_edges(
    edges: DataFrame, cells: DataFrame, label: str
) -> DataFrame:
    """Keep edges whose endpoints have the same non-null label, and add that label as a column."""
    labelled = with_endpoint_attributes(
        edges, cells.where(col(label).isNotNull()), "cell_pos", label
    )
    same_label_edges = labelled.where(col(f"src_{label}") == col(f"dst_{label}"))
    return same_label_edges.select(*edges.columns, col(f"src_{label}").alias(label))


def ensure_graph_column(rows: DataFrame) -> DataFrame:
    """Add a `graph` column if it is missing, assigning all rows to a single graph."""
    return rows if "graph" in rows.columns else rows.withColumn("graph", lit(0))


def replicate_per_graph(rows: DataFrame, graph_ids: Sequence) -> DataFrame:
    """Replicate the rows once for each of the given `graph` values."""
    return rows.withColumn("graph", explode(lit(list(graph_ids))))


def by_block(rows: DataFrame, n_blocks: int, **derived: Column) -> GroupedData:
    """Group rows by `block` and `graph`, distributing the `n_blocks` of all graphs evenly across partitions.

    Blocks are few and compute-heavy, so neither hash collisions nor size-based coalescing should
    put two of them into one task while another core is idle. The `derived` columns are added after the shuffle.
    """
    offset_rows = rows.withColumn("block", col("block") + hash_bucket(2**20, "graph"))
    # Re-alias every column to avoid ambiguous references when both sides of a cogroup derive from the same table.
    aliased = offset_rows.select(
        *[col(name).alias(name) for name in offset_rows.columns]
    )
    partitioned = aliased.repartitionById(
        choose_task_count(rows.sparkSession, n_blocks), "block"
    )
    return partitioned.withColumns(derived).groupBy("block", "graph")
