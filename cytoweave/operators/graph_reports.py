"""Neighbour graph reports: data quality, degrees, mixing and density."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from cytoweave.functions.scalars import is_false_or_null, or_zero
from cytoweave.operators.components import with_components
from cytoweave.operators.edges import (
    to_bidirectional_edges,
    group_by_node_pair,
    replicate_per_graph,
    with_endpoint_attributes,
)
from cytoweave.operators.neighbors import keep_nearest
from cytoweave.sources.scratch import materialize


def audit_edges(
    raw_edges: DataFrame, cells: DataFrame, value: Column, is_valid: Column
) -> DataFrame:
    """Return one row of data quality counts for a graph's stored edges (cell_idx, neighbor_idx, ...).

    Each row is classified, in order of precedence, as unknown endpoint, self-loop, invalid or valid. Valid rows
    are deduplicated into directed edges by maximum `value`, then checked for a missing or unequal reverse edge.
    """
    grouped = raw_edges.groupBy(
        col("cell_idx").alias("src"), col("neighbor_idx").alias("dst")
    ).agg(
        count("*").alias("rows"),
        count_if(is_valid).alias("valid"),
        F.max(when(is_valid, value)).alias("value"),
    )
    flagged = with_endpoint_attributes(
        grouped, cells.withColumn("known", lit(True)), "cell_pos", "known", how="left"
    )
    is_unknown = is_false_or_null(col("src_known") & col("dst_known"))
    is_self_loop = col("src") == col("dst")
    has_valid_endpoints = ~is_unknown & ~is_self_loop
    n_rows, n_valid = col("rows"), col("valid")
    count_exprs = {
        "n_rows": n_rows,
        "n_unknown": when(is_unknown, n_rows),
        "n_loops": when(~is_unknown & is_self_loop, n_rows),
        "n_bad": when(has_valid_endpoints, n_rows - n_valid),
        "n_pairs": when(has_valid_endpoints & (n_valid > 0), 1),
        "n_repeats": when(has_valid_endpoints & (n_valid > 0), n_valid - 1),
    }
    flagged = materialize(flagged)
    pairs = flagged.where(has_valid_endpoints & (n_valid > 0))
    check_results = [
        flagged.select(*[expr.alias(name) for name, expr in count_exprs.items()]),
        group_by_node_pair(pairs).agg(
            when(count("*") == 1, 1).alias("n_one_way"),
            when(F.min("value") != F.max("value"), 2).alias("n_unequal"),
        ),
        cells.selectExpr("cell_pos AS src", "1 AS n_empty").join(
            pairs.select("src").distinct(), "src", "left_anti"
        ),
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), check_results
    ).drop("src", "dst")
    return combined.agg(
        *[or_zero(F.sum(name)).alias(name) for name in combined.columns]
    )


def compute_cell_degrees(
    cells: DataFrame, neighbors: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute the degree, weighted degree, kNN in-degree and mutual neighbour count for each cell_pos."""
    pairs = group_by_node_pair(neighbors).agg(
        count("*").alias("directions"), F.max("dst").alias("listed")
    )
    neighbor_stats = to_bidirectional_edges(pairs).selectExpr(
        "src AS cell_pos",
        "int(directions = 2 OR src = listed) AS listed_by",
        "int(directions = 2) AS n_mutual",
    )
    edge_stats = to_bidirectional_edges(edges).selectExpr(
        "src AS cell_pos", "1 AS degree", "weight AS strength"
    )
    combined = (
        cells.select("cell_pos")
        .unionByName(edge_stats, True)
        .unionByName(neighbor_stats, True)
    )
    return combined.groupBy("cell_pos").agg(
        *[or_zero(F.sum(name)).alias(name) for name in combined.columns[1:]]
    )


def compute_neighborhood_mixing(
    cells: DataFrame, neighbors: DataFrame, label: str, batch: str
) -> DataFrame:
    """Return (cell_pos, n_neighbors, purity, diversity) for each cell that has neighbours.

    `purity` is the fraction of a cell's labelled neighbours that share its label, and `diversity` is the
    inverse Simpson index of its neighbours' batches.
    """
    annotated = with_endpoint_attributes(neighbors, cells, "cell_pos", label, batch)
    per_batch = annotated.groupBy("src", f"dst_{batch}").agg(
        count("*").alias("listed"),
        count(f"dst_{batch}").cast("double").alias("in_batch"),
        count(f"dst_{label}").alias("labelled"),
        F.sum((col(f"src_{label}") == col(f"dst_{label}")).cast("int")).alias("alike"),
    )
    return per_batch.groupBy(col("src").alias("cell_pos")).agg(
        F.sum("listed").alias("n_neighbors"),
        try_divide(F.sum("alike"), F.sum("labelled")).alias("purity"),
        try_divide(F.sum("in_batch") ** 2, F.sum(col("in_batch") ** 2)).alias(
            "diversity"
        ),
    )


def compute_density_by_n_neighbors(
    cells: DataFrame, neighbors: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Summarise the kNN graph for each `n_neighbors` value in `sizes`. Each value includes the cell itself."""
    knn_edges = replicate_per_graph(
        materialize(keep_nearest(neighbors, max(sizes) - 1)), sizes
    ).where("rank < graph")
    pairs = group_by_node_pair(knn_edges, "graph").count()
    cell_components = with_components(
        replicate_per_graph(cells.select("cell_pos"), sizes), knn_edges
    )
    summaries = [
        pairs.groupBy("graph").agg(
            count("*").alias("n_edges"), count_if(col("count") == 2).alias("n_mutual")
        ),
        knn_edges.groupBy("graph", "dst")
        .agg(count("*").alias("count"), F.sum("distance").alias("distance"))
        .groupBy("graph")
        .agg(
            (F.sum("distance") / F.sum("count")).alias("mean_distance"),
            F.max("count").alias("max_listed_by"),
        ),
        cell_components.groupBy("graph", "component")
        .count()
        .groupBy("graph")
        .agg(count("*").alias("n_components"), F.max("count").alias("largest")),
    ]
    report = replicate_per_graph(
        cells.sparkSession.range(1, numPartitions=1), sizes
    ).drop("id")
    for summary in summaries:
        report = report.join(summary, "graph", "left")
    count_cols = [name for name in report.columns if name != "mean_distance"]
    return report.fillna(0, count_cols).withColumnRenamed("graph", "n_neighbors")
