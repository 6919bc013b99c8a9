"""Validation and deduplication of neighbour graphs that another tool stored as edge lists.

Throughout the package, a distance graph has rows (src, dst, distance), where dst is a neighbour of src,
and a weighted graph has one row (src, dst, weight) per undirected edge, with src < dst.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from cytoweave.functions.scalars import is_non_negative, is_positive
from cytoweave.operators.edges import with_endpoint_attributes


def build_distance_lists(stored_distances: DataFrame, cells: DataFrame) -> DataFrame:
    """Deduplicate directed edges between known cells, keeping the minimum valid distance and dropping self-loops."""
    valid_edges = stored_distances.where(
        is_non_negative("dist") & (col("cell_idx") != col("neighbor_idx"))
    )
    pairs = valid_edges.groupBy(
        col("cell_idx").alias("src"), col("neighbor_idx").alias("dst")
    )
    return _filter_known_endpoints(
        pairs.agg(F.min("dist").cast("double").alias("distance")), cells
    )


def build_weighted_edges(stored_weights: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one edge per connected pair of known cells, with the maximum valid weight in either direction."""
    valid_edges = stored_weights.where(
        is_positive("weight") & (col("cell_idx") != col("neighbor_idx"))
    )
    endpoints = ("cell_idx", "neighbor_idx")
    pairs = valid_edges.groupBy(
        least(*endpoints).alias("src"), greatest(*endpoints).alias("dst")
    )
    return _filter_known_endpoints(
        pairs.agg(F.max("weight").cast("double").alias("weight")), cells
    )


def _filter_known_endpoints(edges: DataFrame, cells: DataFrame) -> DataFrame:
    return with_endpoint_attributes(edges, cells, "cell_idx").select(*edges.columns)
