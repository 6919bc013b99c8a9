"""Queries on stored neighbour graphs: edge weights, data quality, structure and partition quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from cytoweave.functions.scalars import denoise, is_non_negative, is_positive
from cytoweave.operators.components import with_components
from cytoweave.operators.compressed_rows import gather_rows, index_cells, index_entries
from cytoweave.operators.edges import to_bidirectional_edges
from cytoweave.operators.graph_reports import (
    audit_edges,
    compute_cell_degrees,
    compute_density_by_n_neighbors,
    compute_neighborhood_mixing,
)
from cytoweave.operators.joins import look_up
from cytoweave.operators.quality import (
    best_moves,
    collapse_to_labels,
    modularity,
    partition_sums,
    potts_quality,
)
from cytoweave.operators.weights import compute_fuzzy_weights, compute_gaussian_weights
from cytoweave.queries.inputs import create_run, load_stored_graph, load_neighbor_lists
from cytoweave.sources.graphs import build_weighted_edges
from cytoweave.sources.raw_counts import read_cells
from cytoweave.sources.scratch import materialize
from cytoweave.sources.tables import read_table

SWEPT_NEIGHBOR_COUNTS = (3, 5, 10, 15)
SCORED_LABELLINGS = ("cell_type", "sort_gate", "batch")
RB_RESOLUTION = 0.5
CPM_RESOLUTION = 0.01


def connect_umap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute symmetric UMAP fuzzy edge weights from the stored distances, without rerunning the search."""
    return _to_stored_edges(
        compute_fuzzy_weights(load_neighbor_lists(spark, folder)[1])
    )


def connect_gauss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute symmetric adaptive Gaussian edge weights from the stored distances, without rerunning the search."""
    return _to_stored_edges(
        compute_gaussian_weights(load_neighbor_lists(spark, folder)[1])
    )


def _to_stored_edges(edges: DataFrame) -> DataFrame:
    return to_bidirectional_edges(edges.withColumn("weight", denoise("weight"))).toDF(
        "cell_idx", "neighbor_idx", "weight"
    )


def pack_neighbor_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Publish distances and weights as two CSR matrices with a shared cell axis, then read them back.

    Each matrix is stored as a flat table of entries, so it can be read independently.
    """
    cells, neighbor_lists = load_neighbor_lists(spark, folder)
    edges = build_weighted_edges(read_table(spark, folder, "stored_weights"), cells)
    graphs = {
        "dist": materialize(neighbor_lists),
        "conn": to_bidirectional_edges(materialize(edges)),
    }
    cell_axis = index_cells(cells, **graphs)
    draft = create_run(spark).draft("packed_neighbors")
    draft.write_all(
        cells=cell_axis,
        **{name: index_entries(cell_axis, entries) for name, entries in graphs.items()}
    )
    output = draft.publish()
    return gather_rows(
        output.read("cells"), **{name: output.read(name) for name in graphs}
    )


def audit_neighbor_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues by type in the stored distances and weights, before downstream use."""
    cells = read_cells(spark, folder)
    distances, weights = (
        read_table(spark, folder, table)
        for table in ("stored_distances", "stored_weights")
    )
    distances = audit_edges(distances, cells, -col("dist"), is_non_negative("dist"))
    weights = audit_edges(weights, cells, col("weight"), is_positive("weight"))
    return distances.selectExpr("'distances' AS graph", "*").union(
        weights.selectExpr("'weights'", "*")
    )


def graph_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cell's degree, weighted degree and kNN in-degree, to find hubs and isolated cells."""
    cells, neighbor_lists = load_neighbor_lists(spark, folder)
    edges = build_weighted_edges(read_table(spark, folder, "stored_weights"), cells)
    return compute_cell_degrees(cells, neighbor_lists, edges).withColumnRenamed(
        "cell_pos", "cell_idx"
    )


def neighbor_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cell type purity and batch diversity of each cell's neighbourhood."""
    mixing = compute_neighborhood_mixing(
        *load_neighbor_lists(spark, folder), label="cell_type", batch="batch"
    )
    return mixing.toDF("cell_idx", "n_neighbors", "type_purity", "batch_diversity")


def neighbor_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report graph density, hubs and connectivity for several neighbour counts, to help tune `n_neighbors`."""
    return compute_density_by_n_neighbors(
        *load_neighbor_lists(spark, folder), SWEPT_NEIGHBOR_COUNTS
    )


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components, each identified by its minimum cell index. Clusters cannot span components."""
    cells, edges = load_stored_graph(spark, folder)
    membership = materialize(with_components(cells.select("cell_pos"), edges))
    component_stats = membership.groupBy("component").agg(
        F.min("cell_pos").alias("least"), count("*").alias("size")
    )
    cells_with_stats = look_up(membership, component_stats, "component", "cell_pos")
    return cells_with_stats.selectExpr(
        "cell_pos AS cell_idx", "least AS component", "size"
    )


def partition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the annotation columns as partitions of the graph under all three clustering objectives."""
    return partition_sums(*load_stored_graph(spark, folder), SCORED_LABELLINGS).select(
        "labelling",
        "n_groups",
        modularity().alias("modularity"),
        modularity(RB_RESOLUTION).alias("rb"),
        potts_quality(CPM_RESOLUTION).alias("cpm"),
    )


def group_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the graph by cell type, to show which types are more connected than expected by chance."""
    type_edges = collapse_to_labels(*load_stored_graph(spark, folder), "cell_type")
    return type_edges.withColumnsRenamed({"src": "type_a", "dst": "type_b"})


def label_move_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells whose reassignment would increase modularity, and the cell type with the largest gain for each."""
    return best_moves(*load_stored_graph(spark, folder), "cell_type").toDF(
        "cell_idx", "cell_type", "better_type", "gain"
    )
