"""Export a run's results for downstream tools, to paths derived only from the output directory and run name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cytoweave.operators.compressed_rows import (
    index_cells,
    index_entries,
    expand_row_offsets,
    row_offsets,
)
from cytoweave.plans.run import Run
from cytoweave.session import run_concurrently
from cytoweave.sources import files
from cytoweave.sources.embedding import default_labels
from cytoweave.sources.exports import export_table, read_exported
from cytoweave.sources.outputs import Output
from cytoweave.sources.pca_output import COMPONENT_PREFIX
from cytoweave.sources.scratch import scratch_scope

# Element column name and type for each array of an exported graph. The top-level CSR arrays hold the distances.
GRAPH_ARRAYS = {
    "cell_ids": ("cell_id", "string"),
    "indptr": ("number", "bigint"),
    "indices": ("number", "bigint"),
    "data": ("value", "double"),
    "connectivities/indptr": ("number", "bigint"),
    "connectivities/indices": ("number", "bigint"),
    "connectivities/data": ("value", "double"),
}


def export_results(run: Run) -> list[str]:
    """Export a finished run as `<name>_pcas.tsv`, `<name>_loadings.tsv` and `<name>_clusters.tsv`; return the paths."""
    scores = run.open("pcas").read("scores")
    loadings = run.open("loadings")
    clusters = run.open("clusters")
    labels = default_labels(len(loadings.facts["variances"]), COMPONENT_PREFIX)
    component_cols = {label: col("vec")[i] for i, label in enumerate(labels)}
    tables = [
        (
            scores.withColumns(component_cols),
            run.path("pcas.tsv"),
            "cell_pos",
            ["cell_id", *labels],
        ),
        (
            loadings.read("genes").withColumns(component_cols),
            run.path("loadings.tsv"),
            "gene_no",
            ["gene_id", *labels],
        ),
        (
            clusters.read("labels"),
            run.path("clusters.tsv"),
            "cell_pos",
            ["cell_id", "cluster"],
        ),
    ]
    run_concurrently(run.spark, *[partial(export_table, *table) for table in tables])
    return [path for _, path, *_ in tables]


def export_graph(run: Run, graph: Output) -> str:
    """Export a neighbour stage's output to `<name>_csr` and return that path.

    Each array is written to its own `<array>.tsv` as (pos, element) rows.
    """
    path = run.path("csr")
    graphs = {
        "dist": graph.read("distances").select("src", "dst", "distance"),
        "conn": graph.read("weights"),
    }

    def write_array(array_name: str, df: DataFrame) -> None:
        columns = ["pos", GRAPH_ARRAYS[array_name][0]]
        export_table(
            df.toDF(*columns), files.join(path, f"{array_name}.tsv"), "pos", columns
        )

    def write_matrix(name: str, prefix: str) -> None:
        entries = index_entries(cell_index, graphs[name])
        write_array(f"{prefix}indptr", row_offsets(cell_index, name))
        write_array(f"{prefix}indices", entries.select("pos", "index"))
        write_array(f"{prefix}data", entries.select("pos", "value"))

    with scratch_scope(run.spark):
        cell_index = index_cells(graph.read("cells"), **graphs)
        run_concurrently(
            run.spark,
            partial(write_array, "cell_ids", cell_index.select("row_no", "cell_id")),
            partial(write_matrix, "dist", ""),
            partial(write_matrix, "conn", "connectivities/"),
        )
    return path


def read_graph_array(spark: SparkSession, path: str, array_name: str) -> DataFrame:
    """Read one of the GRAPH_ARRAYS from an exported graph without reading the others."""
    return read_exported(
        spark,
        files.join(path, f"{array_name}.tsv"),
        "pos bigint, " + " ".join(GRAPH_ARRAYS[array_name]),
    )


def is_exported_graph(spark: SparkSession, path: str) -> bool:
    return files.exists(spark, files.join(path, "cell_ids.tsv"))


def read_exported_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read an exported graph's cells and undirected weighted edges in the schema the cluster stage expects."""
    offsets, indices, weights = (
        read_graph_array(spark, path, f"connectivities/{name}")
        for name in ("indptr", "indices", "data")
    )
    entries = (
        expand_row_offsets(offsets.toDF("pos", "offset"))
        .join(indices, "pos")
        .join(weights, "pos")
    )
    edges = entries.selectExpr(
        "row_no AS src", "number AS dst", "value AS weight"
    ).where("src < dst")
    return read_graph_array(spark, path, "cell_ids").toDF("cell_pos", "cell_id"), edges
