"""Common loaders for a folder of input tables, and the configuration shared by the analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from cytoweave.functions.scalars import denoise
from cytoweave.matrix import CellMatrix
from cytoweave.plans.parameters import Cluster, Neighbors, Normalize, Pca, Select
from cytoweave.plans.run import Run
from cytoweave.sources.embedding import EmbeddingText
from cytoweave.sources.graphs import build_distance_lists, build_weighted_edges
from cytoweave.sources.kept_cells import select_kept_cells
from cytoweave.sources.raw_counts import RawCounts, read_cells
from cytoweave.sources.scratch import materialize, new_persistent_path
from cytoweave.sources.tables import read_table

SEED = 0
N_COMPONENTS = 20
N_NEIGHBORS = 15

# Number of genes to select from a whole transcriptome and from a stored gene panel.
N_SELECTED = 500
N_SELECTED_IN_PANEL = 200

# Data before this timestamp (UTC) counts as established; all other data, including null timestamps, is new.
CUTOFF = "2024-03-01 00:00:00"

NORMALIZE = Normalize(flavor="log1pCP10k")
BY_DISPERSION = Select(flavor="dispersion", number_selected=N_SELECTED)
BY_RESIDUALS = Select(flavor="pearson_residuals", number_selected=N_SELECTED)
EXACT_PCA = Pca(solver="exact", n_components=N_COMPONENTS, seed=SEED)
RANDOMIZED_PCA = Pca(solver="randomized", n_components=N_COMPONENTS, seed=SEED)
FUZZY_NEIGHBORS = Neighbors(n_neighbors=N_NEIGHBORS, flavor="umap", seed=SEED)
CLUSTER = Cluster(flavor="standard", resolution=1.0, seed=SEED)


def create_run(spark: SparkSession, name: str = "run") -> Run:
    return Run(spark, new_persistent_path(spark, "outputs"), name)


def is_before_cutoff(timestamp_column: str) -> Column:
    return col(timestamp_column).isNotNull() & (
        col(timestamp_column) < lit(CUTOFF).cast("timestamp_ntz")
    )


def load_raw_and_kept_cells(
    spark: SparkSession, folder: str
) -> tuple[RawCounts, DataFrame]:
    raw = RawCounts.read(spark, folder)
    return raw, select_kept_cells(read_table(spark, folder, "kept_lines"), raw.cells)


def load_kept_counts(spark: SparkSession, folder: str, *annotations: str) -> CellMatrix:
    """Load the count matrix for the cells that passed quality filtering."""
    raw, kept_cells = load_raw_and_kept_cells(spark, folder)
    return raw.matrix(
        kept_cells.select("cell_idx", "cell_pos", "cell_id", *annotations)
    )


def load_embedding_text(spark: SparkSession, folder: str) -> EmbeddingText:
    return EmbeddingText(read_table(spark, folder, "embedding_lines"), N_COMPONENTS)


def load_embedded_points(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(load_embedding_text(spark, folder).points())


def load_annotated_points(spark: SparkSession, folder: str) -> DataFrame:
    """Load all embedding points with the matching cell's `cell_type` and an `is_established` flag."""
    cells = read_cells(spark, folder).select("cell_id", "cell_type", "captured_at")
    points = load_embedding_text(spark, folder).points().join(cells, "cell_id", "left")
    return materialize(
        points.withColumn("is_established", is_before_cutoff("captured_at")).drop(
            "captured_at"
        )
    )


def load_stored_graph(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the cells and the undirected edges built from the stored weights."""
    cells = read_cells(spark, folder)
    return cells, build_weighted_edges(
        read_table(spark, folder, "stored_weights"), cells
    )


def load_neighbor_lists(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Return the cells and the directed neighbour lists built from the stored distances."""
    cells = read_cells(spark, folder)
    return cells, build_distance_lists(
        read_table(spark, folder, "stored_distances"), cells
    )


def explode_components(
    vectors: DataFrame, keys: list[Column | str], value_column: str
) -> DataFrame:
    """Explode `vec` into one row (*keys, pc, value_column) per component, with `pc` starting at 1."""
    exploded = vectors.select(*keys, posexplode("vec").alias("pc", value_column))
    return exploded.withColumns(
        {"pc": col("pc") + 1, value_column: denoise(value_column)}
    )
