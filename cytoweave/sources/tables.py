"""Schemas and readers for the input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cytoweave.sources import files

_DATASET_SCHEMA = "struct<dtype: string, shape: array<bigint>>"
_DATASET_WITH_VALUES_SCHEMA = (
    "struct<dtype: string, shape: array<bigint>, vals: array<double>>"
)

# Timestamps are UTC values stored as timestamp_ntz, so the session time zone cannot affect them.
SCHEMAS = {
    "genes": "gene_idx bigint, gene_id string",
    "cells": """cell_idx bigint, barcode string, sample_id bigint, batch string, cell_type string,
        sort_gate string, captured_at timestamp_ntz""",
    "raw_counts": """cell_idx bigint, gene_idx bigint, layer string, cnt double, sample_id bigint,
        counted_at timestamp_ntz""",
    "kept_lines": "line_no bigint, line string",
    "matrix_genes": "gene_pos bigint, feature_id string, legacy_id string",
    "matrix_cells": """cell_pos bigint, barcode binary, indices array<int>, data array<double>,
        assayed_at timestamp_ntz""",
    "embedding_lines": "line_no bigint, line string",
    "embeddings": "vec_id bigint, embedding array<double>",
    "stored_distances": "cell_idx bigint, neighbor_idx bigint, dist double",
    "stored_weights": "cell_idx bigint, neighbor_idx bigint, weight double",
    "pca_outputs": f"""run_id bigint, file_path string, file_state string,
        attrs struct<format_version: string, tool: string, tool_version: string, solver: string,
            n_components: bigint, random_state: bigint>,
        embedding {_DATASET_SCHEMA}, loadings {_DATASET_SCHEMA},
        variance {_DATASET_WITH_VALUES_SCHEMA}, variance_ratio {_DATASET_WITH_VALUES_SCHEMA},
        cell_ids {_DATASET_SCHEMA}, gene_ids {_DATASET_SCHEMA}""",
    "phase_events": "run_id bigint, phase string, mark string, ts timestamp_ntz, attrs string",
}

# Optional columns (annotations, and ids that have a fallback) are read as null when missing from a file.
OPTIONAL = {
    "cells": {"sample_id", "batch", "cell_type", "sort_gate", "captured_at"},
    "raw_counts": {"sample_id", "counted_at"},
    "matrix_genes": {"feature_id", "legacy_id"},
    "matrix_cells": {"barcode", "assayed_at"},
}


def table_path(folder: str, table: str) -> str:
    return files.join(folder, f"{table}.parquet")


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(
            f"{source_name} lacks the required columns: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read `<folder>/<table>.parquet` and cast it to its declared schema, widening numeric types as needed."""
    schema = StructType.fromDDL(SCHEMAS[table])
    source_df = spark.read.parquet(table_path(folder, table))
    require_columns(
        source_df,
        [name for name in schema.names if name not in OPTIONAL.get(table, ())],
        table,
    )
    source_types = dict(source_df.dtypes)
    if "array<float>" in source_types.values():
        # The Parquet reader widens at no extra cost, whereas a cast would copy the array on every reference.
        fields = [
            f"`{name}` {dtype.replace('array<float>', 'array<double>')}"
            for name, dtype in source_types.items()
        ]
        source_df = spark.read.schema(", ".join(fields)).parquet(
            table_path(folder, table)
        )

    def get_source_expr(name: str) -> str:
        if source_types.get(name) == "timestamp":
            return f"timestamp_ntz'1970-01-01' + unix_micros({name}) * INTERVAL 1 MICROSECOND"
        return name if name in source_types else "NULL"

    return source_df.selectExpr(
        *[
            f"CAST({get_source_expr(field.name)} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        ]
    )


def stream_table(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Stream Parquet files from `landing_dir` and its subfolders using the table's declared schema."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("recursiveFileLookup", True)
        .parquet(landing_dir)
    )
