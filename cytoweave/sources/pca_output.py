"""Read and write fitted PCA models, and describe stored results for validation.

The `genes` table holds each gene's mean, scale and loadings; `variance` holds the explained variance per component.
"""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from cytoweave.functions.arrow import to_matrix, to_vectors
from cytoweave.functions.scalars import NOISE_THRESHOLD
from cytoweave.matrix import GeneAxis
from cytoweave.operators.pca import PcaModel
from cytoweave.session import run_concurrently
from cytoweave.sources.embedding import default_labels, write_vectors
from cytoweave.sources.outputs import Draft, Output, open_output
from cytoweave.sources.tables import SCHEMAS

COMPONENT_PREFIX = "PC"

# Maps supported Spark column types to the result format's dtype names.
_DTYPES = {
    "double": "float64",
    "array<double>": "float64",
    "float": "float32",
    "array<float>": "float32",
}


def build_loadings_df(spark: SparkSession, model: PcaModel) -> DataFrame:
    return model.genes.frame(
        spark, mean=model.means, scale=model.scales, vec=to_vectors(model.loadings)
    )


def build_variance_df(spark: SparkSession, model: PcaModel) -> DataFrame:
    """Return (pc, variance, variance_ratio, cumulative_ratio) rows; ratios are null if total variance is zero."""
    variances = np.where(model.variances < NOISE_THRESHOLD, 0.0, model.variances)
    null_mask = np.full(len(variances), model.total_variance <= 0)
    ratios = np.minimum(variances / max(model.total_variance, NOISE_THRESHOLD), 1.0)
    columns = {
        "pc": np.arange(1, len(variances) + 1, dtype=np.int32),
        "variance": variances,
        "variance_ratio": pa.array(ratios, mask=null_mask),
        "cumulative_ratio": pa.array(
            np.minimum(np.cumsum(ratios), 1.0), mask=null_mask
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def write_model(draft: Draft, model: PcaModel) -> None:
    """Write the model's tables to a draft, plus a TSV copy of the loadings as the `text` table."""
    loadings_df = build_loadings_df(draft.spark, model)
    labels = default_labels(model.n_components, COMPONENT_PREFIX)
    run_concurrently(
        draft.spark,
        lambda: draft.write("genes", loadings_df),
        lambda: draft.write("variance", build_variance_df(draft.spark, model)),
        lambda: write_vectors(
            draft,
            "text",
            loadings_df,
            model.n_components,
            labels=labels,
            id_column="gene_id",
            order="gene_no",
        ),
    )
    draft.facts |= {
        "variances": model.variances.tolist(),
        "total_variance": model.total_variance,
    }


def read_model(output: Output) -> PcaModel:
    genes = output.read("genes").toArrow().sort_by("gene_no")
    return PcaModel(
        genes=GeneAxis(np.asarray(genes["gene_key"]), genes["gene_id"].to_pylist()),
        means=np.asarray(genes["mean"]),
        scales=np.asarray(genes["scale"]),
        loadings=to_matrix(genes["vec"]),
        variances=np.array(output.facts["variances"]),
        total_variance=output.facts["total_variance"],
    )


def describe_result(scores: Output, loadings: Output) -> dict:
    """Return the fields of a pca_outputs row: the dtypes, shapes and variances read from the stored data."""

    def describe_dataset(df: DataFrame, name: str, *shape: int) -> dict:
        return {
            "dtype": _DTYPES.get(spark_type := dict(df.dtypes)[name], spark_type),
            "shape": shape,
        }

    def describe_matrix(df: DataFrame, name: str, id_column: str) -> dict:
        agg_exprs = [
            "count(*)",
            f"count({id_column})",
            "min(size(vec))",
            "max(size(vec))",
        ]
        n_rows, n_ids, min_length, max_length = df.selectExpr(*agg_exprs).first()
        shape = [n_rows, max_length] if min_length == max_length else [n_rows]
        return {
            name: describe_dataset(df, "vec", *shape),
            f"{id_column}s": describe_dataset(df, id_column, n_ids),
        }

    def describe_variances(df: DataFrame) -> dict:
        columns = df.select("variance", "variance_ratio").toArrow().to_pydict()
        # Null ratios are valid when total variance is zero, but a null variance counts as missing.
        columns["variance"] = [
            value for value in columns["variance"] if value is not None
        ]
        return {
            name: describe_dataset(df, name, len(values)) | {"vals": values}
            for name, values in columns.items()
        }

    embedding_fields, loadings_fields, variance_fields = run_concurrently(
        scores.spark,
        lambda: describe_matrix(scores.read("scores"), "embedding", "cell_id"),
        lambda: describe_matrix(loadings.read("genes"), "loadings", "gene_id"),
        lambda: describe_variances(loadings.read("variance")),
    )
    header = {
        "file_path": scores.path,
        "file_state": "ok",
        "attrs": scores.facts.get("attrs"),
    }
    return header | embedding_fields | loadings_fields | variance_fields


def describe_published(spark: SparkSession, prefix: str) -> dict:
    """Describe `<prefix>_pcas` and `<prefix>_loadings`, reporting missing or unreadable outputs in `file_state`."""
    try:
        return describe_result(
            open_output(spark, f"{prefix}_pcas"),
            open_output(spark, f"{prefix}_loadings"),
        )
    except FileNotFoundError:
        return {"file_path": f"{prefix}_pcas", "file_state": "missing"}
    except (KeyError, ValueError, PySparkException, Py4JJavaError):
        return {"file_path": f"{prefix}_pcas", "file_state": "unreadable"}


def build_descriptions_df(
    spark: SparkSession, descriptions: Sequence[dict]
) -> DataFrame:
    """Convert descriptions to a pca_outputs DataFrame, assigning sequential run_ids from 1."""
    records = [
        description | {"run_id": run_id}
        for run_id, description in enumerate(descriptions, 1)
    ]
    json_df = spark.createDataFrame(
        pa.table({"text": [json.dumps(record) for record in records]})
    )
    return json_df.select(
        from_json("text", SCHEMAS["pca_outputs"]).alias("row")
    ).select("row.*")
