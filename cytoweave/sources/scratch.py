"""Intermediate tables in the shared folder named by `spark.checkpoint.dir`.

A written table survives the loss of any executor, ends the lineage of iterative jobs, and gives the
optimiser a true size to plan the next joins with.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cytoweave.sources import files

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to the warehouse if none is set."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return files.join(spark.conf.get("spark.sql.warehouse.dir"), "cytoweave")


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for outputs that outlive the application."""
    return files.join(get_shared_folder(spark), f"{prefix}-{files.generate_token()}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables materialised within this context on exit. Results must be published before exiting."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        reset_token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(reset_token)


def new_transient_path(spark: SparkSession) -> str:
    """Return a unique shared path that is deleted when its scope exits or, without one, when the application ends."""
    return files.join(
        _scope_folder.get() or _get_application_folder(spark), files.generate_token()
    )


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.make_transient_folder(spark, parent)
    return _application_folders[cache_key]


def write_with_metrics(
    frame: DataFrame, path: str, metrics: dict[str, Column]
) -> dict[str, Any]:
    """Write Parquet to a new path and compute the aggregate `metrics` in the same pass."""
    if not metrics:
        frame.write.parquet(path)
        return {}
    observation = Observation()
    frame.observe(
        observation, *[expr.alias(name) for name, expr in metrics.items()]
    ).write.parquet(path)
    return observation.get


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write `frame` to scratch storage; return a DataFrame that reads it back and the values of `metrics`."""
    spark = frame.sparkSession
    path = new_transient_path(spark)
    metric_values = write_with_metrics(frame, path, metrics)
    return spark.read.schema(frame.schema).parquet(path), metric_values


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    materialized_df, metric_values = materialize_with_metrics(frame, rows=count("*"))
    return materialized_df, metric_values["rows"]


def materialize(frame: DataFrame) -> DataFrame:
    return materialize_with_metrics(frame)[0]
