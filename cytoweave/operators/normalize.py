"""Depth normalisation: make cells that were sequenced to different depths comparable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    lit,
    log1p,
    size,
    transform,
    try_divide,
)

from cytoweave.functions.arrays import array_sum
from cytoweave.functions.scalars import to_column
from cytoweave.matrix import CellMatrix

# Every cell is scaled to this total count.
TARGET_DEPTH = 10_000.0


def scaled_value(
    count: Column | str = "value", depth: Column | str = "depth"
) -> Column:
    return TARGET_DEPTH * to_column(count) / to_column(depth)


def log_value(count: Column | str = "value", depth: Column | str = "depth") -> Column:
    return log1p(scaled_value(count, depth))


def log_values(counts: Column | str) -> Column:
    """Log-normalise one cell's array of counts."""
    return array_sum(
        counts, lambda depth: transform(counts, lambda count: log_value(count, depth))
    )


def log_normalize(counts: CellMatrix) -> CellMatrix:
    """Replace `data` with ln(1 + scaled count), keeping the raw counts in the `counts` column."""
    return counts.with_rows(
        counts.rows.withColumns({"counts": col("data"), "data": log_values("data")})
    )


def compute_depth_metrics(counts: CellMatrix) -> DataFrame:
    """Return each cell's annotations with its depth, detected gene count, scale factor and top gene's share of counts."""
    with_depth = counts.rows.withColumn("depth", array_sum("data"))
    return with_depth.withColumns(
        {
            "n_genes": size("data").cast("bigint"),
            "scale_factor": try_divide(lit(TARGET_DEPTH), "depth"),
            "top_share": try_divide(array_max("data"), "depth"),
        }
    ).drop("indices", "data")
