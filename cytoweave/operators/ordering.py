"""Scalable row numbers, running totals and medians.

An unpartitioned window, or a window over one huge group, would move all its rows to a single task. These
functions range-partition the rows instead and collect only one subtotal per partition.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from cytoweave.functions.arrays import literal_array
from cytoweave.operators.joins import prepare_lookup
from cytoweave.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def add_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str, **prefix_sums: Column
) -> DataFrame:
    """Add a 0-based row index column `name`, sorted by `order`, which must have no ties.

    Each keyword argument adds a column with the sum of that integer expression over all preceding rows.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumn("_place", monotonically_increasing_id())
    )
    materialized = materialized.withColumn(
        "_range", shiftright("_place", _ROW_INDEX_BITS).cast("int")
    )
    sum_exprs = {name: lit(1), **prefix_sums}
    subtotals = materialized.groupBy("_range").agg(
        *[F.sum(value).alias(key) for key, value in sum_exprs.items()]
    )
    subtotals = subtotals.collect()

    def get_partition_offset(key: str) -> Column:
        totals = np.zeros(
            max((row["_range"] for row in subtotals), default=0) + 1, dtype=np.int64
        )
        totals[[row["_range"] for row in subtotals]] = [row[key] for row in subtotals]
        return literal_array(np.cumsum(totals) - totals, "bigint")[col("_range")]

    running_window = (
        Window.partitionBy("_range")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_offsets = {name: col("_place").bitwiseAND(2**_ROW_INDEX_BITS - 1)}
    local_offsets |= {
        key: F.sum(value).over(running_window) - value
        for key, value in prefix_sums.items()
    }
    indexed = materialized.withColumns(
        {key: get_partition_offset(key) + value for key, value in local_offsets.items()}
    )
    return indexed.drop("_place", "_range")


def add_group_row_index(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add `name`, the 0-based row index within each group, and `group_size`. Null keys form their own group."""
    indexed = add_row_index(df, [*group_cols, *order], name).withColumn(
        "_group", struct(*group_cols)
    )
    group_stats = indexed.groupBy("_group").agg(
        F.min(name).alias("_first"), count("*").alias("group_size")
    )
    group_indexed = indexed.join(prepare_lookup(group_stats), "_group").withColumn(
        name, col(name) - col("_first")
    )
    return group_indexed.drop("_group", "_first")


def compute_order_statistics(
    df: DataFrame, group_cols: Sequence[str], value_col: str, row_key: str
) -> DataFrame:
    """Return each group's row count (`n`) and the exact `median` and maximum (`largest`) of `value_col`."""
    indexed = add_group_row_index(
        df.select(*group_cols, value_col, row_key),
        group_cols,
        [value_col, row_key],
        "place",
    )
    is_median_row = F.abs(2 * col("place") + 1 - col("group_size")) <= 1
    return indexed.groupBy(*group_cols).agg(
        count("*").alias("n"),
        avg(when(is_median_row, col(value_col))).alias("median"),
        F.max(value_col).alias("largest"),
    )
