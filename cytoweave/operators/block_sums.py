"""Sum a gene-sized matrix over all cells.

Each task computes a partial sum over its partition. The partial matrices are then split into row bands
and merged in parallel, so neither a task nor the driver ever receives one full matrix per task.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from cytoweave.functions.arrow import split_dense_batches, to_matrix, to_vectors

MATRIX_ROW_SCHEMA = "row int, values array<double>"

# Number of matrix rows per group when merging partial sums.
BAND = 64


def partial_sums(
    df: DataFrame, block_fn: Callable[[pa.RecordBatch], np.ndarray], values_per_row: int
) -> DataFrame:
    """Sum `block_fn(block)` within each partition and return the results as (row, values) rows.

    `values_per_row` is the working memory `block_fn` needs per input row and determines the block size.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contributions = map(block_fn, split_dense_batches(batches, values_per_row))
        total = next(contributions, None)
        if total is not None:
            total = total.astype(float, copy=False)
            for contribution in contributions:
                total += contribution
            yield to_rows(np.arange(len(total)), total)

    return df.mapInArrow(sum_partition, MATRIX_ROW_SCHEMA)


def merge_partial_sums(partials: DataFrame) -> DataFrame:
    """Sum `values` element-wise for each `row`."""

    def sum_band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(), to_matrix(batch["values"])
            ):
                totals[row] = totals.get(row, 0.0) + values
        yield to_rows(np.array(list(totals)), np.array(list(totals.values())))

    return partials.groupBy(floor(col("row") / BAND)).applyInArrow(
        sum_band, MATRIX_ROW_SCHEMA
    )


def collect_matrix(sums: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect the summed rows into a dense array, which is all zeros if the input is empty."""
    table = sums.toArrow()
    matrix = np.zeros(shape)
    if table.num_rows:
        matrix[np.asarray(table["row"])] = to_matrix(table["values"])
    return matrix


def to_rows(row_indices: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": row_indices.astype(np.int32), "values": to_vectors(matrix)}
    )
