"""Conversions between Arrow columns and numpy arrays for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

ArrowColumn = pa.Array | pa.ChunkedArray

# Maximum number of values in a dense block of matrix rows (16 MB).
BLOCK_VALUES = 2**21

# Number of sparse entries processed at once. Each needs about a dozen temporary values.
BLOCK_ENTRIES = 2**17


def build_output_schema(
    df: DataFrame, passthrough_cols: Iterable[str], added_ddl: str
) -> StructType:
    """Build a task's output schema from `passthrough_cols` followed by the fields in `added_ddl`."""
    return StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(added_ddl).fields
    )


def list_lengths(lists: ArrowColumn) -> np.ndarray:
    return np.asarray(pc.list_value_length(lists))


def list_values(lists: ArrowColumn) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists))


def to_lists(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return list_values(vectors).reshape(len(vectors), -1 if len(vectors) else 0)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def to_dense(rows: pa.RecordBatch, width: int) -> np.ndarray:
    """Convert sparse rows with `indices` and `data` lists to a dense matrix."""
    block = np.zeros((rows.num_rows, width))
    row_indices = np.repeat(np.arange(rows.num_rows), list_lengths(rows["indices"]))
    block[row_indices, list_values(rows["indices"])] = list_values(rows["data"])
    return block


def split_dense_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks that each fit in one dense block at `width` values per row."""
    rows_per_block = max(1, BLOCK_VALUES // max(1, width))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            yield batch.slice(start, rows_per_block)


def split_batches_by_key(
    batch: pa.RecordBatch, *keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch wherever any of the `keys` changes between consecutive rows."""
    boundaries = (
        np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    )
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries, len(batch)])
        if start < stop
    )


def split_sparse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most BLOCK_ENTRIES sparse entries, not counting each chunk's first row."""
    for batch in batches:
        yield from split_batches_by_key(
            batch, np.cumsum(list_lengths(batch["indices"])) // BLOCK_ENTRIES
        )
