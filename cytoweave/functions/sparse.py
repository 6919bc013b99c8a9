"""Matrix products on batches of compressed sparse rows, with cost proportional to the number of nonzeros."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cytoweave.functions.arrow import (
    BLOCK_ENTRIES,
    split_dense_batches,
    list_lengths,
    list_values,
    to_dense,
)
from cytoweave.functions.segments import expand_ranges, sum_by_index_pair

# Approximate per-value speedup of dense products. Batches with density of at least 1 / DENSE_SPEEDUP are densified.
DENSE_SPEEDUP = 25

# Maps a block of sparse rows and the gene count to dense values, for matrices whose zeros cannot be skipped.
ValueExtractor = Callable[[pa.RecordBatch, int], np.ndarray]


@dataclass(frozen=True, eq=False)
class SparseRows:
    """Sparse matrix in COO (row, column, value) format, sorted by row. Supports `@` as either operand."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    __array_ufunc__ = None

    def __matmul__(self, right: np.ndarray) -> np.ndarray:
        vectors = np.ascontiguousarray(right.T)
        return np.array(
            [
                np.bincount(self.rows, self.values * vec[self.columns], self.shape[0])
                for vec in vectors
            ]
        ).T

    def __rmatmul__(self, left: np.ndarray) -> np.ndarray:
        vectors = np.ascontiguousarray(left)
        return np.array(
            [
                np.bincount(self.columns, self.values * vec[self.rows], self.shape[1])
                for vec in vectors
            ]
        )


def as_matrices(
    rows: pa.RecordBatch, width: int, values: ValueExtractor | None = None
) -> Iterator[np.ndarray | SparseRows]:
    """Yield rows with `indices` and `data` lists as either one sparse matrix or consecutive dense blocks."""
    lengths = list_lengths(rows["indices"])
    if values is None and int(lengths.sum()) * DENSE_SPEEDUP < len(rows) * width:
        col_indices = list_values(rows["indices"]).astype(np.intp)
        row_indices = np.repeat(np.arange(len(rows)), lengths)
        yield SparseRows(
            row_indices, col_indices, list_values(rows["data"]), (len(rows), width)
        )
    else:
        yield from (
            (values or to_dense)(block, width)
            for block in split_dense_batches([rows], width)
        )


def add_cross_products(
    total: np.ndarray, matrix: np.ndarray | SparseRows, offsets: np.ndarray, first: int
) -> None:
    """Accumulate rows of the Gram matrix M'M, starting at row `first`, into `total` in place.

    M is `matrix` zero-padded to `len(offsets)` columns, with `offsets` added to each row.
    """
    if isinstance(matrix, np.ndarray):
        shifted = np.tile(offsets, (len(matrix), 1))
        shifted[:, : matrix.shape[1]] += matrix
        total += shifted[:, first : first + len(total)].T @ shifted
        return

    n_rows = matrix.shape[0]
    offset_cols = np.flatnonzero(offsets)
    rows, columns, values = sum_by_index_pair(
        np.append(matrix.rows, np.repeat(np.arange(n_rows), len(offset_cols))),
        np.append(matrix.columns, np.tile(offset_cols, n_rows)),
        np.append(matrix.values, np.tile(offsets[offset_cols], n_rows)),
    )
    lengths = np.bincount(rows, minlength=n_rows)
    starts = np.cumsum(lengths) - lengths
    selected = np.flatnonzero((columns >= first) & (columns < first + len(total)))
    for entries in np.array_split(
        selected, 1 + lengths[rows[selected]].sum() // BLOCK_ENTRIES
    ):
        left_indices, right_indices = expand_ranges(
            starts[rows[entries]], lengths[rows[entries]]
        )
        flat_indices = ((columns[entries] - first) * len(offsets))[
            left_indices
        ] + columns[right_indices]
        np.add.at(
            total.reshape(-1),
            flat_indices,
            values[entries][left_indices] * values[right_indices],
        )
