"""Gene-by-gene cross products (the Gram matrix), summed over cells and stored as a table of tiles.

A column of ones is appended to the genes, so its products give the per-gene sums and the cell count.
These tables are additive over any partitioning of the cells and are sufficient for PCA and covariances.
A task sums one panel of matrix rows at a time and a tile is a slice of one row, so this scales to any
number of genes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, floor, get

from cytoweave.functions.arrow import to_matrix
from cytoweave.functions.sparse import ValueExtractor, add_cross_products, as_matrices
from cytoweave.matrix import CellMatrix
from cytoweave.operators.block_sums import (
    MATRIX_ROW_SCHEMA,
    merge_partial_sums,
    collect_matrix,
    partial_sums,
    to_rows,
)

# Number of products a task accumulates in one pass (64 MB), and the maximum per tile.
PANEL_VALUES = 2**23
TILE_VALUES = 1024


@dataclass(frozen=True)
class Tiling:
    """Tile layout of the Gram matrix of `n_genes` genes. Row i starts at table row i * n_tiles and is zero-padded."""

    n_genes: int

    @property
    def size(self) -> int:
        return self.n_genes + 1

    @property
    def n_tiles(self) -> int:
        return math.ceil(self.size / TILE_VALUES)

    @property
    def width(self) -> int:
        return math.ceil(self.size / self.n_tiles)

    @property
    def gene(self) -> Column:
        """The matrix row that a tile belongs to."""
        return floor(col("row") / self.n_tiles).cast("int")

    @property
    def first_partner(self) -> Column:
        """The matrix column at which a tile starts."""
        return col("row") % self.n_tiles * self.width

    def collect(self, moments: DataFrame) -> np.ndarray:
        tiles = collect_matrix(moments, (self.size * self.n_tiles, self.width))
        return tiles.reshape(self.size, -1)[:, : self.size]

    def diagonal(self, moments: DataFrame) -> np.ndarray:
        diagonal_value = get("values", self.gene - self.first_partner)
        entries = moments.where(diagonal_value.isNotNull()).select(
            self.gene.alias("row"), array(diagonal_value).alias("values")
        )
        return collect_matrix(entries, (self.size, 1))[:, 0]

    def multiply(self, moments: DataFrame, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by `vectors` on the executors, without collecting the tiles."""
        padded = np.pad(
            vectors, [(0, self.n_tiles * self.width - len(vectors)), (0, 0)]
        )

        def multiply_tiles(tiles: pa.RecordBatch) -> np.ndarray:
            (genes, tile_indices), values = np.divmod(
                np.asarray(tiles["row"]), self.n_tiles
            ), to_matrix(tiles["values"])
            result = np.zeros((self.size, padded.shape[1]))
            for tile_index, vector_slice in enumerate(np.split(padded, self.n_tiles)):
                result[genes[tile_indices == tile_index]] += (
                    values[tile_indices == tile_index] @ vector_slice
                )
            return result

        return collect_matrix(
            merge_partial_sums(partial_sums(moments, multiply_tiles, self.width)),
            (self.size, vectors.shape[1]),
        )


def compute_partial_moments(
    matrix: CellMatrix,
    values: ValueExtractor | None = None,
    shift: np.ndarray | float = 0.0,
) -> DataFrame:
    """Compute per-task cross-product tiles (row, values) after subtracting `shift`; sum them with `merge_partial_sums`.

    The input is scanned once per panel, so it should be stored or materialized if there are several panels.
    """
    tiling = Tiling(len(matrix.genes))
    offsets = np.zeros(tiling.n_tiles * tiling.width)
    offsets[: tiling.n_genes], offsets[tiling.n_genes] = -shift, 1.0
    rows_per_panel = max(1, PANEL_VALUES // len(offsets))

    def sum_panel(
        batches: Iterator[pa.RecordBatch], start_row: int
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((min(rows_per_panel, tiling.size - start_row), len(offsets)))
        has_cells = False
        for batch in batches:
            for block in as_matrices(batch, tiling.n_genes, values):
                add_cross_products(total, block, offsets, start_row)
                has_cells = True
        if has_cells:
            tiles = total.reshape(-1, tiling.width)
            yield to_rows(start_row * tiling.n_tiles + np.arange(len(tiles)), tiles)

    rows = matrix.numeric_rows()
    panels = [
        rows.mapInArrow(partial(sum_panel, start_row=start_row), MATRIX_ROW_SCHEMA)
        for start_row in range(0, tiling.size, rows_per_panel)
    ]
    return reduce(DataFrame.union, panels)


def compute_stable_shift(means: np.ndarray, variances: np.ndarray) -> np.ndarray:
    """Return the mean for genes whose variance is at risk of catastrophic cancellation, and 0 for the others.

    Such genes are nonzero in most cells anyway, so centring them preserves sparsity.
    """
    return np.where(means**2 > variances, means, 0.0)


def unpack_moments(moments: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the cell count, gene means and sample covariance from a collected Gram matrix."""
    n_cells = int(moments[-1, -1])
    means = moments[-1, :-1] / max(1, n_cells)
    return (
        n_cells,
        means,
        (moments[:-1, :-1] - n_cells * np.outer(means, means)) / max(1, n_cells - 1),
    )
