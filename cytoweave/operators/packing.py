"""Pack long-format (cell, gene, value) entries into one sparse row per cell.

This is the only step that processes every raw entry, so it dominates the cost of a run. Grouping by cell
and gene and then by cell would shuffle each entry twice as a separate row. Instead, each task pre-aggregates
its entries into one partial row per cell, and only those rows are shuffled, once. A partial row has at most
one entry per gene, so a cell with many duplicate entries is reduced map-side, before the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoweave.functions.arrays import or_empty
from cytoweave.functions.arrow import (
    BLOCK_ENTRIES,
    split_sparse_batches,
    list_lengths,
    list_values,
    to_lists,
)
from cytoweave.matrix import GeneAxis

# Number of entries a task buffers before aggregating them.
BUFFER_ENTRIES = 2 * BLOCK_ENTRIES

# Parallel arrays: cells, gene indices, then one array per value column.
Entries = list[np.ndarray]


def pack_entries(
    entries: DataFrame,
    cells: DataFrame,
    genes: GeneAxis,
    value_cols: Sequence[str],
    keep_empty: bool = True,
) -> DataFrame:
    """Add sorted gene `indices` and one array per column in `value_cols` to each row of `cells`.

    `entries` are rows (cell_idx, gene_idx, *value_cols) without nulls. Values for the same cell and gene
    are summed, and entries with no match in `cells` or `genes` are dropped.
    """
    array_cols = ["indices", *value_cols]
    n_genes = len(genes)
    partial_rows = _pack_partial_rows(entries, genes, value_cols)
    partial_rows = cells.hint("shuffle_hash").join(
        partial_rows, "cell_idx", "left" if keep_empty else "inner"
    )
    # The window keeps a cell's partial rows adjacent in one task and reuses the join's shuffle.
    row_number = F.row_number().over(Window.partitionBy("cell_idx").orderBy("cell_idx"))
    partial_rows = partial_rows.withColumns(
        {name: or_empty(name) for name in array_cols} | {"opens_cell": row_number == 1}
    )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in split_sparse_batches(batches):
            merged = _merge_partial_rows(
                pa.Table.from_batches([*pending, batch], batch.schema),
                array_cols,
                n_genes,
            )
            pending = [merged[-1:]]
            yield merged[:-1]
        yield from pending

    return partial_rows.mapInArrow(
        merge_partition, partial_rows.schema.toNullable()
    ).drop("opens_cell")


def _pack_partial_rows(
    entries: DataFrame, genes: GeneAxis, value_cols: Sequence[str]
) -> DataFrame:
    """Pre-aggregate entries into rows (cell_idx, indices, *value_cols), one per cell per task or buffer flush."""
    keys = genes.keys
    n_genes = len(genes)
    names = ["cell_idx", "indices", *value_cols]
    padded_keys = np.append(keys, 0)

    def index_known_genes(batch: pa.RecordBatch) -> Entries:
        cells, gene_keys, *values = (np.asarray(column) for column in batch.columns)
        gene_indices = np.searchsorted(keys, gene_keys).astype(np.int32)
        is_known = (gene_indices < n_genes) & (padded_keys[gene_indices] == gene_keys)
        return [column[is_known] for column in (cells, gene_indices, *values)]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for chunk in map(index_known_genes, batches):
            buffer.append(chunk)
            size += len(chunk[0])
            if size >= BUFFER_ENTRIES:
                buffer = [_sum_duplicate_entries(buffer, n_genes)]
                size = len(buffer[0][0])
                if size > BUFFER_ENTRIES // 2:
                    yield _to_packed_batch(buffer.pop(), names)
                    size = 0
        if size:
            yield _to_packed_batch(_sum_duplicate_entries(buffer, n_genes), names)

    schema = "cell_idx bigint, indices array<int>, " + ", ".join(
        f"{name} array<double>" for name in value_cols
    )
    return entries.select("cell_idx", "gene_idx", *value_cols).mapInArrow(
        pack_partition, schema
    )


def _sum_duplicate_entries(chunks: list[Entries], n_genes: int) -> Entries:
    """Sum values by (cell, gene), ordering cells by first appearance and genes by ascending index."""
    cells, gene_indices, *value_arrays = (
        np.concatenate(parts) for parts in zip(*chunks)
    )
    pair_keys = (
        np.asarray(pa.array(cells).dictionary_encode().indices, dtype=np.int64)
        * n_genes
        + gene_indices
    )
    order = np.argsort(pair_keys, kind="stable")
    starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
    first_rows = order[starts]
    return [
        cells[first_rows],
        gene_indices[first_rows],
        *(np.add.reduceat(values[order], starts) for values in value_arrays),
    ]


def _to_packed_batch(entries: Entries, names: list[str]) -> pa.RecordBatch:
    cells, *columns = entries
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    lengths = np.diff(starts, append=len(cells))
    return pa.record_batch(
        [cells[starts], *(to_lists(lengths, values) for values in columns)], names=names
    )


def _merge_partial_rows(
    runs: pa.Table, array_cols: list[str], n_genes: int
) -> pa.RecordBatch:
    """Merge each cell's partial rows into one, combining `array_cols` and taking other columns from the first row."""
    cells = runs.filter(runs["opens_cell"]).combine_chunks().to_batches()[0]
    cell_rows = np.repeat(
        np.cumsum(runs["opens_cell"]) - 1, list_lengths(runs["indices"])
    )
    cell_rows, *columns = _sum_duplicate_entries(
        [[cell_rows, *(list_values(runs[name]) for name in array_cols)]], n_genes
    )
    lengths = np.bincount(cell_rows, minlength=len(cells))
    merged = {
        name: to_lists(lengths, values) for name, values in zip(array_cols, columns)
    }
    return pa.record_batch(
        [merged.get(name, cells[name]) for name in cells.column_names],
        schema=cells.schema,
    )
