"""Grouped operations on flat numpy arrays for executor-side code."""

import numpy as np


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges [start, start + length) into parallel arrays of (range index, value)."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(lengths) + lengths)[range_ids],
    )


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers, using a much faster plain sort when key and index pack into an int64."""
    index_bits = len(keys).bit_length()
    if not len(keys) or max(int(keys.max()), -int(keys.min())) >> (63 - index_bits):
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64, copy=False) << index_bits | np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique integer keys and the inverse indices, using less memory than np.unique."""
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    inverse = np.empty(len(keys), np.intp)
    inverse[order] = np.repeat(
        np.arange(len(starts)), np.diff(starts, append=len(keys))
    )
    return keys[order[starts]], inverse


def sum_by_index_pair(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum values by (row, column) and return the sorted pairs with their sums. Indices must be non-negative."""
    keys = rows * (columns.max(initial=0) + 1) + columns
    order = stable_argsort(keys)
    starts = run_starts(keys[order])
    del keys
    sums = np.add.reduceat(values[order], starts)
    first_indices = order[starts]
    del order, starts
    return rows[first_indices], columns[first_indices], sums


def segment_argmax(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each run of equal keys, taking the first on ties."""
    starts = run_starts(keys)
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.append(starts[1:], len(keys)) - starts
    )
    candidates = np.flatnonzero(values == segment_max)
    return candidates[run_starts(keys[candidates])]


def exclusive_cumsum_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the sum of the preceding values with the same key."""
    order = np.argsort(keys, kind="stable")
    prefix_sums = np.append(0.0, np.cumsum(values[order])[:-1])
    result = np.empty(len(values))
    result[order] = prefix_sums - prefix_sums[np.searchsorted(keys[order], keys[order])]
    return result
