"""Exact Hamming distance search over 64-bit fingerprints using tiled comparisons.

Fingerprints are sorted by popcount and split into tiles of bounded size. Each task compares two tiles
using XOR and popcount. The popcount difference is a lower bound on the Hamming distance, so tile pairs
whose popcounts differ by more than the radius are pruned.

Pruning only reduces the quadratic cost by a constant factor, so large inputs are first split into groups
that are tiled separately. If the bits are divided into radius + k blocks, two fingerprints within the radius
match in at least k blocks, so grouping by every combination of k blocks misses no pair. The result is the
same for any k.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    sequence,
    struct,
)

from cytoweave.functions.arrays import literal_array
from cytoweave.operators.components import merge_roots
from cytoweave.operators.ordering import add_row_index
from cytoweave.session import choose_task_count
from cytoweave.sources.scratch import materialize_with_count

TILE_SIZE = 2**14

# Groups are sized so that the expected number of candidates per fingerprint stays within this limit.
# That many comparisons take about as long as fingerprinting one document.
MAX_CANDIDATES = 2**20

_FINGERPRINT_BITS = 64

# Comparisons per NumPy call, chosen so that intermediate arrays fit in the CPU cache.
_STRIP_VALUES = 2**17


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    max_partners: int = MAX_CANDIDATES,
) -> DataFrame:
    """Return (src, dst) edges that connect distinct `fingerprint` values within Hamming distance `radius`.

    The connected components are the same as if every such pair were listed. Each task returns only a spanning
    forest of its matches, so a dense cluster of similar values yields few rows.
    """
    masks = build_group_masks(fingerprints.count(), radius, max_partners)
    tiles, n_tiles = materialize_with_count(build_tiles(fingerprints, masks, tile_size))
    n_tasks = choose_task_count(tiles.sparkSession, n_tiles**2)
    pairs = pair_tiles(tiles, radius).repartition(n_tasks, "group", "tile", "partner")
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius=radius), "src bigint, dst bigint"
    )


def build_group_masks(n_fingerprints: int, radius: int, max_partners: int) -> list[int]:
    """Return bit masks such that any two fingerprints within `radius` are equal under at least one mask."""
    for n_shared in range(min(radius + 1, _FINGERPRINT_BITS - radius) + 1):
        n_blocks = max(1, radius + n_shared)
        if math.comb(n_blocks, n_shared) * n_fingerprints <= max_partners * 2 ** (
            _FINGERPRINT_BITS * n_shared / n_blocks
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(block, _FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    return (
        np.array([sum(subset) for subset in combinations(blocks, n_shared)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def build_tiles(fingerprints: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Return (group, tile, least, most, values) rows, numbering each group's tiles consecutively by ascending popcount."""
    masked = fingerprints.select(
        "fingerprint", explode(literal_array(masks, "bigint")).alias("mask")
    )
    group_key = struct("mask", col("fingerprint").bitwiseAND(col("mask")).alias("bits"))
    members = masked.select(
        group_key.alias("group"), bit_count("fingerprint").alias("n_set"), "fingerprint"
    )
    indexed = add_row_index(members, members.columns, "place")
    return indexed.groupBy("group", expr(f"place DIV {tile_size}").alias("tile")).agg(
        F.min("n_set").alias("least"),
        F.max("n_set").alias("most"),
        collect_list("fingerprint").alias("values"),
    )


def pair_tiles(tiles: DataFrame, radius: int) -> DataFrame:
    """Pair each tile with itself and with later tiles in its group whose popcounts are within `radius`.

    Columns: group, partner, tile, left, right.
    """
    levels = tiles.groupBy("group", col("least").alias("level")).agg(
        F.max("tile").alias("last")
    )
    within_radius = tiles.join(levels, "group").where(
        col("level") <= col("most") + radius
    )
    upper_bounds = within_radius.groupBy("group", "tile").agg(
        F.max("last").alias("last")
    )
    left = tiles.join(upper_bounds.hint("merge"), ["group", "tile"]).select(
        "group",
        "tile",
        col("values").alias("left"),
        explode(sequence("tile", "last")).alias("partner"),
    )
    right = tiles.select(
        "group", col("tile").alias("partner"), col("values").alias("right")
    )
    return left.join(right.hint("merge"), ["group", "partner"])


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            yield _build_spanning_forest(
                np.asarray(left.values), np.asarray(right.values), radius
            )


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    is_self_pair = np.array_equal(left, right)
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    chunk_size = max(1, _STRIP_VALUES // len(right))
    for row_start in range(0, len(left), chunk_size):
        col_start = row_start if is_self_pair else 0
        within_radius = (
            np.bitwise_count(
                left[row_start : row_start + chunk_size, None] ^ right[col_start:]
            )
            <= radius
        )
        rows, columns = np.divmod(np.flatnonzero(within_radius), within_radius.shape[1])
        if len(rows):
            roots = merge_roots(
                roots,
                node_indices[
                    np.stack([row_start + rows, len(left) + col_start + columns])
                ],
            )
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"src": nodes[is_non_root], "dst": nodes[roots[is_non_root]]}
    )
