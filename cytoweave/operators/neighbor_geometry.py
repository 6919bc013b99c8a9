"""NumPy kernels for nearest-neighbour search on a bounded block of points."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cytoweave.functions.arrow import list_lengths, list_values, to_lists, to_matrix
from cytoweave.functions.segments import expand_ranges, run_starts

PIVOT_ITERATIONS = 6

# Average number of members per patch.
MEMBERS_PER_PATCH = 12

# Number of queries per batch when selecting patches to probe.
_PATCH_QUERIES = 4096

# Number of pairs per matrix multiplication; small enough to fit in the CPU cache.
_MATMUL_PAIRS = 2**18

# Relative error tolerance for double-precision distances computed by matrix multiplication.
_MARGIN = 1e-12
_UNDERFLOW = 1e-30

# Candidate pairs (query row, member row), sorted by query. Includes every remaining candidate for these queries.
Pairs = tuple[np.ndarray, np.ndarray]

# Neighbours (query row, member row, distance), sorted by query and then by rank.
NeighborLists = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class Buckets:
    """Per-bucket pivot, maximum member-to-pivot distance, slice count and assigned query count."""

    pivots: np.ndarray
    extents: np.ndarray
    slices: np.ndarray
    residents: np.ndarray


class Patches:
    """Clusters of nearby vectors, reindexed from 0, with their sizes and centroids."""

    def __init__(self, vectors: np.ndarray, names: np.ndarray):
        _, self.numbers, self.sizes = np.unique(
            names, return_inverse=True, return_counts=True
        )
        self.order, self.starts = (
            np.argsort(self.numbers, kind="stable"),
            np.cumsum(self.sizes) - self.sizes,
        )
        self.centres = (
            np.add.reduceat(vectors[self.order], self.starts) / self.sizes[:, None]
        )

    @classmethod
    def learn(cls, vectors: np.ndarray) -> "Patches":
        shuffled = np.random.default_rng(0).permutation(vectors)
        return cls(
            vectors,
            find_nearest_pivots(
                vectors,
                fit_pivots(shuffled, math.ceil(len(vectors) / MEMBERS_PER_PATCH)),
            ),
        )

    def around(self, patch: int, n_members: int) -> np.ndarray:
        """Return `patch` and enough of its nearest patches to cover `n_members` members."""
        nearest_first = np.argsort(
            _squared_norms(self.centres - self.centres[patch]), kind="stable"
        )
        return nearest_first[
            : np.searchsorted(np.cumsum(self.sizes[nearest_first]), n_members) + 1
        ]

    def rows_of(self, patches: np.ndarray) -> np.ndarray:
        return self.order[expand_ranges(self.starts[patches], self.sizes[patches])[1]]


def fit_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Fit pivots with a few k-means iterations, initialised from the sample's first distinct rows."""
    pivots = sample[np.sort(np.unique(sample, axis=0, return_index=True)[1])[:n_pivots]]
    for _ in range(PIVOT_ITERATIONS):
        pivots = Patches(sample, find_nearest_pivots(sample, pivots)).centres
    return pivots


def find_nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(vectors), np.int32)
    for chunk, sq_distances, _ in _iter_pivot_distances(vectors, pivots):
        nearest[chunk] = sq_distances.argmin(axis=1)
    return nearest


def find_candidate_buckets(
    vectors: np.ndarray,
    radii: np.ndarray,
    home_bucket: int,
    buckets: Buckets,
    radius_factor: float,
) -> pa.Array:
    """For each point in `home_bucket`, return the buckets that may contain a member within its radius.

    A bucket's members lie beyond the hyperplane midway between its pivot and the home pivot, and inside
    its bounding sphere. The bucket is pruned if the point is too far from either.
    """
    pivot_distances = (
        np.linalg.norm(buckets.pivots - buckets.pivots[home_bucket], axis=1)
        + np.finfo(float).tiny
    )
    probe_lists = [pa.array([], pa.list_(pa.int32()))]
    for chunk, sq_distances, sq_norms in _iter_pivot_distances(vectors, buckets.pivots):
        radius = radii[chunk, None]
        lower_bounds = sq_distances - _MARGIN * (np.abs(sq_distances) + sq_norms)
        near_boundary = (
            lower_bounds - sq_distances[:, [home_bucket]]
            <= 2 * pivot_distances * radius_factor * radius
        )
        near_sphere = np.sqrt(np.maximum(lower_bounds, 0)) - radius <= buckets.extents
        probe_mask = near_boundary & near_sphere & (buckets.extents >= 0)
        probe_mask[:, home_bucket] = True
        probe_lists.append(
            to_lists(probe_mask.sum(axis=1), np.nonzero(probe_mask)[1].astype(np.int32))
        )
    return pa.concat_arrays(probe_lists)


def assign_bucket_groups(
    pivots: np.ndarray, sizes: np.ndarray, capacity: float
) -> np.ndarray:
    """Greedily group nearby buckets up to `capacity`; return each bucket's group ID (its seed bucket's index)."""
    group_ids = np.arange(len(pivots))
    unassigned = np.flatnonzero(sizes < capacity)
    while len(unassigned):
        nearest_first = unassigned[
            np.argsort(
                _squared_norms(pivots[unassigned] - pivots[unassigned[0]]),
                kind="stable",
            )
        ]
        fits = np.cumsum(sizes[nearest_first]) <= capacity
        group_ids[nearest_first[fits]], unassigned = unassigned[0], nearest_first[~fits]
    return group_ids


def split_by_bucket_group(probe_lists: pa.Array, group_ids: np.ndarray) -> pa.Array:
    """Split each list of buckets into sublists, one per bucket group."""
    query_rows = np.repeat(np.arange(len(probe_lists)), list_lengths(probe_lists))
    buckets = list_values(probe_lists)
    group_keys = query_rows * len(group_ids) + group_ids[buckets]
    order = np.argsort(group_keys, kind="stable")
    starts = run_starts(group_keys[order])
    grouped_buckets = to_lists(np.diff(starts, append=len(order)), buckets[order])
    return to_lists(
        np.bincount(query_rows[starts], minlength=len(probe_lists)), grouped_buckets
    )


def compute_boundary_distances(
    vectors: np.ndarray, home_pivots: np.ndarray, other_pivots: np.ndarray
) -> np.ndarray:
    """Return each vector's distance to the hyperplane midway between its home pivot and the other pivot."""
    pivot_distances = (
        np.linalg.norm(other_pivots - home_pivots, axis=1) + np.finfo(float).tiny
    )
    return (
        _squared_norms(vectors - other_pivots) - _squared_norms(vectors - home_pivots)
    ) / (2 * pivot_distances)


class LocalKnnSearch:
    """In-memory search for the `count` nearest members (cell_pos, vec) of each query (cell_pos, vec, radius).

    A single-precision matrix multiplication gives a lower bound on each squared distance, allowing for
    worst-case rounding error. Exact distances are computed only for the few pairs that pass this filter.
    `n_compared` counts the query-member pairs evaluated by these multiplications.
    """

    def __init__(self, queries: pa.Table, members: pa.Table, count: int):
        self.n_compared = 0
        self._count = count
        self._visitor_ids = np.asarray(queries["cell_pos"])
        self._member_ids = np.asarray(members["cell_pos"])
        self._sources = to_matrix(queries["vec"])
        self._targets = to_matrix(members["vec"])
        self._radii = np.asarray(queries["radius"])
        self._is_empty = not len(queries) or not len(members)
        if not self._is_empty:
            self._prepare_products()

    def among_all(self) -> NeighborLists:
        """Search all members and return the exact neighbour lists."""
        return self._lists(
            self._screen(np.arange(len(self._sources)), np.arange(len(self._targets)))
        )

    def among_nearby(
        self, patches: Patches, home_patches: np.ndarray, n_initial: int
    ) -> NeighborLists:
        """Search the `n_initial` members around each query's home patch, rounded up to whole patches."""
        probes = (
            (np.flatnonzero(home_patches == patch), patches.around(patch, n_initial))
            for patch in np.unique(home_patches)
        )
        return self._lists(
            pairs
            for rows, nearby in probes
            for pairs in self._screen(rows, patches.rows_of(nearby))
        )

    def among_reached(
        self,
        patches: Patches,
        home_patches: np.ndarray,
        n_initial: int,
        radius_factor: float,
    ) -> NeighborLists:
        """Search the patches whose centroid lies within `radius_factor` times each query's radius.

        Skips patches already searched by `among_nearby`. Queries from other slices have a home patch of -1.
        """

        def iter_candidate_pairs() -> Iterator[Pairs]:
            for start in range(0, len(self._sources), _PATCH_QUERIES):
                rows = np.arange(start, min(start + _PATCH_QUERIES, len(self._sources)))
                probe_mask = ~searched[home_patches[rows]]
                for chunk, sq_distances, _ in _iter_pivot_distances(
                    self._sources[rows], patches.centres
                ):
                    probe_mask[chunk] &= (
                        sq_distances
                        <= (radius_factor * self._radii[rows[chunk], None]) ** 2
                    )
                probes_all = probe_mask.all(axis=1)
                yield from self._screen(rows[probes_all], np.arange(len(self._targets)))
                yield from self._screen_patches(
                    rows[~probes_all],
                    patches,
                    np.ascontiguousarray(probe_mask[~probes_all].T),
                )

        searched = np.zeros((len(patches.sizes) + 1, len(patches.sizes)), bool)
        for patch in np.unique(home_patches[home_patches >= 0]):
            searched[patch, patches.around(patch, n_initial)] = True
        return self._lists(iter_candidate_pairs())

    def _prepare_products(self) -> None:
        origin = np.median(self._targets, axis=0)
        scale = (
            max(
                np.abs(self._sources - origin).max(),
                np.abs(self._targets - origin).max(),
            )
            or 1.0
        )
        sources = (self._sources - origin) / scale
        targets = (self._targets - origin) / scale
        self._margin = 2 * (sources.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._norms, target_norms = (
            (1 - self._margin) * _squared_norms(vectors)
            for vectors in (sources, targets)
        )
        self._left = np.column_stack(
            [sources, self._norms, np.ones(len(sources))]
        ).astype(np.float32)
        self._right = np.column_stack(
            [-2 * targets, np.ones(len(targets)), target_norms]
        ).astype(np.float32)
        self._limits = (
            (1 + self._margin) * np.minimum(self._radii / scale, 1e15) ** 2 + _UNDERFLOW
        ).astype(np.float32)

    def _screen(self, rows: np.ndarray, columns: np.ndarray) -> Iterator[Pairs]:
        """Yield candidate neighbour pairs for the given queries (`rows`) and members (`columns`)."""
        self.n_compared += len(rows) * len(columns)
        right = self._right[columns].T
        for chunk in _pieces(len(rows), len(columns)):
            query_rows = rows[chunk]
            sq_distances = self._left[query_rows] @ right
            is_candidate = sq_distances <= self._limits[query_rows, None]
            if np.count_nonzero(is_candidate) > 2 * (self._count + 1) * len(query_rows):
                kth_smallest = np.partition(sq_distances, self._count, axis=1)[
                    :, self._count
                ]
                upper_bounds = (
                    kth_smallest
                    + 8
                    * self._margin
                    * (self._norms[query_rows] + np.abs(kth_smallest))
                    + _UNDERFLOW
                )
                is_candidate &= sq_distances <= upper_bounds.astype(np.float32)[:, None]
            row_idx, col_idx = np.divmod(np.flatnonzero(is_candidate), len(columns))
            yield query_rows[row_idx], columns[col_idx]

    def _screen_patches(
        self, rows: np.ndarray, patches: Patches, query_masks: np.ndarray
    ) -> Iterator[Pairs]:
        """Yield candidate pairs within the radius, comparing each patch with the queries that probe it.

        Large radii can produce too many pairs to hold in memory, in which case the queries are recursively split in half.
        """
        pair_chunks, n_pairs, n_compared = [], 0, 0
        for start, size, query_mask in zip(patches.starts, patches.sizes, query_masks):
            query_rows = rows[query_mask]
            columns = patches.order[start : start + size]
            is_candidate = (
                self._left[query_rows] @ self._right[columns].T
                <= self._limits[query_rows, None]
            )
            row_idx, col_idx = np.divmod(np.flatnonzero(is_candidate), size)
            pair_chunks.append([query_rows[row_idx], columns[col_idx]])
            n_pairs = n_pairs + len(row_idx)
            n_compared = n_compared + is_candidate.size
            if n_pairs > _MATMUL_PAIRS and len(rows) > 1:
                pair_chunks.clear()
                for half in (slice(len(rows) // 2), slice(len(rows) // 2, None)):
                    yield from self._screen_patches(
                        rows[half], patches, query_masks[:, half]
                    )
                return
        self.n_compared += n_compared
        pairs = np.hstack(pair_chunks)
        yield tuple(pairs[:, np.argsort(pairs[0])])

    def _lists(self, candidate_pairs: Iterable[Pairs]) -> NeighborLists:
        results = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for rows, columns in () if self._is_empty else candidate_pairs:
            distances = np.empty(len(rows))
            for chunk in _pieces(len(rows), self._left.shape[1]):
                distances[chunk] = np.sqrt(
                    _squared_norms(
                        self._sources[rows[chunk]] - self._targets[columns[chunk]]
                    )
                )
            valid = (self._visitor_ids[rows] != self._member_ids[columns]) & (
                distances <= self._radii[rows]
            )
            rows = rows[valid]
            columns = columns[valid]
            distances = distances[valid]
            ranks = np.arange(len(rows)) - np.searchsorted(rows, rows)
            nearest = np.lexsort((self._member_ids[columns], distances, rows))[
                ranks < self._count
            ]
            results.append((rows[nearest], columns[nearest], distances[nearest]))
        rows, columns, distances = (np.concatenate(parts) for parts in zip(*results))
        query_order = np.argsort(rows, kind="stable")
        return rows[query_order], columns[query_order], distances[query_order]


def _iter_pivot_distances(
    vectors: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice and its squared distances to the pivots and to their median.

    Centring on the median avoids precision loss when all points share a large offset.
    """
    origin = np.median(pivots, axis=0)
    pivots = pivots - origin
    pivot_sq_norms = _squared_norms(pivots)
    for chunk in _pieces(len(vectors), len(pivots)):
        centred = vectors[chunk] - origin
        sq_norms = _squared_norms(centred)[:, None]
        yield chunk, sq_norms + (pivot_sq_norms - 2 * centred @ pivots.T), sq_norms


def _pieces(n_rows: int, n_columns: int) -> Iterator[slice]:
    step = max(16, _MATMUL_PAIRS // n_columns)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=1)
