"""Euclidean nearest-neighbour search, either exact or approximate with a target recall.

Pivots fitted on a small sample partition the indexed points (members) into buckets. An initial pass searches
each query's home bucket to get an upper bound on its neighbour distances. An exact search then probes every
bucket that cannot be pruned at that radius. In high dimensions, that covers most of the query's own population.

An approximate search uses a two-level index. Tasks cluster each bucket into small patches, and a query probes
only nearby patches in nearby buckets. The distance thresholds are tuned on the exact neighbours of a sample
of queries (see `neighbor_recall`), so the cost per query grows far more slowly than the data size.

Nearby buckets form a bucket group (the `district` column). A query is shuffled once per group, not once per probed bucket.

Work per task is bounded for both members and queries: buckets with many members are split into slices,
bucket groups with many queries are replicated across shards, and duplicate member vectors are capped at
the number that could appear in a neighbour list.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from cytoweave.arguments import require_number
from cytoweave.functions.arrays import literal_array, zip_named
from cytoweave.functions.arrow import (
    split_dense_batches,
    split_batches_by_key,
    list_lengths,
    list_values,
    build_output_schema,
    to_lists,
    to_matrix,
    to_vectors,
)
from cytoweave.functions.scalars import hash_bucket, seeded_fraction
from cytoweave.functions.segments import run_starts
from cytoweave.operators.neighbor_geometry import (
    Buckets,
    LocalKnnSearch,
    Patches,
    split_by_bucket_group,
    assign_bucket_groups,
    fit_pivots,
    find_nearest_pivots,
    find_candidate_buckets,
)
from cytoweave.operators.neighbor_recall import (
    EXHAUSTIVE_EFFORT,
    Effort,
    GroundTruthSample,
)
from cytoweave.sources.scratch import materialize

NEIGHBOR_LIST_SCHEMA = "src bigint, dst bigint, distance double"

# Caps the size of the pivot training sample. Beyond four billion points, buckets get more patches instead.
MAX_PIVOTS = 16_384
SAMPLE_PER_PIVOT = 32

# In the initial pass, a task handles about this many members and as many queries. Probes from other buckets already
# have a radius and are much cheaper, so a probe task holds a bucket group several slices in size and takes more queries.
SLICE_ROWS = 32_768
SLICES_PER_BUCKET_GROUP = 4
VISITORS_PER_MEMBER = 2

# Small inputs are still spread over about this many bucket groups to maintain parallelism.
LEAST_DISTRICTS = 32

# Members scanned in the initial pass of an approximate search. Slices up to this size are not split into patches.
FIRST_LOOK = 512

# Number of temporary values needed to route a query to one bucket.
_VALUES_PER_PROBE = 8

_POINT_COLUMNS = ["cell_pos", "vec", "bucket", "slice", "is_member"]
_SEARCH_PARTITION_KEYS = ["district", "slice", "shard"]


@dataclass(frozen=True, eq=False)
class SearchResult:
    """Neighbour rows (src, dst, distance, rank), plus metrics for an approximate search.

    Candidates are the points that a query was compared with. Selecting them takes one additional
    comparison per pivot, and one per patch of each probed bucket.
    """

    lists: DataFrame
    recall: float | None = 1.0
    candidates_per_query: float | None = None


def find_nearest_neighbors(
    queries: DataFrame, candidates: DataFrame, count: int, **options: float
) -> DataFrame:
    """Run `search_neighbors` and return only the neighbour rows."""
    return search_neighbors(queries, candidates, count, **options).lists


def search_neighbors(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    *,
    recall: float = 1.0,
    seed: int = 0,
    slice_rows: int = SLICE_ROWS,
) -> SearchResult:
    """Find each query's `count` nearest candidates, excluding itself.

    Both inputs must be stored or materialised rows (cell_pos, vec); ties are broken by ascending cell_pos.
    Queries may include a `radius` column that sets the maximum neighbour distance.

    The search is exact when `recall` is 1. Otherwise, `recall` is the target fraction of true neighbours. It is
    measured on held-out sample queries, and the search is retried with more effort until the target is met.
    """
    require_number("recall", recall, 0.5, 1)
    pivots = _choose_pivots(candidates, seed)
    if not len(pivots) or not count:
        return SearchResult(
            queries.sparkSession.createDataFrame(
                [], f"{NEIGHBOR_LIST_SCHEMA}, rank int"
            )
        )
    bucketed = materialize(
        _place(queries, _drop_excess_duplicates(candidates, count), pivots)
    )
    buckets, group_ids = _compute_bucket_stats(bucketed, pivots, slice_rows)
    bucketed = bucketed.withColumn(
        "slice", hash_bucket(_lookup_by_bucket(buckets.slices), "cell_pos")
    ).drop("to_pivot")
    comparison_counter = queries.sparkSession.sparkContext.accumulator(0)
    n_initial = math.inf if recall == 1 else max(FIRST_LOOK, 4 * count)
    initial_results = materialize(
        _search_home_slices(
            bucketed, buckets, count, n_initial, slice_rows, comparison_counter
        )
    )

    def run_search(effort: Effort) -> DataFrame:
        initial_neighbors = initial_results.select(
            col("cell_pos").alias("src"),
            inline(zip_named(dst="found", distance="distances")),
        )
        shard_rows = slice_rows * SLICES_PER_BUCKET_GROUP * VISITORS_PER_MEMBER
        probed_neighbors = _probe_candidate_buckets(
            initial_results,
            buckets,
            group_ids,
            count,
            n_initial,
            effort,
            shard_rows,
            comparison_counter,
        )
        return keep_nearest(initial_neighbors.union(probed_neighbors), count)

    if recall == 1:
        return SearchResult(run_search(EXHAUSTIVE_EFFORT))
    sample = GroundTruthSample(initial_results, buckets, count, seed)
    effort = sample.effort_for(recall)
    while True:
        neighbors, measured_recall = sample.measure(run_search(effort))
        if measured_recall is None or measured_recall >= recall:
            return SearchResult(
                neighbors,
                measured_recall,
                comparison_counter.value / max(1, int(buckets.residents.sum())),
            )
        effort = effort.raised()


def keep_nearest(neighbors: DataFrame, count: int) -> DataFrame:
    """Keep the `count` nearest rows per `src` and add a 1-based `rank`. Spark applies the limit before the shuffle."""
    nearest_first = Window.partitionBy("src").orderBy("distance", "dst")
    return neighbors.withColumn("rank", row_number().over(nearest_first)).where(
        col("rank") <= count
    )


def _choose_pivots(points: DataFrame, seed: int) -> np.ndarray:
    """Fit pivots, scaling their number with the square root of the point count to balance routing and search costs."""
    n_points = points.count()
    return sample_pivots(
        points, n_points, min(MAX_PIVOTS, math.ceil(math.sqrt(n_points) / 4)), seed
    )


def sample_pivots(
    points: DataFrame, n_points: int, n_pivots: int, seed: int
) -> np.ndarray:
    """Fit up to `n_pivots` k-means centroids on a seeded sample whose expected size depends only on `n_pivots`."""
    if not n_points:
        return np.empty((0, 0))
    with_random_key = points.select(
        seeded_fraction(seed, "cell_pos").alias("draw"), "vec"
    )
    sample = (
        with_random_key.where(col("draw") < n_pivots * SAMPLE_PER_PIVOT / n_points)
        .toArrow()
        .sort_by("draw")
    )
    return fit_pivots(to_matrix(sample["vec"]), n_pivots)


def _drop_excess_duplicates(points: DataFrame, count: int) -> DataFrame:
    """Keep the first count + 1 copies of each vector. Ties are broken by cell_pos, so later copies are never returned."""
    duplicate_rank = row_number().over(
        Window.partitionBy(xxhash64("vec"), "vec").orderBy("cell_pos")
    )
    return points.select("cell_pos", "vec", duplicate_rank.alias("copy_no")).where(
        col("copy_no") <= count + 1
    )


def _place(queries: DataFrame, members: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Union queries and members, and assign each point to the `bucket` of its nearest pivot."""
    radius = col("radius") if "radius" in queries.columns else lit(math.inf)
    points = queries.select(
        "cell_pos", "vec", radius.alias("radius"), lit(False).alias("is_member")
    ).union(members.select("cell_pos", "vec", lit(0.0), lit(True)))

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vec"])
            nearest = find_nearest_pivots(vectors, pivots)
            to_pivot = np.linalg.norm(vectors - pivots[nearest], axis=1)
            yield batch.append_column("bucket", pa.array(nearest)).append_column(
                "to_pivot", pa.array(to_pivot)
            )

    return points.mapInArrow(
        assign_buckets,
        build_output_schema(points, points.columns, "bucket int, to_pivot double"),
    )


def _compute_bucket_stats(
    bucketed: DataFrame, pivots: np.ndarray, slice_rows: int
) -> tuple[Buckets, np.ndarray]:
    """Return bucket statistics and each bucket's group ID. A bucket with multiple slices gets its own group."""
    is_member = col("is_member")
    stats = bucketed.groupBy("bucket").agg(
        F.max(when(is_member, col("to_pivot")).otherwise(-math.inf)).alias("extents"),
        greatest(ceil(count_if(is_member) / slice_rows), lit(1)).alias("slices"),
        count_if(~is_member).alias("residents"),
        count_if(is_member).alias("size"),
    )
    table = stats.toArrow()
    buckets = Buckets(
        pivots,
        np.full(len(pivots), -math.inf),
        np.ones(len(pivots), int),
        np.zeros(len(pivots)),
    )
    for name in ("extents", "slices", "residents"):
        getattr(buckets, name)[np.asarray(table["bucket"])] = table[name]
    sizes = np.bincount(
        np.asarray(table["bucket"]), np.asarray(table["size"]), len(pivots)
    )
    capacity = min(SLICES_PER_BUCKET_GROUP * slice_rows, sizes.sum() / LEAST_DISTRICTS)
    return buckets, assign_bucket_groups(
        pivots, np.where(buckets.slices > 1, math.inf, sizes), capacity
    )


def _search_home_slices(
    bucketed: DataFrame,
    buckets: Buckets,
    count: int,
    n_initial: float,
    shard_rows: int,
    comparison_counter: Accumulator,
) -> DataFrame:
    """Search `n_initial` members of each query's home slice, adding its neighbours (`found`) and updating its `radius`.

    Members are also returned. Every point gets a `patch` (-1 if the slice has no patches), and members also get its `centre`.
    """

    def search_slice(group: pa.Table) -> pa.Table:
        queries, members = _split_queries_and_members(group)
        knn = LocalKnnSearch(queries, members, count)
        if len(members) > n_initial:
            patches = Patches.learn(to_matrix(members["vec"]))
            home_patches = find_nearest_pivots(
                to_matrix(queries["vec"]), patches.centres
            ).astype(int)
            member_patches = patches.numbers
            centres = patches.centres[patches.numbers]
            rows, columns, distances = knn.among_nearby(
                patches, home_patches, n_initial
            )
        else:
            home_patches = np.full(len(queries), -1)
            member_patches = np.full(len(members), -1)
            centres = np.empty((len(members), 0))
            rows, columns, distances = knn.among_all()
        comparison_counter.add(knn.n_compared)

        lengths = np.bincount(rows, minlength=len(queries))
        is_full = lengths == count
        radii = queries["radius"].to_numpy().copy()
        radii[is_full] = distances[np.cumsum(lengths)[is_full] - 1]
        neighbor_ids = to_lists(lengths, np.asarray(members["cell_pos"])[columns])
        query_table = _with_point_columns(
            queries,
            radius=radii,
            found=neighbor_ids,
            distances=to_lists(lengths, distances),
            patch=home_patches,
        )
        member_table = _with_point_columns(
            members, patch=member_patches, centre=to_vectors(centres)
        )
        # Members and patches are replicated across shards, so emit them only from shard 0.
        output_members = (
            member_table if group["shard"][0].as_py() == 0 else member_table[:0]
        )
        return pa.concat_tables(
            [query_table, output_members], promote_options="default"
        )

    extra_fields = "radius double, found array<bigint>, distances array<double>, patch bigint, centre array<double>"
    shards = buckets.residents / buckets.slices / shard_rows
    sharded = _assign_shards(
        bucketed.where("is_member"), bucketed.where("NOT is_member"), shards
    )
    return sharded.groupBy("bucket", "slice", "shard").applyInArrow(
        search_slice, build_output_schema(bucketed, _POINT_COLUMNS, extra_fields)
    )


def _probe_candidate_buckets(
    initial_results: DataFrame,
    buckets: Buckets,
    group_ids: np.ndarray,
    count: int,
    n_initial: float,
    effort: Effort,
    shard_rows: int,
    comparison_counter: Accumulator,
) -> DataFrame:
    """Return neighbours (src, dst, distance) among in-range members that the initial pass did not search."""

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_dense_batches(
            batches, _VALUES_PER_PROBE * len(buckets.pivots)
        ):
            vectors, radii, home_buckets = (
                to_matrix(batch["vec"]),
                np.asarray(batch["radius"]),
                np.asarray(batch["bucket"]),
            )
            probe_lists = [
                find_candidate_buckets(
                    vectors[rows],
                    radii[rows],
                    home_buckets[rows[0]],
                    buckets,
                    effort.border,
                )
                for rows in np.split(
                    np.arange(len(home_buckets)), run_starts(home_buckets)[1:]
                )
            ]
            yield batch.append_column(
                "trips", split_by_bucket_group(pa.concat_arrays(probe_lists), group_ids)
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_batch, member_batch in _iter_query_member_batches(batches):
            knn = LocalKnnSearch(query_batch, member_batch, count)
            member_patches = np.asarray(member_batch["patch"])
            if len(member_batch) > n_initial:
                patches = Patches(to_matrix(member_batch["vec"]), member_patches)
                home_patches = np.asarray(query_batch["patch"])
                rows, columns, distances = knn.among_reached(
                    patches, home_patches, n_initial, effort.reach
                )
            else:
                rows, columns, distances = knn.among_all()
            comparison_counter.add(knn.n_compared)
            pairs = {
                "src": query_batch["cell_pos"].take(rows),
                "dst": member_batch["cell_pos"].take(columns),
            }
            yield pa.record_batch(pairs | {"distance": distances})

    members = initial_results.where("is_member").select(
        *_POINT_COLUMNS, "radius", "patch"
    )
    queries = initial_results.where("NOT is_member").select(*members.columns)
    routed = queries.mapInArrow(
        route_queries,
        build_output_schema(queries, queries.columns, "trips array<array<int>>"),
    )
    group_probes = routed.withColumnsRenamed({"bucket": "home", "slice": "home_slice"})
    group_probes = group_probes.withColumn("to_visit", explode("trips")).withColumn(
        "bucket", col("to_visit")[0]
    )
    queries_per_group = np.zeros(len(buckets.pivots))
    if buckets.residents.sum() > shard_rows:
        group_counts = (
            group_probes.groupBy(_lookup_by_bucket(group_ids).alias("district"))
            .count()
            .toArrow()
        )
        queries_per_group[np.asarray(group_counts["district"])] = group_counts["count"]
    slice_probes = group_probes.withColumn(
        "slice", _explode_range(_lookup_by_bucket(buckets.slices))
    )
    home_bucket = when(col("slice") == col("home_slice"), col("home")).otherwise(-1)
    slice_probes = slice_probes.select(
        *members.columns, "to_visit", home_bucket.alias("home")
    )
    sharded = _assign_shards(
        members, slice_probes, queries_per_group[group_ids] / shard_rows
    ).withColumn("district", _lookup_by_bucket(group_ids))
    members_first = sharded.repartition(*_SEARCH_PARTITION_KEYS).sortWithinPartitions(
        *_SEARCH_PARTITION_KEYS, desc("is_member"), "home", "bucket"
    )
    return members_first.mapInArrow(search_partition, NEIGHBOR_LIST_SCHEMA)


def _iter_query_member_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield per-bucket (queries, members) batches from rows sorted by partition key with members first.

    Only members are buffered. Queries are streamed batch by batch, and have a `patch` only in their `home` bucket.
    """
    runs = (
        run
        for batch in batches
        for run in split_batches_by_key(
            batch,
            *[np.asarray(batch[k]) for k in (*_SEARCH_PARTITION_KEYS, "is_member")],
        )
    )
    for _, key_group in groupby(
        runs, lambda run: [run[name][0].as_py() for name in _SEARCH_PARTITION_KEYS]
    ):
        members = {}
        for is_member, rows in groupby(
            key_group, lambda run: run["is_member"][0].as_py()
        ):
            if is_member:
                members = dict(_iter_members_by_bucket(rows))
            else:
                yield from (
                    (queries, members[bucket])
                    for bucket, queries in _iter_queries_by_bucket(rows)
                    if bucket in members
                )


def _iter_members_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    runs = (
        run
        for batch in batches
        for run in split_batches_by_key(batch, np.asarray(batch["bucket"]))
    )
    for bucket, bucket_runs in groupby(runs, lambda run: run["bucket"][0].as_py()):
        yield bucket, pa.Table.from_batches(list(bucket_runs)).sort_by(
            "cell_pos"
        ).combine_chunks().to_batches()[0]


def _iter_queries_by_bucket(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield queries by probed bucket, skipping home slices without patches, which the initial pass searched in full."""
    for batch in batches:
        query_rows = np.repeat(np.arange(len(batch)), list_lengths(batch["to_visit"]))
        target_buckets = list_values(batch["to_visit"])
        points = batch.select(["cell_pos", "vec", "radius"])
        is_other_slice = np.asarray(batch["home"])[query_rows] != target_buckets
        patches = np.where(is_other_slice, -1, np.asarray(batch["patch"])[query_rows])
        needs_probe = is_other_slice | (patches >= 0)
        for bucket in np.unique(target_buckets[needs_probe]):
            mask = needs_probe & (target_buckets == bucket)
            yield int(bucket), points.take(query_rows[mask]).append_column(
                "patch", pa.array(patches[mask])
            )


def _split_queries_and_members(group: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a group into queries and members, sorted so that row order is deterministic after the shuffle."""
    group = group.sort_by("cell_pos")
    return group.filter(pc.invert(group["is_member"])), group.filter(group["is_member"])


def _with_point_columns(points: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    return pa.table({name: points[name] for name in _POINT_COLUMNS} | columns)


def _assign_shards(
    members: DataFrame, queries: DataFrame, shards: np.ndarray
) -> DataFrame:
    """Salt each query with one `shard` and replicate members to all shards, given the shard count per bucket."""
    n_shards = _lookup_by_bucket(np.maximum(np.ceil(shards), 1).astype(int))
    replicated_members = members.withColumn("shard", _explode_range(n_shards))
    salted_queries = queries.withColumn(
        "shard", hash_bucket(n_shards, lit("shard"), "cell_pos")
    )
    return replicated_members.unionByName(salted_queries, allowMissingColumns=True)


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return literal_array(values, "int")[col("bucket")]


def _explode_range(stop: Column) -> Column:
    return explode(sequence(lit(0), stop - 1))
