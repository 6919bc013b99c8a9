"""Convert directed neighbour distance lists into undirected edge weights.

Both kernels adapt their bandwidth to each cell's neighbour list. Typical lists are collected into one
row each. A stored graph may also contain lists too long for one row; those are processed with aggregations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cytoweave.functions.arrays import zip_named
from cytoweave.functions.arrow import list_lengths, list_values, to_lists
from cytoweave.functions.scalars import or_zero
from cytoweave.operators.edges import group_by_node_pair, with_endpoint_attributes
from cytoweave.operators.joins import SkewJoiner, look_up, with_join_hint
from cytoweave.operators.ordering import compute_order_statistics
from cytoweave.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Maximum length of a neighbour list that is collected into a single row.
ROW_LIMIT = 10_000

# Minimum bandwidth of the fuzzy kernel, as a fraction of the mean distance.
MIN_KERNEL_WIDTH = 1e-3

NEWTON_STEPS = 100
_NOT_CONVERGED_MESSAGE = f"a kernel width has not settled after {NEWTON_STEPS} steps"
_CONVERGENCE_TOLERANCE = 1e-11


def compute_fuzzy_weights(
    lists: DataFrame, longest: int | None = None, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Compute edges (src, dst, weight) using UMAP's fuzzy union (McInnes, Healy and Melville 2018).

    A neighbour's membership is exp(-rate * gap), where gap is its distance beyond the smallest positive
    distance, and the rate makes a list's memberships sum to log2(length + 1). Memberships a and b of
    the two directions give the weight a + b - ab. Pass the maximum list length as `longest`, if known,
    to avoid an unnecessary scan for oversized lists.
    """
    short_lists, long_lists = _split_by_length(lists, longest, row_limit)
    memberships = _compute_memberships_by_row(short_lists)
    if long_lists is not None:
        memberships = memberships.unionByName(
            _compute_memberships_by_aggregation(long_lists)
        )
    max_membership = F.max("membership")
    min_membership = when(count("*") > 1, F.min("membership")).otherwise(0.0)
    return group_by_node_pair(memberships).agg(
        (max_membership + min_membership * (1 - max_membership)).alias("weight")
    )


def compute_gaussian_weights(
    lists: DataFrame, longest: int | None = None, row_limit: int = ROW_LIMIT
) -> DataFrame:
    """Compute edges (src, dst, weight) using the adaptive Gaussian kernel of Haghverdi et al. 2016.

    A cell's squared bandwidth is the median of its squared neighbour distances, including a self-distance of 0.
    """
    short_lists, long_lists = _split_by_length(lists, longest, row_limit)
    sq_distance = col("distance") * col("distance")
    sq_distance_lists = short_lists.groupBy("src").agg(
        sort_array(array_append(collect_list(sq_distance), 0.0)).alias("squares")
    )
    median_expr = "(squares[(size(squares) - 1) div 2] + squares[size(squares) div 2]) / 2 AS median"
    sq_bandwidths = sq_distance_lists.selectExpr("src", median_expr)
    if long_lists is not None:
        self_loops = (
            long_lists.select("src")
            .distinct()
            .select("src", col("src").alias("dst"), lit(0.0).alias("square"))
        )
        entries = long_lists.select("src", "dst", sq_distance.alias("square")).union(
            self_loops
        )
        sq_bandwidths = sq_bandwidths.union(
            compute_order_statistics(entries, ["src"], "square", "dst").select(
                "src", "median"
            )
        )

    pairs = group_by_node_pair(
        short_lists if long_lists is None else short_lists.union(long_lists)
    ).agg(F.min("distance").alias("distance"))
    src_median = or_zero("src_median")
    dst_median = or_zero("dst_median")
    kernel = sqrt(
        2 * sqrt(src_median) * sqrt(dst_median) / (src_median + dst_median)
    ) * exp(-sq_distance / (src_median + dst_median))
    weight = (
        when(src_median + dst_median > 0, least(kernel, lit(1.0)))
        .when(col("distance") == 0, 1.0)
        .otherwise(0.0)
    )
    return with_endpoint_attributes(
        pairs, sq_bandwidths, "src", "median", how="left"
    ).select("src", "dst", weight.alias("weight"))


WEIGHT_FUNCTIONS = {"umap": compute_fuzzy_weights, "gauss": compute_gaussian_weights}


def _split_by_length(
    lists: DataFrame, longest: int | None, row_limit: int
) -> tuple[DataFrame, DataFrame | None]:
    lists = lists.select("src", "dst", "distance")
    if longest is not None and longest <= row_limit:
        return lists, None
    lists = materialize(lists)
    skewed_keys, n_skewed_keys = materialize_with_count(
        lists.groupBy("src").count().where(col("count") > row_limit)
    )
    if not n_skewed_keys:
        return lists, None
    skewed_keys = with_join_hint(skewed_keys, n_skewed_keys)
    return lists.join(skewed_keys, "src", "left_anti"), materialize(
        lists.join(skewed_keys, "src", "left_semi")
    )


def _compute_memberships_by_row(lists: DataFrame) -> DataFrame:
    rows = lists.groupBy("src").agg(
        sort_array(collect_list(struct("distance", "dst"))).alias("listed")
    )
    membership_udf = arrow_udf(_solve_memberships, "array<double>")
    return rows.select(
        "src",
        inline(
            zip_named(dst="listed.dst", membership=membership_udf("listed.distance"))
        ),
    )


def _solve_memberships(lists: pa.Array) -> pa.Array:
    """Compute memberships for a batch of non-empty distance lists using a vectorized Newton's method.

    Neighbours with a zero gap contribute 1 at any rate, so the others must sum to the remainder (the
    target). The log of their sum is convex and decreasing in the rate, so steps from 0 never overshoot the root.
    """
    distances = list_values(lists)
    lengths = list_lengths(lists)
    offsets = np.cumsum(lengths) - lengths
    nearest = np.minimum.reduceat(np.where(distances > 0, distances, np.inf), offsets)
    gaps = np.maximum(distances - nearest.repeat(lengths), 0.0)
    targets = np.log2(lengths + 1) - np.add.reduceat(gaps == 0, offsets)
    distance_sums = np.add.reduceat(distances, offsets)
    max_rates = (lengths + 1) / (
        MIN_KERNEL_WIDTH * np.where(distance_sums > 0, distance_sums, 1.0)
    )

    unconverged = targets >= _CONVERGENCE_TOLERANCE
    rates = np.where(unconverged, 0.0, max_rates)
    for _ in range(NEWTON_STEPS):
        if not unconverged.any():
            break
        terms = np.exp(-rates.repeat(lengths) * gaps) * (gaps > 0)
        membership_sum, slope = (
            np.add.reduceat(values, offsets)[unconverged]
            for values in (terms, terms * gaps)
        )
        prev_rates = rates[unconverged]
        steps = np.log(membership_sum / targets[unconverged]) * membership_sum / slope
        rates[unconverged] = np.minimum(prev_rates + steps, max_rates[unconverged])
        unconverged[unconverged] = (
            rates[unconverged] - prev_rates > _CONVERGENCE_TOLERANCE * prev_rates
        )
    if unconverged.any():
        raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
    return to_lists(lengths, np.exp(-rates.repeat(lengths) * gaps))


def _compute_memberships_by_aggregation(lists: DataFrame) -> DataFrame:
    """Run the `_solve_memberships` algorithm on lists of any length, with one aggregation per Newton step."""
    distance = col("distance")
    gap = col("gap")
    rate = col("rate")
    unconverged = col("is_open")
    nearest = lists.groupBy("src").agg(
        or_zero(F.min(when(distance > 0, distance))).alias("nearest")
    )
    gap_expr = greatest(distance - col("nearest"), lit(0.0))
    gaps = materialize(
        look_up(lists, nearest, "src", "dst").withColumn("gap", gap_expr)
    )
    src_joiner = SkewJoiner(gaps, "src", "dst")
    rates = gaps.groupBy("src").agg(
        (log2(count("*") + 1) - count_if(gap == 0)).alias("target"),
        or_zero(try_divide(count("*") + 1, MIN_KERNEL_WIDTH * F.sum(distance))).alias(
            "top_rate"
        ),
    )
    rates = rates.withColumn("is_open", col("target") >= _CONVERGENCE_TOLERANCE)
    rates = rates.withColumn("rate", when(unconverged, 0.0).otherwise(col("top_rate")))

    membership = exp(-rate * gap)
    membership_sum = F.sum(when(gap > 0, membership))
    slope = F.sum(gap * membership)
    next_rate = when(
        unconverged,
        least(
            rate + log(membership_sum / col("target")) * membership_sum / slope,
            "top_rate",
        ),
    ).otherwise(rate)
    for _ in range(NEWTON_STEPS):
        rates, metrics = materialize_with_metrics(
            rates, any_open=bool_or(unconverged), n_lists=count("*")
        )
        gaps_with_rates = src_joiner.look_up(rates, metrics["n_lists"])
        if not metrics["any_open"]:
            return gaps_with_rates.select("src", "dst", membership.alias("membership"))
        updated_rates = gaps_with_rates.groupBy(*rates.columns).agg(
            next_rate.alias("raised")
        )
        still_unconverged = col("raised") - rate > _CONVERGENCE_TOLERANCE * rate
        rates = updated_rates.withColumns(
            {"is_open": still_unconverged, "rate": col("raised")}
        ).drop("raised")
    raise ArithmeticError(_NOT_CONVERGED_MESSAGE)
