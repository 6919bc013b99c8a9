"""Remove batch effects from an embedding.

Each point is modelled as the centre of its biological state plus a per-batch shift. State proportions
differ between batches, so the shifts are not simply the batch means. States and shifts are fitted
alternately, as in k-means, from aggregates per batch and state. Only the state centres are collected.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    zip_with,
)

from cytoweave.functions.arrays import zip_named
from cytoweave.functions.arrow import to_matrix
from cytoweave.functions.scalars import NOISE_THRESHOLD, round_to_significant_bits
from cytoweave.operators.joins import look_up
from cytoweave.operators.neighbor_geometry import find_nearest_pivots
from cytoweave.operators.neighbors import sample_pivots
from cytoweave.sources.scratch import materialize, materialize_with_metrics

N_STATES = 32

# Convergence threshold for the relative change in shifts, measured as a sum of squares over all points.
TOLERANCE = 0.01


def correct_batches(
    points: DataFrame, seed: int, n_states: int = N_STATES
) -> DataFrame:
    """Subtract the batch shift from `vec` in stored rows (cell_pos, batch, vec). Rows with a null batch are unchanged."""
    points_with_batch = points.where("batch IS NOT NULL")
    centres = sample_pivots(
        points_with_batch, points_with_batch.count(), n_states, seed
    )
    if not len(centres):
        return points
    points_with_shift = points_with_batch.withColumn(
        "shift", array_repeat(lit(0.0), size("vec"))
    )
    while True:
        centres, shifts, has_converged = _update_centres_and_shifts(
            points_with_shift, centres
        )
        points_with_shift = look_up(points_with_batch, shifts, "batch", "cell_pos")
        if has_converged:
            return points.where("batch IS NULL").unionByName(
                points_with_shift.withColumn("vec", _subtract_batch_shift()).drop(
                    "shift"
                )
            )


def _subtract_batch_shift() -> Column:
    return zip_with("vec", "shift", lambda value, shift: value - shift)


def _update_centres_and_shifts(
    points_with_shift: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, DataFrame, bool]:
    """Run one iteration and return the new centres, the new (batch, shift) rows and a convergence flag."""

    @arrow_udf("int")
    def find_nearest_state(vectors: pa.Array) -> pa.Array:
        return pa.array(find_nearest_pivots(to_matrix(vectors), centres))

    def weighted_mean(value: Column) -> Column:
        return round_to_significant_bits(F.sum(col("n") * value) / F.sum("n"))

    def assemble_vectors(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
        return df.groupBy(key_col).agg(
            sort_array(collect_list(struct("dim", value_col)))[value_col].alias(
                value_col
            )
        )

    assigned = points_with_shift.withColumn(
        "state", find_nearest_state(_subtract_batch_shift())
    )
    exploded = assigned.select(
        "batch",
        "state",
        posexplode(zip_named(value="vec", shift="shift")).alias("dim", "own"),
    )
    grouped = exploded.groupBy("batch", "state", "dim", "own.shift")
    group_stats = materialize(
        grouped.agg(count("*").alias("n"), avg("own.value").alias("mean"))
    )
    state_centres = group_stats.groupBy("state", "dim").agg(
        weighted_mean(col("mean") - col("shift")).alias("centre")
    )
    shifts = group_stats.join(broadcast(state_centres), ["state", "dim"]).groupBy(
        "batch", "dim", col("shift").alias("before")
    )
    shifts, metrics = materialize_with_metrics(
        shifts.agg(
            weighted_mean(col("mean") - col("centre")).alias("shift"),
            F.sum("n").alias("n_points"),
        ),
        change=F.sum(col("n_points") * (col("shift") - col("before")) ** 2),
        size=F.sum(col("n_points") * (col("shift") ** 2 + NOISE_THRESHOLD)),
    )
    new_centres = to_matrix(
        assemble_vectors(state_centres, "state", "centre")
        .toArrow()
        .sort_by("state")["centre"]
    )
    return (
        new_centres,
        assemble_vectors(shifts, "batch", "shift"),
        metrics["change"] <= TOLERANCE * metrics["size"],
    )
