"""Group centres (centroids), nearest-centre assignment, silhouette scores and k-means for embedded cells."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from cytoweave.functions.arrays import squared_distance
from cytoweave.functions.arrow import to_matrix
from cytoweave.functions.scalars import NOISE_THRESHOLD, denoise, or_zero
from cytoweave.operators.joins import look_up
from cytoweave.operators.matching import find_best_match
from cytoweave.session import run_concurrently
from cytoweave.sources.scratch import materialize, materialize_with_metrics

KMEANS_ITERATIONS = 30
KMEANS_PARTITION_ROWS = 50_000
KMEANS_MIN_PARTITIONS = 4

# The cost depends on the initialization, so run several and keep the best.
KMEANS_STARTS = 3

# Refinement converges when reassigning all points to their nearest centre lowers the cost by at most this fraction.
KMEANS_TOLERANCE = 0.002


def compute_group_centres(points: DataFrame, label: str, dimensions: int) -> DataFrame:
    """For each non-null `label`, return its `size`, mean vector `centre` and mean squared distance to it, `spread`."""
    coordinates = [f"vec[{dim}]" for dim in range(dimensions)]
    means, variances = (
        ", ".join(f"{agg_func}({coordinate})" for coordinate in coordinates)
        for agg_func in ("avg", "var_pop")
    )
    return (
        points.where(col(label).isNotNull())
        .groupBy(col(label).alias("label"))
        .agg(
            count("*").alias("size"),
            expr(f"array({means})").alias("centre"),
            expr(
                f"aggregate(array({variances}), 0D, (total, value) -> total + value)"
            ).alias("spread"),
        )
    )


def with_nearest_centre(
    points: DataFrame, centres: DataFrame, dimensions: int
) -> DataFrame:
    """Add the nearest centre's label as `match` and the `distance` to it. Both are null if there are no centres."""
    matched = find_best_match(
        points, centres.select("label", "centre"), dimensions, _squared_distances
    )
    return matched.withColumn("distance", denoise(sqrt("cost"))).drop(
        "cost", "confidence"
    )


def with_silhouette(points: DataFrame, label: str, dimensions: int) -> DataFrame:
    """Return the labelled points with their squared-distance `silhouette` and the nearest other label as `match`.

    A point's mean squared distance to a group is its squared distance to the group's centre plus the
    group's spread, so the result is exact without computing pairwise distances.
    """
    centres = materialize(compute_group_centres(points, label, dimensions))

    def compute_inter_group_distances(
        batch: pa.RecordBatch, page: pa.Table
    ) -> np.ndarray:
        own_group_idx = np.asarray(
            pc.index_in(batch[label], page["label"]).fill_null(-1)
        )
        mean_squared_distances = _squared_distances(batch, page) + np.asarray(
            page["spread"]
        )
        return np.where(
            own_group_idx[:, None] == np.arange(len(page)),
            np.inf,
            mean_squared_distances,
        )

    matched = find_best_match(
        points.where(col(label).isNotNull()),
        centres,
        dimensions,
        compute_inter_group_distances,
    )
    size = col("size")
    inter_distance = col("cost")
    intra_distance = col("within")
    max_distance = greatest(intra_distance, inter_distance)
    is_defined = (
        (size > 1) & inter_distance.isNotNull() & (max_distance >= NOISE_THRESHOLD)
    )
    silhouette = when(
        is_defined, (inter_distance - intra_distance) / max_distance
    ).otherwise(0.0)
    return (
        look_up(matched, centres.withColumnRenamed("label", label), label, "vec")
        .withColumn(
            "within",
            try_divide(
                size * (squared_distance("vec", "centre") + col("spread")), size - 1
            ),
        )
        .select(*points.columns, "match", silhouette.alias("silhouette"))
    )


def with_kmeans_groups(points: DataFrame, n_groups: int, seed: int) -> DataFrame:
    """Add each point's k-means cluster as `group`. The points should be stored or materialized.

    MLlib initializes centres per partition, so the points are first repartitioned deterministically, with a
    partition count that depends only on the row count. The best run is then refined until the cost converges.
    """
    n_points = points.count()
    if n_points < 2 or n_groups < 2:
        return points.withColumn("group", lit(0))
    n_partitions = max(
        KMEANS_MIN_PARTITIONS, math.ceil(n_points / KMEANS_PARTITION_ROWS)
    )
    points_with_features = points.withColumn("features", array_to_vector(col("vec")))
    training_data = points_with_features.repartition(
        n_partitions, "cell_pos"
    ).sortWithinPartitions("cell_pos")

    def fit(run_idx: int) -> KMeansModel:
        kmeans = KMeans(
            k=n_groups,
            seed=seed + run_idx,
            maxIter=KMEANS_ITERATIONS,
            initSteps=4,
            predictionCol="group",
        )
        return kmeans.fit(training_data)

    models = run_concurrently(
        points.sparkSession,
        *[partial(fit, run_idx) for run_idx in range(KMEANS_STARTS)],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _refine_until_converged(
        best_model.transform(points_with_features).drop("features"),
        len(best_model.clusterCenters()[0]),
    )


def _refine_until_converged(assigned: DataFrame, dimensions: int) -> DataFrame:
    while True:
        centres = compute_group_centres(
            assigned.withColumn("group", col("group").cast("string")),
            "group",
            dimensions,
        )
        centres, current_metrics = materialize_with_metrics(
            centres, cost=F.sum(col("size") * col("spread"))
        )
        reassigned = with_nearest_centre(assigned, centres, dimensions).withColumn(
            "group", col("match").cast("int")
        )
        reassigned, new_metrics = materialize_with_metrics(
            reassigned, cost=or_zero(F.sum(col("distance") ** 2))
        )
        if (
            current_metrics["cost"] - new_metrics["cost"]
            <= KMEANS_TOLERANCE * current_metrics["cost"] + NOISE_THRESHOLD
        ):
            return assigned
        assigned = reassigned.drop("match", "distance")


def _squared_distances(batch: pa.RecordBatch, page: pa.Table) -> np.ndarray:
    """Compute squared distances by direct subtraction, so a point on a centre gets 0 and equal centres tie exactly."""
    points = to_matrix(batch["vec"])
    centres = to_matrix(page["centre"])
    return sum(
        np.subtract.outer(point_coords, centre_coords) ** 2
        for point_coords, centre_coords in zip(points.T, centres.T)
    )
