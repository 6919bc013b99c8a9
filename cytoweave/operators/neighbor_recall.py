"""Tune an approximate neighbour search and estimate its recall from a sample of queries.

The sample has a fixed expected size and is compared with all members in one pass. This gives the search
effort needed to find each true neighbour. Half of the sample is used to tune the effort, and the other
half is held out to measure recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count_if, lit, row_number

from cytoweave.functions.arrow import list_lengths, list_values, to_matrix
from cytoweave.functions.scalars import seeded_fraction
from cytoweave.operators.neighbor_geometry import (
    Buckets,
    LocalKnnSearch,
    compute_boundary_distances,
)
from cytoweave.sources.scratch import materialize_with_metrics

SAMPLED_QUERIES = 800

# Tune for this fraction of the allowed misses, so that sampling noise rarely forces a retry.
_SAFETY = 0.6

# Fraction of the miss budget allocated to pruned buckets; the rest goes to pruned patches.
_BUCKET_FRACTION = 1 / 3


@dataclass(frozen=True)
class Effort:
    """Maximum distance to a bucket boundary (`border`) and a patch centroid (`reach`), in multiples of the query radius."""

    border: float
    reach: float

    def raised(self) -> "Effort":
        return (
            Effort(min(1.0, 1.3 * self.border), 1.1 * self.reach)
            if self.border < 1
            else EXHAUSTIVE_EFFORT
        )


EXHAUSTIVE_EFFORT = Effort(1.0, math.inf)
MIN_EFFORT = Effort(0.1, 0.9)


class GroundTruthSample:
    """Exact neighbours for a sample of queries, computed from the queries and members output by the initial pass."""

    def __init__(
        self, initial_results: DataFrame, buckets: Buckets, count: int, seed: int
    ):
        fraction = SAMPLED_QUERIES / max(1, buckets.residents.sum())
        is_sampled = seeded_fraction(seed, lit("recall"), "cell_pos") < fraction
        sample = initial_results.where(~col("is_member") & is_sampled).select(
            "cell_pos", "vec", "bucket", "radius", "found"
        )
        self._queries = sample.toArrow().sort_by("cell_pos").combine_chunks()
        self._listed = _find_exact_neighbors(
            self._queries, initial_results.where("is_member"), count
        )
        self._pivots = buckets.pivots

    def effort_for(self, recall: float) -> Effort:
        """Return the minimum effort that meets `recall` on the even-numbered queries, with a safety margin."""
        ground_truth = self._listed.filter(np.asarray(self._listed["query"]) % 2 == 0)
        if not len(ground_truth):
            return EXHAUSTIVE_EFFORT
        queries = self._queries.take(ground_truth["query"])
        parent_rows = np.repeat(
            np.arange(len(ground_truth)), list_lengths(queries["found"])
        )
        radii = np.asarray(queries["radius"])
        # Neighbours that the initial pass found, or that tie with its farthest result, need no further effort.
        radii = np.where(np.asarray(ground_truth["distance"]) < radii, radii, np.inf)
        radii[
            parent_rows[
                list_values(queries["found"])
                == np.asarray(ground_truth["dst"])[parent_rows]
            ]
        ] = np.inf

        pivots = [
            self._pivots[np.asarray(table["bucket"])]
            for table in (queries, ground_truth)
        ]
        boundary_ratios = (
            compute_boundary_distances(to_matrix(queries["vec"]), *pivots) / radii
        )
        centroid_ratios = np.asarray(ground_truth["to_centre"]) / radii
        max_misses = int(_SAFETY * (1 - recall) * len(ground_truth))
        boundary_limit = np.sort(boundary_ratios)[
            -1 - int(_BUCKET_FRACTION * max_misses)
        ]
        centroid_limit = np.sort(centroid_ratios[boundary_ratios <= boundary_limit])[
            len(ground_truth) - 1 - max_misses
        ]
        return Effort(
            float(np.clip(boundary_limit, MIN_EFFORT.border, 1)),
            max(float(centroid_limit), MIN_EFFORT.reach),
        )

    def measure(self, neighbors: DataFrame) -> tuple[DataFrame, float | None]:
        """Materialise `neighbors` and measure recall on the odd-numbered queries (None if they have no neighbours).

        A result counts as a hit if it is no farther than its query's farthest true neighbour.
        """
        ground_truth = self._listed.filter(np.asarray(self._listed["query"]) % 2 == 1)
        max_distances = ground_truth.group_by("query").aggregate([("distance", "max")])
        limits = pa.table(
            {
                "src": self._queries["cell_pos"].take(max_distances["query"]),
                "limit": max_distances["distance_max"],
            }
        )
        with_limits = neighbors.join(
            broadcast(neighbors.sparkSession.createDataFrame(limits)), "src", "left"
        )
        materialized, metrics = materialize_with_metrics(
            with_limits, n_right=count_if(col("distance") <= col("limit"))
        )
        return materialized.drop("limit"), (
            metrics["n_right"] / len(ground_truth) if len(ground_truth) else None
        )


def _find_exact_neighbors(
    queries: pa.Table, members: DataFrame, count: int
) -> pa.Table:
    """Return exact neighbours (query, dst, distance, bucket, to_centre); `to_centre` is the query's distance to dst's patch centroid."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, columns, distances = LocalKnnSearch(queries, batch, count).among_all()
            neighbors = batch.take(columns)
            to_centre = np.zeros(len(rows))
            if (in_patch := list_lengths(neighbors["centre"]) > 0).any():
                offsets = to_matrix(queries["vec"])[rows[in_patch]] - to_matrix(
                    neighbors["centre"].filter(in_patch)
                )
                to_centre[in_patch] = np.linalg.norm(offsets, axis=1)
            pairs = {"query": rows, "dst": neighbors["cell_pos"], "distance": distances}
            yield pa.record_batch(
                pairs | {"bucket": neighbors["bucket"], "to_centre": to_centre}
            )

    schema = "query bigint, dst bigint, distance double, bucket int, to_centre double"
    candidates = members.select("cell_pos", "vec", "bucket", "centre").mapInArrow(
        search_partition, schema
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "dst"))
    return candidates.withColumn("rank", rank).where(col("rank") <= count).toArrow()
