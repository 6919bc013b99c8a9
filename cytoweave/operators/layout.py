"""Landmark-based 2D layout for any number of embedded cells.

A bounded number of k-means centroids are laid out by t-SNE (van der Maaten and Hinton 2008). Each cell's
position is then interpolated from its nearest landmarks, in one pass and without a shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cytoweave.functions.arrow import to_matrix, to_vectors
from cytoweave.operators.neighbors import sample_pivots

MAX_LANDMARKS = 512
POINTS_PER_LANDMARK = 4

# Number of landmarks used to interpolate each cell, and the inverse distance weighting exponent.
NEAREST_LANDMARKS, FALLOFF = 5, 8

# Affinity between landmarks decays by a factor of e over this many neighbour ranks.
_AFFINITY_RANKS = 4

# Gradient descent settings. Early exaggeration applies for the first quarter of the steps so that clusters form.
_STEPS, _EXAGGERATION, _MOMENTUM = 300, 4, 0.8


def with_layout_coordinates(points: DataFrame, seed: int) -> DataFrame:
    """Replace `vec` with 2D layout coordinates in a materialized (cell_pos, vec) table."""
    n_points = points.count()
    if not n_points:
        return points
    n_landmarks = min(
        MAX_LANDMARKS, NEAREST_LANDMARKS + n_points // POINTS_PER_LANDMARK
    )
    landmarks = sample_pivots(points, n_points, n_landmarks, seed)
    origin = np.median(landmarks, axis=0)
    positions = _embed_landmarks(landmarks - origin)

    @arrow_udf("array<double>")
    def interpolate_positions(vectors: pa.Array) -> pa.Array:
        sq_dists = (
            _squared_distances(to_matrix(vectors) - origin, landmarks - origin)
            + np.finfo(float).tiny
        )
        nearest = np.argpartition(
            sq_dists, min(NEAREST_LANDMARKS, len(landmarks)) - 1, axis=1
        )[:, :NEAREST_LANDMARKS]
        sq_dists = np.take_along_axis(sq_dists, nearest, axis=1)
        weights = (sq_dists.min(axis=1, keepdims=True) / sq_dists) ** (FALLOFF / 2)
        return to_vectors(
            np.einsum(
                "ij,ijk->ik",
                weights / weights.sum(axis=1, keepdims=True),
                positions[nearest],
            )
        )

    return points.withColumn("vec", interpolate_positions("vec"))


def _embed_landmarks(landmarks: np.ndarray) -> np.ndarray:
    """Run t-SNE by gradient descent with momentum, starting from the top two SVD axes of the norm-clipped landmarks."""
    n = len(landmarks)
    norms = np.linalg.norm(landmarks, axis=1)
    if n < 2:
        return np.zeros((n, 2))
    off_diagonal = 1 - np.eye(n)
    affinities = off_diagonal * np.exp(
        -_squared_distances(landmarks, landmarks).argsort().argsort() / _AFFINITY_RANKS
    )
    affinities = (affinities + affinities.T) / (2 * affinities.sum())
    clipped = np.pad(
        landmarks / np.maximum(norms, np.median(norms))[:, None], [(0, 0), (0, 1)]
    )
    positions = 0.01 * clipped @ np.linalg.svd(clipped, full_matrices=False).Vh[:2].T
    velocity = 0.0
    for step in range(_STEPS):
        t_kernel = off_diagonal / (1 + _squared_distances(positions, positions))
        forces = (
            affinities
            - t_kernel / (t_kernel.sum() * (_EXAGGERATION if 4 * step < _STEPS else 1))
        ) * t_kernel
        velocity = _MOMENTUM * velocity + n * (
            forces @ positions - forces.sum(axis=1, keepdims=True) * positions
        )
        positions = positions + velocity
    return positions


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T,
        0.0,
    )
