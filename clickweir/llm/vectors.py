"""Shared helpers for the vector indexes: vector validation, training samples and k-means."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.llm.arrays import to_matrix, iter_slices
from clickweir.llm.sampling import bounded_sample

SAMPLE_ROWS = 16_384
# Maximum number of entries of a product or distance matrix held in memory at once.
MAX_MATRIX_CELLS = 1 << 20
KMEANS_ITERATIONS = 8


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def sample_matrix(vectors_df: DataFrame, width: int, max_rows: int) -> np.ndarray:
    """Sample at most ``max_rows`` of ``vectors_df`` (``id``, ``vector``) into a matrix, independent of partitioning."""
    sample = (
        bounded_sample(vectors_df.select("id", "vector"), "id", max_rows)
        .toArrow()
        .sort_by("id")
    )
    return to_matrix(sample["vector"], width)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        np.square(points).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + np.square(centroids).sum(axis=1)
    )


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = iter_slices(len(points), MAX_MATRIX_CELLS // len(centroids))
    return np.concatenate(
        [
            squared_distances(points[batch], centroids).argmin(axis=1)
            for batch in batches
        ]
    )


def fit_kmeans(points: np.ndarray, count: int) -> np.ndarray:
    """Fit at most ``count`` centroids with Lloyd's algorithm, dropping empty clusters. Requires at least one point."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:count]]
    for _ in range(KMEANS_ITERATIONS):
        _, assignments, cluster_sizes = np.unique(
            nearest_centroids(points, centroids),
            return_inverse=True,
            return_counts=True,
        )
        centroids = np.zeros((len(cluster_sizes), points.shape[1]))
        np.add.at(centroids, assignments, points)
        centroids /= cluster_sizes[:, None]
    return centroids
