"""Normalization, cosine similarity and clustering helpers for unit vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from cohortmill.llm.arrays import flatten_lists

KMEANS_ITERATIONS = 8
VALUES_PER_STEP = 1 << 20


def normalize_vectors(embeddings: pa.ChunkedArray) -> np.ndarray:
    """Return L2-normalized float64 rows. The vectors must be finite, non-zero and of equal dimension."""
    vectors = (
        flatten_lists(embeddings)[0]
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def paired_cosines(
    points: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each given pair of rows, in batches to bound memory use."""
    result = np.empty(len(left), points.dtype)
    batch_size = max(VALUES_PER_STEP // points.shape[1], 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        result[batch] = np.einsum("ij,ij->i", points[left[batch]], points[right[batch]])
    return result


def fit_centroids(
    points: np.ndarray, n_centroids: int, min_distance: float
) -> np.ndarray:
    """Fit spherical k-means. Drop centroids within `min_distance` of an earlier one to keep tight clusters intact."""
    centroids = points[np.random.default_rng(0).permutation(len(points))[:n_centroids]]
    for _ in range(KMEANS_ITERATIONS):
        centroids = _drop_close_centroids(centroids, min_distance)
        is_member = np.arange(len(centroids))[:, None] == (points @ centroids.T).argmax(
            axis=1
        )
        sums = is_member.astype(points.dtype) @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return _drop_close_centroids(centroids, min_distance)


def _drop_close_centroids(centroids: np.ndarray, min_distance: float) -> np.ndarray:
    too_close = centroids @ centroids.T >= 1 - min_distance**2 / 2
    return centroids[~np.tril(too_close, -1).any(axis=1)]
