"""Per-shard proximity graph: construction with robust pruning, and range search.

Points are unit vectors, and distances are squared. An adjacency array has one row of neighbours per
point, padded with the point count as a sentinel. Queries are batched so that NumPy can vectorize them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortmill.llm.arrays import local_indices, find_runs
from cohortmill.llm.vectors.geometry import (
    fit_centroids,
    paired_cosines,
    cosine_to_distance,
)

QUERIES_PER_BATCH = 256
MEDOIDS = 4
# Range search expands points up to this many radii away, since they may lead to more points in range.
EXPANSION_RADII = 1.5
FLOAT32_TOLERANCE = 1e-4
# The lowest bit of a beam entry marks it as expanded. An empty slot sorts last and counts as expanded.
EXPANDED_FLAG = 1
EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Index:
    """Graph index parameters.

    Each point keeps up to `degree` edges. An edge is pruned if a selected neighbour is `alpha` times
    closer to its target.
    """

    shard_size: int = 1024
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2


def build_graph(points: np.ndarray, index: Index, min_cosine: float) -> np.ndarray:
    """Refine a random graph in two passes: search for each point, prune its candidates, and add reverse edges."""
    n_points = len(points)
    adjacency = np.random.default_rng(0).integers(0, n_points, (n_points, index.degree))
    entry_points = find_medoids(points, min_cosine)
    for alpha in (1.0, index.alpha):
        for batch in _query_batches(n_points):
            candidates = np.hstack(
                [
                    greedy_search(points, adjacency, entry_points, batch, index.beam),
                    adjacency[batch],
                ]
            )
            adjacency[batch] = robust_prune(
                points, batch, candidates, alpha, index.degree, min_cosine
            )
        bidirectional = np.hstack([adjacency, _reverse_edges(adjacency)])
        for batch in _query_batches(n_points):
            adjacency[batch] = robust_prune(
                points, batch, bidirectional[batch], alpha, index.degree, min_cosine
            )
    return adjacency


def find_medoids(points: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the points nearest to a few centroids. A single entry point could trap all searches in a tight cluster."""
    return np.unique(
        (
            points @ fit_centroids(points, MEDOIDS, cosine_to_distance(min_cosine)).T
        ).argmax(axis=0)
    )


def greedy_search(
    points: np.ndarray,
    adjacency: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Run a beam search and return each query's expanded points. Each step expands the nearest unexpanded entry."""
    n_points = len(points)
    unvisited = np.tile(np.arange(n_points + 1) < n_points, len(queries))
    active = np.arange(len(queries))
    frontier = np.tile(entry_points, (len(queries), 1))
    expanded = []
    beam = np.empty((len(queries), 0), np.int64)
    while len(active):
        flat_indices = frontier + (n_points + 1) * active[:, None]
        candidates = np.where(
            unvisited.take(flat_indices),
            _encode_beam_entries(
                _squared_distances(points, queries[active], frontier), frontier
            ),
            EMPTY_SLOT,
        )
        unvisited[flat_indices] = False
        beam = np.sort(np.hstack([beam, candidates]), axis=1)[:, :beam_width]

        nearest = np.arange(len(active)), (beam & EXPANDED_FLAG).argmin(axis=1)
        selected = beam[nearest]
        beam[nearest] = selected | EXPANDED_FLAG
        is_active = selected & EXPANDED_FLAG == 0
        active = active[is_active]
        beam = beam[is_active]
        point = (selected[is_active] & 0xFFFFFFFF) >> 1
        frontier = adjacency.take(point, axis=0)
        expanded.append(np.full(len(queries), n_points))
        expanded[-1][active] = point
    return np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    alpha: float,
    degree: int,
    min_cosine: float,
) -> np.ndarray:
    """Select each source's neighbours by repeatedly taking the nearest candidate and pruning those it occludes.

    Near-duplicates do not occlude each other, so they are capped at half the edges to leave room for longer ones.
    """
    n_points = len(points)
    rows = np.arange(len(sources))
    distances = _squared_distances(points, sources, candidates)
    distances[(candidates == n_points) | (candidates == sources[:, None])] = np.inf
    vectors = points.take(candidates, axis=0, mode="clip")
    pairwise_cosines = vectors @ vectors.transpose(0, 2, 1).copy()
    neighbours = np.full((len(sources), degree), n_points)
    for slot in range(degree):
        if slot == (degree + 1) // 2:
            distances[distances <= 2 - 2 * min_cosine] = np.inf
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], n_points
        )
        is_occluded = alpha**2 * (2 - 2 * pairwise_cosines[rows, nearest]) <= distances
        distances[is_occluded | (candidates == neighbours[:, slot, None])] = np.inf
    return neighbours


def range_search(
    points: np.ndarray, adjacency: np.ndarray, index: Index, min_cosine: float
) -> np.ndarray:
    """Return a boolean matrix of the in-range points found for each point, within a float32 tolerance.

    A greedy search from the medoids locates the query's neighbourhood. From there, and from the query's
    own node, the search follows edges in both directions as long as it finds points within the expansion
    radius, so the number of results is unbounded.
    """
    n_points = len(points)
    entry_points = find_medoids(points, min_cosine)
    edges = _as_matrix(adjacency, n_points)
    edge_bits = np.packbits(edges | edges.T, axis=1)
    expansion_threshold = 1 - EXPANSION_RADII**2 * (1 - min_cosine) - FLOAT32_TOLERANCE
    in_range = np.zeros((n_points, n_points), bool)
    for batch in _query_batches(n_points):
        expanded = greedy_search(points, adjacency, entry_points, batch, index.beam)
        frontier = _as_matrix(np.column_stack([batch, expanded]), n_points)
        visited = frontier.copy()
        while frontier.any():
            query, point = np.nonzero(frontier)
            cosine = paired_cosines(points, batch[query], point)
            in_range[batch[query], point] = cosine >= min_cosine - FLOAT32_TOLERANCE
            query = query[cosine >= expansion_threshold]
            point = point[cosine >= expansion_threshold]
            starts, _ = find_runs(query)
            frontier[:] = False
            frontier[query[starts]] = np.unpackbits(
                np.bitwise_or.reduceat(edge_bits[point], starts), 1, n_points
            )
            frontier &= ~visited
            visited |= frontier
    return in_range


def to_padded_adjacency(
    sources: np.ndarray, targets: np.ndarray, n_points: int
) -> np.ndarray:
    """Convert an edge list to a padded adjacency array, preserving each point's edge order."""
    order = np.argsort(sources, kind="stable")
    degrees = np.bincount(sources, minlength=n_points)
    adjacency = np.full((n_points, max(degrees.max(), 1)), n_points)
    adjacency[sources[order], local_indices(degrees)] = targets[order]
    return adjacency


def _reverse_edges(adjacency: np.ndarray) -> np.ndarray:
    """Return up to `degree` incoming edges per point, preferring those ranked highest by their source."""
    n_points, degree = adjacency.shape
    slots, sources = np.nonzero(adjacency.T < n_points)
    return to_padded_adjacency(adjacency[sources, slots], sources, n_points)[:, :degree]


def _as_matrix(indices: np.ndarray, n_points: int) -> np.ndarray:
    matrix = np.zeros((len(indices), n_points + 1), bool)
    np.put_along_axis(matrix, indices, True, axis=1)
    return matrix[:, :n_points]


def _squared_distances(
    points: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    return (
        2
        - 2
        * (points.take(targets, axis=0, mode="clip") @ points[sources, :, None])[..., 0]
    )


def _encode_beam_entries(
    distances: np.ndarray, point_indices: np.ndarray
) -> np.ndarray:
    """Pack beam entries to sort by distance: distance in the upper 32 bits, then point index, then `EXPANDED_FLAG`."""
    return (
        np.abs(distances, dtype=np.float32).view(np.int32).astype(np.int64) << 32
        | point_indices << 1
    )


def _query_batches(n_points: int) -> list[np.ndarray]:
    return np.array_split(np.arange(n_points), -(-n_points // QUERIES_PER_BATCH))
