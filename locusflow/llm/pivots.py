"""Nearest-centroid search using fixed pivots (LAESA: Micó, Oncina and Vidal, 1994).

By the triangle inequality, the difference between a point's and a centroid's distances to any pivot
is a lower bound on the distance between them. Centroids whose bound exceeds the best distance so
far are skipped. Floating-point bounds are used only for pruning; assignments use exact integers.
"""

from typing import NamedTuple

import numpy as np

# Squared distances between vectors within this norm, or their means, stay below 2 ** 63.
MAX_LENGTH = 1.5e9
# Exceeds the worst-case rounding error of a bound at that norm, so ties are never pruned.
_BOUND_TOLERANCE = 1e-5


class NearestCentroids(NamedTuple):
    """Per point: the nearest centroid, its squared distance, and the number of centroids tested."""

    cluster: np.ndarray
    distance: np.ndarray
    n_measured: np.ndarray


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = np.subtract(points, others, dtype=np.int64)
    return np.einsum("ij,ij->i", differences, differences)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per point and one column per pivot."""
    return np.sqrt(
        np.column_stack([_squared_distances(points, pivot) for pivot in pivots])
    )


def choose_pivots(sample: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select up to ``num_pivots`` points from a sample by farthest-first traversal."""
    selected = [0]
    min_distances = _squared_distances(sample, sample[0])
    while len(selected) < num_pivots and min_distances.any():
        selected.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, _squared_distances(sample, sample[selected[-1]])
        )
    return sample[selected]


def nearest_centroids(
    points: np.ndarray,
    points_to_pivots: np.ndarray,
    centroids: np.ndarray,
    centroids_to_pivots: np.ndarray,
) -> NearestCentroids:
    """Find each point's nearest centroid in lower-bound order. Ties go to the lowest index."""
    lower_bounds = np.zeros((len(points), len(centroids)))
    for point_dists, centroid_dists in zip(points_to_pivots.T, centroids_to_pivots.T):
        np.maximum(
            lower_bounds,
            np.abs(point_dists[:, None] - centroid_dists),
            out=lower_bounds,
        )

    best = NearestCentroids(
        np.zeros(len(points), np.int32),
        np.full(len(points), np.iinfo(np.int64).max),
        np.zeros(len(points), np.int32),
    )
    active = np.arange(len(points))
    for candidates in lower_bounds.argsort(axis=1).T:
        radius = np.sqrt(best.distance[active]) + _BOUND_TOLERANCE
        active = active[lower_bounds[active, candidates[active]] <= radius]
        if not len(active):
            break
        cluster = candidates[active]
        best_distance = best.distance[active]
        distance = _squared_distances(points[active], centroids[cluster])
        is_better = (distance < best_distance) | (
            (distance == best_distance) & (cluster < best.cluster[active])
        )
        best.cluster[active[is_better]] = cluster[is_better]
        best.distance[active[is_better]] = distance[is_better]
        best.n_measured[active] += 1
    return best
