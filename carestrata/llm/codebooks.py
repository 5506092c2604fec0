"""Codebook training, cell assignment and query probe order for an inverted multi-index."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_KMEANS_ITERATIONS = 12
_DISTANCES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class Codebooks:
    """Centroids for the first and second halves of a vector. Each pair, one per half, defines a cell."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "Codebooks":
        """Cluster the two halves of the sampled vectors separately."""
        return cls(
            *(
                _fit_kmeans(half, n_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def dimensions(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    @property
    def n_cells(self) -> int:
        return len(self.first) * len(self.second)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the id of the nearest cell for each vector."""
        first_halves, second_halves = np.array_split(vectors, 2, axis=1)
        return _find_nearest_centroids(first_halves, self.first) * len(
            self.second
        ) + _find_nearest_centroids(second_halves, self.second)

    def cells_by_distance(self, vector: np.ndarray) -> Iterator[int]:
        """Yield all cell ids in ascending order of the summed squared distances to their two centroids.

        Uses the multi-sequence algorithm: with each codebook sorted by distance, the sums form a grid increasing
        along both axes. A min-heap holds the frontier, so the first n cells cost O(n log n) for any grid size.
        """
        halves = np.array_split(vector, 2)
        distances = [
            np.square(codebook - half).sum(axis=1)
            for codebook, half in zip((self.first, self.second), halves)
        ]
        first_ids, second_ids = (
            np.argsort(dists, kind="stable").tolist() for dists in distances
        )
        first_dists, second_dists = (np.sort(dists).tolist() for dists in distances)
        frontier = [(first_dists[0] + second_dists[0], 0, 0)]
        while frontier:
            _, row, column = heapq.heappop(frontier)
            yield first_ids[row] * len(second_ids) + second_ids[column]
            if column == 0 and row + 1 < len(first_ids):
                heapq.heappush(
                    frontier, (first_dists[row + 1] + second_dists[0], row + 1, 0)
                )
            if column + 1 < len(second_ids):
                heapq.heappush(
                    frontier,
                    (first_dists[row] + second_dists[column + 1], row, column + 1),
                )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.unique(points, axis=0)
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = np.square(centroids).sum(axis=1)
    batches = np.array_split(
        points, len(points) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [(squared_norms - 2 * batch @ centroids.T).argmin(axis=1) for batch in batches]
    )
