"""Cell assignment and probe order for an inverted multi-index (Babenko and Lempitsky, 2012).

Each half of a vector is quantised with its own codebook, and the pair of centroids identifies the vector's cell.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_K_MEANS_ITERATIONS = 12


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows. Uses one matrix product, which adds a small rounding error."""
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Two equally sized sets of centroids, one for each half of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int) -> Codebooks:
        """Fit k-means on each half of the sampled vectors. The sample must be in random order."""
        return cls(
            *(
                _fit_k_means(half, num_centroids)
                for half in np.array_split(sample, 2, axis=1)
            )
        )

    @property
    def cell_count(self) -> int:
        return len(self.first) * len(self.second)

    @property
    def dimension(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        first_distances, second_distances = self._half_distances(vectors)
        return (
            first_distances.argmin(axis=1) * len(self.second)
            + second_distances.argmin(axis=1)
        ).astype(np.int32)

    def nearest_cells(self, vector: np.ndarray) -> Iterator[int]:
        """Lazily yield all cells in ascending order of the summed squared distances to their two centroids.

        The two codebooks, sorted by distance, form a grid. The heap holds the next pair from each row reached so far.
        """
        half_distances = [
            distances[0] for distances in self._half_distances(vector[None])
        ]
        rows, columns = (
            np.argsort(distances, kind="stable").tolist()
            for distances in half_distances
        )
        row_distances, column_distances = (
            np.sort(distances).tolist() for distances in half_distances
        )
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )

    def _half_distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first_half, second_half = np.array_split(vectors, 2, axis=1)
        return squared_distances(first_half, self.first), squared_distances(
            second_half, self.second
        )


def _fit_k_means(points: np.ndarray, num_centroids: int) -> np.ndarray:
    centroids = points[:num_centroids].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        labels = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
