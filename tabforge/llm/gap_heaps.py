"""Incremental k-means assignment for a block of vectors, using heaps to limit rescans (Hamerly and Drake 2015).

A vector's *gap* is the lower bound on its distance to any other centroid minus the upper bound on its
distance to its assigned centroid. A centroid update shrinks the gap by at most the assigned centroid's
shift plus the largest other shift. The running total of that amount is the cluster's *drift*. Each cluster
keeps its vectors in a min-heap keyed by gap plus the drift when it was measured, so updates never change a
key. Only vectors whose key is below the current drift are popped and compared with all centroids.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Exceeds the floating-point error in the square root of any 64-bit integer. Gaps are rounded down and shifts up.
_SLACK = 1e-3
_MAX_DISTANCE = np.iinfo(np.int64).max
_DISTANCES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Centroids:
    """Integer centroid coordinates (``points``, one row per cluster) and each cluster's cumulative ``drift``."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to(self, points: np.ndarray) -> "Centroids":
        """Return centroids at the new points, with the shifts added to the drift."""
        squared_shifts = ((points - self.points) ** 2).sum(axis=1)
        shifts = np.where(
            squared_shifts > 0, np.ceil(np.sqrt(squared_shifts) + _SLACK), 0
        ).astype(np.int64)
        second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
        return Centroids(
            points,
            self.drift + shifts + np.where(shifts == largest, second_largest, largest),
        )

    def scan(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's nearest centroid (lowest index on ties) and an integer lower bound on its gap."""
        sq_distances = (
            (vectors**2).sum(axis=1, keepdims=True)
            - 2 * vectors @ self.points.T
            + (self.points**2).sum(axis=1)
        )
        nearest = sq_distances.argmin(axis=1)
        upper_bound = np.sqrt(sq_distances.min(axis=1))
        sq_distances[np.arange(len(vectors)), nearest] = _MAX_DISTANCE
        return nearest, np.floor(
            np.sqrt(sq_distances.min(axis=1)) - upper_bound - _SLACK
        ).astype(np.int64)


class GapHeaps:
    """A block's ``vectors`` and one min-heap of members per cluster. Each entry encodes a key and a row index."""

    def __init__(self, vectors: np.ndarray, heaps: dict[int, list[int]]) -> None:
        self.vectors, self.heaps = vectors, heaps

    def follow(self, centroids: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reassign vectors whose gap has expired and return their row indices, old clusters and new clusters.

        The first call assigns every vector and reports its old cluster as -1.
        """
        expired = (
            self._pop_expired(centroids.drift)
            if self.heaps
            else ((row, -1) for row in range(len(self.vectors)))
        )
        rows, old_clusters = np.array(list(expired), np.int64).reshape(-1, 2).T
        new_clusters = np.empty_like(rows)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(centroids.points))
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            new_clusters[batch], gaps = centroids.scan(
                self.vectors[rows[batch]].astype(np.int64)
            )
            entries = (gaps + centroids.drift[new_clusters[batch]]) * len(
                self.vectors
            ) + rows[batch]
            for cluster, entry in zip(new_clusters[batch].tolist(), entries.tolist()):
                heapq.heappush(self.heaps.setdefault(cluster, []), entry)
        return rows, old_clusters, new_clusters

    def clusters(self) -> np.ndarray:
        """Return the cluster assignment of every row."""
        assignments = np.empty(len(self.vectors), np.int32)
        for cluster, heap in self.heaps.items():
            assignments[np.array(heap, np.int64) % len(self.vectors)] = cluster
        return assignments

    def _pop_expired(self, drift: np.ndarray) -> Iterator[tuple[int, int]]:
        num_vectors = len(self.vectors)
        for cluster, heap in self.heaps.items():
            min_valid_entry = int(drift[cluster]) * num_vectors
            while heap and heap[0] < min_valid_entry:
                yield heapq.heappop(heap) % num_vectors, cluster
