"""Executor-side k-means routines: distances and partial sums over one Arrow batch of sparse vectors."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelrank.functions.arrays import owners, flatten_lists

# Squared distances within this tolerance are ties, so floating-point error cannot change a user's cluster.
TIE_TOLERANCE = 1e-9


class Centroids(NamedTuple):
    """Per-cluster size, mean vector and spread (the members' mean squared distance from the mean vector)."""

    sizes: np.ndarray
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def from_totals(cls, totals: np.ndarray) -> "Centroids":
        """Compute centroids from ``ResidualVectors.totals`` summed over all batches."""
        sizes = totals[:, -2].astype(np.int64)
        averages = totals / np.maximum(sizes, 1)[:, None]
        means = averages[:, :-2]
        return cls(
            sizes, means, np.maximum(averages[:, -1] - (means**2).sum(axis=1), 0.0)
        )

    @classmethod
    def from_lists(cls, lists: list[list]) -> "Centroids":
        return cls(*map(np.array, lists))

    def to_lists(self) -> list[list]:
        """Convert to nested lists for lossless JSON serialisation."""
        return [values.tolist() for values in self]

    @property
    def inertia(self) -> float:
        """The within-cluster sum of squared distances."""
        return float(self.sizes @ self.spreads)

    @property
    def total_inertia(self) -> float:
        """The total sum of squares: the inertia if all vectors formed one cluster."""
        global_mean = self.sizes @ self.means / self.sizes.sum()
        return self.inertia + float(
            self.sizes @ ((self.means - global_mean) ** 2).sum(axis=1)
        )


class ResidualVectors:
    """Sparse vectors read from an ``array<struct<position, residual>>`` column."""

    def __init__(self, column: pa.Array):
        lengths, entries = flatten_lists(column)
        self.count = len(lengths)
        self._row = owners(lengths)
        self._position = entries.field("position").to_numpy()
        self._value = entries.field("residual").to_numpy()
        self._squares = np.bincount(self._row, self._value**2, self.count)

    def dense(self, row: int, n_dims: int) -> np.ndarray:
        row_mask = self._row == row
        return np.bincount(
            self._position[row_mask], self._value[row_mask], n_dims
        ).astype(np.float64)

    def distances_to(self, point: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each vector to ``point``."""
        dot_products = np.bincount(
            self._row, self._value * point[self._position], self.count
        )
        return np.maximum(self._squares - 2 * dot_products + point @ point, 0.0)

    def distances(self, centroids: Centroids) -> np.ndarray:
        """Return the squared distance matrix, one row per cluster. Distances to empty clusters are infinite."""
        distances = np.array([self.distances_to(mean) for mean in centroids.means])
        distances[centroids.sizes == 0] = np.inf
        return distances

    def nearest(self, centroids: Centroids) -> np.ndarray:
        """Return each vector's nearest cluster, breaking ties by lowest cluster index."""
        distances = self.distances(centroids)
        return (distances <= distances.min(axis=0) + TIE_TOLERANCE).argmax(axis=0)

    def totals(self, labels: np.ndarray, k: int, n_dims: int) -> np.ndarray:
        """Return one row of partial aggregates per cluster: vector sum, vector count and sum of squared norms."""
        sums = np.bincount(
            labels[self._row] * n_dims + self._position, self._value, k * n_dims
        ).reshape(k, n_dims)
        return np.column_stack(
            [
                sums,
                np.bincount(labels, minlength=k),
                np.bincount(labels, self._squares, k),
            ]
        )


def init_kmeans_plus_plus(
    sample: ResidualVectors, k: int, n_dims: int, rng: np.random.Generator
) -> Centroids:
    """Initialise centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    If ``k`` exceeds the number of distinct vectors, the extra clusters stay empty.
    """
    centroids = Centroids(np.zeros(k, np.int64), np.zeros((k, n_dims)), np.zeros(k))
    min_dists, weights = np.full(sample.count, np.inf), np.ones(sample.count)
    for cluster in range(k):
        if not weights.any():
            break
        n_trials = 2 + int(math.log(k)) if cluster else 1
        trials = [
            sample.dense(row, n_dims)
            for row in rng.choice(sample.count, n_trials, p=weights / weights.sum())
        ]
        trial_dists = np.minimum(
            min_dists, [sample.distances_to(point) for point in trials]
        )
        best = trial_dists.sum(axis=1).round(6).argmin()
        centroids.sizes[cluster], centroids.means[cluster], min_dists = (
            1,
            trials[best],
            trial_dists[best],
        )
        weights = min_dists * (min_dists > TIE_TOLERANCE)
    return centroids
