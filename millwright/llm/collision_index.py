"""Query-aware locality-sensitive hashing (LSH) with collision counting over one shard of vectors.

Vectors are sorted by their projection onto each random direction. A vector *collides* with a query
on a direction if it falls in a bucket centred on the query's projection. Nearby vectors collide on
most directions, and only those that reach a collision threshold are scored exactly. Widening the
buckets replaces rehashing with a larger radius (Huang et al., "Query-Aware Locality-Sensitive
Hashing for Approximate Nearest Neighbor Search", 2015).

An extra coordinate maps all vectors onto the unit sphere, reducing maximum inner product search to
nearest neighbor search (Neyshabur and Srebro, "On Symmetric and Asymmetric LSHs", 2015).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

# In multiples of the search radius. This value best separates a distance from a slightly larger one.
_BUCKET_HALF_WIDTH = 1.5
# Standard deviations by which the threshold is below the expected collision count at the radius.
_SLACK_FACTOR = 1.3
_INITIAL_RADIUS = 0.6
_MIN_RADIUS_GROWTH = 1.05
_DIAMETER = 2.0
_VERIFY_BATCH_SIZE = 2**16


class CollisionIndex:
    """An index of sorted random projections. The vectors must be finite and not all zero."""

    def __init__(self, vectors: np.ndarray, num_directions: int, seed: int = 0) -> None:
        self.vectors = vectors
        norms = np.linalg.norm(vectors, axis=1)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(augmented.shape[1], num_directions, seed)
        projections = self._directions @ augmented.T
        order = projections.argsort(axis=1)
        self._sorted = np.take_along_axis(projections, order, axis=1)
        self._ranks = order.argsort(axis=1).astype(np.min_scalar_type(len(vectors)))

        normal = NormalDist()
        collision_prob = 2 * normal.cdf(_BUCKET_HALF_WIDTH) - 1
        stddev = math.sqrt(num_directions * collision_prob * (1 - collision_prob))
        self._threshold = math.floor(
            num_directions * collision_prob - _SLACK_FACTOR * stddev
        )
        # Estimated distance for each collision count, in multiples of the search radius.
        rates = (np.arange(num_directions + 1) + 0.5) / (num_directions + 1)
        self._suggested = _BUCKET_HALF_WIDTH / np.array(
            [normal.inv_cdf((1 + p) / 2) for p in rates]
        )

    def scores(self, queries: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
        """Return exact inner products for verified query-vector pairs and ``-inf`` for the rest.

        Each query's search radius grows until it contains the top ``k`` verified vectors or all
        ``eligible`` vectors have been verified.
        """
        k = min(k, len(self.vectors))
        norms = np.linalg.norm(queries, axis=1)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        scores = np.full(eligible.shape, -np.inf)
        unverified = eligible.copy()
        active = np.arange(len(queries))
        radii = np.full(len(queries), _INITIAL_RADIUS)
        while len(active):
            collisions = self._collisions(
                centres[:, active], _BUCKET_HALF_WIDTH * radii
            )
            rows, columns = np.nonzero(
                (collisions >= self._threshold) & unverified[active]
            )
            rows = active[rows]
            scores[rows, columns] = inner_products(queries, rows, self.vectors, columns)
            unverified[rows, columns] = False

            cosines = _kth_largest(scores[active], k) / (norms[active] * self._scale)
            kth_distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
            growth = np.maximum(
                self._suggested[_kth_largest(collisions, k)], _MIN_RADIUS_GROWTH
            )
            next_radii = np.where(
                np.isfinite(kth_distances), kth_distances, radii * growth
            )
            still_active = (kth_distances > radii) & unverified[active].any(axis=1)
            active = active[still_active]
            radii = np.where(next_radii < _DIAMETER, next_radii, np.inf)[still_active]
        return scores

    def _collisions(self, centres: np.ndarray, half_widths: np.ndarray) -> np.ndarray:
        shape = (len(half_widths), len(self.vectors))
        counts = np.zeros(shape, np.min_scalar_type(len(self._sorted)))
        buckets = np.stack([centres - half_widths, centres + half_widths], axis=1)[
            ..., None
        ]
        for projections, ranks, bucket in zip(self._sorted, self._ranks, buckets):
            start, stop = projections.searchsorted(bucket).astype(ranks.dtype)
            # Unsigned subtraction wraps for ranks below start, so one comparison checks both bounds.
            counts += (ranks - start < stop - start).view(np.uint8)
        return counts


def inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs, summing in a fixed order so equal vectors tie exactly."""
    products = np.empty(len(left_rows))
    batch_size = max(1, _VERIFY_BATCH_SIZE // left.shape[1])
    for start in range(0, len(products), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products


def _kth_largest(values: np.ndarray, k: int) -> np.ndarray:
    """Return the k-th largest value in each row.

    Sorting is faster here than ``np.partition``, which is slowed down by the many duplicate values.
    """
    return np.sort(values.astype(np.result_type(values, np.int32), copy=False))[:, -k]


def _directions(dimensions: int, count: int, seed: int) -> np.ndarray:
    """Sample Gaussian directions in orthogonal blocks to reduce the variance of collision counts."""
    rng = np.random.default_rng(seed)
    block_size = min(dimensions, count)
    blocks = [
        np.linalg.qr(rng.normal(size=(dimensions, block_size))).Q.T
        for _ in range(0, count, block_size)
    ]
    return np.vstack(blocks)[:count] * np.sqrt(rng.chisquare(dimensions, (count, 1)))
