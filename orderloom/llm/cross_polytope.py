"""Cross-polytope hashing with Hadamard pseudo-rotations and multiprobe (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-two length."""
    dim, n_vectors = matrix.shape
    result, stride = np.array(matrix, order="C"), 1
    while stride < dim:
        pairs = result.reshape(dim // (2 * stride), 2, stride * n_vectors)
        difference = pairs[:, 0] - pairs[:, 1]
        pairs[:, 0] += pairs[:, 1]
        pairs[:, 1] = difference
        stride *= 2
    result /= dim**0.5
    return result


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """A family of locality-sensitive hash tables with ``2 ** bits`` buckets each.

    The hash requires unit vectors, so inputs of any norm are first mapped onto a unit sphere with
    one extra dimension. The mapping is an inverse stereographic projection about ``centre`` at
    scale ``radius``, which keeps Euclidean neighbours close.
    """

    centre: np.ndarray
    radius: float
    bits: int
    tables: int
    seed: int

    def buckets(self, vectors: np.ndarray, probes: int = 1) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, indexed by (vector, table, probe).

        The first probe is the vector's own bucket. Bucket ids are unique across tables.
        """
        points = self._on_sphere(vectors)
        bucket_ids = [
            self._probe(points, table, probes) for table in range(self.tables)
        ]
        return np.stack(bucket_ids, axis=1)

    def _on_sphere(self, vectors: np.ndarray) -> np.ndarray:
        scaled = ((vectors - self.centre) / self.radius).T
        squared_norms = (scaled**2).sum(axis=0)
        points = np.zeros(
            (max(1 << len(scaled).bit_length(), 32), len(vectors)), np.float32
        )
        points[: len(scaled)] = 2 * scaled / (squared_norms + 1)
        points[len(scaled)] = (squared_norms - 1) / (squared_norms + 1)
        return points

    def _signed_axes(self, points: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated points' projections onto the signed axes of each hash in a table."""
        rng = np.random.default_rng([self.seed, table])
        remaining_bits = self.bits
        while remaining_bits:
            bits = min(remaining_bits, len(points).bit_length())
            rotated = points
            for signs in rng.choice(np.float32([-1, 1]), (3, len(points), 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << (bits - 1)].T
            yield np.hstack([projections, -projections])
            remaining_bits -= bits

    def _probe(self, points: np.ndarray, table: int, probes: int) -> np.ndarray:
        """Return the lowest-cost bucket keys; an axis costs its squared gap to the max projection."""
        n_points = points.shape[1]
        keys = np.full((n_points, 1), table)
        costs = np.zeros((n_points, 1), np.float32)
        for projections in self._signed_axes(points, table):
            axes, axis_costs = _k_smallest(
                (projections.max(axis=1, keepdims=True) - projections) ** 2, probes
            )
            # Prune by rank: key i with axis j costs at least as much as i * j - 1 other pairs.
            ranks = np.outer(
                np.arange(1, keys.shape[1] + 1), np.arange(1, axes.shape[1] + 1)
            )
            key_indices, axis_indices = np.nonzero(ranks <= probes)
            best_indices, costs = _k_smallest(
                costs[:, key_indices] + axis_costs[:, axis_indices], probes
            )
            keys = np.take_along_axis(
                keys[:, key_indices] * projections.shape[1] + axes[:, axis_indices],
                best_indices,
                1,
            )
        return keys


def _k_smallest(values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if k == 1:
        indices = values.argmin(axis=1, keepdims=True)
    else:
        indices = np.argsort(values, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(values, indices, 1)
