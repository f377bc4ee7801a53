"""Ward linkage clustering of weighted centres, applied to one block of BIRCH subclusters."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Merge(NamedTuple):
    cost: float
    kept: int
    absorbed: int


def ward_labels(centres: np.ndarray, sizes: np.ndarray, k: int) -> np.ndarray:
    """Merge weighted centres into ``k`` clusters using Ward's minimum variance criterion."""
    labels = np.arange(len(sizes))
    merges_by_cost = sorted(_compute_merges(centres, sizes))
    for merge in merges_by_cost[: max(0, len(sizes) - k)]:
        labels[labels == labels[merge.absorbed]] = labels[merge.kept]
    return np.unique(labels, return_inverse=True)[1]


def _compute_merges(centres: np.ndarray, sizes: np.ndarray) -> list[_Merge]:
    """Compute all merges down to one cluster, in no particular order, without a distance matrix.

    Uses the nearest-neighbour chain algorithm: extend the chain until its last two clusters are
    mutual nearest neighbours. That pair can be merged regardless of other merges, and the rest of
    the chain stays valid.
    """
    centres = centres.copy()
    sizes = sizes.astype(float)
    # A cluster merged into another gets an infinite norm, excluding it from the neighbour search.
    squared_norms = (centres * centres).sum(axis=1)
    merges, chain = [], []
    while len(merges) < len(sizes) - 1:
        chain = chain or [int(np.isfinite(squared_norms).argmax())]
        last = chain[-1]
        squared_distances = (
            squared_norms + squared_norms[last] - 2 * (centres @ centres[last])
        )
        costs = squared_distances / (1 / sizes + 1 / sizes[last])
        costs[chain[:-2] + [last]] = np.inf
        nearest = int(costs.argmin())
        if len(chain) < 2 or costs[nearest] < costs[chain[-2]]:
            chain.append(nearest)
            continue
        source, target = chain.pop(), chain.pop()
        merges.append(_Merge(float(costs[target]), target, source))
        sizes[target] += sizes[source]
        centres[target] += (
            (centres[source] - centres[target]) * sizes[source] / sizes[target]
        )
        squared_norms[target], squared_norms[source] = (
            centres[target] @ centres[target],
            np.inf,
        )
    return merges
