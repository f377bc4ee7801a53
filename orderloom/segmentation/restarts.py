"""K-means initialisation and aggregation, vectorised across restarts.

Poor initial centres can lead to a poor local optimum, so several restarts are run. Their centres
share one array of shape (restart, cluster, feature), so each pass needs one scan for all restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from orderloom.tables import SCALED_FEATURES, schema_of

RESTARTS = 12
# Each task returns one row of a few kilobytes, so this cap bounds what the driver collects.
MAX_TASKS = 8192


class ClusterTotals(NamedTuple):
    """Point count, feature sums and sum of squared errors for each restart and centre."""

    members: np.ndarray
    sums: np.ndarray
    errors: np.ndarray

    @property
    def costs(self) -> np.ndarray:
        """Sum of squared errors per restart, rounded so summation order does not affect ranking."""
        return np.array(
            [float(f"{cost:.9g}") for cost in self.errors.sum(axis=1).round(6)]
        )

    def means(self, centres: np.ndarray) -> np.ndarray:
        """Return each cluster's mean, or its current centre if the cluster is empty."""
        counts = self.members[..., None]
        return np.divide(self.sums, counts, out=centres.copy(), where=counts > 0)


def init_centres(points: DataFrame, key: str, k: int, seed: int) -> np.ndarray:
    """Initialise centres with k-means++, sampling one centre for every restart in each pass.

    Points are weighted by squared distance to the restart's nearest existing centre. Randomness
    comes from hashing ``key``, so the result is independent of partitioning. Fewer than ``k``
    distinct points yield fewer centres, and empty input yields a single centre at the origin.
    """
    num_features = len(SCALED_FEATURES)
    centres = np.empty((RESTARTS, 0, num_features))
    hashed = points.select(*SCALED_FEATURES, F.xxhash64(F.lit(seed), key).alias("lot"))
    while centres.shape[1] < k:
        candidates = _reduce_partitions(
            hashed, partial(_sample_weighted_candidates, centres=centres)
        ).reshape(-1, RESTARTS, num_features + 1)
        if not np.isfinite(candidates[..., 0]).any(axis=0).all():
            break
        new_centres = candidates[
            candidates[..., 0].argmin(axis=0), np.arange(RESTARTS), 1:
        ]
        centres = np.hstack([centres, new_centres[:, None]])
    return centres if centres.size else np.zeros((RESTARTS, 1, num_features))


def compute_cluster_totals(points: DataFrame, centres: np.ndarray) -> ClusterTotals:
    """Aggregate points by nearest centre for each restart, collecting only per-partition totals."""
    partials = _reduce_partitions(
        points.select(*SCALED_FEATURES), partial(_accumulate_totals, centres=centres)
    )
    totals = partials.reshape(-1, *centres.shape[:2], centres.shape[2] + 2).sum(axis=0)
    counts = totals[..., 0]
    sum_squares = totals[..., 1]
    sums = totals[..., 2:]
    errors = sum_squares + ((counts[..., None] * centres - 2 * sums) * centres).sum(
        axis=2
    )
    return ClusterTotals(counts.astype(np.int64), sums, errors)


def to_feature_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert the standardised feature columns of an Arrow batch or table to a NumPy matrix."""
    return np.column_stack([batch[name].to_numpy() for name in SCALED_FEATURES])


def _reduce_partitions(
    df: DataFrame, reducer: Callable[[Iterator], np.ndarray]
) -> np.ndarray:
    """Apply ``reducer`` to each partition's batches and collect a flat array, without a shuffle."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"numbers": [reducer(batches).tobytes()]})

    rows = (
        df.coalesce(MAX_TASKS)
        .mapInArrow(reduce_partition, schema_of(numbers=BinaryType()))
        .collect()
    )
    return np.frombuffer(b"".join(buffer for (buffer,) in rows))


def _sample_weighted_candidates(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> np.ndarray:
    """Select one candidate per restart by weighted reservoir sampling.

    Each point draws an exponential key with its weight as the rate; the smallest key is selected.
    """
    num_restarts, num_centres, num_features = centres.shape
    multipliers = np.random.default_rng(num_centres).integers(
        0, 2**64, num_restarts, np.uint64
    ) | np.uint64(1)
    min_keys = np.full(num_restarts, np.inf)
    candidates = np.zeros((num_restarts, num_features))
    for batch in filter(len, batches):
        points, hashes = to_feature_matrix(batch), batch["lot"].to_numpy().view(
            np.uint64
        )
        for restart, restart_centres in enumerate(centres):
            sq_distances = [
                ((points - centre) ** 2).sum(axis=1) for centre in restart_centres
            ]
            weights = (
                np.min(sq_distances, axis=0) if sq_distances else np.ones(len(points))
            )
            keys = -np.log(
                (((hashes * multipliers[restart]) >> np.uint64(12)) + 0.5) / 2.0**52
            )
            keys = np.divide(
                keys, weights, out=np.full(len(points), np.inf), where=weights > 0
            )
            if keys.min() < min_keys[restart]:
                min_keys[restart], candidates[restart] = (
                    keys.min(),
                    points[keys.argmin()],
                )
    return np.column_stack([min_keys, candidates])


def _accumulate_totals(
    batches: Iterator[pa.RecordBatch], centres: np.ndarray
) -> np.ndarray:
    num_restarts, k, num_features = centres.shape
    totals = np.zeros((num_restarts, k, num_features + 2))
    for batch in filter(len, batches):
        points = to_feature_matrix(batch)
        scores = (centres**2).sum(axis=2, keepdims=True) + (-2 * centres) @ points.T
        terms = np.column_stack([np.ones(len(points)), (points**2).sum(axis=1), points])
        min_scores = scores.min(axis=1)
        is_unassigned = True
        for centre in range(k):
            is_member = (scores[:, centre] == min_scores) & is_unassigned
            totals[:, centre] += is_member.astype(float) @ terms
            is_unassigned = is_unassigned & ~is_member
    return totals
