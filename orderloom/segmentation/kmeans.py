"""K-means and mini-batch k-means. Each iteration is a single aggregation of per-centre totals.

MLlib's KMeans is not used because it cannot warm-start from stored centres and its result depends
on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.sampling import DEFAULT_SEED, deterministic_uniform
from orderloom.segmentation.centres import CentreModel
from orderloom.segmentation.restarts import init_centres, compute_cluster_totals
from orderloom.tables import DOUBLE, INT, LONG, SCALED_FEATURES, schema_of
from orderloom.workspace import cached, create_small_dataframe

CLUSTERS = 3
TOLERANCE = 1e-4
MAX_ITERATIONS = 300
BATCH_SIZE = 8192
BATCH_TOLERANCE = 1e-3

# Early stopping: keep iterating while an unconverged restart, at its current rate of improvement,
# would beat the best cost by the fraction _WORTH_WAITING within _PATIENCE iterations.
_PATIENCE, _WORTH_WAITING = 5, 1e-3
# Burn-in batches only move the centres off their initial positions; running means start afterwards.
_BURN_IN = 5
_BATCHES_PER_SCAN = 32

_REPORT_SCHEMA = schema_of(
    centre_id=LONG,
    cluster_no=INT,
    rounds=INT,
    members=LONG,
    **dict.fromkeys(SCALED_FEATURES, DOUBLE),
)


@dataclass(frozen=True, eq=False)
class KMeansFit:
    """Result of the final iteration: the ``model`` used for assignment and its cluster means."""

    model: CentreModel
    means: np.ndarray
    members: np.ndarray
    passes: int

    @property
    def moved(self) -> CentreModel:
        """The model with each centre updated to its cluster mean."""
        return replace(self.model, positions=self.means)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per centre with the iteration count, cluster size and final position."""
        centres = zip(
            self.model.centre_ids, self.model.cluster_nos, self.members, self.means
        )
        rows = [(*ids, self.passes, size, *mean) for *ids, size, mean in centres]
        return create_small_dataframe(spark, rows, _REPORT_SCHEMA)


def refine(
    points: DataFrame,
    model: CentreModel,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Run Lloyd's algorithm from ``model`` until the total squared shift is within ``tolerance``.

    Centres keep their ids and cluster numbers. The centre of an empty cluster is left unchanged.
    """
    centres, *stats = _run_lloyd_restarts(
        points, model.positions[None], tolerance, max_iterations
    )
    return KMeansFit(replace(model, positions=centres), *stats)


def fit_kmeans(
    points: DataFrame, key: str, k: int = CLUSTERS, seed: int = DEFAULT_SEED
) -> KMeansFit:
    """Fit k-means with several restarts and return the best. ``points`` should be cached.

    ``key`` is the column that identifies a point. Clusters are numbered from 0, largest first.
    """
    initial_centres = init_centres(points, key, k, seed)
    centres, means, counts, iterations = _run_lloyd_restarts(
        points, initial_centres, TOLERANCE, MAX_ITERATIONS
    )
    order = _argsort_by_size(centres, counts)
    model = CentreModel.fitted("kmeans", centres[order])
    return KMeansFit(model, means[order], counts[order], iterations)


def fit_minibatch(
    points: DataFrame,
    key: str,
    k: int = CLUSTERS,
    seed: int = DEFAULT_SEED,
    batch_size: int = BATCH_SIZE,
    tolerance: float = BATCH_TOLERANCE,
) -> CentreModel:
    """Fit centres as running means over random mini-batches (Sculley, "Web-Scale K-Means", 2010).

    Training stops once the best restart's total squared shift in a batch is within ``tolerance``.
    Initialisation and the final choice of restart use all ``points``.
    """
    if batch_size < 1 or tolerance <= 0:
        raise ValueError("The batch size and the tolerance must be positive")
    centres = init_centres(points, key, k, seed)
    counts = 0
    with closing(_generate_minibatches(points, key, seed, batch_size)) as batches:
        for batch_no, batch in enumerate(batches, start=1):
            totals = compute_cluster_totals(batch, centres)
            counts = totals.members + (counts if batch_no > _BURN_IN else 0)
            learning_rate = (totals.members / np.maximum(counts, 1))[..., None]
            shifts = (totals.means(centres) - centres) * learning_rate
            centres = centres + shifts
            if (
                batch_no > _BURN_IN
                and (shifts[totals.costs.argmin()] ** 2).sum() <= tolerance
            ):
                break
    final_totals = compute_cluster_totals(points, centres)
    best = final_totals.costs.argmin()
    order = _argsort_by_size(centres[best], final_totals.members[best])
    return CentreModel.fitted("minibatch_kmeans", centres[best][order])


def _run_lloyd_restarts(
    points: DataFrame, centres: np.ndarray, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the best restart's final centres, cluster means and sizes, and the iteration count."""
    prev_costs = np.inf
    for iteration in range(1, max_iterations + 1):
        totals = compute_cluster_totals(points, centres)
        means, costs = totals.means(centres), totals.costs
        converged = ((means - centres) ** 2).sum(axis=(1, 2)) <= tolerance
        best = costs.argmin()
        projected_costs = costs - _PATIENCE * np.abs(prev_costs - costs)
        may_beat_best = ~converged & (
            projected_costs < (1 - _WORTH_WAITING) * costs[best]
        )
        if (converged[best] and not may_beat_best.any()) or iteration == max_iterations:
            break
        centres = np.where(converged[:, None, None], centres, means)
        prev_costs = costs
    return centres[best], means[best], totals.members[best], iteration


def _generate_minibatches(
    points: DataFrame, key: str, seed: int, batch_size: int
) -> Iterator[DataFrame]:
    """Yield batches of about ``batch_size`` points indefinitely, sampling many per table scan."""
    num_buckets = max(round(points.count() / batch_size), 1)
    batches_per_scan = min(num_buckets, _BATCHES_PER_SCAN)
    for scan in count(1):
        bucketed = points.withColumn(
            "batch", F.floor(deterministic_uniform(key, seed + scan) * num_buckets)
        )
        with cached(bucketed.filter(F.col("batch") < batches_per_scan)) as sample:
            for batch_no in range(batches_per_scan):
                yield sample.filter(F.col("batch") == batch_no)


def _argsort_by_size(centres: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.lexsort((*centres.round(6).T, -counts))
