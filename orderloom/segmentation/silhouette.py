"""Estimate the mean Euclidean silhouette score in time linear in the number of points.

The exact mean requires all pairwise distances. Instead, each point gets an approximate score from
its root mean square (RMS) distance to each cluster's members, derived from cluster means and
variances. The bias of this approximation is estimated on a uniform sample, whose exact scores
require one full scan, and the sample grows until the standard error is small enough. MLlib's
evaluator uses squared distances, which gives a different score.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import sql_double
from orderloom.functions.vectors import dot_sql, squared_norm
from orderloom.operators.sampling import DEFAULT_SEED, sample_rows
from orderloom.segmentation.centres import Model
from orderloom.tables import DOUBLE, INT, LONG, SCALED_FEATURES, TEXT, schema_of
from orderloom.workspace import create_small_dataframe, to_matrix

INITIAL_SAMPLE_SIZE = 1000
STANDARD_ERROR = 0.002

# Number of distances per block, sized to fit in the CPU cache.
_BLOCK_CELLS = 1 << 16
_SCORE_SCHEMA = schema_of(
    model_name=TEXT, customers=LONG, clusters=INT, silhouette=DOUBLE
)


class _ClusterStats(NamedTuple):
    """Parallel arrays with one entry per non-empty cluster, across all models."""

    model: np.ndarray
    label: np.ndarray
    size: np.ndarray
    mean_square: np.ndarray
    mean: np.ndarray

    def under(self, model_idx: int) -> int:
        """Return the number of non-empty clusters in a model."""
        return int((self.model == model_idx).sum())

    @property
    def points(self) -> int:
        """The total number of points, which is the same for every model."""
        return int(self.size[self.model == 0].sum())


def silhouettes(
    labelled: DataFrame,
    key: str,
    models: Sequence[Model],
    error: float = STANDARD_ERROR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each model's silhouette score with a standard error of at most ``error``.

    The score is null for models with fewer than two clusters. ``labelled`` is the output of
    ``with_labels`` and should be cached. Scans are shared across models.
    """
    stats = _collect_cluster_stats(labelled)
    model_indices = [i for i in range(len(models)) if stats.under(i) > 1]
    mean_scores = {}
    if model_indices:
        approx_df = _with_approx_scores(labelled, stats, model_indices)
        approx_means = approx_df.agg(
            *(F.avg(f"rough_{i}") for i in model_indices)
        ).first()
        biases = _estimate_biases(approx_df, key, stats, model_indices, error, seed)
        # Round for reproducibility: the last digits depend on task completion order.
        mean_scores = dict(
            zip(model_indices, np.subtract(approx_means, biases).round(10).tolist())
        )
    rows = [
        (model.name, stats.points, stats.under(i), mean_scores.get(i))
        for i, model in enumerate(models)
    ]
    return create_small_dataframe(labelled.sparkSession, rows, _SCORE_SCHEMA)


def _collect_cluster_stats(labelled: DataFrame) -> _ClusterStats:
    memberships = labelled.select(
        *SCALED_FEATURES, F.posexplode("labels").alias("model", "label")
    )
    moments = (
        F.count("*"),
        F.avg(squared_norm(SCALED_FEATURES)),
        *map(F.avg, SCALED_FEATURES),
    )
    rows = sorted(memberships.groupBy("model", "label").agg(*moments).collect())
    matrix = np.array(rows, float).reshape(-1, 2 + len(moments))
    return _ClusterStats(*matrix[:, :3].astype(np.int64).T, matrix[:, 3], matrix[:, 4:])


def _with_approx_scores(
    labelled: DataFrame, stats: _ClusterStats, model_indices: list[int]
) -> DataFrame:
    """Add ``rough_<model>``: the silhouette score using RMS distances instead of mean distances."""
    rms_distances, scores = {}, {}
    for model_idx in model_indices:
        entries = []
        for i in np.flatnonzero(stats.model == model_idx):
            cross_term = dot_sql(SCALED_FEATURES, -2 * stats.mean[i])
            mean_square_sql = (
                f"own_square + {cross_term} + {sql_double(stats.mean_square[i])}"
            )
            rms_distances[f"reach_{i}"] = F.sqrt(F.abs(F.expr(mean_square_sql)))
            entries.append(
                (F.col("labels")[model_idx] == int(stats.label[i]), F.col(f"reach_{i}"))
            )
        intra_dist = F.coalesce(
            *(F.when(is_member, dist) for is_member, dist in entries)
        )
        inter_dist = F.least(*(F.when(~is_member, dist) for is_member, dist in entries))
        score = F.try_divide(
            inter_dist - intra_dist, F.greatest(intra_dist, inter_dist)
        )
        scores[f"rough_{model_idx}"] = F.zeroifnull(score)
    norms_df = labelled.withColumn("own_square", squared_norm(SCALED_FEATURES))
    return norms_df.withColumns(rms_distances).withColumns(scores)


def _estimate_biases(
    df: DataFrame,
    key: str,
    stats: _ClusterStats,
    model_indices: list[int],
    error: float,
    seed: int,
) -> np.ndarray:
    """Estimate each model's bias: the mean of the approximate score minus the exact score."""
    columns = [
        *SCALED_FEATURES,
        *(f"labels[{i}]" for i in range(stats.model.max() + 1)),
    ]
    residuals = np.empty((0, len(model_indices)))
    sample_size = INITIAL_SAMPLE_SIZE
    while len(residuals) < min(sample_size, stats.points):
        sample_df = sample_rows(
            df, key, math.ceil(1.2 * sample_size), seed, stats.points
        )
        samples = to_matrix(
            sample_df.selectExpr(*columns, *(f"rough_{i}" for i in model_indices))
        )
        split_indices = [len(SCALED_FEATURES), len(columns)]
        features, labels, approx = np.hsplit(samples[len(residuals) :], split_indices)
        sums = _sum_distances(df.selectExpr(*columns), features, stats)
        exact = np.column_stack(
            [
                _compute_sample_scores(sums, labels[:, i], stats, i)
                for i in model_indices
            ]
        )
        residuals = np.vstack([residuals, approx - exact])
        sample_size = math.ceil(residuals.var(axis=0).max() / error**2)
    return residuals.mean(axis=0)


def _compute_sample_scores(
    sums: np.ndarray, labels: np.ndarray, stats: _ClusterStats, model_idx: int
) -> np.ndarray:
    """Compute each sample's exact silhouette score for one model; singleton clusters score 0."""
    model_mask = stats.model == model_idx
    sums = sums[:, model_mask]
    sizes = stats.size[model_mask]
    is_member = labels[:, None] == stats.label[model_mask]
    num_other_members = is_member @ sizes - 1
    intra_dist = sums[is_member] / np.maximum(num_other_members, 1)
    inter_dist = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (num_other_members > 0) & (max_dist > 0)
    return np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros(len(sums)), where=is_defined
    )


def _sum_distances(
    df: DataFrame, samples: np.ndarray, stats: _ClusterStats
) -> np.ndarray:
    """Sum the distances from each sample to the members of each cluster.

    ``df`` contains the features followed by one label per model. Tasks return only partial sums.
    """
    num_features = samples.shape[1]
    shape = (len(samples), len(stats.size))
    label_columns = num_features + stats.model
    cluster_labels = stats.label
    block_size = max(8, _BLOCK_CELLS // len(samples))
    # Appending each point's squared norm and a 1 gives squared distances in one matrix product.
    weights = np.vstack(
        [-2 * samples.T, np.ones(len(samples)), (samples * samples).sum(axis=1)]
    )
    broadcast_weights = df.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(weights)
    )

    def sum_partition_distances(batches):
        sums = np.zeros(shape[::-1])
        for batch in batches:
            matrix = np.column_stack(
                [col.to_numpy(zero_copy_only=False) for col in batch.columns]
            )
            points = matrix[:, :num_features]
            points = np.column_stack(
                [points, (points * points).sum(axis=1), np.ones(len(points))]
            )
            membership = (matrix[:, label_columns] == cluster_labels).T.astype(float)
            for start in range(0, len(points), block_size):
                distances = points[start : start + block_size] @ broadcast_weights.value
                np.sqrt(np.abs(distances, out=distances), out=distances)
                sums += membership[:, start : start + block_size] @ distances
        yield pa.record_batch(
            {"cell": np.arange(sums.size), "distance": sums.T.ravel()}
        )

    try:
        partial_sums = df.mapInArrow(
            sum_partition_distances, "cell long, distance double"
        )
        cells = to_matrix(partial_sums.groupBy("cell").sum("distance"))
    finally:
        broadcast_weights.unpersist()
    return cells[cells[:, 0].argsort(), 1].reshape(shape)
