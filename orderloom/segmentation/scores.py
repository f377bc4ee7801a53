"""Cluster compactness and separation metrics: Calinski-Harabasz and Davies-Bouldin scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderloom.segmentation.centres import Model, explode_by_model
from orderloom.tables import DOUBLE, INT, SCALED_FEATURES, TEXT, schema_of
from orderloom.workspace import create_small_dataframe

# Distances below this, in standardised units, are treated as floating-point noise.
_EPSILON = 1e-9
_SCORE_SCHEMA = schema_of(
    model_name=TEXT,
    clusters=INT,
    within_ss=DOUBLE,
    between_ss=DOUBLE,
    calinski_harabasz=DOUBLE,
    davies_bouldin=DOUBLE,
)


def separation_scores(labelled: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute both scores per model, using cluster means as centres; undefined scores are null.

    ``labelled`` is the output of ``with_labels``. Two passes aggregate it to one row per cluster.
    """
    assignments = explode_by_model(labelled, models)
    cluster_keys = ["model_name", "cluster_no"]
    mean = F.expr(f"array({', '.join(f'avg({name})' for name in SCALED_FEATURES)})")
    sq_distance_sql = " + ".join(
        f"pow({name} - mean[{i}], 2)" for i, name in enumerate(SCALED_FEATURES)
    )
    aggregated = assignments.groupBy(cluster_keys).agg(mean.alias("mean"))
    means = create_small_dataframe(
        labelled.sparkSession, aggregated.collect(), aggregated.schema
    )
    clusters = (
        assignments.join(F.broadcast(means), cluster_keys)
        .withColumn("gap", F.expr(sq_distance_sql))
        .groupBy(cluster_keys)
        .agg(
            F.count("*").alias("size"),
            F.sum("gap").alias("squares"),
            F.avg(F.sqrt("gap")).alias("spread"),
        )
        .join(F.broadcast(means), cluster_keys)
        .collect()
    )
    scores = [
        (
            model.name,
            *_compute_scores([row for row in clusters if row.model_name == model.name]),
        )
        for model in models
    ]
    return create_small_dataframe(labelled.sparkSession, scores, _SCORE_SCHEMA)


def _compute_scores(
    clusters: Sequence[Row],
) -> tuple[int, float, float, float | None, float | None]:
    k = len(clusters)
    within_ss = float(sum(cluster.squares for cluster in clusters))
    if k < 2:
        return k, within_ss, 0.0, None, None
    sizes = np.array([cluster.size for cluster in clusters])
    means = np.array([cluster.mean for cluster in clusters])
    dispersions = np.array([cluster.spread for cluster in clusters])
    n = sizes.sum()
    between_ss = float(sizes @ ((means - sizes @ means / n) ** 2).sum(axis=1))
    has_variance = n > k and dispersions.max() > _EPSILON
    calinski_harabasz = (
        (between_ss / (k - 1)) / (within_ss / (n - k)) if has_variance else None
    )
    return (
        k,
        within_ss,
        between_ss,
        calinski_harabasz,
        _davies_bouldin(means, dispersions),
    )


def _davies_bouldin(means: np.ndarray, dispersions: np.ndarray) -> float | None:
    max_ratios = []
    for i, mean in enumerate(means):
        distances = np.delete(np.linalg.norm(means - mean, axis=1), i)
        if distances.min() == 0:
            return None
        max_ratios.append(
            ((dispersions[i] + np.delete(dispersions, i)) / distances).max()
        )
    return float(np.mean(max_ratios))
