"""Cluster profiling: feature means, composition and personas."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from orderloom.functions.numbers import finite_sql, safe_divide
from orderloom.operators.reshape import unpivot_text
from orderloom.tables import FEATURES, TEXT
from orderloom.workspace import materialize, create_small_dataframe

TOP_STATES = 5
# Weights for a cluster's RFM score: frequent, recent and high-spending customers score highest.
PERSONA_WEIGHTS = {"frequency": 1, "recency": -1, "monetary": 1}
_EQUAL_MEANS_TOLERANCE = 1e-13


def _compute_cluster_means(assignments: DataFrame, keys: Sequence[str]) -> DataFrame:
    means = (F.expr(f"avg({finite_sql(name)}) AS {name}") for name in FEATURES)
    return assignments.groupBy(*keys).agg(F.count("*").alias("customers"), *means)


def build_cluster_profiles(assignments: DataFrame) -> DataFrame:
    """Return the size, mean and z-score across clusters for each model, cluster and feature.

    ``assignments`` must contain ``model_name``, ``cluster_no`` and the unscaled features.
    """
    model_window = Window.partitionBy("model_name")
    feature_window = Window.partitionBy("model_name", "feature")
    mean = F.col("mean_value")
    stddev = F.stddev_samp(mean).over(feature_window)
    has_variance = stddev > _EQUAL_MEANS_TOLERANCE * F.max(F.abs(mean)).over(
        feature_window
    )
    return (
        _compute_cluster_means(assignments, ["model_name", "cluster_no"])
        .withColumn(
            "share", safe_divide("customers", F.sum("customers").over(model_window))
        )
        .unpivot(
            ["model_name", "cluster_no", "customers", "share"],
            FEATURES,
            "feature",
            "mean_value",
        )
        .withColumn(
            "zscore",
            F.when(has_variance, (mean - F.avg(mean).over(feature_window)) / stddev),
        )
        .select(
            "model_name",
            "cluster_no",
            "feature",
            "customers",
            "share",
            "mean_value",
            "zscore",
        )
    )


def compute_cluster_composition(
    assignments: DataFrame, top_states: int = TOP_STATES
) -> DataFrame:
    """Count each cluster's customers by payment type and by top state, including zero counts.

    Shares are computed before filtering to the top states, so state shares may sum to less than 1.
    """
    state = "customer_state"
    payment = "dominant_payment_type"
    counts = materialize(
        unpivot_text(assignments, [state, payment], ids=["cluster_no"])
        .groupBy(
            "cluster_no", F.col("measure").alias("axis"), F.col("value").alias("label")
        )
        .agg(F.count("*").alias("customers"))
    )
    label_totals = counts.groupBy("axis", "label").agg(
        F.sum("customers").alias("overall")
    )
    states = label_totals.filter(F.col("axis") == state).orderBy(
        F.desc("overall"), "label"
    )
    selected_labels = label_totals.filter(F.col("axis") == payment).union(
        states.limit(top_states)
    )
    cluster_totals = counts.groupBy("cluster_no", "axis").agg(
        F.sum("customers").alias("labelled")
    )
    return (
        selected_labels.join(F.broadcast(cluster_totals), "axis")
        .join(counts, ["cluster_no", "axis", "label"], "left")
        .fillna(0, ["customers"])
        .withColumn("share", safe_divide("customers", "labelled"))
        .select("cluster_no", "axis", "label", "customers", "share")
    )


def assign_personas(assignments: DataFrame) -> DataFrame:
    """Return one row per ``cluster_no`` with its size, feature means and ``persona``.

    The cluster with the highest RFM score is ``vip``, the lowest-scoring remaining cluster is
    ``at_risk``, and the rest are ``core``. Ties go to the lowest cluster number.
    """
    summary = _compute_cluster_means(assignments, ["cluster_no"])
    clusters = sorted(summary.collect(), key=lambda cluster: cluster.cluster_no)
    rows = [
        (*cluster, name)
        for cluster, name in zip(clusters, _choose_persona_names(clusters))
    ]
    schema = StructType([*summary.schema, StructField("persona", TEXT)])
    return create_small_dataframe(assignments.sparkSession, rows, schema)


def with_persona(assignments: DataFrame, cluster_personas: DataFrame) -> DataFrame:
    """Add each row's ``persona`` by looking up its cluster in the output of ``assign_personas``."""
    persona_lookup = cluster_personas.select("cluster_no", "persona")
    return assignments.join(F.broadcast(persona_lookup), "cluster_no", "left")


def _choose_persona_names(clusters: Sequence[Row]) -> list[str]:
    if not clusters:
        return []
    scores = np.zeros(len(clusters))
    for feature, weight in PERSONA_WEIGHTS.items():
        means = np.array([cluster[feature] or 0.0 for cluster in clusters]).round(2)
        if means.min() < means.max():
            scores += weight * (means - means.mean()) / means.std()
    scores = scores.round(9)
    names = ["core"] * len(clusters)
    best = int(scores.argmax())
    scores[best] = np.inf
    names[int(scores.argmin())] = "at_risk"
    names[best] = "vip"
    return names
