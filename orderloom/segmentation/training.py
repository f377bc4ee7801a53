"""Segmentation jobs that train and compare models and assign customer personas."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.reshape import union_all
from orderloom.segmentation.birch import fit_birch
from orderloom.segmentation.centres import Model, explode_by_model, with_labels
from orderloom.segmentation.components import Components
from orderloom.segmentation.kmeans import fit_kmeans, fit_minibatch
from orderloom.segmentation.profiles import assign_personas, with_persona
from orderloom.segmentation.scaler import Scaler
from orderloom.segmentation.scores import separation_scores
from orderloom.segmentation.silhouette import silhouettes
from orderloom.segmentation.store import load_components, load_model, save_models
from orderloom.sources.lake import Lake
from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import FEATURES, SCALED_FEATURES
from orderloom.workspace import cached, run_in_parallel, materialize

log = logging.getLogger(__name__)

COMPARISON_TABLE = "model_comparison"
SEGMENT_TABLE = "customer_segments"


@dataclass(frozen=True)
class TrainedModels:
    """The models saved by a training run, with ``clusterings`` sorted by name."""

    scaler: Scaler
    components: Components
    clusterings: Sequence[Model]


@contextmanager
def training_points(
    customers: DataFrame, key: str
) -> Iterator[tuple[Scaler, DataFrame]]:
    """Yield a fitted scaler and the standardised ``customers``, cached until the context exits."""
    scaler = Scaler.fit(customers)
    with cached(scaler.transform(customers).select(key, *SCALED_FEATURES)) as points:
        yield scaler, points


def train(customers: DataFrame, key: str, store: SnapshotStore) -> TrainedModels:
    """Fit, save and reload the scaler, two principal components and three clustering models."""
    with training_points(customers, key) as (scaler, points):
        fit_tasks = {
            "components": partial(Components.fit, points),
            "birch": partial(fit_birch, points),
            "kmeans": lambda: fit_kmeans(points, key).model,
            "minibatch_kmeans": partial(fit_minibatch, points, key),
        }
        components, *models = run_in_parallel(store.spark, fit_tasks).values()
    log.info("The components explain %s of the variance", components.explained)
    save_models(store, scaler, models, components)
    reloaded = [load_model(store, model.name).model for model in models]
    if _checksum(store.spark, reloaded) != _checksum(store.spark, models):
        raise RuntimeError("Saving changed the centres of a model")
    return TrainedModels(*load_components(store), reloaded)


def _checksum(spark: SparkSession, models: Sequence[Model]) -> int:
    centres = union_all(model.table(spark) for model in models)
    return centres.agg(F.bit_xor(F.xxhash64(*centres.columns))).first()[0]


def label_and_evaluate(
    customers: DataFrame, key: str, trained_models: TrainedModels, store: SnapshotStore
) -> DataFrame:
    """Return each customer's cluster per model, with that model's three evaluation metrics.

    The metrics are also written to a separate table with one row per model.
    """
    models = trained_models.clusterings
    points = trained_models.scaler.transform(customers).select(key, *SCALED_FEATURES)
    labelled = materialize(with_labels(points, models))
    metric_tasks = {
        "silhouette": partial(silhouettes, labelled, key, models),
        "separation": partial(separation_scores, labelled, models),
    }
    silhouette, separation = run_in_parallel(store.spark, metric_tasks).values()
    metric_columns = ("silhouette", "calinski_harabasz", "davies_bouldin")
    comparison = silhouette.join(separation, "model_name").select(
        "model_name", *metric_columns
    )
    saved_metrics = store.write(COMPARISON_TABLE, comparison.coalesce(1))
    labels = explode_by_model(labelled, models).join(
        F.broadcast(saved_metrics), "model_name"
    )
    return labels.select("model_name", key, "cluster_no", *metric_columns)


def segment(customers: DataFrame, key: str, lake: Lake) -> DataFrame:
    """Fit k-means, save it with its scaler, and store each customer's cluster and persona."""
    with training_points(customers, key) as (scaler, points):
        model = fit_kmeans(points, key).model
    save_models(lake.models, scaler, [model])
    return store_segments(customers, key, lake, model.name)


def store_segments(
    customers: DataFrame, key: str, lake: Lake, model_name: str
) -> DataFrame:
    """Store each customer's cluster and persona using the latest version of ``model_name``."""
    members = load_model(lake.models, model_name).assign(customers.fillna(0, FEATURES))
    segments = with_persona(members, assign_personas(members)).select(
        key, "cluster_no", "persona"
    )
    return lake.results.write(SEGMENT_TABLE, segments)
