"""Jobs that train segmentation models, score customers with saved models, and profile clusters."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.customers import features
from orderloom.customers.dashboard import SegmentFilter, select_segment
from orderloom.customers.population import read_profiles
from orderloom.functions.vectors import distance_to_centroid
from orderloom.segmentation import centres, kmeans, profiles, scoring, training
from orderloom.segmentation.birch import fit_birch
from orderloom.segmentation.centres import CentreModel, Model
from orderloom.segmentation.components import COMPONENT_TABLE, Components
from orderloom.segmentation.scaler import Scaler
from orderloom.segmentation.scores import separation_scores
from orderloom.segmentation.silhouette import STANDARD_ERROR, silhouettes
from orderloom.segmentation.store import load_components, load_model, save_models
from orderloom.segmentation.training import training_points
from orderloom.sources.lake import Lake
from orderloom.sources.parquet import read_table, read_tables
from orderloom.sources.snapshots import SnapshotStore
from orderloom.tables import PROFILES, SCALED_FEATURES, SCORE_REQUESTS, SEGMENT_CENTRES
from orderloom.workspace import cached, run_in_parallel, without_leftovers

log = logging.getLogger(__name__)

_KEY = "profile_id"


def _fit_scaler_and_transform(
    spark: SparkSession, data_dir: str
) -> tuple[Scaler, DataFrame]:
    customers = read_table(spark, data_dir, PROFILES)
    scaler = Scaler.fit(customers)
    return scaler, scaler.transform(customers)


def _load_scaled_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fit_scaler_and_transform(spark, data_dir)[1]


def _load_model(spark: SparkSession, data_dir: str, name: str) -> CentreModel:
    return CentreModel.named(read_table(spark, data_dir, SEGMENT_CENTRES), name)


def _load_models(spark: SparkSession, data_dir: str) -> list[CentreModel]:
    return centres.read_models(read_table(spark, data_dir, SEGMENT_CENTRES))


def _load_model_and_points(
    spark: SparkSession,
    data_dir: str,
    name: str,
    feature_file: str | None,
    models_dir: str | None,
) -> tuple[Model, DataFrame]:
    """Return the named model and the scaled customer profiles.

    Load the model and its scaler from ``models_dir`` if given. Otherwise, load the model from
    ``data_dir`` and fit a scaler on the profiles.
    """
    customers = read_profiles(spark, data_dir, feature_file)
    if models_dir:
        scaler, model = load_model(SnapshotStore(spark, models_dir), name)
    else:
        model = _load_model(spark, data_dir, name)
        scaler = Scaler.fit(customers)
    return model, scaler.transform(customers)


def standardize_features(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Standardize the twelve features and save the fitted scaler for later scoring."""
    scaler, scaled_df = _fit_scaler_and_transform(spark, data_dir)
    scaler.save(Lake.at(spark, lake_dir).models)
    return scaled_df.select(_KEY, *SCALED_FEATURES)


def pca_projection(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Project customers onto the first two principal components and report explained variance."""
    scaler, scaled_df = _fit_scaler_and_transform(spark, data_dir)
    components = Components.fit(scaled_df)
    save_models(Lake.at(spark, lake_dir).models, scaler, components=components)
    explained_variance_cols = (
        F.lit(ratio).cast("double").alias(f"explained_{component_no}")
        for component_no, ratio in enumerate(components.explained, start=1)
    )
    return components.transform(scaled_df).select(
        _KEY, "pc1", "pc2", *explained_variance_cols
    )


def pca_loadings(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the loadings and explained variance of the first two principal components."""
    store = Lake.at(spark, lake_dir).models
    scaler, scaled_df = _fit_scaler_and_transform(spark, data_dir)
    save_models(store, scaler, components=Components.fit(scaled_df))
    return store.read_latest(COMPONENT_TABLE)


def kmeans_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit three k-means clusters and return each customer's cluster and centroid distance."""
    with training_points(read_table(spark, data_dir, PROFILES), _KEY) as (
        scaler,
        scaled_df,
    ):
        fit = kmeans.fit_kmeans(scaled_df, _KEY)
    save_models(Lake.at(spark, lake_dir).models, scaler, [fit.model])
    distance = distance_to_centroid(SCALED_FEATURES, fit.means, "cluster_no")
    return fit.model.assign(scaled_df).select(
        _KEY, "cluster_no", distance.alias("distance")
    )


def minibatch_segments(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    batch_size: int = kmeans.BATCH_SIZE,
    tolerance: float = kmeans.BATCH_TOLERANCE,
) -> DataFrame:
    """Fit three mini-batch k-means clusters and return each customer's cluster."""
    with training_points(read_table(spark, data_dir, PROFILES), _KEY) as (
        scaler,
        scaled_df,
    ):
        model = kmeans.fit_minibatch(
            scaled_df, _KEY, batch_size=batch_size, tolerance=tolerance
        )
    save_models(Lake.at(spark, lake_dir).models, scaler, [model])
    return model.assign(scaled_df).select(_KEY, "cluster_no")


def birch_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Fit three BIRCH clusters and return each customer's cluster and nearest subcluster."""
    scaler, scaled_df = _fit_scaler_and_transform(spark, data_dir)
    model = fit_birch(scaled_df)
    save_models(Lake.at(spark, lake_dir).models, scaler, [model])
    labelled_df = model.assign(scaled_df.select(_KEY, *SCALED_FEATURES))
    return labelled_df.selectExpr(_KEY, "cluster_no", "centre_id AS subcluster_id")


def kmeans_warm_start(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Warm-start the stored k-means model on current customers, preserving its cluster numbers."""
    model = _load_model(spark, data_dir, "kmeans")
    with training_points(read_table(spark, data_dir, PROFILES), _KEY) as (
        scaler,
        scaled_df,
    ):
        fit = kmeans.refine(scaled_df, model)
    save_models(Lake.at(spark, lake_dir).models, scaler, [fit.moved])
    return fit.report(spark)


def train_segment_models(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train, save and reload three models, then label every customer and evaluate the models."""
    lake = Lake.at(spark, lake_dir)
    customers = read_table(spark, data_dir, PROFILES)
    trained = training.train(customers, _KEY, lake.models)
    return training.label_and_evaluate(customers, _KEY, trained, lake.results)


@without_leftovers
def segment_customers(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build features from the raw tables and assign each customer a segment and persona."""
    lake = Lake.at(spark, lake_dir)
    customers = features.repair_and_store(
        read_tables(spark, data_dir, features.FEATURE_INPUTS), lake
    )
    return training.segment(customers, features.CUSTOMER_KEY, lake)


def predict_request_segments(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Score manually entered customers with the saved scaler and each request's chosen model."""
    store = Lake.at(spark, lake_dir).models
    scaler = Scaler.fit(read_table(spark, data_dir, PROFILES))
    save_models(store, scaler, _load_models(spark, data_dir))
    return scoring.score_requests(read_table(spark, data_dir, SCORE_REQUESTS), store)


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    wanted: SegmentFilter | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Assign PCA coordinates, clusters and personas to filtered customers and scoring requests.

    Use the saved models in ``models_dir`` if given. Otherwise, first fit the scaler and PCA on the
    profiles, refresh k-means, and save them to the lake along with the other stored models.
    """
    lake = Lake.at(spark, lake_dir)
    raw_tables = read_tables(spark, data_dir, features.FEATURE_INPUTS)
    steps = {"features": partial(features.repair_and_store, raw_tables, lake)}
    if not models_dir:
        steps["models"] = partial(_save_refreshed_models, spark, data_dir, lake.models)
    customers = select_segment(run_in_parallel(spark, steps)["features"], wanted)
    store = SnapshotStore(spark, models_dir) if models_dir else lake.models
    requests = read_table(spark, data_dir, SCORE_REQUESTS)
    return scoring.map_and_name(
        customers, features.CUSTOMER_KEY, requests, store, lake.results
    )


def _save_refreshed_models(
    spark: SparkSession, data_dir: str, store: SnapshotStore
) -> None:
    with training_points(read_table(spark, data_dir, PROFILES), _KEY) as (
        scaler,
        scaled_df,
    ):
        models = [
            kmeans.refine(scaled_df, model).moved if model.name == "kmeans" else model
            for model in _load_models(spark, data_dir)
        ]
        save_models(store, scaler, models, Components.fit(scaled_df))


def dashboard_personas(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "kmeans",
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return each cluster's size, feature means and persona after applying dashboard filters."""
    model, scaled_df = _load_model_and_points(
        spark, data_dir, model_name, feature_file, models_dir
    )
    return profiles.assign_personas(model.assign(select_segment(scaled_df, wanted)))


def dashboard_cluster_view(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "kmeans",
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the cluster and persona of each customer matching the dashboard filters."""
    model, scaled_df = _load_model_and_points(
        spark, data_dir, model_name, feature_file, models_dir
    )
    labelled_df = model.assign(select_segment(scaled_df, wanted))
    clusters = profiles.assign_personas(labelled_df)
    for cluster in clusters.collect():
        log.info("%s: %s", model_name, cluster.asDict())
    return profiles.with_persona(labelled_df, clusters).select(
        _KEY, "cluster_no", "persona"
    )


def dashboard_cluster_map(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "kmeans",
    wanted: SegmentFilter | None = None,
    feature_file: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Return the cluster and 2D PCA coordinates of each customer matching the dashboard filters."""
    model, scaled_df = _load_model_and_points(
        spark, data_dir, model_name, feature_file, models_dir
    )
    labelled_df = model.assign(select_segment(scaled_df, wanted))
    if models_dir:
        components = load_components(SnapshotStore(spark, models_dir))
        projected_df = components.project(labelled_df.drop(*SCALED_FEATURES))
    else:
        projected_df = Components.fit(scaled_df).transform(labelled_df)
    return projected_df.select(_KEY, "cluster_no", "pc1", "pc2")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Calinski-Harabasz and Davies-Bouldin scores of each stored model."""
    models = _load_models(spark, data_dir)
    return separation_scores(
        centres.with_labels(_load_scaled_profiles(spark, data_dir), models), models
    )


def silhouette_scores(
    spark: SparkSession, data_dir: str, error: float = STANDARD_ERROR
) -> DataFrame:
    """Estimate each stored model's mean Euclidean silhouette score to a target standard error."""
    models = _load_models(spark, data_dir)
    scaled_df = _load_scaled_profiles(spark, data_dir).select(_KEY, *SCALED_FEATURES)
    with cached(centres.with_labels(scaled_df, models)) as labelled_df:
        return silhouettes(labelled_df, _KEY, models, error)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster sizes, feature means and their z-scores for each stored model."""
    models = _load_models(spark, data_dir)
    labelled_df = centres.with_labels(_load_scaled_profiles(spark, data_dir), models)
    return profiles.build_cluster_profiles(
        centres.explode_by_model(labelled_df, models)
    )


def cluster_composition(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "kmeans",
    feature_file: str | None = None,
    models_dir: str | None = None,
) -> DataFrame:
    """Break down a stored model's clusters by payment type and the top five customer states."""
    model, scaled_df = _load_model_and_points(
        spark, data_dir, model_name, feature_file, models_dir
    )
    return profiles.compute_cluster_composition(model.assign(scaled_df))
