import numpy as np
import pandas as pd
import pytest

from orderloom.plans import customers_sql
from orderloom.plans import segmentation as jobs
from orderloom.segmentation import birch, kmeans, training
from orderloom.segmentation.centres import (
    CentreModel,
    UnknownModelError,
    assign_by_model_name,
    with_labels,
)
from orderloom.segmentation.profiles import assign_personas
from orderloom.segmentation.scaler import Scaler
from orderloom.segmentation.ward import ward_labels
from orderloom.sources.parquet import read_table
from orderloom.tables import FEATURES, PROFILES, SCALED_FEATURES, SCORE_REQUESTS
from tests import brute_force
from tests.support import assert_same_rows, run_sql, make_table

KEY = "profile_id"


def to_sorted_pandas(df, sort_key=KEY) -> pd.DataFrame:
    return df.toPandas().sort_values(sort_key, ignore_index=True)


def load_standardized_points(data_dir) -> np.ndarray:
    profiles_pdf = pd.read_parquet(f"{data_dir}/shopper_profiles.parquet")
    return brute_force.standardize(profiles_pdf.sort_values(KEY))


def load_centres(data_dir, model_name) -> pd.DataFrame:
    centres_pdf = pd.read_parquet(f"{data_dir}/segment_centres.parquet")
    return centres_pdf[centres_pdf.model_name == model_name].sort_values("centre_id")


def make_spend_profiles(spark, *amounts):
    """Build standardized profiles whose only varying feature is ``monetary``."""
    df = make_table(
        spark, PROFILES, *({KEY: i, "monetary": m} for i, m in enumerate(amounts))
    )
    return Scaler.fit(df).transform(df)


def assert_good_clusters(points, labels, settled, slack):
    nearest_labels = brute_force.pairwise_distances(
        points, brute_force.cluster_means(points, labels)
    ).argmin(axis=1)
    assert set(labels) == {0, 1, 2}
    assert (nearest_labels == labels).mean() >= settled
    assert brute_force.squared_error(
        points, labels
    ) <= slack * brute_force.best_error_of_ten_restarts(points)


def test_pca_projection_matches_svd(spark, data_dir):
    points = load_standardized_points(data_dir)
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    loadings = np.array(
        [row * np.sign(row[np.abs(row).argmax()]) for row in components[:2]]
    )

    projected_pdf = to_sorted_pandas(jobs.pca_projection(spark, data_dir))
    assert np.allclose(projected_pdf[["pc1", "pc2"]], points @ loadings.T)
    assert np.allclose(
        projected_pdf[["explained_1", "explained_2"]],
        singular_values[:2] ** 2 / points.size,
    )
    loadings_pdf = to_sorted_pandas(jobs.pca_loadings(spark, data_dir), "component")
    assert np.allclose(loadings_pdf[list(SCALED_FEATURES)], loadings)

    dashboard_pdf = to_sorted_pandas(
        jobs.dashboard_cluster_view(spark, data_dir)
    ).merge(projected_pdf)
    expected = dashboard_pdf[[KEY, "cluster_no", "pc1", "pc2"]].itertuples(index=False)
    assert_same_rows(jobs.dashboard_cluster_map(spark, data_dir), expected)


def test_kmeans_converges_to_near_optimal_clusters(spark, larger_dir):
    points = load_standardized_points(larger_dir)
    result_pdf = to_sorted_pandas(jobs.kmeans_segments(spark, larger_dir))
    labels = result_pdf.cluster_no.to_numpy()
    assert_good_clusters(points, labels, settled=0.99, slack=1.02)
    assigned_centres = brute_force.cluster_means(points, labels)[labels]
    assert np.allclose(
        result_pdf.distance,
        np.linalg.norm(points - assigned_centres, axis=1),
        atol=1e-9,
    )


@pytest.mark.parametrize("tables", ["data_dir", "larger_dir"])
def test_minibatch_kmeans_finds_near_optimal_clusters(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    labels = to_sorted_pandas(
        jobs.minibatch_segments(spark, input_dir)
    ).cluster_no.to_numpy()
    assert_good_clusters(
        load_standardized_points(input_dir), labels, settled=0.95, slack=1.05
    )


def test_kmeans_finds_singleton_cluster_in_imbalanced_data(spark):
    template_df = make_table(spark, PROFILES, {}).drop(KEY, "monetary")
    profiles_df = template_df.selectExpr(
        "*", f"explode(sequence(0L, 400000L)) AS {KEY}"
    ).selectExpr("*", f"if({KEY} = 0, 1D, 100D * ({KEY} % 2)) AS monetary")
    with training.training_points(profiles_df, KEY) as (_, points_df):
        assert list(kmeans.fit_kmeans(points_df, KEY).members) == [200_000, 200_000, 1]
        sizes_df = (
            kmeans.fit_minibatch(points_df, KEY)
            .assign(points_df)
            .groupBy("cluster_no")
            .count()
        )
        assert_same_rows(sizes_df, [(0, 200_000), (1, 200_000), (2, 1)])


def test_warm_start_matches_reference_lloyd_algorithm(spark, data_dir):
    initial_pdf = load_centres(data_dir, "kmeans")
    initial_centres = initial_pdf[list(SCALED_FEATURES)].to_numpy()
    iterations, labels, centres = brute_force.run_lloyd(
        load_standardized_points(data_dir), initial_centres
    )
    result_pdf = to_sorted_pandas(jobs.kmeans_warm_start(spark, data_dir), "centre_id")
    assert list(result_pdf.cluster_no) == list(initial_pdf.cluster_no)
    assert (set(result_pdf.rounds), list(result_pdf.members)) == (
        {iterations},
        list(np.bincount(labels)),
    )
    assert np.allclose(result_pdf[list(SCALED_FEATURES)], centres, atol=1e-12)


def test_empty_cluster_keeps_initial_centre(spark):
    initial_centres = np.array([[0.0] * 12, [50.0] * 12])
    fit = kmeans.refine(
        make_spend_profiles(spark, 1, 2, 3),
        CentreModel.fitted("kmeans", initial_centres),
    )
    assert list(fit.members) == [3, 0]
    assert np.allclose(fit.means, initial_centres)


def test_ward_linkage_matches_brute_force():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(25, 4))
    sizes = rng.integers(1, 50, 25)
    labels = ward_labels(centres, sizes, 3)
    clusters = {frozenset(np.flatnonzero(labels == label)) for label in range(3)}
    assert clusters == brute_force.ward_clusters(centres, sizes, 3)


def test_birch_recovers_synthetic_clusters(spark):
    points_df = make_spend_profiles(spark, *(1000 * (i % 3) + i for i in range(300)))
    labelled_pdf = to_sorted_pandas(birch.fit_birch(points_df).assign(points_df))
    assert len(set(zip(labelled_pdf[KEY] % 3, labelled_pdf.cluster_no))) == 3
    assert labelled_pdf.cluster_no.nunique() == 3
    assert labelled_pdf.distance.max() <= birch.MAX_RADIUS


def test_birch_respects_max_radius_across_multiple_blocks(spark, larger_dir):
    points = load_standardized_points(larger_dir)
    profiles_df = read_table(spark, larger_dir, PROFILES)
    points_df = (
        Scaler.fit(profiles_df).transform(profiles_df).select(KEY, *SCALED_FEATURES)
    )
    subclusters_pdf = birch.build_subclusters(points_df).toPandas()
    sums_of_squares = subclusters_pdf.scatter + subclusters_pdf.members * (
        subclusters_pdf[list(SCALED_FEATURES)] ** 2
    ).sum(1)
    assert (
        np.sqrt(subclusters_pdf.scatter / subclusters_pdf.members).max()
        <= birch.MAX_RADIUS
    )
    assert subclusters_pdf.members.sum() == len(points) > 4 * len(subclusters_pdf)
    assert sums_of_squares.sum() == pytest.approx((points**2).sum())

    model = birch.fit_birch(points_df)
    repartitioned_model = birch.fit_birch(points_df.repartition(5))
    centres_pdf = to_sorted_pandas(model.table(spark), "centre_id")
    labelled_pdf = to_sorted_pandas(model.assign(points_df))
    distances = brute_force.pairwise_distances(
        centres_pdf[list(SCALED_FEATURES)].to_numpy(), points[::100]
    )
    assert centres_pdf.equals(
        to_sorted_pandas(repartitioned_model.table(spark), "centre_id")
    )
    assert list(labelled_pdf.centre_id[::100]) == list(
        centres_pdf.centre_id[distances.argmin(axis=0)]
    )
    assert_good_clusters(
        points, labelled_pdf.cluster_no.to_numpy(), settled=0.8, slack=1.2
    )


def test_birch_labels_every_profile(spark, data_dir):
    result_pdf = to_sorted_pandas(jobs.birch_segments(spark, data_dir))
    assert result_pdf.groupby("subcluster_id").cluster_no.nunique().max() == 1
    assert_good_clusters(
        load_standardized_points(data_dir),
        result_pdf.cluster_no.to_numpy(),
        settled=0.8,
        slack=1.2,
    )


def test_sampled_silhouette_scores_are_close_to_exact(spark, sample_tables):
    input_dir = str(sample_tables / "sf0.01")
    points = load_standardized_points(input_dir)
    for model_name, n_customers, n_clusters, silhouette in jobs.silhouette_scores(
        spark, input_dir
    ).collect():
        centres_pdf = load_centres(input_dir, model_name)
        distances = brute_force.pairwise_distances(
            points, centres_pdf[list(SCALED_FEATURES)].to_numpy()
        )
        labels = centres_pdf.cluster_no.to_numpy()[distances.argmin(axis=1)]
        assert (n_customers, n_clusters) == (len(points), 3)
        assert silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.01
        )


def test_trained_model_metrics_match_brute_force(spark, data_dir):
    points = load_standardized_points(data_dir)
    results_by_model = to_sorted_pandas(
        jobs.train_segment_models(spark, data_dir)
    ).groupby("model_name")
    assert set(results_by_model.groups) == {"kmeans", "minibatch_kmeans", "birch"}
    for _, pdf in results_by_model:
        labels = pdf.cluster_no.to_numpy()
        assert set(labels) == {0, 1, 2}
        for metric in ("silhouette", "calinski_harabasz", "davies_bouldin"):
            assert np.allclose(
                pdf[metric], getattr(brute_force, metric)(points, labels), rtol=1e-7
            )


def test_segment_customers_assigns_clusters_and_personas_from_raw_tables(
    spark, data_dir
):
    columns, rows = run_sql(data_dir, customers_sql.CUSTOMER_FEATURES)
    segments_pdf = jobs.segment_customers(spark, data_dir).toPandas()
    customers_pdf = pd.DataFrame(rows, columns=columns).merge(
        segments_pdf, validate="1:1"
    )
    assert len(customers_pdf) == len(rows) == len(segments_pdf)
    labels = customers_pdf.cluster_no.to_numpy()
    assert_good_clusters(
        brute_force.standardize(customers_pdf), labels, settled=0.99, slack=1.05
    )

    rfm_pdf = (
        customers_pdf[["frequency", "recency", "monetary"]].astype(float).fillna(0)
    )
    means_pdf = rfm_pdf.groupby(customers_pdf.persona).mean().round(2)
    rfm_scores = ((means_pdf - means_pdf.mean()) / means_pdf.std(ddof=0)).fillna(0) @ [
        1,
        -1,
        1,
    ]
    assert list(rfm_scores.sort_values().index) == ["at_risk", "core", "vip"]


@pytest.mark.parametrize(
    ("clusters", "names"),
    [
        ([(3, 10, 900), (1, 300, 50), (2, 100, 200)], ["vip", "at_risk", "core"]),
        ([(1, 10, 50), (1, 300, 900)], ["vip", "at_risk"]),
        ([(1, 1, 1)] * 4, ["vip", "at_risk", "core", "core"]),
        ([(1, 1, 1)], ["vip"]),
    ],
)
def test_assign_personas(spark, clusters, names):
    columns = (KEY, "frequency", "recency", "monetary")
    rows = [
        dict(zip(columns, (cluster_no, *means)))
        for cluster_no, means in enumerate(clusters)
    ]
    labelled_df = make_table(spark, PROFILES, *rows).withColumnRenamed(
        KEY, "cluster_no"
    )
    assert [row.persona for row in assign_personas(labelled_df).collect()] == names


def test_model_without_centres_raises_unknown_model_error(spark, data_dir):
    with pytest.raises(UnknownModelError, match="retired"):
        jobs.dashboard_cluster_view(spark, data_dir, model_name="retired")


def test_scoring_without_models_returns_null_assignments(spark):
    points_df = make_spend_profiles(spark, 1).selectExpr("*", "'kmeans' AS model_name")
    scored_df = assign_by_model_name(points_df, []).select(
        "centre_id", "cluster_no", "distance"
    )
    assert_same_rows(scored_df, [(None, None, None)])
