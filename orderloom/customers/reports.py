"""Dashboard panels and the statistical report, both computed from a feature file."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from orderloom.customers import dashboard
from orderloom.customers.population import with_profile_ids
from orderloom.operators.association import chi_square_tests, fit_pairwise_regressions
from orderloom.operators.ranks import compute_spearman
from orderloom.operators.reshape import union_all
from orderloom.operators.sampling import sample_rows
from orderloom.operators.summaries import describe, describe_numeric_columns
from orderloom.sources.csv import write_csv
from orderloom.sources.snapshots import SnapshotStore, current_stamp
from orderloom.tables import FEATURES, LONG, CATEGORICAL_FEATURES, TEXT, schema_of
from orderloom.workspace import run_in_parallel, materialize, create_small_dataframe

log = logging.getLogger(__name__)

PANEL_TABLE = "dashboard_panels"
KPI_TABLE = "dashboard_headline"
SCATTER_TABLE = "dashboard_scatter_sample"
SEGMENT_EXPORT = "dashboard_segment_csv"
ANALYSIS_TABLE = "feature_analysis"


def refresh_panels(
    customers: DataFrame,
    store: SnapshotStore,
    segment_filter: dashboard.SegmentFilter | None = None,
    use_medians: bool = False,
) -> DataFrame:
    """Select a segment and write its panels, KPIs, scatter plot sample and CSV export.

    Returns the panels: row counts for the file and the segment, the segment's customer counts
    for the top states and by payment type, and summary statistics for each column.
    """
    spark, timestamp = store.spark, current_stamp()
    segment = materialize(
        dashboard.select_segment(customers, segment_filter).select(*customers.columns)
    )
    segment_size = segment.count()
    segment_with_ids = with_profile_ids(segment)
    scatter_sample = sample_rows(
        segment_with_ids, "profile_id", dashboard.SCATTER_SAMPLE, total=segment_size
    )
    tasks = {
        "groups": partial(dashboard.overview, segment),
        "columns": partial(describe, segment, FEATURES, dashboard.LIST_FILTERS),
        "scatter": partial(
            store.write, SCATTER_TABLE, scatter_sample.drop("profile_id"), timestamp
        ),
        "export": partial(
            write_csv, segment, store.new_path(SEGMENT_EXPORT, timestamp)
        ),
    }
    group_stats, column_stats, *_ = run_in_parallel(spark, tasks).values()
    kpis = dashboard.compute_kpis(segment, use_medians)
    log.info("Segment: %s", store.write(KPI_TABLE, kpis, timestamp).first().asDict())

    row_counts = [
        ("customers", "file", customers.count()),
        ("customers", "segment", segment_size),
    ]
    panels = (
        create_small_dataframe(
            spark, row_counts, schema_of(panel=TEXT, label=TEXT, n=LONG)
        )
        .union(group_stats.filter("axis != 'all'").select("axis", "label", "customers"))
        .unionByName(
            column_stats.selectExpr("'column' AS panel", "column_name AS label", "*"),
            allowMissingColumns=True,
        )
        .drop("column_name", "skewness")
    )
    return store.write(PANEL_TABLE, panels, timestamp)


def analyse_features(customers: DataFrame, store: SnapshotStore) -> DataFrame:
    """Write and return a report for identifying skewed features and redundant column pairs."""
    delivery_cols = ("avg_delivery_days", "avg_shipping_delay")
    tasks = {
        "feature": lambda: describe_numeric_columns(customers, FEATURES).selectExpr(
            "column_name AS column_a",
            "string(null) AS column_b",
            *("n", "mean", "std", "median", "skewness"),
        ),
        "rank": lambda: compute_spearman(customers, FEATURES).toDF(
            "column_a", "column_b", "n", "rho"
        ),
        "linear": lambda: fit_pairwise_regressions(customers, delivery_cols).selectExpr(
            "feature_x AS column_a", "feature_y AS column_b", "n", "r", "p_value"
        ),
        "nominal": lambda: chi_square_tests(customers, CATEGORICAL_FEATURES).drop(
            "dof", "significant"
        ),
    }
    metric_cols = (
        "mean",
        "std",
        "median",
        "skewness",
        "rho",
        "r",
        "chi2",
        "p_value",
        "cramers_v",
    )
    report = union_all(
        df.selectExpr(
            f"'{analysis}' AS analysis",
            *("column_a", "column_b", "n"),
            *(
                name if name in df.columns else f"double(null) AS {name}"
                for name in metric_cols
            ),
        )
        for analysis, df in run_in_parallel(store.spark, tasks).items()
    )
    return store.write(ANALYSIS_TABLE, report)
