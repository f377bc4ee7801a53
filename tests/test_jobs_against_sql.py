"""Compare each SQL-expressible job with its reference query on sample tables with edge cases."""

import pytest

from orderloom.plans import (
    customers,
    customers_sql,
    ingestion,
    ingestion_sql,
    quality,
    quality_sql,
    segmentation,
    segmentation_sql,
    statistics,
    statistics_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from orderloom.workspace import materialize
from tests.support import assert_same_rows, run_sql

SLOW_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")

FULL_RESULT_QUERIES = {
    ingestion.ingest_item_files: ingestion_sql.ACCEPTED_ITEM_RECORDS,
    ingestion.infer_file_schemas: ingestion_sql.FILE_SCHEMAS,
    ingestion.read_mixed_folder: ingestion_sql.FOLDER_CONTENTS,
    ingestion.stage_order_feed: ingestion_sql.STAGED_ORDER_FEED,
    ingestion.merge_order_feed: ingestion_sql.MERGED_ORDERS,
    ingestion.load_new_sellers: ingestion_sql.FIRST_SELLER_VERSIONS,
    ingestion.seller_history: ingestion_sql.SELLER_VERSIONS,
    streams.stream_order_upsert: ingestion_sql.LATEST_ORDER_VERSIONS,
    warehouse.dim_customer: warehouse_sql.DIM_CUSTOMER,
    warehouse.dim_seller: warehouse_sql.DIM_SELLER,
    warehouse.dim_product: warehouse_sql.DIM_PRODUCT,
    warehouse.order_payment_summary: warehouse_sql.PAYMENT_SUMMARY,
    warehouse.dim_order_info: warehouse_sql.DIM_ORDER_INFO,
    warehouse.dim_date: warehouse_sql.DIM_DATE,
    warehouse.transform_star_schema: warehouse_sql.FACT_SALES,
    warehouse.run_etl_with_restart: warehouse_sql.FACTS_WITH_ATTRIBUTES,
    warehouse.rebuild_warehouse: warehouse_sql.WAREHOUSE_SIZES,
    warehouse.apply_order_changes: warehouse_sql.CORRECTED_FACTS,
    warehouse.sales_cube: warehouse_sql.SALES_CUBE,
    warehouse.logistics_cube: warehouse_sql.LOGISTICS_CUBE,
    warehouse.sales_cube_axis_totals: warehouse_sql.SALES_DIMENSION_TOTALS,
    warehouse.logistics_cube_axis_totals: warehouse_sql.LOGISTICS_DIMENSION_TOTALS,
    warehouse.sales_cube_rollups: warehouse_sql.SALES_ROLLUPS,
    quality.check_primary_keys: quality_sql.PRIMARY_KEY_VIOLATIONS,
    quality.check_foreign_keys: quality_sql.FOREIGN_KEY_VIOLATIONS,
    quality.null_profile: quality_sql.NULL_PROFILE,
    quality.null_profile_by_status: quality_sql.NULLS_BY_STATUS,
    quality.duplicate_item_rows: quality_sql.DUPLICATE_ITEMS,
    quality.repeated_row_counts: quality_sql.DUPLICATE_ROW_COUNTS,
    quality.order_status_counts: quality_sql.ORDER_STATUS_COUNTS,
    quality.nullity_correlation: quality_sql.NULLITY_CORRELATION,
    quality.suspect_values: quality_sql.SUSPECT_VALUES,
    quality.items_of_suspect_products: quality_sql.SUSPECT_PRODUCT_ITEMS,
    quality.reconcile_payments: quality_sql.PAYMENT_BALANCES,
    quality.staging_revenue_loss: quality_sql.STAGING_LOSSES,
    quality.sequence_violations: quality_sql.SEQUENCE_VIOLATIONS,
    quality.cancellation_stages: quality_sql.CANCELLATION_STAGES,
    quality.source_boxplots: quality_sql.SOURCE_BOXPLOTS,
    quality.monthly_shipping_counts: quality_sql.SHIPPING_MONTHS,
    quality.product_densities: quality_sql.PRODUCT_DENSITIES,
    quality.clean_products: quality_sql.REPAIRED_PRODUCTS,
    quality.clean_orders: quality_sql.REPAIRED_ORDERS,
    quality.incomplete_products: quality_sql.INCOMPLETE_PRODUCTS,
    quality.items_of_high_payments: quality_sql.HIGH_PAYMENT_ITEMS,
    quality.category_medians: quality_sql.CATEGORY_MEDIANS,
    quality.median_order_delays: quality_sql.MEDIAN_DELAYS,
    quality.product_repair_log: quality_sql.PRODUCT_REPAIR_LOG,
    quality.order_repair_log: quality_sql.ORDER_REPAIR_LOG,
    quality.product_repair_drift: quality_sql.PRODUCT_REPAIR_DRIFT,
    quality.category_repair_counts: quality_sql.CATEGORY_REPAIR_COUNTS,
    quality.order_repair_months: quality_sql.ORDER_REPAIR_MONTHS,
    customers.customer_rfm: customers_sql.CUSTOMER_RFM,
    customers.customer_location: customers_sql.CUSTOMER_LOCATION,
    customers.customer_basket: customers_sql.CUSTOMER_BASKET,
    customers.customer_delivery: customers_sql.CUSTOMER_DELIVERY,
    customers.customer_features: customers_sql.CUSTOMER_FEATURES,
    customers.refresh_dashboard: statistics_sql.DASHBOARD_PANELS,
    customers.filter_domains: customers_sql.FILTER_DOMAINS,
    customers.dashboard_overview: customers_sql.DASHBOARD_OVERVIEW,
    customers.dashboard_scatter: statistics_sql.SEGMENT_SCATTER,
    customers.export_high_value_segment: customers_sql.HIGH_VALUE_SEGMENT,
    statistics.describe_profiles: statistics_sql.PROFILE_DESCRIPTION,
    statistics.top_profile_values: statistics_sql.TOP_PROFILE_VALUES,
    statistics.feature_histograms: statistics_sql.FEATURE_HISTOGRAMS,
    statistics.feature_densities: statistics_sql.FEATURE_DENSITIES,
    statistics.feature_boxplots: statistics_sql.FEATURE_BOXPLOTS,
    statistics.feature_outliers: statistics_sql.FEATURE_OUTLIERS,
    statistics.spearman_matrix: statistics_sql.SPEARMAN_MATRIX,
    statistics.nominal_crosstabs: statistics_sql.NOMINAL_CROSSTABS,
    statistics.pair_densities: statistics_sql.PAIR_DENSITIES,
    segmentation.standardize_features: segmentation_sql.STANDARDIZED_FEATURES,
    segmentation.predict_request_segments: segmentation_sql.REQUEST_SEGMENTS,
    segmentation.dashboard_personas: segmentation_sql.PERSONA_PROFILES,
    segmentation.dashboard_cluster_view: segmentation_sql.SEGMENT_PERSONAS,
    segmentation.cluster_quality: segmentation_sql.CLUSTER_QUALITY,
    segmentation.cluster_profiles: segmentation_sql.CLUSTER_PROFILES,
    segmentation.cluster_composition: segmentation_sql.CLUSTER_COMPOSITION,
    streams.stream_item_files: streams_sql.FIRST_LANDED_ITEMS,
    streams.stream_stage_items: streams_sql.STAGED_ITEMS,
    streams.stream_sales_cube: streams_sql.LIVE_SALES_CUBE,
    streams.stream_late_deliveries: streams_sql.LATE_DELIVERY_RATES,
    streams.stream_customer_rfm: streams_sql.CUSTOMER_PURCHASES,
    streams.stream_open_balances: streams_sql.OPEN_BALANCES,
    streams.stream_segment_mix: streams_sql.SEGMENT_MIX,
}
COLUMN_SUBSET_QUERIES = {
    ingestion.extract_and_stage: ingestion_sql.STAGING_COUNTS,
    customers.analyse_customer_features: statistics_sql.FEATURE_ANALYSIS,
    statistics.linear_fits: statistics_sql.FITTED_LINES,
    statistics.nominal_associations: statistics_sql.CHI_SQUARE_STATISTICS,
}


def find_slow_nodes(plans):
    return [node for node in SLOW_PLAN_NODES if any(node in plan for plan in plans)]


@pytest.mark.parametrize("job", FULL_RESULT_QUERIES)
def test_job_matches_reference_sql(spark, data_dir, executed_plans, job):
    columns, expected = run_sql(data_dir, FULL_RESULT_QUERIES[job])
    result_df = job(spark, data_dir)
    assert expected
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
    assert not find_slow_nodes(executed_plans)


@pytest.mark.parametrize("job", COLUMN_SUBSET_QUERIES)
def test_job_matches_reference_sql_on_column_subset(
    spark, data_dir, executed_plans, job
):
    columns, expected = run_sql(data_dir, COLUMN_SUBSET_QUERIES[job])
    assert_same_rows(job(spark, data_dir).select(*columns), expected)
    assert not find_slow_nodes(executed_plans)


def test_detects_cross_join_before_materialization(spark, executed_plans):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert find_slow_nodes(executed_plans) and not find_slow_nodes(executed_plans[-1:])
