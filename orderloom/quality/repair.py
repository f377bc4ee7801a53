"""Repair missing and invalid product attributes and order timestamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.missing import nan_as_null
from orderloom.functions.times import is_after, micros_between, add_micros_and_round
from orderloom.operators import imputation
from orderloom.operators.quantiles import MEDIAN, compute_group_quantiles
from orderloom.tables import (
    APPROVED_AT,
    PACKAGE_COLUMNS,
    CATEGORY,
    DELAYS,
    DELIVERED_AT,
    SHIPPED_AT,
    LISTING_COLUMNS,
    LISTING_NUMERIC_COLUMNS,
    MILESTONES,
    PRODUCT_NUMERIC_COLUMNS,
    PURCHASED_AT,
    WEIGHT,
)
from orderloom.workspace import materialize

MAX_WEIGHT_G = 30_000
UNKNOWN_CATEGORY = "Unknown"

# Required milestones for each order status, identified by the delay that ends at each milestone.
_EXPECTED_DELAYS = {"delivered": tuple(DELAYS), "shipped": ("carrier_delay",)}


def repair_products(products: DataFrame) -> DataFrame:
    """Replace outlier weights and impute missing attributes; each step uses the previous output.

    Weights and sizes are imputed from category medians. Missing listing attributes are copied from
    products with identical package measurements if they agree, falling back to category medians.
    """
    row_count = products.count()
    is_overweight = F.col(WEIGHT) > MAX_WEIGHT_G
    defaults = {
        CATEGORY: UNKNOWN_CATEGORY,
        **dict.fromkeys(PRODUCT_NUMERIC_COLUMNS, 0.0),
    }
    return (
        nan_as_null(products)
        .transform(
            imputation.replace_with_group_median,
            CATEGORY,
            WEIGHT,
            is_overweight,
            row_count,
        )
        .transform(imputation.fill_empty_records, defaults)
        .transform(
            imputation.fill_with_group_median, CATEGORY, PACKAGE_COLUMNS, row_count
        )
        .transform(materialize)
        .transform(
            imputation.fill_from_lookalikes, PACKAGE_COLUMNS, LISTING_COLUMNS, row_count
        )
        .fillna({CATEGORY: UNKNOWN_CATEGORY})
        .transform(
            imputation.fill_with_group_median,
            CATEGORY,
            LISTING_NUMERIC_COLUMNS,
            row_count,
        )
    )


def collect_median_delays(orders: DataFrame) -> dict[tuple[str, str], float]:
    """Return the median positive delay in microseconds for each imputable (status, delay) pair."""
    delays = {name: micros_between(*endpoints) for name, endpoints in DELAYS.items()}
    positive_delays = orders.filter(
        F.col("order_status").isin(*_EXPECTED_DELAYS)
    ).withColumns({name: F.when(delay > 0, delay) for name, delay in delays.items()})
    medians = compute_group_quantiles(
        positive_delays, list(DELAYS), MEDIAN, ["order_status"], orders.count()
    )
    return {
        (row.order_status, delay_name): row[delay_name][0]
        for row in medians.collect()
        for delay_name in _EXPECTED_DELAYS[row.order_status]
        if row[delay_name]
    }


def repair_orders(orders: DataFrame) -> DataFrame:
    """Null out milestones earlier than their predecessor and impute those the status requires.

    A missing milestone is imputed as the preceding recorded timestamp plus the median delay for
    the status. Only the delivery time may also be derived from an imputed shipping time.
    Timestamps are rounded to the second and are not guaranteed to be in chronological order.
    """
    medians = collect_median_delays(orders)

    def get_median_delay(delay_name: str) -> Column:
        medians_by_status = (
            F.when(F.col("order_status") == status, medians.get((status, delay_name)))
            for status in _EXPECTED_DELAYS
        )
        return F.coalesce(*medians_by_status).cast("double")

    # A candidate holds a recorded timestamp and an exact offset, so rounding happens only once.
    def build_candidate(start_col: str, offset: Column) -> Column:
        has_inputs = F.isnotnull(start_col) & offset.isNotNull()
        return F.when(
            has_inputs,
            F.struct(F.col(start_col).alias("start"), offset.alias("offset")),
        )

    def keep_if_chronological(timestamp_col: str, previous_col: str) -> Column:
        return build_candidate(
            timestamp_col, F.when(~is_after(previous_col, timestamp_col), 0.0)
        )

    approval_delay, carrier_delay, delivery_delay = map(get_median_delay, DELAYS)
    selected_candidates = {
        APPROVED_AT: F.coalesce(
            build_candidate(APPROVED_AT, F.lit(0.0)),
            build_candidate(PURCHASED_AT, approval_delay),
        ),
        SHIPPED_AT: F.coalesce(
            keep_if_chronological(SHIPPED_AT, APPROVED_AT),
            build_candidate(APPROVED_AT, carrier_delay),
        ),
        DELIVERED_AT: F.coalesce(
            keep_if_chronological(DELIVERED_AT, SHIPPED_AT),
            build_candidate(SHIPPED_AT, delivery_delay),
            build_candidate(APPROVED_AT, carrier_delay + delivery_delay),
        ),
    }
    rounded_timestamps = {
        name: add_micros_and_round(F.col(f"{name}.start"), F.col(f"{name}.offset"))
        for name in MILESTONES
    }
    return orders.withColumns(selected_candidates).withColumns(rounded_timestamps)
