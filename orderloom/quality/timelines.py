"""Data quality checks for order timelines: delays, out-of-order milestones and cancellations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import hours_between
from orderloom.operators.imputation import compute_group_medians
from orderloom.operators.reshape import to_long_format
from orderloom.tables import APPROVED_AT, DELAYS, DELIVERED_AT, SHIPPED_AT, MILESTONES

# Stage at cancellation, indexed by the number of consecutive milestones the order reached.
CANCELLATION_STAGES = ("before_approval", "approved", "with_carrier", "delivered")


def compute_delay_hours(orders: DataFrame, ids: Sequence[str] = ()) -> DataFrame:
    """Return the ``ids`` columns and each order's three delays in signed hours."""
    return orders.select(
        *ids, *(hours_between(*span).alias(name) for name, span in DELAYS.items())
    )


def compute_median_delays(orders: DataFrame) -> DataFrame:
    """Compute median delays in hours per non-null status, using strictly positive values only."""
    positive_delays = {name: F.when(F.col(name) > 0, F.col(name)) for name in DELAYS}
    delays = compute_delay_hours(orders, ids=["order_status"]).withColumns(
        positive_delays
    )
    return compute_group_medians(delays, "order_status", list(DELAYS))


def find_sequence_violations(orders: DataFrame) -> DataFrame:
    """Return one row per out-of-order milestone, with its negative delay in hours."""
    delays = {
        "carrier_before_approval": hours_between(APPROVED_AT, SHIPPED_AT),
        "delivery_before_carrier": hours_between(SHIPPED_AT, DELIVERED_AT),
    }
    out_of_order = orders.filter(
        f"{SHIPPED_AT} < {APPROVED_AT} OR {DELIVERED_AT} < {SHIPPED_AT}"
    )
    return (
        to_long_format(out_of_order, delays, ids=["order_id", "order_status"])
        .filter("value < 0")
        .selectExpr(
            "order_id", "measure AS violation", "order_status", "value AS delay_hours"
        )
    )


def classify_cancellation_stages(orders: DataFrame) -> DataFrame:
    """Return each cancelled order's stage and the number of orders cancelled at that stage."""
    reached = F.array(*map(F.isnotnull, MILESTONES))
    stage_cases = (
        F.when(
            reached == F.lit([step < count for step in range(len(MILESTONES))]), stage
        )
        for count, stage in enumerate(CANCELLATION_STAGES)
    )
    cancelled = orders.filter(F.col("order_status") == "canceled").select(
        "order_id", F.coalesce(*stage_cases, F.lit("other")).alias("stage")
    )
    counts = cancelled.groupBy("stage").agg(F.count("*").alias("stage_orders"))
    return cancelled.join(F.broadcast(counts), "stage").select(
        "order_id", "stage", "stage_orders"
    )
