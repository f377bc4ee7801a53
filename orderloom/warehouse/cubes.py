"""Iceberg cubes for sales and late deliveries, pruned by top-k and minimum support.

``sales`` inputs are facts enriched with the cube's dimensions; see ``orderloom.warehouse.sales``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numbers import safe_divide, sum_money
from orderloom.operators.iceberg import PruningConfig, prune
from orderloom.warehouse.schema import LOGISTICS_CUBE, SALES_CUBE
from orderloom.workspace import materialize

# Default pruning settings for the scheduled build and the dashboard.
SALES_PRUNING = PruningConfig(support=0.2, top_k=500)
LOGISTICS_PRUNING = PruningConfig(support=0.1, top_k=500)
DASHBOARD_PRUNING = PruningConfig(support=0.2)

# Additive measures, which can be summed across sales cells.
SALES_MEASURES = ("total_revenue", "qty_items")


def _decimal_average(total_col: str, count_col: str) -> Column:
    """Compute an average to 17 decimal places so that, unlike with doubles, ties compare equal."""
    return F.col(total_col).cast("decimal(23,2)") / F.col(count_col)


def aggregate_sales_cells(sales: DataFrame) -> DataFrame:
    """Sum ``total_item_value`` and count items, grouped by the four cube dimensions."""
    return sales.groupBy(*SALES_CUBE.key).agg(
        sum_money("total_item_value").alias("total_revenue"),
        F.count("*").alias("qty_items"),
    )


def prune_sales(cells: DataFrame, pruning: PruningConfig) -> DataFrame:
    """Keep the top-k cells by average item value, apply revenue support, and add the average."""
    avg_item_value = _decimal_average("total_revenue", "qty_items")
    retained_cells = prune(
        cells, SALES_CUBE.key, "total_revenue", avg_item_value, pruning
    )
    return retained_cells.withColumn(
        "avg_item_value", safe_divide("total_revenue", "qty_items")
    )


def sales_cube(sales: DataFrame, pruning: PruningConfig = SALES_PRUNING) -> DataFrame:
    """Build the cube of high-value sales by year, payment type, customer state and product category."""
    return prune_sales(aggregate_sales_cells(sales), pruning)


def build_sales_rollups(
    sales: DataFrame, support: float = DASHBOARD_PRUNING.support
) -> DataFrame:
    """Build all 16 grouping sets of the sales cube, pruning each against its own maximum revenue.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with year as the highest.
    Rollups are derived from the finest-grained cells, so the facts are aggregated only once.
    """
    pruning = PruningConfig(support)
    sum_exprs = (F.sum(measure).alias(measure) for measure in SALES_MEASURES)
    rollups = materialize(
        aggregate_sales_cells(sales)
        .cube(*SALES_CUBE.key)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *sum_exprs)
    )
    max_revenue = rollups.groupBy("rolled_up").agg(
        F.max("total_revenue").alias("largest")
    )
    return (
        rollups.join(F.broadcast(max_revenue), "rolled_up")
        .filter(pruning.passes(F.col("total_revenue"), F.col("largest")))
        .withColumn("avg_item_value", safe_divide("total_revenue", "qty_items"))
        .select("rolled_up", *SALES_CUBE.columns)
    )


def logistics_cube(
    late_sales: DataFrame, pruning: PruningConfig = LOGISTICS_PRUNING
) -> DataFrame:
    """Build the late-delivery cube by year, seller state, customer state and product category.

    Top-k ranks cells by average freight per item; support is measured in distinct late orders.
    """
    group_cols = LOGISTICS_CUBE.key
    cells = late_sales.groupBy(*group_cols).agg(
        F.count_distinct("order_id").alias("late_orders"),
        sum_money("freight_value").alias("total_freight"),
        F.count("*").alias("items"),
    )
    retained_cells = prune(
        cells,
        group_cols,
        "late_orders",
        _decimal_average("total_freight", "items"),
        pruning,
    )
    return retained_cells.withColumn(
        "avg_freight", safe_divide("total_freight", "items")
    ).drop("items")
