"""Data quality checks for outliers and missing values, and the order items they affect."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.missing import all_null, any_null, nan_as_null
from orderloom.functions.times import hours_between
from orderloom.operators import profiling, summaries
from orderloom.operators.reshape import to_long_format, union_all
from orderloom.operators.skew import lookup_join
from orderloom.quality.repair import MAX_WEIGHT_G
from orderloom.quality.timelines import compute_delay_hours
from orderloom.tables import (
    APPROVED_AT,
    PACKAGE_COLUMNS,
    ITEMS,
    LISTING_COLUMNS,
    ORDERS,
    PAYMENTS,
    PRODUCT_NUMERIC_COLUMNS,
    PRODUCTS,
    PURCHASED_AT,
    SOURCES,
    WEIGHT,
    Frames,
    Table,
)
from orderloom.workspace import run_in_parallel

# Values above these thresholds are flagged for review.
MAX_PAYMENT = 5000
MAX_PRICE = 5000
MAX_FREIGHT = 300
MAX_APPROVAL_HOURS = 1000


def find_suspect_values(sources: Frames) -> DataFrame:
    """Return one row per record and violated plausibility rule, scanning each table once."""
    payment = F.col("payment_value")
    price = F.col("price")
    freight = F.col("freight_value")
    weight = F.col(WEIGHT)
    approval_hours = hours_between(PURCHASED_AT, APPROVED_AT)
    rules = {
        PAYMENTS.name: [("high_payment", payment, payment > MAX_PAYMENT)],
        ITEMS.name: [
            ("high_price", price, price > MAX_PRICE),
            ("zero_freight", freight, freight == 0),
            ("high_freight", freight, freight > MAX_FREIGHT),
        ],
        PRODUCTS.name: [
            ("heavy_product", weight, (weight > MAX_WEIGHT_G) & ~F.isnan(weight))
        ],
        ORDERS.name: [
            ("slow_approval", approval_hours, approval_hours > MAX_APPROVAL_HOURS)
        ],
    }

    def find_violations(table: Table) -> DataFrame:
        record_no = (
            F.col(table.key[1]) if len(table.key) > 1 else F.lit(None).cast("bigint")
        )
        is_suspect, observed = F.lit(False), {}
        for name, value, condition in rules[table.name]:
            is_suspect |= condition
            observed[name] = F.when(condition, value.cast("double"))
        records = sources[table.name].filter(is_suspect)
        records = records.withColumns(
            {"record_id": F.col(table.key[0]), "record_no": record_no}
        )
        return to_long_format(records, observed, ids=["record_id", "record_no"])

    violations = union_all(
        find_violations(table) for table in SOURCES if table.name in rules
    )
    return violations.selectExpr(
        "measure AS rule_name", "record_id", "record_no", "value AS observed"
    ).distinct()


def find_incomplete_products(products: DataFrame) -> DataFrame:
    """Return products with missing attributes, classified by which column groups are all null."""
    gap_type = (
        F.when(all_null(LISTING_COLUMNS) & all_null(PACKAGE_COLUMNS), "everything")
        .when(all_null(LISTING_COLUMNS), "listing")
        .when(all_null(PACKAGE_COLUMNS), "box")
        .otherwise("single_values")
    )
    incomplete = profiling.find_incomplete_rows(
        products, (*LISTING_COLUMNS, *PACKAGE_COLUMNS)
    )
    return incomplete.select("product_id", gap_type.alias("gap"), "missing_columns")


def find_suspect_product_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return order items whose product is overweight or lacks package or listing data."""
    reason = (
        F.when(F.col(WEIGHT) > MAX_WEIGHT_G, "heavy")
        .when(any_null(PACKAGE_COLUMNS), "no_box")
        .when(all_null(LISTING_COLUMNS), "no_listing")
    )
    suspects = (
        nan_as_null(products).select("product_id", reason.alias("reason")).dropna()
    )
    suspect_items = lookup_join(
        items, suspects, "product_id", "inner", spread_by=ITEMS.key
    )
    return (
        suspect_items.select(*ITEMS.columns, "reason")
        .drop("shipping_limit_date")
        .distinct()
    )


def find_high_payment_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the deduplicated items of orders with a payment above ``MAX_PAYMENT``."""
    high_payments = payments.filter(F.col("payment_value") > MAX_PAYMENT)
    orders = high_payments.groupBy("order_id").agg(
        F.max("payment_value").alias("highest_payment")
    )
    order_items = lookup_join(items, orders, "order_id", "inner", spread_by=ITEMS.key)
    return order_items.drop("shipping_limit_date").distinct()


def compute_source_boxplots(sources: Frames) -> DataFrame:
    """Compute box plot statistics for amounts, numeric product attributes and order delays."""
    dfs = [
        sources[PAYMENTS.name].select("payment_value"),
        sources[ITEMS.name].select("price", "freight_value"),
        sources[PRODUCTS.name].select(*PRODUCT_NUMERIC_COLUMNS),
        compute_delay_hours(sources[ORDERS.name]),
    ]
    jobs = {i: partial(summaries.boxplots, df, df.columns) for i, df in enumerate(dfs)}
    return union_all(run_in_parallel(dfs[0].sparkSession, jobs).values())
