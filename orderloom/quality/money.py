"""Financial audits: payment reconciliation and item value lost during staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.missing import any_null
from orderloom.functions.numbers import sum_money
from orderloom.operators.skew import partition_unless_skewed
from orderloom.operators.staging import conform_to_schema
from orderloom.tables import ITEMS, MONEY_TOTAL, ORDERS


def _item_value() -> Column:
    return F.zeroifnull("price") + F.zeroifnull("freight_value")


def build_ledger_entries(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Union batch or streaming items and payments into ledger entries with an ``amount``.

    Both sides get exactly the same schema, including nullability. The streaming state would
    otherwise depend on which side happened to have rows in the first micro-batch.
    """

    def select_entries(
        df: DataFrame, sequence_col: str, is_payment: bool, amount: Column
    ) -> DataFrame:
        return df.select(
            "order_id",
            F.col(sequence_col).alias("entry_no"),
            F.lit(is_payment).alias("is_payment"),
            F.zeroifnull(amount.cast("decimal(13,2)")).alias("amount"),
        )

    charges = select_entries(items, "order_item_id", False, _item_value())
    return charges.union(
        select_entries(payments, "payment_sequential", True, F.col("payment_value"))
    )


def compute_order_balances(entries: DataFrame) -> DataFrame:
    """Compute the amount due, the amount paid and their difference for each order.

    The amount due is null if the order has no items, and the amount paid if it has no payments.
    """
    is_payment = F.col("is_payment")
    amount = F.col("amount")
    totals = entries.groupBy("order_id").agg(
        sum_money(F.when(~is_payment, amount)).alias("amount_due"),
        sum_money(F.when(is_payment, amount)).alias("amount_paid"),
    )
    difference = F.zeroifnull("amount_paid") - F.zeroifnull("amount_due")
    return totals.withColumn("difference", difference.cast(MONEY_TOTAL))


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Return each order's balance and reconciliation status after deduplicating its entries."""
    status = (
        F.when(F.isnull("amount_due"), "no_items")
        .when(F.isnull("amount_paid"), "no_payments")
        .when(F.col("difference") > 0, "overpaid")
        .when(F.col("difference") < 0, "underpaid")
        .otherwise("matched")
    )
    entries = partition_unless_skewed(build_ledger_entries(items, payments), "order_id")
    return compute_order_balances(entries.distinct()).withColumn("verdict", status)


def summarize_staging_losses(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate item row counts and value by the staging outcome of the item or its order."""
    order_completeness = (
        conform_to_schema(orders, ORDERS)
        .groupBy("order_id")
        .agg(F.bool_or(~any_null(ORDERS.columns)).alias("order_whole"))
    )
    item_value = _item_value()
    duplicate_count = F.col("count") - 1
    # Pre-aggregate so that the join sees at most two rows per order.
    order_totals = (
        partition_unless_skewed(conform_to_schema(items, ITEMS), "order_id")
        .groupBy(*ITEMS.columns)
        .count()
        .groupBy("order_id", any_null(ITEMS.columns).alias("incomplete"))
        .agg(
            F.count("*").alias("first_rows"),
            sum_money(item_value).alias("first_value"),
            F.sum(duplicate_count).alias("surplus_rows"),
            sum_money(item_value * duplicate_count).alias("surplus_value"),
        )
    )

    def build_outcome(prefix: str, outcome: Column) -> Column:
        return F.struct(
            F.when(F.col("incomplete"), "item_incomplete")
            .otherwise(outcome)
            .alias("fate"),
            F.col(f"{prefix}_rows").alias("rows"),
            F.col(f"{prefix}_value").alias("value"),
        )

    order_outcome = (
        F.when(F.isnull("order_whole"), "order_unknown")
        .when(F.col("order_whole"), "complete")
        .otherwise("order_incomplete")
    )
    outcomes = F.array(
        build_outcome("first", order_outcome),
        build_outcome("surplus", F.lit("item_repeated")),
    )
    return (
        order_totals.join(order_completeness, "order_id", "left")
        .select(F.inline(outcomes))
        .filter("rows > 0")
        .groupBy("fate")
        .agg(F.sum("rows").alias("row_count"), sum_money("value").alias("item_value"))
    )
