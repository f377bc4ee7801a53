"""Build denormalized sales (facts joined with dimension attributes) as input for the cubes.

Sales can be built from a stored star schema or directly from the source tables. Both produce the
same rows apart from the surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.times import calendar_parts
from orderloom.operators.packed import build_packed_lookup
from orderloom.operators.skew import HotKeys
from orderloom.tables import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    Frames,
)
from orderloom.warehouse import star
from orderloom.warehouse.schema import (
    DIM_CUSTOMER,
    DIM_ORDER_INFO,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT_SALES,
    Dimension,
)
from orderloom.workspace import is_broadcastable, materialize


def sales_from_star(
    star_tables: Frames, attributes: Sequence[str], late_only: bool = False
) -> DataFrame:
    """Enrich star schema facts with ``attributes``, joining only the dimensions that provide them."""
    facts = star_tables[FACT_SALES.name]
    lookups = {
        dim.surrogate: star_tables[dim.name].select(dim.surrogate, *attribute_cols)
        for dim in DIMENSIONS
        if (attribute_cols := _filter_allowed(attributes, dim.columns))
    }
    large_lookups = {
        key: build_packed_lookup(df, key)
        for key, df in lookups.items()
        if not is_broadcastable(df)
    }
    hot_keys = HotKeys(
        facts,
        *(key for key, packed_lookup in large_lookups.items() if not packed_lookup),
    )
    if late_only:
        late_order_info = star_tables[DIM_ORDER_INFO.name].filter("is_late_delivery")
        facts = facts.join(late_order_info, DIM_ORDER_INFO.surrogate, "left_semi")
    for key, members in lookups.items():
        if packed_lookup := large_lookups.get(key):
            facts = packed_lookup.describe(facts)
        else:
            facts = hot_keys.join(facts, members, key, "left", spread_by=FACT_SALES.key)
    return facts


def sales_from_sources(
    sources: Frames, attributes: Sequence[str], late_only: bool = False
) -> DataFrame:
    """Build denormalized sales from complete source rows, without sorting or writing dimensions."""
    items = sources[ITEMS.name]
    orders = build_order_side(sources, attributes, late_only)
    hot_keys = star.hot_item_keys(items)
    if late_only:
        orders = materialize(orders)
        items = hot_keys.join(
            items, orders, "order_id", "left_semi", spread_by=ITEMS.key
        )
    return join_items_to_orders(
        build_item_side(items, hot_keys, sources, attributes), hot_keys, orders
    )


def build_order_side(
    sources: Frames, attributes: Sequence[str], late_only: bool = False
) -> DataFrame:
    """Return ``order_id`` and the requested order-level ``attributes`` for the sales join."""
    customers = _with_hash_key(
        star.select_customer_attributes(sources[CUSTOMERS.name]), DIM_CUSTOMER
    )
    order_attrs = star.select_order_attributes(sources[ORDERS.name])
    if late_only:
        order_attrs = order_attrs.filter("is_late_delivery")
    orders = star.resolve_order_keys(
        order_attrs, customers, _filter_allowed(attributes, customers.columns)
    )
    orders = star.with_payments(orders, sources[PAYMENTS.name])
    orders = orders.withColumns(calendar_parts("full_date"))
    return orders.select(_filter_allowed(orders.columns, ["order_id", *attributes]))


def build_item_side(
    items: DataFrame, hot_keys: HotKeys, sources: Frames, attributes: Sequence[str]
) -> DataFrame:
    """Return deduplicated ``items`` with the requested seller and product ``attributes``."""
    sellers = _with_hash_key(
        star.select_seller_attributes(sources[SELLERS.name]), DIM_SELLER
    )
    products = _with_hash_key(
        star.select_product_attributes(sources[PRODUCTS.name]), DIM_PRODUCT
    )
    attribute_cols = _filter_allowed(attributes, sellers.columns + products.columns)
    return star.resolve_item_keys(items, hot_keys, sellers, products, attribute_cols)


def join_items_to_orders(
    items: DataFrame, hot_keys: HotKeys, orders: DataFrame
) -> DataFrame:
    """Left join items to orders; unmatched items get null order attributes."""
    return hot_keys.join(items, orders, "order_id", "left", spread_by=FACT_SALES.key)


def _with_hash_key(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Add a surrogate key; a hash suffices because it only needs to be unique per natural key."""
    return members.withColumn(dimension.surrogate, F.xxhash64(*members.columns))


def _filter_allowed(names: Sequence[str], allowed: Sequence[str]) -> list[str]:
    return [name for name in names if name in allowed]
