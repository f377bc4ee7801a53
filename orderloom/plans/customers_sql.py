"""DuckDB reference queries for the customer jobs. These build the fully joined detail rows."""

from __future__ import annotations

from orderloom.plans.common_sql import finite, comma_join, micros_between, union_all
from orderloom.plans.quality_sql import REPAIRED_ORDERS, REPAIRED_PRODUCTS
from orderloom.tables import (
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    FEATURES,
    CATEGORICAL_FEATURES,
    PURCHASED_AT,
)


def _mode_sql(source: str, column: str, alias: str) -> str:
    return f"""(
    SELECT customer_unique_id, if(winners = 1, winner, latest) AS {alias}
    FROM (SELECT customer_unique_id, last({column} ORDER BY place) AS latest
          FROM {source} GROUP BY ALL)
    LEFT JOIN (
        SELECT customer_unique_id, count(*) AS winners, min({column}) AS winner FROM (
            SELECT customer_unique_id, {column} FROM {source} WHERE {column} IS NOT NULL
            GROUP BY customer_unique_id, {column}
            QUALIFY count(*) = max(count(*)) OVER (PARTITION BY customer_unique_id))
        GROUP BY ALL) USING (customer_unique_id))"""


def _address_mode_sql(column: str) -> str:
    return _mode_sql("own_orders", column, column)


def _mean_days_sql(start: str, end: str) -> str:
    return f"avg(floor({micros_between(start, end)} / 86.4e9))"


def _customer_feature_ctes(orders: str, products: str) -> str:
    return f"""
    WITH delivered AS (
        SELECT * FROM {orders} JOIN order_customers USING (customer_id)
        WHERE order_status = 'delivered'),
    own_orders AS (
        SELECT *, row_number() OVER (ORDER BY {PURCHASED_AT}, order_id) AS place
        FROM delivered WHERE customer_unique_id IS NOT NULL),
    details AS (
        SELECT * REPLACE (
            row_number() OVER (ORDER BY place, payment_sequential, order_item_id) AS place)
        FROM own_orders LEFT JOIN order_payments USING (order_id)
        LEFT JOIN order_items USING (order_id) LEFT JOIN {products} USING (product_id)),
    rfm AS (
        SELECT customer_unique_id, count(DISTINCT order_id) AS frequency,
               (epoch_us((SELECT max({PURCHASED_AT}) FROM delivered) + INTERVAL 24 HOUR)
                - epoch_us(max({PURCHASED_AT}))) // 86400000000 AS recency,
               coalesce(sum(payment_value), 0) AS monetary
        FROM own_orders LEFT JOIN order_payments USING (order_id) GROUP BY customer_unique_id),
    location AS (
        SELECT * FROM {_address_mode_sql("customer_zip_code_prefix")}
        JOIN {_address_mode_sql("customer_city")} USING (customer_unique_id)
        JOIN {_address_mode_sql("customer_state")} USING (customer_unique_id)),
    basket AS (
        SELECT * FROM (
            SELECT customer_unique_id, count(order_item_id) AS total_item,
                   count(DISTINCT product_category_name) AS unique_category,
                   count(DISTINCT payment_type) AS payment_type_diversity
            FROM details GROUP BY ALL)
        JOIN {_mode_sql("details", "product_category_name", "favorite_category")}
            USING (customer_unique_id)
        JOIN {_mode_sql("details", "payment_type", "dominant_payment_type")}
            USING (customer_unique_id)),
    delivery AS (
        SELECT customer_unique_id, {_mean_days_sql(PURCHASED_AT, DELIVERED_AT)} AS avg_delivery_days,
               {_mean_days_sql(ESTIMATED_DELIVERY_AT, DELIVERED_AT)} AS avg_shipping_delay,
               avg(if({DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}, 1, 0)) AS late_delivery_ratio,
               avg(freight_value / nullif(price + freight_value, 0)) AS avg_freight_ratio,
               avg(freight_value) AS avg_freight_value,
               {_mean_days_sql(PURCHASED_AT, ESTIMATED_DELIVERY_AT)} AS avg_estimated_gap
        FROM details GROUP BY ALL)"""


_RAW_FEATURE_CTES = _customer_feature_ctes("shop_orders", "products")
CUSTOMER_RFM = f"{_RAW_FEATURE_CTES} SELECT * FROM rfm"
CUSTOMER_LOCATION = f"{_RAW_FEATURE_CTES} SELECT * FROM location"
CUSTOMER_BASKET = f"{_RAW_FEATURE_CTES} SELECT * FROM basket"
CUSTOMER_DELIVERY = f"{_RAW_FEATURE_CTES} SELECT * FROM delivery"

CUSTOMER_FEATURES = f"""{_customer_feature_ctes(f"({REPAIRED_ORDERS})", f"({REPAIRED_PRODUCTS})")}
SELECT customer_unique_id, {comma_join(FEATURES)}, {comma_join(CATEGORICAL_FEATURES)}
FROM rfm NATURAL JOIN location NATURAL JOIN basket NATURAL JOIN delivery
WHERE dominant_payment_type IS NOT NULL
"""

_DEFAULT_CATEGORIES = """(
    SELECT DISTINCT favorite_category FROM shopper_profiles WHERE favorite_category IS NOT NULL
    ORDER BY favorite_category LIMIT 10)"""

FILTER_DOMAINS = union_all(
    [
        f"""SELECT DISTINCT '{name}' AS column_name, {name} AS choice,
                   '{name}' <> 'favorite_category' OR {name} IN {_DEFAULT_CATEGORIES} AS is_default,
                   NULL::DOUBLE AS low, NULL::DOUBLE AS high
            FROM shopper_profiles WHERE {name} IS NOT NULL"""
        for name in ("customer_state", "dominant_payment_type", "favorite_category")
    ]
    + [
        f"""SELECT '{name}', NULL, true, floor(min({finite(name)})), ceil(max({finite(name)}))
            FROM shopper_profiles"""
        for name in ("frequency", "recency", "monetary")
    ]
)

DEFAULT_SEGMENT = f"""
SELECT * FROM shopper_profiles
WHERE favorite_category IN {_DEFAULT_CATEGORIES} AND isfinite(frequency + recency + monetary)
  AND customer_state IS NOT NULL AND dominant_payment_type IS NOT NULL
"""

_OVERVIEW_METRICS = f"""
    count(*) AS customers, count(*) / nullif((SELECT count(*) FROM segment), 0) AS share,
    avg(monetary) AS avg_monetary, avg(recency) AS avg_recency, avg(frequency) AS avg_frequency,
    avg({finite("avg_shipping_delay")}) AS avg_shipping_delay FROM segment"""

DASHBOARD_OVERVIEW = f"""
WITH segment AS ({DEFAULT_SEGMENT})
SELECT 'all' AS axis, 'all' AS label, {_OVERVIEW_METRICS}
UNION ALL (SELECT 'customer_state', customer_state, {_OVERVIEW_METRICS}
           GROUP BY customer_state ORDER BY customers DESC, customer_state LIMIT 12)
UNION ALL SELECT 'dominant_payment_type', dominant_payment_type, {_OVERVIEW_METRICS}
          GROUP BY dominant_payment_type
"""

HIGH_VALUE_SEGMENT = """
SELECT profile_id, customer_state, favorite_category, dominant_payment_type, frequency, recency,
       monetary, quantile_cont(monetary, 0.75) OVER () AS threshold
FROM shopper_profiles
WHERE dominant_payment_type IN ('credit_card', 'boleto') AND frequency BETWEEN 1 AND 10
  AND recency BETWEEN 1 AND 365 AND monetary BETWEEN 50 AND 5000
QUALIFY monetary >= threshold - 1e-9
"""
