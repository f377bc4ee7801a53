"""DuckDB reference queries for the expected output of the audit and repair jobs."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from orderloom.plans.common_sql import (
    finite,
    comma_join,
    micros_between,
    not_nan,
    strip_whitespace,
    normalize_table,
    trimmed,
    union_all,
)
from orderloom.tables import (
    APPROVED_AT,
    PACKAGE_COLUMNS,
    CATEGORY,
    DELAYS,
    DELIVERED_AT,
    DOUBLE,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    ITEMS,
    LISTING_COLUMNS,
    LISTING_NUMERIC_COLUMNS,
    LONG,
    MILESTONES,
    ORDERS,
    PRODUCT_ATTRIBUTES,
    PRODUCT_NUMERIC_COLUMNS,
    PURCHASED_AT,
    SOURCES,
    TEXT,
    TIMESTAMP,
)


def _null_predicate(columns: Sequence[str], operator: str) -> str:
    return "(" + f" {operator} ".join(f"{name} IS NULL" for name in columns) + ")"


def _delay_hours_sql(delay: str) -> str:
    return f"{micros_between(*DELAYS[delay])} / 3.6e9"


_PRODUCTS = f"""(
    SELECT * REPLACE ({comma_join(f"{not_nan(name)} AS {name}" for name in PRODUCT_NUMERIC_COLUMNS)})
    FROM products)"""

PRIMARY_KEY_VIOLATIONS = union_all(
    f"""SELECT '{table.name}' AS table_name, {trimmed(table.key[0])} AS key_id,
               {(*table.key, "NULL")[1]}::BIGINT AS key_no, count(*) AS row_count,
               if(key_id IS NULL, 'null_key', 'duplicate') AS problem
        FROM {table.name} GROUP BY key_id, key_no HAVING key_id IS NULL OR row_count > 1"""
    for table in SOURCES
)

FOREIGN_KEY_VIOLATIONS = union_all(
    f"""SELECT '{table.name}' AS child_table, '{column}' AS column_name,
               {column} AS missing_value, count(*) AS row_count
        FROM {table.name} ANTI JOIN {parent} USING ({column})
        WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table in SOURCES
    for column, parent in table.parents.items()
)

_TYPE_GROUPS = {TEXT: "string", LONG: "integer", TIMESTAMP: "datetime"}
NULL_PROFILE = union_all(
    f"""SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
               '{_TYPE_GROUPS.get(field.dataType, "float")}' AS type_group,
               {field.name in table.key} AS is_required, count(*) AS row_count,
               row_count - count({not_nan(field.name) if field.dataType == DOUBLE else field.name})
                   AS null_count,
               count(*) FILTER ({strip_whitespace(f"{field.name}::VARCHAR")} = '') AS blank_count,
               100 * null_count / nullif(row_count, 0) AS null_pct
        FROM {table.name}""" for table in SOURCES for field in table.schema
)

NULLS_BY_STATUS = union_all(
    f"""SELECT order_status, '{name}' AS column_name, count(*) AS order_count,
               order_count - count({name}) AS null_count, 100 * null_count / order_count AS null_pct
        FROM shop_orders WHERE order_status IS NOT NULL GROUP BY order_status"""
    for name in MILESTONES
)

DUPLICATE_ITEMS = f"""
SELECT *, count(*) AS copies, count(*) - 1 AS extra_copies FROM order_items
GROUP BY {comma_join(ITEMS.columns)} HAVING copies > 1
"""

DUPLICATE_ROW_COUNTS = union_all(
    f"""SELECT '{table.name}' AS table_name, count(*) AS row_count,
               count(*) - count(DISTINCT t) AS repeated_rows FROM {table.name} t"""
    for table in SOURCES
)

ORDER_STATUS_COUNTS = """
SELECT order_status, count(*) AS order_count, 100 * count(*) / sum(count(*)) OVER () AS order_pct
FROM shop_orders GROUP BY order_status
"""

NULLITY_CORRELATION = union_all(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (x AND y) AS both_missing,
               corr(x::INT, y::INT) AS correlation
        FROM (SELECT {a} IS NULL AS x, {b} IS NULL AS y FROM {_PRODUCTS})
        HAVING min(x) < max(x) AND min(y) < max(y)"""
    for a, b in combinations(PRODUCT_ATTRIBUTES, 2)
)

SUSPECT_VALUES = f"""
SELECT 'high_payment' AS rule_name, order_id AS record_id, payment_sequential AS record_no,
       payment_value::DOUBLE AS observed
FROM order_payments WHERE payment_value > 5000
UNION SELECT 'high_price', order_id, order_item_id, price FROM order_items WHERE price > 5000
UNION SELECT 'zero_freight', order_id, order_item_id, 0 FROM order_items WHERE freight_value = 0
UNION SELECT 'high_freight', order_id, order_item_id, freight_value FROM order_items
      WHERE freight_value > 300
UNION SELECT 'heavy_product', product_id, NULL, product_weight_g FROM {_PRODUCTS}
      WHERE product_weight_g > 30000
UNION SELECT 'slow_approval', order_id, NULL, {_delay_hours_sql("approval_delay")} AS wait FROM shop_orders
      WHERE wait > 1000
"""

SUSPECT_PRODUCT_ITEMS = f"""
SELECT DISTINCT order_id, order_item_id, product_id, seller_id, price, freight_value,
       CASE WHEN product_weight_g > 30000 THEN 'heavy' WHEN {_null_predicate(PACKAGE_COLUMNS, "OR")} THEN 'no_box'
            WHEN {_null_predicate(LISTING_COLUMNS, "AND")} THEN 'no_listing' END AS reason
FROM order_items JOIN {_PRODUCTS} USING (product_id) WHERE reason IS NOT NULL
"""

PAYMENT_BALANCES = """
WITH due AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS amount_due
    FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id),
paid AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS amount_paid
    FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT *, coalesce(amount_paid, 0) - coalesce(amount_due, 0) AS difference,
       CASE WHEN amount_due IS NULL THEN 'no_items' WHEN amount_paid IS NULL THEN 'no_payments'
            ELSE ['underpaid', 'matched', 'overpaid'][sign(difference) + 2] END AS verdict
FROM due FULL JOIN paid USING (order_id)
"""

STAGING_LOSSES = f"""
WITH orders AS {normalize_table(ORDERS)},
items AS (
    SELECT *, row_number() OVER (PARTITION BY {comma_join(ITEMS.columns)}) AS copy_no
    FROM {normalize_table(ITEMS)}),
fates AS (
    SELECT coalesce(price, 0) + coalesce(freight_value, 0) AS amount,
           CASE WHEN {_null_predicate(ITEMS.columns, "OR")} THEN 'item_incomplete'
                WHEN copy_no > 1 THEN 'item_repeated'
                WHEN order_id IN (SELECT order_id FROM orders WHERE COLUMNS(*) IS NOT NULL)
                THEN 'complete'
                WHEN order_id IN (SELECT order_id FROM orders) THEN 'order_incomplete'
                ELSE 'order_unknown' END AS fate
    FROM items)
SELECT fate, count(*) AS row_count, sum(amount) AS item_value FROM fates GROUP BY fate
"""

SEQUENCE_VIOLATIONS = f"""
SELECT order_id, 'carrier_before_approval' AS violation, order_status,
       {_delay_hours_sql("carrier_delay")} AS delay_hours
FROM shop_orders WHERE {SHIPPED_AT} < {APPROVED_AT}
UNION ALL
SELECT order_id, 'delivery_before_carrier', order_status, {_delay_hours_sql("delivery_delay")}
FROM shop_orders WHERE {DELIVERED_AT} < {SHIPPED_AT}
"""

CANCELLATION_STAGES = f"""
SELECT order_id,
       CASE concat({comma_join(f"if({name} IS NULL, '-', 'x')" for name in MILESTONES)})
            WHEN '---' THEN 'before_approval' WHEN 'x--' THEN 'approved'
            WHEN 'xx-' THEN 'with_carrier' WHEN 'xxx' THEN 'delivered' ELSE 'other' END AS stage,
       count(*) OVER (PARTITION BY stage) AS stage_orders
FROM shop_orders WHERE order_status = 'canceled'
"""


def boxplots_sql(measures: dict[str, str]) -> str:
    """Build a box plot query for measures, each given as ``<expression> FROM <table>``."""
    values_sql = union_all(
        f"SELECT '{name}', {source}" for name, source in measures.items()
    )
    return f"""
    WITH observed AS (SELECT measure, v::DOUBLE AS v FROM ({values_sql}) AS t(measure, v)),
    boxes AS (
        SELECT measure, count(v) AS n, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
               quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM observed GROUP BY measure),
    whiskers AS (
        SELECT measure, min(v) FILTER (inside) AS low_whisker,
               max(v) FILTER (inside) AS high_whisker, count(*) FILTER (NOT inside) AS outliers
        FROM (SELECT *, v BETWEEN lower_fence - 1e-9 AND upper_fence + 1e-9 AS inside
              FROM observed JOIN boxes USING (measure))
        GROUP BY measure)
    SELECT * FROM boxes JOIN whiskers USING (measure)"""


SOURCE_BOXPLOTS = boxplots_sql(
    {"payment_value": "payment_value::DOUBLE FROM order_payments"}
    | {name: f"{name} FROM order_items" for name in ("price", "freight_value")}
    | {name: f"{name} FROM {_PRODUCTS}" for name in PRODUCT_NUMERIC_COLUMNS}
    | {name: f"{_delay_hours_sql(name)} FROM shop_orders" for name in DELAYS}
)

SHIPPING_MONTHS = """
SELECT strftime(shipping_limit_date, '%Y-%m') AS year_month, count(*) AS item_count,
       100 * item_count / sum(count(*)) OVER () AS item_pct
FROM order_items WHERE shipping_limit_date IS NOT NULL GROUP BY year_month
"""


def densities_sql(source: str, columns: Sequence[str], overhang: int) -> str:
    """Build a Gaussian KDE query that sums the kernel over every value at every grid point."""
    values_sql = union_all(
        f"SELECT '{name}' AS column_name, {finite(name)} AS v FROM {source}"
        for name in columns
    )
    return f"""
    WITH observed AS (SELECT * FROM ({values_sql}) WHERE v IS NOT NULL),
    extents AS (
        SELECT column_name, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
               min(v) - {overhang} * bandwidth AS low, max(v) + {overhang} * bandwidth AS high
        FROM observed GROUP BY column_name HAVING min(v) < max(v)),
    curves AS (
        SELECT column_name, point_no::INT AS point_no, low + point_no * (high - low) / 199 AS x,
               bandwidth
        FROM extents, range(200) AS t(point_no))
    SELECT * EXCLUDE (exact), if(exact < 1e-12, 0, exact) AS density FROM (
        SELECT curves.*,
               avg(exp(-pow((x - v) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS exact
        FROM curves JOIN observed USING (column_name) GROUP BY ALL)"""


PRODUCT_DENSITIES = densities_sql("products", PRODUCT_NUMERIC_COLUMNS, overhang=3)


def _impute_category_medians(columns: Sequence[str]) -> str:
    return comma_join(
        f"""coalesce({name}, if({CATEGORY} IS NULL, NULL,
                                median({name}) OVER (PARTITION BY {CATEGORY}))) AS {name}"""
        for name in columns
    )


_ALL_ATTRIBUTES_NULL = _null_predicate(PRODUCT_ATTRIBUTES, "AND")
_IMPUTE_FROM_SIMILAR_PRODUCTS = comma_join(
    f"""if({_null_predicate(LISTING_COLUMNS, "AND")} AND NOT {_null_predicate(PACKAGE_COLUMNS, "OR")}
           AND count(DISTINCT {name}) OVER box = 1, max({name}) OVER box, {name}) AS {name}"""
    for name in LISTING_COLUMNS
)

REPAIRED_PRODUCTS = f"""
WITH plausible AS (
    SELECT * REPLACE (
        if(product_weight_g > 30000,
           median(product_weight_g) FILTER (product_weight_g <= 30000 AND {CATEGORY} IS NOT NULL)
               OVER (PARTITION BY {CATEGORY}),
           product_weight_g) AS product_weight_g)
    FROM {_PRODUCTS}),
placeholders AS (
    SELECT product_id, if({_ALL_ATTRIBUTES_NULL}, 'Unknown', {CATEGORY}) AS {CATEGORY},
           {comma_join(f"if({_ALL_ATTRIBUTES_NULL}, 0, {name}) AS {name}" for name in PRODUCT_NUMERIC_COLUMNS)}
    FROM plausible),
boxed AS (SELECT * REPLACE ({_impute_category_medians(PACKAGE_COLUMNS)}) FROM placeholders),
borrowed AS (
    SELECT * REPLACE ({_IMPUTE_FROM_SIMILAR_PRODUCTS}) FROM boxed WINDOW box AS (PARTITION BY {comma_join(PACKAGE_COLUMNS)})),
categorised AS (SELECT * REPLACE (coalesce({CATEGORY}, 'Unknown') AS {CATEGORY}) FROM borrowed)
SELECT * REPLACE ({_impute_category_medians(LISTING_NUMERIC_COLUMNS)}) FROM categorised
"""


def _round_to_second(half_micros: str) -> str:
    return f"""make_timestamp(1000000 * (
        {half_micros} // 2000000
        + ({half_micros} % 2000000 > 1000000 OR {half_micros} % 4000000 = 3000000)::INT))"""


# Represent timestamps in half-microseconds so that medians are always integers.
REPAIRED_ORDERS = f"""
WITH counted AS (
    SELECT *, 2 * epoch_us({PURCHASED_AT}) AS p, 2 * epoch_us({APPROVED_AT}) AS a,
           2 * epoch_us({SHIPPED_AT}) AS h, 2 * epoch_us({DELIVERED_AT}) AS d,
           order_status = 'delivered' AS delivered
    FROM shop_orders),
typical AS (
    SELECT *, (median(a - p) FILTER (a > p) OVER status)::BIGINT AS to_approval,
           (median(h - a) FILTER (h > a) OVER status)::BIGINT AS to_carrier,
           (median(d - h) FILTER (d > h) OVER status)::BIGINT AS to_delivery
    FROM counted WINDOW status AS (PARTITION BY order_status)),
filled AS (
    SELECT *, coalesce(if(d < h, NULL, d), if(delivered, h + to_delivery, NULL)) AS d1,
           coalesce(if(h < a, NULL, h),
                    if(delivered OR order_status = 'shipped', a + to_carrier, NULL)) AS h2,
           coalesce(a, if(delivered, p + to_approval, NULL)) AS a3,
           coalesce(d1, if(delivered, h2 + to_delivery, NULL)) AS d4
    FROM typical)
SELECT order_id, customer_id, order_status, {PURCHASED_AT}, {_round_to_second("a3")} AS {APPROVED_AT},
       {_round_to_second("h2")} AS {SHIPPED_AT}, {_round_to_second("d4")} AS {DELIVERED_AT}, {ESTIMATED_DELIVERY_AT}
FROM filled
"""


def _before_after_cte(before: str, after: str) -> str:
    return f"""WITH sides AS MATERIALIZED (
        SELECT *, false AS repaired FROM {before} UNION ALL SELECT *, true FROM ({after}))"""


PRODUCT_REPAIR_DRIFT = _before_after_cte(_PRODUCTS, REPAIRED_PRODUCTS) + union_all(
    f"""SELECT '{name}' AS column_name, count(b) AS n_before, count(a) AS n_after,
               avg(b) AS mean_before, avg(a) AS mean_after,
               stddev_samp(b) AS std_before, stddev_samp(a) AS std_after
        FROM (SELECT if(repaired, NULL, {name}) AS b, if(repaired, {name}, NULL) AS a FROM sides)"""
    for name in PRODUCT_NUMERIC_COLUMNS
)

CATEGORY_REPAIR_COUNTS = f"""{_before_after_cte("products", REPAIRED_PRODUCTS)}
SELECT {CATEGORY}, count(*) FILTER (NOT repaired) AS products_before,
       count(*) FILTER (repaired) AS products_after
FROM sides GROUP BY {CATEGORY}
"""

ORDER_REPAIR_MONTHS = _before_after_cte("shop_orders", REPAIRED_ORDERS) + union_all(
    f"""SELECT '{name}' AS column_name, strftime({name}, '%Y-%m') AS year_month,
               count(*) FILTER (NOT repaired) AS orders_before,
               count(*) FILTER (repaired) AS orders_after,
               100 * orders_before / (SELECT count(*) FROM shop_orders) AS pct_before,
               100 * orders_after / (SELECT count(*) FROM shop_orders) AS pct_after
        FROM sides GROUP BY year_month""" for name in MILESTONES
)

INCOMPLETE_PRODUCTS = f"""
SELECT product_id,
       CASE WHEN {_null_predicate(PRODUCT_ATTRIBUTES, "AND")} THEN 'everything'
            WHEN {_null_predicate(LISTING_COLUMNS, "AND")} THEN 'listing'
            WHEN {_null_predicate(PACKAGE_COLUMNS, "AND")} THEN 'box' ELSE 'single_values' END AS gap,
       concat_ws(', ', {comma_join(f"if({n} IS NULL, '{n}', NULL)" for n in PRODUCT_ATTRIBUTES)})
           AS missing_columns
FROM {_PRODUCTS} WHERE {_null_predicate(PRODUCT_ATTRIBUTES, "OR")}
"""

HIGH_PAYMENT_ITEMS = """
SELECT DISTINCT * EXCLUDE (shipping_limit_date) FROM order_items
JOIN (SELECT order_id, max(payment_value) AS highest_payment FROM order_payments GROUP BY ALL)
USING (order_id) WHERE highest_payment > 5000
"""

CATEGORY_MEDIANS = f"""
SELECT {CATEGORY}, {comma_join(f"median({name}) AS median_{name}" for name in PRODUCT_NUMERIC_COLUMNS)}
FROM {_PRODUCTS} WHERE {CATEGORY} IS NOT NULL GROUP BY ALL
"""

MEDIAN_DELAYS = f"""
SELECT order_status,
       {comma_join(f"median({_delay_hours_sql(n)}) FILTER ({_delay_hours_sql(n)} > 0) AS median_{n}" for n in DELAYS)}
FROM shop_orders WHERE order_status IS NOT NULL GROUP BY ALL
"""


def _repair_log_sql(
    before: str, after: str, join_key: str, columns: Sequence[str]
) -> str:
    return f"WITH repaired AS MATERIALIZED ({after})" + union_all(
        f"""SELECT {join_key}, '{name}' AS column_name, b.{name} AS value_before, a.{name} AS value_after
            FROM {before} b JOIN repaired a USING ({join_key})
            WHERE b.{name} IS DISTINCT FROM a.{name}"""
        for name in columns
    )


PRODUCT_REPAIR_LOG = _repair_log_sql(
    _PRODUCTS, REPAIRED_PRODUCTS, "product_id", PRODUCT_NUMERIC_COLUMNS
)
ORDER_REPAIR_LOG = _repair_log_sql(
    "shop_orders", REPAIRED_ORDERS, "order_id", MILESTONES
)
