"""DuckDB reference queries for the warehouse jobs."""

from __future__ import annotations

from orderloom.plans.common_sql import staged, union_all, override_table
from orderloom.plans.ingestion_sql import MERGED_ORDERS
from orderloom.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, SELLERS

_SALES_DIMENSIONS = "year, payment_type, customer_state, product_category_name"
_LOGISTICS_DIMENSIONS = "year, seller_state, customer_state, product_category_name"
_ORDER_INFO_COLUMNS = (
    "order_status, payment_type, max_payment_installments, is_late_delivery"
)
_SALES_MEASURES = """
    sum(total_item_value) AS total_revenue, count(*) AS qty_items,
    total_revenue::DOUBLE / qty_items AS avg_item_value"""


def _dimension_sql(surrogate_key: str, columns: str, source: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY {columns}) AS {surrogate_key}, *
    FROM (SELECT DISTINCT {columns} FROM {source})"""


_CUSTOMER_COLUMNS = "customer_id, customer_unique_id, customer_city, customer_state"
_SELLER_COLUMNS = "seller_id, seller_city, seller_state"
_PRODUCT_COLUMNS = """
    product_id, product_category_name, product_weight_g, product_volume_cm3, product_photos_qty"""

STAR_SCHEMA_CTES = f"""
WITH staged_orders AS {staged(ORDERS)},
staged_items AS {staged(ITEMS)},
measured_products AS (
    SELECT * REPLACE (try(round(product_photos_qty)::BIGINT) AS product_photos_qty),
           product_width_cm * product_height_cm * product_length_cm AS product_volume_cm3
    FROM {staged(PRODUCTS)}),
order_payment AS (
    SELECT order_id, first(payment_type ORDER BY payment_sequential, payment_type) AS payment_type,
           max(payment_installments) AS max_payment_installments
    FROM {staged(PAYMENTS)} GROUP BY order_id),
paid_orders AS (
    SELECT *, order_delivered_customer_date > order_estimated_delivery_date AS is_late_delivery
    FROM staged_orders LEFT JOIN order_payment USING (order_id)),
dim_customer AS (
    SELECT *, true AS is_current FROM ({_dimension_sql("customer_key", _CUSTOMER_COLUMNS, staged(CUSTOMERS))})),
dim_seller AS (
    SELECT *, true AS is_current FROM ({_dimension_sql("seller_key", _SELLER_COLUMNS, staged(SELLERS))})),
dim_product AS ({_dimension_sql("product_key", _PRODUCT_COLUMNS, "measured_products")}),
dim_order_info AS ({_dimension_sql("order_info_key", _ORDER_INFO_COLUMNS, "paid_orders")}),
dim_date AS (
    SELECT strftime(full_date, '%Y%m%d')::INT AS date_key, full_date, day(full_date)::INT AS day,
           month(full_date)::INT AS month, year(full_date)::INT AS year,
           quarter(full_date)::INT AS quarter, (isodow(full_date) - 1)::INT AS day_of_week,
           isodow(full_date) > 5 AS is_weekend, false AS is_holiday
    FROM (SELECT DISTINCT order_approved_at::DATE AS full_date FROM staged_orders)),
fact_sales AS (
    SELECT DISTINCT i.order_id, order_item_id AS order_id_item,
           strftime(order_approved_at, '%Y%m%d')::INT AS date_key, customer_key, product_key,
           seller_key, order_info_key, price, freight_value,
           price + freight_value AS total_item_value
    FROM staged_items i
    LEFT JOIN paid_orders o USING (order_id)
    LEFT JOIN dim_customer USING (customer_id)
    LEFT JOIN dim_product USING (product_id)
    LEFT JOIN dim_seller USING (seller_id)
    LEFT JOIN dim_order_info d
      ON o.order_status = d.order_status AND o.is_late_delivery = d.is_late_delivery
     AND o.payment_type IS NOT DISTINCT FROM d.payment_type
     AND o.max_payment_installments IS NOT DISTINCT FROM d.max_payment_installments),
sales AS (
    SELECT * EXCLUDE (is_current) FROM fact_sales
    LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_customer USING (customer_key)
    LEFT JOIN dim_product USING (product_key) LEFT JOIN dim_seller USING (seller_key)
    LEFT JOIN dim_order_info USING (order_info_key)),
sales_cells AS (SELECT {_SALES_DIMENSIONS}, {_SALES_MEASURES} FROM sales GROUP BY {_SALES_DIMENSIONS}),
logistics_cells AS (
    SELECT {_LOGISTICS_DIMENSIONS}, count(DISTINCT order_id) AS late_orders,
           sum(freight_value) AS total_freight, count(*) AS facts
    FROM sales WHERE is_late_delivery GROUP BY ALL),
sales_cube AS (
    SELECT * FROM (
        SELECT * FROM sales_cells
        ORDER BY (total_revenue * 100)::HUGEINT * 1000000000000000000 // qty_items DESC,
                 {_SALES_DIMENSIONS}
        LIMIT 500)
    QUALIFY total_revenue * 5 >= max(total_revenue) OVER ()),
logistics_cube AS (
    SELECT * EXCLUDE (facts), total_freight::DOUBLE / facts AS avg_freight FROM (
        SELECT * FROM logistics_cells
        ORDER BY (total_freight * 100)::HUGEINT * 1000000000000000000 // facts DESC,
                 {_LOGISTICS_DIMENSIONS}
        LIMIT 500)
    QUALIFY late_orders * 10 >= max(late_orders) OVER ())
"""

PAYMENT_SUMMARY = f"{STAR_SCHEMA_CTES} SELECT * FROM order_payment"
DIM_CUSTOMER = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_customer"
DIM_SELLER = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_seller"
DIM_PRODUCT = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_product"
DIM_ORDER_INFO = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_order_info"
DIM_DATE = f"{STAR_SCHEMA_CTES} SELECT * FROM dim_date"
FACT_SALES = f"{STAR_SCHEMA_CTES} SELECT * FROM fact_sales"
SALES_CUBE = f"{STAR_SCHEMA_CTES} SELECT * FROM sales_cube"
LOGISTICS_CUBE = f"{STAR_SCHEMA_CTES} SELECT * FROM logistics_cube"

FACTS_WITH_ATTRIBUTES = f"""{STAR_SCHEMA_CTES}
SELECT order_id, order_id_item, full_date, customer_unique_id, customer_state, seller_state,
       product_category_name, order_status, payment_type, is_late_delivery, total_item_value
FROM sales
"""

_AMOUNT_EXPRESSIONS = {
    "dim_customer": "NULL",
    "dim_date": "NULL",
    "dim_order_info": "NULL",
    "dim_product": "NULL",
    "dim_seller": "NULL",
    "fact_sales": "sum(total_item_value)",
    "sales_cube": "sum(total_revenue)",
    "logistics_cube": "sum(total_freight)",
}
WAREHOUSE_SIZES = STAR_SCHEMA_CTES + union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count, {amount}::DECIMAL(38, 2) AS amount
        FROM {name}"""
    for name, amount in _AMOUNT_EXPRESSIONS.items()
)


def _dimension_totals_sql(
    cells_table: str, dimensions: str, measure: str, sql_type: str
) -> str:
    totals_sql = union_all(
        f"""SELECT '{dim}' AS axis, {dim}::VARCHAR AS label, sum({measure})::{sql_type} AS {measure}
            FROM kept GROUP BY {dim}"""
        for dim in dimensions.split(", ")
    )
    return f"""{STAR_SCHEMA_CTES},
    kept AS (SELECT * FROM {cells_table} QUALIFY {measure} * 5 >= max({measure}) OVER ())
    SELECT *, (row_number() OVER (PARTITION BY axis ORDER BY {measure} DESC, label))::INT AS place
    FROM ({totals_sql}) QUALIFY place <= 12"""


SALES_DIMENSION_TOTALS = _dimension_totals_sql(
    "sales_cells", _SALES_DIMENSIONS, "total_revenue", "DECIMAL(38, 2)"
)
LOGISTICS_DIMENSION_TOTALS = _dimension_totals_sql(
    "logistics_cells", _LOGISTICS_DIMENSIONS, "late_orders", "BIGINT"
)

SALES_ROLLUPS = f"""{STAR_SCHEMA_CTES}
SELECT * FROM (
    SELECT grouping({_SALES_DIMENSIONS})::INT AS rolled_up, {_SALES_DIMENSIONS}, {_SALES_MEASURES}
    FROM sales GROUP BY CUBE ({_SALES_DIMENSIONS}))
QUALIFY total_revenue * 5 >= max(total_revenue) OVER (PARTITION BY rolled_up)
"""

EXACT_LATE_ROUTES = f"""
SELECT ['route', 'origin', NULL, 'all'][grouping(seller_state, customer_state) + 1] AS scope,
       seller_state, customer_state, count(*) AS late_items, count(DISTINCT order_id) AS late_orders
FROM {staged(ITEMS)} JOIN {staged(ORDERS)} USING (order_id)
LEFT JOIN {staged(SELLERS)} USING (seller_id) LEFT JOIN {staged(CUSTOMERS)} USING (customer_id)
WHERE order_delivered_customer_date > order_estimated_delivery_date
GROUP BY ROLLUP (seller_state, customer_state) HAVING count(*) > 0
"""

CORRECTED_FACTS = override_table(
    ORDERS.name,
    f"SELECT * EXCLUDE (outcome) FROM ({MERGED_ORDERS})",
    FACTS_WITH_ATTRIBUTES,
)
