"""DuckDB reference queries that compute each streaming job's final output from the full input."""

from __future__ import annotations

from orderloom.plans.common_sql import staged
from orderloom.plans.ingestion_sql import ACCEPTED_ITEM_RECORDS
from orderloom.plans.quality_sql import PAYMENT_BALANCES
from orderloom.plans.segmentation_sql import SCORING_CTES
from orderloom.plans.warehouse_sql import STAR_SCHEMA_CTES
from orderloom.tables import DELIVERED_AT, ESTIMATED_DELIVERY_AT, ITEMS, PURCHASED_AT

FIRST_LANDED_ITEMS = f"""
SELECT * EXCLUDE (arrived) FROM ({ACCEPTED_ITEM_RECORDS})
JOIN (SELECT file_name, max(landed_at) AS arrived FROM landing_lines GROUP BY ALL) USING (file_name)
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY arrived, file_name, product_id, seller_id, shipping_limit_date, price, freight_value
) = 1
"""

STAGED_ITEMS = (
    f"SELECT *, price + freight_value AS total_item_value FROM {staged(ITEMS)}"
)

LIVE_SALES_CUBE = f"""{STAR_SCHEMA_CTES}
SELECT * FROM sales_cells QUALIFY total_revenue * 10 >= max(total_revenue) OVER ()
"""

LATE_DELIVERY_RATES = f"""
SELECT date_trunc('month', {DELIVERED_AT})::DATE AS month_start, customer_state,
       count(*) AS delivered_orders, count(*) FILTER ({DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}) AS late_orders,
       late_orders / delivered_orders AS late_ratio
FROM shop_orders LEFT JOIN order_customers USING (customer_id)
WHERE order_status = 'delivered' AND {DELIVERED_AT} IS NOT NULL GROUP BY month_start, customer_state
"""

CUSTOMER_PURCHASES = f"""
SELECT customer_unique_id, count(DISTINCT order_id) AS frequency, max({PURCHASED_AT}) AS last_purchase,
       coalesce(sum(payment_value), 0) AS monetary
FROM shop_orders JOIN order_customers USING (customer_id) LEFT JOIN order_payments USING (order_id)
WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY customer_unique_id
"""

OPEN_BALANCES = (
    f"SELECT * EXCLUDE (verdict) FROM ({PAYMENT_BALANCES}) WHERE difference <> 0"
)

SEGMENT_MIX = f"""{SCORING_CTES}
SELECT *, requests / sum(requests) OVER (PARTITION BY month_start, model_name) AS share FROM (
    SELECT date_trunc('month', requested_at)::DATE AS month_start, model_name, cluster_no,
           count(*) AS requests
    FROM requests WHERE cluster_no IS NOT NULL GROUP BY ALL)
"""
