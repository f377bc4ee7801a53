"""Table definitions for the star schema and the cubes."""

from __future__ import annotations

from pyspark.sql.types import DecimalType

from orderloom.tables import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    Table,
    schema_of,
)

ITEM_VALUE = DecimalType(13, 2)


class Dimension(Table):
    """A dimension table whose first column is its surrogate key; ``key`` is its natural key."""

    @property
    def surrogate(self) -> str:
        """The name of the surrogate key column referenced by the fact table."""
        return self.columns[0]


DIM_CUSTOMER = Dimension(
    "dim_customer",
    schema_of(
        customer_key=LONG,
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_city=TEXT,
        customer_state=TEXT,
        is_current=BOOLEAN,
    ),
    key=("customer_id",),
)
DIM_SELLER = Dimension(
    "dim_seller",
    schema_of(
        seller_key=LONG,
        seller_id=TEXT,
        seller_city=TEXT,
        seller_state=TEXT,
        is_current=BOOLEAN,
    ),
    key=("seller_id",),
)
DIM_PRODUCT = Dimension(
    "dim_product",
    schema_of(
        product_key=LONG,
        product_id=TEXT,
        product_category_name=TEXT,
        product_weight_g=DOUBLE,
        product_volume_cm3=DOUBLE,
        product_photos_qty=LONG,
    ),
    key=("product_id",),
)
DIM_ORDER_INFO = Dimension(
    "dim_order_info",
    schema_of(
        order_info_key=LONG,
        order_status=TEXT,
        payment_type=TEXT,
        max_payment_installments=LONG,
        is_late_delivery=BOOLEAN,
    ),
    key=(
        "order_status",
        "payment_type",
        "max_payment_installments",
        "is_late_delivery",
    ),
)
DIM_DATE = Dimension(
    "dim_date",
    schema_of(
        date_key=INT,
        full_date=DATE,
        day=INT,
        month=INT,
        year=INT,
        quarter=INT,
        day_of_week=INT,
        is_weekend=BOOLEAN,
        is_holiday=BOOLEAN,
    ),
    key=("full_date",),
)
# Ordered from smallest to largest, which is also the order they are joined to the fact table.
DIMENSIONS = (DIM_DATE, DIM_ORDER_INFO, DIM_SELLER, DIM_PRODUCT, DIM_CUSTOMER)

FACT_SALES = Table(
    "fact_sales",
    schema_of(
        order_id=TEXT,
        order_id_item=LONG,
        date_key=INT,
        customer_key=LONG,
        product_key=LONG,
        seller_key=LONG,
        order_info_key=LONG,
        price=MONEY,
        freight_value=MONEY,
        total_item_value=ITEM_VALUE,
    ),
    key=("order_id", "order_id_item"),
    parents={dimension.surrogate: dimension.name for dimension in DIMENSIONS},
)
STAR = (*DIMENSIONS, FACT_SALES)

SALES_CUBE = Table(
    "sales_cube",
    schema_of(
        year=INT,
        payment_type=TEXT,
        customer_state=TEXT,
        product_category_name=TEXT,
        total_revenue=MONEY_TOTAL,
        qty_items=LONG,
        avg_item_value=DOUBLE,
    ),
    key=("year", "payment_type", "customer_state", "product_category_name"),
)
LOGISTICS_CUBE = Table(
    "logistics_cube",
    schema_of(
        year=INT,
        seller_state=TEXT,
        customer_state=TEXT,
        product_category_name=TEXT,
        late_orders=LONG,
        total_freight=MONEY_TOTAL,
        avg_freight=DOUBLE,
    ),
    key=("year", "seller_state", "customer_state", "product_category_name"),
)
CUBES = (SALES_CUBE, LOGISTICS_CUBE)
