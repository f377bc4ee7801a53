"""Declarations of the input tables: columns, types, primary keys and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(38, 2)
# Times carry no zone and mean UTC, so no result depends on the session's or a machine's zone.
TIMESTAMP = TimestampNTZType()

# A set of DataFrames by table name.
Frames = Mapping[str, DataFrame]


def schema_of(**columns: DataType) -> StructType:
    """A schema of nullable columns, in the order given."""
    return StructType([StructField(name, kind) for name, kind in columns.items()])


def type_family(kind: DataType) -> str:
    """The family of a type: integer, float, datetime, boolean or string."""
    if isinstance(kind, IntegralType):
        return "integer"
    if isinstance(kind, FractionalType):
        return "float"
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        return "datetime"
    return "boolean" if isinstance(kind, BooleanType) else "string"


@dataclass(frozen=True)
class Table:
    """What a table should look like.

    The columns in ``key`` are required. ``parents`` maps each foreign-key column to the table
    that holds a column of the same name.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    parents: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self.schema.fieldNames()


# The two misspelled names are the ones that the shop's exports use.
LISTING_NUMERIC_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
)
WEIGHT = "product_weight_g"
PACKAGE_COLUMNS = (WEIGHT, "product_length_cm", "product_height_cm", "product_width_cm")
CATEGORY = "product_category_name"
LISTING_COLUMNS = (CATEGORY, *LISTING_NUMERIC_COLUMNS)
PRODUCT_NUMERIC_COLUMNS = (*LISTING_NUMERIC_COLUMNS, *PACKAGE_COLUMNS)
PRODUCT_ATTRIBUTES = (*LISTING_COLUMNS, *PACKAGE_COLUMNS)

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"
MILESTONES = (APPROVED_AT, SHIPPED_AT, DELIVERED_AT)
ORDER_TIMESTAMPS = (PURCHASED_AT, *MILESTONES, ESTIMATED_DELIVERY_AT)
# The waits in the life of an order, each from one time to the next.
DELAYS = {
    "approval_delay": (PURCHASED_AT, APPROVED_AT),
    "carrier_delay": (APPROVED_AT, SHIPPED_AT),
    "delivery_delay": (SHIPPED_AT, DELIVERED_AT),
}

_FEATURE_TYPES = {
    "frequency": LONG,
    "recency": LONG,
    "monetary": DOUBLE,
    "total_item": LONG,
    "unique_category": LONG,
    "payment_type_diversity": LONG,
    "avg_delivery_days": DOUBLE,
    "avg_shipping_delay": DOUBLE,
    "late_delivery_ratio": DOUBLE,
    "avg_freight_ratio": DOUBLE,
    "avg_freight_value": DOUBLE,
    "avg_estimated_gap": DOUBLE,
}
_CATEGORICAL_TYPES = {
    "customer_zip_code_prefix": LONG,
    "customer_city": TEXT,
    "customer_state": TEXT,
    "favorite_category": TEXT,
    "dominant_payment_type": TEXT,
}
FEATURES = tuple(_FEATURE_TYPES)
COUNT_FEATURES = (
    "frequency",
    "total_item",
    "unique_category",
    "payment_type_diversity",
)
CONTINUOUS_FEATURES = tuple(name for name in FEATURES if name not in COUNT_FEATURES)
SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)
CATEGORICAL_FEATURES = tuple(_CATEGORICAL_TYPES)

CUSTOMERS = Table(
    "order_customers",
    schema_of(
        customer_id=TEXT,
        customer_unique_id=TEXT,
        customer_zip_code_prefix=LONG,
        customer_city=TEXT,
        customer_state=TEXT,
    ),
    key=("customer_id",),
)
SELLERS = Table(
    "sellers",
    schema_of(
        seller_id=TEXT, seller_zip_code_prefix=LONG, seller_city=TEXT, seller_state=TEXT
    ),
    key=("seller_id",),
)
PRODUCTS = Table(
    "products",
    schema_of(
        product_id=TEXT,
        product_category_name=TEXT,
        **dict.fromkeys(PRODUCT_NUMERIC_COLUMNS, DOUBLE),
    ),
    key=("product_id",),
)
ORDERS = Table(
    "shop_orders",
    schema_of(
        order_id=TEXT,
        customer_id=TEXT,
        order_status=TEXT,
        **dict.fromkeys(ORDER_TIMESTAMPS, TIMESTAMP),
    ),
    key=("order_id",),
    parents={"customer_id": CUSTOMERS.name},
)
ITEMS = Table(
    "order_items",
    schema_of(
        order_id=TEXT,
        order_item_id=LONG,
        product_id=TEXT,
        seller_id=TEXT,
        shipping_limit_date=TIMESTAMP,
        price=MONEY,
        freight_value=MONEY,
    ),
    key=("order_id", "order_item_id"),
    parents={
        "order_id": ORDERS.name,
        "product_id": PRODUCTS.name,
        "seller_id": SELLERS.name,
    },
)
PAYMENTS = Table(
    "order_payments",
    schema_of(
        order_id=TEXT,
        payment_sequential=LONG,
        payment_type=TEXT,
        payment_installments=LONG,
        payment_value=MONEY,
    ),
    key=("order_id", "payment_sequential"),
    parents={"order_id": ORDERS.name},
)
SOURCES = (CUSTOMERS, SELLERS, PRODUCTS, ORDERS, ITEMS, PAYMENTS)

ORDER_FEED = Table(
    "order_feed",
    schema_of(
        message_id=LONG,
        exported_at=TIMESTAMP,
        landed_at=TIMESTAMP,
        **dict.fromkeys(ORDERS.columns, TEXT),
    ),
    key=("message_id",),
)
LANDING_LINES = Table(
    "landing_lines",
    schema_of(file_name=TEXT, line_no=LONG, landed_at=TIMESTAMP, line_text=TEXT),
    key=("file_name", "line_no"),
)
LAKE_FILES = Table(
    "lake_files",
    schema_of(file_path=TEXT, modified_at=TIMESTAMP, content=BinaryType()),
    key=("file_path",),
)
SELLER_EXTRACTS = Table(
    "seller_snapshots",
    schema_of(
        seller_id=TEXT,
        extracted_at=TIMESTAMP,
        seller_zip_code_prefix=LONG,
        seller_city=TEXT,
        seller_state=TEXT,
    ),
    key=("seller_id", "extracted_at"),
)
PROFILES = Table(
    "shopper_profiles",
    schema_of(profile_id=LONG, **_FEATURE_TYPES, **_CATEGORICAL_TYPES),
    key=("profile_id",),
)
SCORE_REQUESTS = Table(
    "score_requests",
    schema_of(
        request_id=LONG,
        requested_at=TIMESTAMP,
        model_name=TEXT,
        **dict.fromkeys(FEATURES, DOUBLE),
    ),
    key=("request_id",),
)
SEGMENT_CENTRES = Table(
    "segment_centres",
    schema_of(
        centre_id=LONG,
        model_name=TEXT,
        cluster_no=INT,
        **dict.fromkeys(SCALED_FEATURES, DOUBLE),
    ),
    key=("centre_id",),
)
