"""Declared schemas of the source extracts and specs of the warehouse tables.

Source schemas are fixed and declared, never inferred. Orders, products and
reviews land as text and are typed by the import job; the other five sources
land already typed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, typ = item.split()
        fields.append(StructField(name, _TYPES[typ](), True))
    return StructType(fields)


_TYPES = {
    "string": StringType,
    "int": IntegerType,
    "bigint": LongType,
    "double": DoubleType,
    "ts": TimestampNTZType,
    "date": DateType,
    "bool": BooleanType,
    "money": lambda: DecimalType(10, 2),
}

# Raw sources, in file order, as the extracts arrive.
RAW_SCHEMAS: dict[str, StructType] = {
    "geolocation": _struct(
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double,"
        " geolocation_city string, geolocation_state string"
    ),
    "sellers": _struct("seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
    "customers": _struct(
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string,"
        " customer_city string, customer_state string"
    ),
    "shop_orders": _struct(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string,"
        " order_approved_at string, order_delivered_carrier_date string,"
        " order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "order_items": _struct(
        "order_id string, order_item_id int, product_id string, seller_id string,"
        " shipping_limit_date ts, price money, freight_value money"
    ),
    "order_payments": _struct(
        "order_id string, payment_sequential int, payment_type string, payment_installments int,"
        " payment_value money"
    ),
    "order_reviews": _struct(
        "review_id string, order_id string, review_score string, review_comment_title string,"
        " review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "products": _struct(
        "product_id string, product_category_name string, product_name_length string,"
        " product_description_length string, product_photos_qty string, product_weight_g string,"
        " product_length_cm string, product_height_cm string, product_width_cm string"
    ),
    "category_names": _struct("product_category_name string, product_category_name_english string"),
}

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
PRODUCT_MEASURES = (
    "product_name_length",
    "product_description_length",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
REVIEW_TEXT_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
)

# Typed sources, as written by the import job.
TYPED_SCHEMAS: dict[str, StructType] = {
    **{k: RAW_SCHEMAS[k] for k in ("geolocation", "sellers", "customers", "order_items", "order_payments")},
    "shop_orders": _struct(
        "order_id string, customer_id string, order_status string, order_purchase_timestamp ts,"
        " order_approved_at ts, order_delivered_carrier_date ts, order_delivered_customer_date ts,"
        " order_estimated_delivery_date ts"
    ),
    "products": _struct(
        "product_id string, product_category_name string, product_name_length int,"
        " product_description_length int, product_photos_qty int, product_weight_g int,"
        " product_length_cm int, product_height_cm int, product_width_cm int"
    ),
    "order_reviews": _struct(
        "review_id string, order_id string, review_score int, review_comment_title string,"
        " review_comment_message string, review_creation_date ts, review_answer_timestamp ts"
    ),
}

SOURCE_TABLES = (
    "geolocation",
    "sellers",
    "customers",
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
)

# Primary keys declared on the sources (reviews are deduplicated instead of enforced).
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "sellers": ("seller_id",),
    "customers": ("customer_id",),
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
}

# (child table, child column, parent table, parent column)
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("shop_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("order_reviews", "order_id", "shop_orders", "order_id"),
)

# Declared widths: postal prefixes hold at most ten characters in the warehouse,
# states two.
PREFIX_WIDTH = 10
STATE_WIDTH = 2
WIDTH_COLUMNS: dict[str, tuple[tuple[str, int], ...]] = {
    "geolocation": (("geolocation_zip_code_prefix", PREFIX_WIDTH), ("geolocation_state", STATE_WIDTH)),
    "sellers": (("seller_zip_code_prefix", PREFIX_WIDTH), ("seller_state", STATE_WIDTH)),
    "customers": (("customer_zip_code_prefix", PREFIX_WIDTH), ("customer_state", STATE_WIDTH)),
}

# Audit columns every dimension carries after its tracked attributes.
AUDIT_COLUMNS = ("valid_from", "valid_to", "is_current", "created_at", "updated_at")


@dataclass(frozen=True)
class DimSpec:
    """How one history-keeping dimension is keyed and compared.

    ``text``/``numeric``/``approx`` list the tracked attributes by how change is
    detected: NULL reads as '' for text and 0 for numbers, and ``approx``
    columns (mean coordinates) change only beyond ``tolerance``.
    """

    name: str
    sk: str
    key: str
    text: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    approx: tuple[str, ...] = ()
    tolerance: float = 1e-9
    columns: tuple[str, ...] = ()  # attribute output order

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns or (self.text + self.numeric + self.approx)

    @property
    def all_columns(self) -> tuple[str, ...]:
        return (self.sk, self.key) + self.attributes + AUDIT_COLUMNS


DIM_CUSTOMER = DimSpec(
    "dim_customer",
    "customer_sk",
    "customer_id",
    text=("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
)
DIM_PRODUCT = DimSpec(
    "dim_product",
    "product_sk",
    "product_id",
    text=("product_category_name",),
    numeric=PRODUCT_MEASURES,
)
DIM_SELLER = DimSpec(
    "dim_seller",
    "seller_sk",
    "seller_id",
    text=("seller_zip_code_prefix", "seller_city", "seller_state"),
)
DIM_DATE = DimSpec(
    "dim_date",
    "date_sk",
    "date",
    text=("day_name", "month_name"),
    numeric=("year", "month", "day", "quarter"),
    columns=("year", "month", "day", "day_name", "month_name", "quarter"),
)
DIM_LOCATION = DimSpec(
    "dim_location",
    "location_sk",
    "geolocation_zip_code_prefix",
    text=("geolocation_city", "geolocation_state"),
    approx=("geolocation_lat", "geolocation_lng"),
)
DIM_PAYMENT = DimSpec(
    "dim_payment",
    "payment_sk",
    "payment_type",
    numeric=("max_installments",),
)

DIMENSIONS: tuple[DimSpec, ...] = (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, DIM_DATE, DIM_LOCATION, DIM_PAYMENT)
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}

FACT_COLUMNS = (
    "sale_sk",
    "customer_sk",
    "product_sk",
    "seller_sk",
    "date_sk",
    "location_sk",
    "payment_sk",
    "order_id",
    "order_item_id",
    "item_count",
    "sale_amount",
    "freight_amount",
    "avg_review_score",
    "loaded_at",
)
FACT_KEY = ("order_id", "order_item_id")

# The fixed calendar of the date dimension: 2010-01-01 plus 0..11000 days,
# i.e. up to 2040-02-13 inclusive.
CALENDAR_START = "2010-01-01"
CALENDAR_DAYS = 11000


_DIM_TYPES = {
    "customer_sk": "bigint",
    "product_sk": "bigint",
    "seller_sk": "bigint",
    "date_sk": "bigint",
    "location_sk": "bigint",
    "payment_sk": "bigint",
    "date": "date",
    "year": "int",
    "month": "int",
    "day": "int",
    "quarter": "int",
    "max_installments": "int",
    "geolocation_lat": "double",
    "geolocation_lng": "double",
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
    "created_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    **{m: "int" for m in PRODUCT_MEASURES},
}


def dim_schema(spec: DimSpec) -> str:
    """DDL schema of a stored dimension (attributes are text unless listed otherwise)."""
    return ", ".join(f"{c} {_DIM_TYPES.get(c, 'string')}" for c in spec.all_columns)


FACT_SCHEMA = (
    "sale_sk bigint, customer_sk bigint, product_sk bigint, seller_sk bigint, date_sk bigint,"
    " location_sk bigint, payment_sk bigint, order_id string, order_item_id int, item_count int,"
    " sale_amount decimal(12,2), freight_amount decimal(12,2), avg_review_score decimal(5,2),"
    " loaded_at timestamp_ntz"
)
