"""Declared schemas of the nine raw marketplace exports.

Bronze tables keep the exporter's column names and order (including the
``lenght`` spelling of two product columns).  Declaring the schema instead of
inferring it saves a pass over every file and keeps zip prefixes, item numbers
and timestamps in their documented types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, T = StringType(), IntegerType(), DoubleType(), TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "raw_orders": _schema(
        ("order_id", S),
        ("customer_id", S),
        ("order_status", S),
        ("order_purchase_timestamp", T),
        ("order_approved_at", T),
        ("order_delivered_carrier_date", T),
        ("order_delivered_customer_date", T),
        ("order_estimated_delivery_date", T),
    ),
    "raw_order_items": _schema(
        ("order_id", S),
        ("order_item_id", I),
        ("product_id", S),
        ("seller_id", S),
        ("shipping_limit_date", T),
        ("price", D),
        ("freight_value", D),
    ),
    "raw_payments": _schema(
        ("order_id", S),
        ("payment_sequential", I),
        ("payment_type", S),
        ("payment_installments", I),
        ("payment_value", D),
    ),
    "raw_reviews": _schema(
        ("review_id", S),
        ("order_id", S),
        ("review_score", I),
        ("review_comment_title", S),
        ("review_comment_message", S),
        ("review_creation_date", T),
        ("review_answer_timestamp", T),
    ),
    "raw_products": _schema(
        ("product_id", S),
        ("product_category_name", S),
        ("product_name_lenght", I),
        ("product_description_lenght", I),
        ("product_photos_qty", I),
        ("product_weight_g", I),
        ("product_length_cm", I),
        ("product_height_cm", I),
        ("product_width_cm", I),
    ),
    "raw_customers": _schema(
        ("customer_id", S),
        ("customer_unique_id", S),
        ("customer_zip_code_prefix", I),
        ("customer_city", S),
        ("customer_state", S),
    ),
    "raw_sellers": _schema(
        ("seller_id", S),
        ("seller_zip_code_prefix", I),
        ("seller_city", S),
        ("seller_state", S),
    ),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", I),
        ("geolocation_lat", D),
        ("geolocation_lng", D),
        ("geolocation_city", S),
        ("geolocation_state", S),
    ),
    "raw_categories": _schema(
        ("product_category_name", S),
        ("product_category_name_english", S),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Columns a raw row must carry to survive cleaning, per raw table, in column order.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_payments": ("order_id",),
    "raw_reviews": ("review_id", "order_id"),
    "raw_products": ("product_id",),
    "raw_customers": ("customer_id",),
    "raw_sellers": ("seller_id",),
    "raw_geolocation": ("geolocation_zip_code_prefix",),
    "raw_categories": ("product_category_name",),
}

# Silver table built from each raw table.
SILVER_NAME: dict[str, str] = {raw: "silver_" + raw[len("raw_"):] for raw in RAW_TABLES}

DIMENSIONS: tuple[str, ...] = (
    "dim_customer",
    "dim_seller",
    "dim_product",
    "dim_date",
    "dim_order_status",
    "dim_payment_type",
)
FACTS: tuple[str, ...] = ("fact_order", "fact_order_item", "fact_order_payment")
GOLD_TABLES: tuple[str, ...] = DIMENSIONS + FACTS
