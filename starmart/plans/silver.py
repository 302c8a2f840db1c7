"""Cleaning layer: one cleaned (silver) table per raw table.

Cleaning drops rows that lack a required field, labels negative amounts as
invalid without dropping them, and defaults a missing state to 'unknown'.
Nothing is trimmed, case-folded or deduplicated: repeated rows stay, so later
checks can see them.  Every step is a narrow scan-filter-project that Spark
pushes into the Parquet reader; no shuffle is involved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import fill_default
from starmart.operators.cleaning import flag_negative, require_columns
from starmart.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS


def _clean(raw: DataFrame, table: str) -> DataFrame:
    cols = RAW_SCHEMAS[table].fieldNames()
    return require_columns(raw.select(*cols), REQUIRED_COLUMNS[table])


def _default_state(df: DataFrame, col: str) -> DataFrame:
    return df.withColumn(col, fill_default(col, "unknown"))


def silver_orders(raw_orders: DataFrame) -> DataFrame:
    """Orders with id, customer, status and purchase time all present."""
    return _clean(raw_orders, "raw_orders")


def silver_order_items(raw_order_items: DataFrame) -> DataFrame:
    """Items with order, product and seller ids; ``flag_valid`` marks negative price or freight."""
    return flag_negative(_clean(raw_order_items, "raw_order_items"), ["price", "freight_value"])


def silver_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with an order id; ``flag_valid`` marks negative values."""
    return flag_negative(_clean(raw_payments, "raw_payments"), ["payment_value"])


def silver_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Reviews with review id and order id; scores are not range-checked."""
    return _clean(raw_reviews, "raw_reviews")


def silver_products(raw_products: DataFrame) -> DataFrame:
    """Products with an id; uncategorised products are kept."""
    return _clean(raw_products, "raw_products")


def silver_customers(raw_customers: DataFrame) -> DataFrame:
    """Customers with an id; a missing state becomes 'unknown'."""
    return _default_state(_clean(raw_customers, "raw_customers"), "customer_state")


def silver_sellers(raw_sellers: DataFrame) -> DataFrame:
    """Sellers with an id; a missing state becomes 'unknown'."""
    return _default_state(_clean(raw_sellers, "raw_sellers"), "seller_state")


def silver_geolocation(raw_geolocation: DataFrame) -> DataFrame:
    """Points with a zip prefix; a missing state becomes 'unknown', NULL coordinates stay."""
    return _default_state(_clean(raw_geolocation, "raw_geolocation"), "geolocation_state")


def silver_categories(raw_categories: DataFrame) -> DataFrame:
    """Category translations with a Portuguese name; a NULL translation is kept."""
    return _clean(raw_categories, "raw_categories")


# Cleaning function per raw table, in build order.
CLEANERS = {
    "raw_orders": silver_orders,
    "raw_order_items": silver_order_items,
    "raw_payments": silver_payments,
    "raw_reviews": silver_reviews,
    "raw_products": silver_products,
    "raw_customers": silver_customers,
    "raw_sellers": silver_sellers,
    "raw_geolocation": silver_geolocation,
    "raw_categories": silver_categories,
}


def rejected_rows(raw: DataFrame, table: str) -> DataFrame:
    """Raw rows that cleaning drops, with the missing required fields and the row as JSON.

    ``missing`` lists the NULL required fields in column order, joined by ','.
    ``record`` holds every column (NULL as null, timestamps as text).
    """
    cols = RAW_SCHEMAS[table].fieldNames()
    required = REQUIRED_COLUMNS[table]
    missing = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    types = {f.name: f.dataType.typeName() for f in RAW_SCHEMAS[table].fields}

    def as_json_value(c: str):
        if types[c] != "timestamp_ntz":
            return F.col(c).alias(c)
        whole = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss")
        exact = F.date_format(F.col(c), "yyyy-MM-dd HH:mm:ss.SSSSSS")
        return F.when(F.date_format(F.col(c), "SSSSSS") == "000000", whole).otherwise(exact).alias(c)

    rec = F.to_json(F.struct(*[as_json_value(c) for c in cols]), {"ignoreNullFields": "false"})
    any_missing = F.lit(False)
    for c in required:
        any_missing = any_missing | F.col(c).isNull()
    return raw.where(any_missing).select(
        F.lit(table).alias("source_table"), missing.alias("missing"), rec.alias("record")
    )


# Reference SQL (DuckDB) for the cleaned tables over views named like the raw tables.
SILVER_ORDERS_SQL = """
SELECT * FROM raw_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL
"""
SILVER_ORDER_ITEMS_SQL = """
SELECT *, CASE WHEN price < 0 OR freight_value < 0 THEN 'invalid' ELSE 'valid' END AS flag_valid
FROM raw_order_items
WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
"""
SILVER_PAYMENTS_SQL = """
SELECT *, CASE WHEN payment_value < 0 THEN 'invalid' ELSE 'valid' END AS flag_valid
FROM raw_payments WHERE order_id IS NOT NULL
"""
SILVER_REVIEWS_SQL = "SELECT * FROM raw_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL"
SILVER_PRODUCTS_SQL = "SELECT * FROM raw_products WHERE product_id IS NOT NULL"
SILVER_CUSTOMERS_SQL = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       coalesce(customer_state, 'unknown') AS customer_state
FROM raw_customers WHERE customer_id IS NOT NULL
"""
SILVER_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, coalesce(seller_state, 'unknown') AS seller_state
FROM raw_sellers WHERE seller_id IS NOT NULL
"""
SILVER_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city,
       coalesce(geolocation_state, 'unknown') AS geolocation_state
FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
"""
SILVER_CATEGORIES_SQL = "SELECT * FROM raw_categories WHERE product_category_name IS NOT NULL"

# CTE prefix that defines every silver table by name, for composing report SQL.
SILVER_CTES = f"""
silver_orders AS ({SILVER_ORDERS_SQL}),
silver_order_items AS ({SILVER_ORDER_ITEMS_SQL}),
silver_payments AS ({SILVER_PAYMENTS_SQL}),
silver_reviews AS ({SILVER_REVIEWS_SQL}),
silver_products AS ({SILVER_PRODUCTS_SQL}),
silver_customers AS ({SILVER_CUSTOMERS_SQL}),
silver_sellers AS ({SILVER_SELLERS_SQL}),
silver_geolocation AS ({SILVER_GEOLOCATION_SQL}),
silver_categories AS ({SILVER_CATEGORIES_SQL})
"""
