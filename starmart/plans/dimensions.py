"""Dimension tables of the star schema.

Each dimension carries a gap-free surrogate key in natural-key order.  Customer,
seller and product dimensions grow with the data, so their keys are assigned by
the parallel range-bucket method of :mod:`starmart.operators.keys`; the status
and payment-type dimensions hold a handful of distinct texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import date_key, date_parts, is_weekend, weekday_name
from starmart.operators.aggregates import zip_centroids
from starmart.operators.keys import surrogate_key
from starmart.plans.silver import SILVER_CTES

DIM_CUSTOMER_COLUMNS = [
    "customer_key",
    "customer_unique_id",
    "customer_id",
    "customer_city",
    "customer_state",
    "customer_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
]
DIM_SELLER_COLUMNS = [
    "seller_key",
    "seller_id",
    "seller_city",
    "seller_state",
    "seller_zip_code_prefix",
    "geolocation_lat",
    "geolocation_lng",
]
DIM_PRODUCT_COLUMNS = [
    "product_key",
    "product_id",
    "product_category_name",
    "product_category_name_english",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]


def with_centroid(df: DataFrame, zip_col: str, centroids: DataFrame) -> DataFrame:
    """Add the mean coordinates of each row's zip prefix (NULL without any)."""
    side = centroids.withColumnRenamed("geolocation_zip_code_prefix", "__zip")
    return df.join(side, F.col(zip_col) == F.col("__zip"), "left").drop("__zip")


def dim_customer(silver_customers: DataFrame, silver_geolocation: DataFrame) -> DataFrame:
    """Each cleaned customer with its zip prefix's mean coordinates, keyed in customer_id order."""
    joined = with_centroid(silver_customers, "customer_zip_code_prefix", zip_centroids(silver_geolocation))
    return surrogate_key(joined, ["customer_id"], "customer_key", output=DIM_CUSTOMER_COLUMNS[1:])


def dim_seller(silver_sellers: DataFrame, silver_geolocation: DataFrame) -> DataFrame:
    """Each cleaned seller with its zip prefix's mean coordinates, keyed in seller_id order."""
    joined = with_centroid(silver_sellers, "seller_zip_code_prefix", zip_centroids(silver_geolocation))
    return surrogate_key(joined, ["seller_id"], "seller_key", output=DIM_SELLER_COLUMNS[1:])


def with_english_category(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Each cleaned product with each translation of its category (NULL without one)."""
    return silver_products.join(silver_categories, "product_category_name", "left")


def dim_product(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Cleaned products with the English category name, keyed in product_id order.

    A category listed twice in the translations doubles its products; a NULL or
    untranslated category gives a NULL English name.
    """
    joined = with_english_category(silver_products, silver_categories)
    return surrogate_key(joined, ["product_id"], "product_key", output=DIM_PRODUCT_COLUMNS[1:])


def dim_date(silver_orders: DataFrame) -> DataFrame:
    """Every calendar date with at least one clean purchase, with its calendar attributes.

    Distinct dates are taken first (partial aggregation on each task), then the
    few thousand resulting dates are formatted.
    """
    dates = silver_orders.select(F.to_date("order_purchase_timestamp").alias("full_date")).distinct()
    parts = date_parts("full_date")
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        parts["day"].alias("day"),
        parts["month"].alias("month"),
        parts["quarter"].alias("quarter"),
        parts["year"].alias("year"),
        weekday_name("full_date").alias("day_of_week"),
        is_weekend("full_date").alias("is_weekend"),
    )


def dim_order_status(silver_orders: DataFrame) -> DataFrame:
    """Distinct status texts of clean orders, keyed in code-point order.

    The distinct step runs partial aggregation on every task, so few rows reach the numbering.
    """
    statuses = silver_orders.where(F.col("order_status").isNotNull()).select("order_status").distinct()
    return surrogate_key(statuses, ["order_status"], "order_status_key")


def dim_payment_type(silver_payments: DataFrame) -> DataFrame:
    """Distinct payment types of all cleaned payments (valid or not), keyed in code-point order.

    As for statuses, only the few distinct texts reach the ordered numbering.
    """
    types = silver_payments.where(F.col("payment_type").isNotNull()).select("payment_type").distinct()
    return surrogate_key(types, ["payment_type"], "payment_type_key")


def _key_order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS geolocation_lat,
       avg(geolocation_lng) AS geolocation_lng
FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

# Reference SQL (DuckDB) for the dimensions, as CTEs over the silver CTEs.
DIMENSION_CTES = f"""
{SILVER_CTES},
zip_centroids AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM silver_geolocation GROUP BY geolocation_zip_code_prefix),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key_order(["customer_id"] + [c for c in DIM_CUSTOMER_COLUMNS[1:] if c != "customer_id"])}) AS BIGINT) AS customer_key,
         customer_unique_id, customer_id, customer_city, customer_state, customer_zip_code_prefix,
         geolocation_lat, geolocation_lng
  FROM (SELECT c.*, z.lat AS geolocation_lat, z.lng AS geolocation_lng
        FROM silver_customers c LEFT JOIN zip_centroids z ON c.customer_zip_code_prefix = z.zip)),
dim_seller AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key_order(["seller_id"] + [c for c in DIM_SELLER_COLUMNS[1:] if c != "seller_id"])}) AS BIGINT) AS seller_key,
         seller_id, seller_city, seller_state, seller_zip_code_prefix, geolocation_lat, geolocation_lng
  FROM (SELECT s.*, z.lat AS geolocation_lat, z.lng AS geolocation_lng
        FROM silver_sellers s LEFT JOIN zip_centroids z ON s.seller_zip_code_prefix = z.zip)),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY {_key_order(DIM_PRODUCT_COLUMNS[1:])}) AS BIGINT) AS product_key,
         {", ".join(DIM_PRODUCT_COLUMNS[1:])}
  FROM (SELECT p.*, c.product_category_name_english
        FROM silver_products p LEFT JOIN silver_categories c
          ON p.product_category_name = c.product_category_name)),
dim_date AS (
  SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
         CAST(day(full_date) AS INTEGER) AS day, CAST(month(full_date) AS INTEGER) AS month,
         CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(year(full_date) AS INTEGER) AS year,
         dayname(full_date) AS day_of_week, dayofweek(full_date) IN (0, 6) AS is_weekend
  FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS full_date FROM silver_orders)),
dim_order_status AS (
  SELECT CAST(row_number() OVER (ORDER BY order_status) AS BIGINT) AS order_status_key, order_status
  FROM (SELECT DISTINCT order_status FROM silver_orders WHERE order_status IS NOT NULL)),
dim_payment_type AS (
  SELECT CAST(row_number() OVER (ORDER BY payment_type) AS BIGINT) AS payment_type_key, payment_type
  FROM (SELECT DISTINCT payment_type FROM silver_payments WHERE payment_type IS NOT NULL))
"""

DIM_CUSTOMER_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_customer"
DIM_SELLER_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_product"
DIM_DATE_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_date"
DIM_ORDER_STATUS_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_order_status"
DIM_PAYMENT_TYPE_SQL = f"WITH {DIMENSION_CTES} SELECT * FROM dim_payment_type"
