"""Aggregations that define the grain of dimension and fact columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import keep_valid


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-NULL zip prefix.

    Each coordinate skips its own NULLs; repeated points count again and
    outliers stay in.  Partial aggregation runs before the shuffle, so a prefix
    holding a large share of the points costs one row per task to move.
    """
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy("geolocation_zip_code_prefix")
        .agg(
            F.avg("geolocation_lat").alias("geolocation_lat"),
            F.avg("geolocation_lng").alias("geolocation_lng"),
        )
    )


def order_totals(silver_items: DataFrame) -> DataFrame:
    """Per order, over valid items: item, freight and item+freight totals.

    ``total_order_value`` only sums rows where both amounts are present.
    """
    return (
        keep_valid(silver_items)
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("total_item_value"),
            F.sum("freight_value").alias("total_freight_value"),
            F.sum(F.col("price") + F.col("freight_value")).alias("total_order_value"),
        )
    )


def order_invalid_payment(silver_payments: DataFrame) -> DataFrame:
    """Per order, whether any of its payments is flagged invalid."""
    return silver_payments.groupBy("order_id").agg(
        F.bool_or(F.col("flag_valid") == "invalid").alias("has_invalid_payment")
    )


def distinct_values(df: DataFrame, *exprs) -> DataFrame:
    """Distinct rows over the given columns or expressions."""
    return df.select(*exprs).distinct()


def item_totals_by_order(fact_items: DataFrame) -> DataFrame:
    """Sum of item-fact totals per order (NULL totals skipped)."""
    return fact_items.groupBy("order_id").agg(F.sum("total_value").alias("items_total"))


# Reference SQL (DuckDB) for the per-order aggregates, over views named like the raw tables.
_VALID_ITEMS = """(SELECT * FROM raw_order_items
   WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
     AND NOT coalesce(price < 0, false) AND NOT coalesce(freight_value < 0, false))"""
ORDER_TOTALS_SQL = f"""
SELECT order_id, sum(price) AS total_item_value, sum(freight_value) AS total_freight_value,
       sum(price + freight_value) AS total_order_value
FROM {_VALID_ITEMS} GROUP BY order_id
"""
ORDER_INVALID_PAYMENT_SQL = """
SELECT order_id, bool_or(coalesce(payment_value < 0, false)) AS has_invalid_payment
FROM raw_payments WHERE order_id IS NOT NULL GROUP BY order_id
"""
