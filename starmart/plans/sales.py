"""Sold items with what reports need of their buyer, product and seller.

The rows are those of the item fact, joined on natural keys: a customer, product or seller listed twice
multiplies its items just as it does there.  Nothing is numbered, so nothing is sorted or written first, and
a report reads only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import line_total
from starmart.operators.cleaning import keep_valid


def placed_orders(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each clean order row with its purchase date and each matching customer row (NULLs without one)."""
    orders = silver_orders.select(
        "order_id", F.col("customer_id").alias("__buyer"), F.to_date("order_purchase_timestamp").alias("purchase_date")
    )
    return orders.join(customers, F.col("__buyer") == F.col("customer_id"), "left").drop("__buyer")


def item_sales(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    sellers: DataFrame,
) -> DataFrame:
    """Each valid item of a clean order with the columns of its buyer, product and seller.

    ``customer_id``, ``product_id`` and ``seller_id`` are NULL where no such row exists.  With coordinates,
    those of the seller are ``seller_lat`` and ``seller_lng``.
    """
    items = keep_valid(silver_order_items).select(
        "order_id",
        F.col("product_id").alias("__product"),
        F.col("seller_id").alias("__seller"),
        "price",
        "freight_value",
        line_total("price", "freight_value").alias("total_value"),
    )
    sellers = sellers.withColumnsRenamed({"geolocation_lat": "seller_lat", "geolocation_lng": "seller_lng"})
    return (
        items.join(placed_orders(silver_orders, customers), "order_id")
        .join(products, F.col("__product") == F.col("product_id"), "left")
        .join(sellers, F.col("__seller") == F.col("seller_id"), "left")
        .drop("__product", "__seller")
    )


def payment_sales(silver_orders: DataFrame, silver_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Each valid payment of a clean order with the order's purchase date."""
    payments = keep_valid(silver_payments).select("order_id", "payment_type", "payment_value")
    return payments.join(placed_orders(silver_orders, customers), "order_id")
