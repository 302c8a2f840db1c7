"""Orders as whole documents, and how what was paid for them is split among their sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.cleaning import keep_valid
from starmart.plans.incremental import merge_order_versions


def _listed(rows: DataFrame, name: str) -> DataFrame:
    """The rows of each order as one sorted list of structs."""
    element = F.struct(*[c for c in rows.columns if c != "order_id"])
    return rows.groupBy("order_id").agg(F.sort_array(F.collect_list(element)).alias(name))


def order_documents(silver_orders: DataFrame, silver_order_items: DataFrame, silver_payments: DataFrame, silver_reviews: DataFrame) -> DataFrame:
    """One document for each clean order, in its most advanced version, with its items, payments and reviews.

    Every row of an order is one element, repeated and invalid rows included, so unfolding the lists gives the
    rows back.  An order without any has an empty list.
    """
    documents = merge_order_versions(silver_orders).select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    for name, rows in {"items": silver_order_items, "payments": silver_payments, "reviews": silver_reviews}.items():
        documents = documents.join(_listed(rows, name), "order_id", "left").withColumn(name, F.coalesce(name, F.array()))
    return documents


def seller_settlement(silver_orders: DataFrame, silver_order_items: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """What each seller billed each month, and its share of what customers paid for the same orders.

    An order's valid payments are split in proportion to what each seller billed for its valid items.  An order
    that bills nothing goes to the NULL seller, so a month's shares add up to all that was paid.  An order
    belongs to the month of its earliest purchase time.
    """
    orders = silver_orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("purchased"))
    paid = keep_valid(silver_payments).groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    own = F.coalesce(F.sum(F.col("price") + F.col("freight_value")), F.lit(0.0)).alias("own")
    by_seller = keep_valid(silver_order_items).groupBy("order_id", "seller_id").agg(own)
    sellers = by_seller.groupBy("order_id").agg(F.sum("own").alias("billed"), F.collect_list(F.struct("seller_id", "own")).alias("sellers"))
    nobody = F.array(F.struct(F.lit(None).cast("string").alias("seller_id"), F.lit(0.0).alias("own")))
    rows = orders.join(sellers, "order_id", "left").join(paid, "order_id", "left").select(
        F.year("purchased").alias("year"), F.month("purchased").alias("month"), "billed",
        F.coalesce("paid", F.lit(0.0)).alias("paid"),
        F.inline(F.when(F.col("billed") != 0, F.col("sellers")).otherwise(nobody)),
    )
    share = F.when(F.col("seller_id").isNull(), F.col("paid")).otherwise(F.col("paid") * F.col("own") / F.col("billed"))
    return rows.groupBy("year", "month", "seller_id").agg(
        F.count("*").alias("orders"), F.sum("own").alias("billed"), F.sum(share).alias("settled")
    )
