"""Fact tables of the star schema.

All three facts are keyed by clean orders.  The order header (id, purchase
date, customer key) is built once: purchase date to ``date_key`` is computed in
place, since every clean purchase date is in the date dimension by
construction, and the customer key comes from one join on ``customer_id``.
Child rows then join the header on ``order_id``; the joins that share
``order_id`` reuse one hash partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import date_key, delivery_days, fill_default, line_total
from starmart.operators.aggregates import order_invalid_payment, order_totals
from starmart.operators.cleaning import keep_valid
from starmart.operators.joins import lookup_key, with_blank_rows
from starmart.operators.keys import surrogate_key
from starmart.plans.dimensions import DIMENSION_CTES

FACT_ORDER_COLUMNS = [
    "order_key",
    "order_id",
    "date_key",
    "customer_key",
    "order_status_key",
    "total_item_value",
    "total_freight_value",
    "total_order_value",
    "delivery_days",
    "review_score",
    "is_reviewed",
    "has_invalid_payment",
]
FACT_ORDER_ITEM_COLUMNS = [
    "order_item_key",
    "order_id",
    "date_key",
    "customer_key",
    "product_key",
    "seller_key",
    "price",
    "freight_value",
    "total_value",
]
FACT_ORDER_PAYMENT_COLUMNS = [
    "order_payment_key",
    "order_id",
    "date_key",
    "customer_key",
    "payment_type_key",
    "payment_sequential",
    "payment_value",
    "payment_installments",
]


def order_header(silver_orders: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """One row per clean order row and matching customer row: order_id, date_key, customer_key."""
    header = silver_orders.select(
        "order_id", "customer_id", date_key("order_purchase_timestamp").alias("date_key")
    )
    return lookup_key(header, dim_customer, "customer_id", "customer_key").drop("customer_id")


def fact_order(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    silver_payments: DataFrame,
    silver_reviews: DataFrame,
    dim_customer: DataFrame,
    dim_order_status: DataFrame,
) -> DataFrame:
    """Each clean order with its keys, valid-item totals, delivery days, review and payment flag.

    An order with several reviews appears once per review (its totals repeat);
    the uniqueness check on ``order_id`` reports such orders.
    """
    orders = silver_orders.select(
        "order_id",
        "customer_id",
        "order_status",
        date_key("order_purchase_timestamp").alias("date_key"),
        delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )
    orders = lookup_key(orders, dim_customer, "customer_id", "customer_key")
    orders = lookup_key(orders, dim_order_status, "order_status", "order_status_key")
    per_order = orders.join(order_totals(silver_order_items), "order_id", "left").join(
        order_invalid_payment(silver_payments), "order_id", "left"
    )
    reviews = with_blank_rows(silver_reviews.select("order_id", "review_score"), silver_orders, "order_id")
    rows = per_order.join(reviews, "order_id")
    shaped = rows.select(
        "order_id",
        "date_key",
        "customer_key",
        "order_status_key",
        fill_default("total_item_value", 0.0).alias("total_item_value"),
        fill_default("total_freight_value", 0.0).alias("total_freight_value"),
        fill_default("total_order_value", 0.0).alias("total_order_value"),
        "delivery_days",
        "review_score",
        F.when(F.col("review_score").isNotNull(), 1).otherwise(0).alias("is_reviewed"),
        fill_default("has_invalid_payment", False).alias("has_invalid_payment"),
    )
    return surrogate_key(shaped, ["order_id"], "order_key")


def fact_order_item_rows(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Unkeyed item-fact rows, with the ``order_item_id`` that orders them for keying."""
    header = order_header(silver_orders, dim_customer)
    items = keep_valid(silver_order_items).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"
    )
    rows = items.join(header, "order_id", "inner")
    rows = lookup_key(rows, dim_product, "product_id", "product_key")
    rows = lookup_key(rows, dim_seller, "seller_id", "seller_key")
    return rows.withColumn("total_value", line_total("price", "freight_value")).select(
        "order_item_id", *FACT_ORDER_ITEM_COLUMNS[1:]
    )


def key_order_items(rows: DataFrame) -> DataFrame:
    """Number item-fact rows 1..N by (order_id, order_item_id), ties by the other columns."""
    return surrogate_key(
        rows, ["order_id", "order_item_id"], "order_item_key", output=FACT_ORDER_ITEM_COLUMNS[1:]
    )


def fact_order_item(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Each valid item of a clean order with date, customer, product and seller keys."""
    return key_order_items(
        fact_order_item_rows(silver_orders, silver_order_items, dim_customer, dim_product, dim_seller)
    )


def fact_review(silver_orders: DataFrame, silver_reviews: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Each review of a clean order with the date of purchase and the customer's key."""
    reviews = silver_reviews.select("order_id", "review_id", "review_score", "review_creation_date", "review_answer_timestamp")
    rows = reviews.join(order_header(silver_orders, dim_customer).select("order_id", "date_key", "customer_key"), "order_id")
    columns = ["order_id", "review_id", "date_key", "customer_key", *reviews.columns[2:]]
    return surrogate_key(rows.select(columns), ["order_id", "review_id"], "review_key")


def fact_order_payment(
    silver_orders: DataFrame,
    silver_payments: DataFrame,
    dim_customer: DataFrame,
    dim_payment_type: DataFrame,
) -> DataFrame:
    """Each valid payment of a clean order with date, customer and payment-type keys.

    The date is the order's purchase date, not the payment's.
    """
    header = order_header(silver_orders, dim_customer)
    payments = keep_valid(silver_payments).select(
        "order_id", "payment_sequential", "payment_type", "payment_value", "payment_installments"
    )
    rows = payments.join(header, "order_id", "inner")
    rows = lookup_key(rows, dim_payment_type, "payment_type", "payment_type_key")
    return surrogate_key(
        rows, ["order_id", "payment_sequential"], "order_payment_key", output=FACT_ORDER_PAYMENT_COLUMNS[1:]
    )


def _order(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS FIRST" for c in cols)


# Reference SQL (DuckDB) for the facts, as CTEs over the dimension CTEs.
STAR_CTES = f"""
{DIMENSION_CTES},
order_header AS (
  SELECT o.order_id, CAST(strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         c.customer_key
  FROM silver_orders o LEFT JOIN dim_customer c ON o.customer_id = c.customer_id),
item_totals AS (
  SELECT order_id, sum(price) AS ti, sum(freight_value) AS tf, sum(price + freight_value) AS tov
  FROM silver_order_items WHERE flag_valid = 'valid' GROUP BY order_id),
pay_flags AS (
  SELECT order_id, bool_or(flag_valid = 'invalid') AS bad FROM silver_payments GROUP BY order_id),
fact_order_rows AS (
  SELECT o.order_id,
         CAST(strftime(CAST(o.order_purchase_timestamp AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         c.customer_key, s.order_status_key,
         coalesce(t.ti, 0.0) AS total_item_value, coalesce(t.tf, 0.0) AS total_freight_value,
         coalesce(t.tov, 0.0) AS total_order_value,
         CAST(date_diff('day', CAST(o.order_purchase_timestamp AS DATE),
                        CAST(o.order_delivered_customer_date AS DATE)) AS INTEGER) AS delivery_days,
         r.review_score, CASE WHEN r.review_score IS NOT NULL THEN 1 ELSE 0 END AS is_reviewed,
         coalesce(p.bad, false) AS has_invalid_payment
  FROM silver_orders o
  LEFT JOIN dim_customer c ON o.customer_id = c.customer_id
  LEFT JOIN dim_order_status s ON o.order_status = s.order_status
  LEFT JOIN silver_reviews r ON o.order_id = r.order_id
  LEFT JOIN item_totals t ON o.order_id = t.order_id
  LEFT JOIN pay_flags p ON o.order_id = p.order_id),
fact_order AS (
  SELECT CAST(row_number() OVER (ORDER BY {_order(FACT_ORDER_COLUMNS[1:])}) AS BIGINT) AS order_key, *
  FROM fact_order_rows),
fact_order_item_rows AS (
  SELECT i.order_id, i.order_item_id, h.date_key, h.customer_key, p.product_key, s.seller_key,
         i.price, i.freight_value, i.price + i.freight_value AS total_value
  FROM silver_order_items i
  JOIN order_header h ON i.order_id = h.order_id
  LEFT JOIN dim_product p ON i.product_id = p.product_id
  LEFT JOIN dim_seller s ON i.seller_id = s.seller_id
  WHERE i.flag_valid = 'valid'),
fact_order_item AS (
  SELECT CAST(row_number() OVER (ORDER BY {_order(["order_id", "order_item_id"] + FACT_ORDER_ITEM_COLUMNS[2:])}) AS BIGINT)
           AS order_item_key, {", ".join(FACT_ORDER_ITEM_COLUMNS[1:])}
  FROM fact_order_item_rows),
fact_order_payment_rows AS (
  SELECT y.order_id, h.date_key, h.customer_key, t.payment_type_key, y.payment_sequential,
         y.payment_value, y.payment_installments
  FROM silver_payments y
  JOIN order_header h ON y.order_id = h.order_id
  LEFT JOIN dim_payment_type t ON y.payment_type = t.payment_type
  WHERE y.flag_valid = 'valid'),
fact_order_payment AS (
  SELECT CAST(row_number() OVER (ORDER BY {_order(["order_id", "payment_sequential"] + [c for c in FACT_ORDER_PAYMENT_COLUMNS[2:] if c != "payment_sequential"])}) AS BIGINT)
           AS order_payment_key, {", ".join(FACT_ORDER_PAYMENT_COLUMNS[1:])}
  FROM fact_order_payment_rows)
"""

FACT_ORDER_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_order"
FACT_ORDER_ITEM_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_order_item"
FACT_ORDER_PAYMENT_SQL = f"WITH {STAR_CTES} SELECT * FROM fact_order_payment"

ITEM_TOTALS_BY_ORDER_SQL = f"WITH {STAR_CTES} SELECT order_id, sum(total_value) AS items_total FROM fact_order_item GROUP BY order_id"
