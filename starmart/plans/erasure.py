"""Erase persons from the stored raw tables, so that no rebuild of later layers brings them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import store_table, table_path
from starmart.sources.versions import read_current

ORDER_PARTS = ("raw_order_items", "raw_payments", "raw_reviews")


def without(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not among ``keys``; rows without a key stay."""
    return table.join(keys.select(key), key, "left_anti").select(table.columns)


def erase_persons(spark: SparkSession, root: str, persons: DataFrame) -> DataFrame:
    """Remove every row about ``persons`` from the five bronze tables under ``root`` that hold such rows.

    ``persons`` has the column ``customer_unique_id`` and must not change when the tables do.  Their customer rows
    go, with the orders of those customers, other versions of these orders, and the orders' items, payments and
    reviews.  Returns (table_name, rows_before, rows_erased, rows_left) for each table.

    Tables are rewritten from the details up to the customers, so whatever is needed to find a row outlives it: a
    run that stopped can be repeated with the same persons and ends with the same tables.  Each table gets a new
    version, and its registered name reads that one.  The versions before it still hold the erased rows on disk;
    ``sources.versions.earlier_versions`` lists their folders, to be removed once no job reads them.
    """
    names = (*ORDER_PARTS, "raw_orders", "raw_customers")
    before = {name: read_current(spark, table_path(root, "bronze", name)) for name in names}
    customers = before["raw_customers"].join(persons.select("customer_unique_id"), "customer_unique_id", "left_semi")
    orders = before["raw_orders"].join(customers.select("customer_id"), "customer_id", "left_semi")
    left = {name: without(before[name], orders, "order_id") for name in ORDER_PARTS}
    left["raw_orders"] = without(without(before["raw_orders"], customers, "customer_id"), orders, "order_id")
    left["raw_customers"] = without(before["raw_customers"], persons, "customer_unique_id")
    report = []
    for name in names:
        had, has = before[name].count(), store_table(spark, left[name], root, "bronze", name).count()
        report.append((name, had, had - has, has))
    return spark.createDataFrame(report, "table_name string, rows_before long, rows_erased long, rows_left long")
