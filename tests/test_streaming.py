"""Streaming jobs: several arrivals, a restart in between, and a rerun with nothing new."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart import queries
from starmart.plans.star import StarSchema
from starmart.schemas import RAW_SCHEMAS
from starmart.sources.tables import RawTables
from starmart.streaming import items, orders, reviews
from starmart.streaming.sources import run
from tests.conftest import compare_with_sql, data_dir

PARTS = 4


def _stage_feed(spark, table, root, folder, parts=PARTS):
    """Split a raw table into ``parts`` files in arrival order; return a function that lands part i."""
    df = RawTables(spark, folder)[table]
    indexed = df.withColumn("__i", F.monotonically_increasing_id())
    staged = os.path.join(root, "staged", table)
    indexed.withColumn("__part", F.pmod(F.col("__i"), F.lit(parts))).drop("__i").write.partitionBy("__part").parquet(staged)
    feed = os.path.join(root, "feed", table)

    def land(i):
        spark.read.parquet(os.path.join(staged, f"__part={i}")).write.mode("append").parquet(feed)

    return feed, land


@pytest.fixture
def folder():
    return data_dir("odd")


def test_order_log_survives_restart_without_loss_or_repeats(spark, scratch_dir, folder):
    feed, land = _stage_feed(spark, "raw_orders", scratch_dir, folder)
    log, ck = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "ck")
    land(0)
    land(1)
    run(orders.start_order_log(spark, feed, log, ck, max_files_per_trigger=1))
    land(2)
    land(3)
    run(orders.start_order_log(spark, feed, log, ck, max_files_per_trigger=1))
    run(orders.start_order_log(spark, feed, log, ck))
    compare_with_sql(orders.read_order_log(spark, log), folder, orders.ORDER_LOG_SQL, "order log")


def test_daily_orders_take_late_rows(spark, scratch_dir, folder):
    feed, land = _stage_feed(spark, "raw_orders", scratch_dir, folder)
    sink, ck = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck")
    for i in (3, 1):  # later parts first: their dates are updated again by earlier rows
        land(i)
    for q in orders.start_daily_orders(spark, feed, sink, ck, max_files_per_trigger=1):
        run(q)
    land(0)
    land(2)
    for q in orders.start_daily_orders(spark, feed, sink, ck, max_files_per_trigger=1):
        run(q)
    compare_with_sql(orders.read_daily_orders(spark, sink), folder, orders.DAILY_ORDERS_SQL, "daily orders")


def test_hourly_item_revenue_equals_batch_answer(spark, scratch_dir, folder):
    feed, land = _stage_feed(spark, "raw_order_items", scratch_dir, folder)
    sink, ck = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ck")
    read_orders = lambda session: StarSchema.from_raw_dir(session, folder).silver_orders
    land(2)
    run(items.start_hourly_item_revenue(spark, feed, read_orders, sink, ck, max_files_per_trigger=1))
    for i in (0, 1, 3):
        land(i)
    run(items.start_hourly_item_revenue(spark, feed, read_orders, sink, ck, max_files_per_trigger=1))
    compare_with_sql(items.read_hourly_item_revenue(spark, sink), folder, items.HOURLY_ITEM_REVENUE_SQL, "hourly")


def test_items_count_once_their_order_arrives(spark, scratch_dir):
    feed, orders_path, sink, ck = (os.path.join(scratch_dir, x) for x in ("feed", "orders", "hourly", "ck"))

    def land_order(i):
        order = spark.sql(f"SELECT 'o{i}' AS order_id, timestamp'2018-01-01 0{i}:30:00' AS order_purchase_timestamp")
        order.write.mode("append").parquet(orders_path)

    def land_item(i):
        row = (f"o{i}", 1, "p", "s", None, 10.0 * i, 1.0)
        spark.createDataFrame([row], RAW_SCHEMAS["raw_order_items"]).write.mode("append").parquet(feed)

    land_order(1)
    land_item(1)
    land_item(2)
    read_orders = lambda session: session.read.parquet(orders_path)
    query = items.start_hourly_item_revenue(spark, feed, read_orders, sink, ck, available_now=False, interval="0 seconds")
    try:
        query.processAllAvailable()
        land_order(2)
        land_order(3)
        land_item(3)
        query.processAllAvailable()
    finally:
        query.stop()
    found = items.read_hourly_item_revenue(spark, sink).select(F.hour("window_start"), "items", "revenue").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 10.0), (2, 1, 20.0), (3, 1, 30.0)]


def test_low_score_alerts_once_each(spark, scratch_dir, folder):
    feed, land = _stage_feed(spark, "raw_reviews", scratch_dir, folder)
    sink, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck")
    read_orders = lambda session: StarSchema.from_raw_dir(session, folder).silver_orders
    land(0)
    run(reviews.start_low_score_alerts(spark, feed, read_orders, sink, ck))
    for i in (1, 2, 3):
        land(i)
    run(reviews.start_low_score_alerts(spark, feed, read_orders, sink, ck, max_files_per_trigger=2))
    run(reviews.start_low_score_alerts(spark, feed, read_orders, sink, ck))
    compare_with_sql(reviews.read_low_score_alerts(spark, sink), folder, reviews.LOW_SCORE_ALERTS_SQL, "alerts")


def test_alerts_know_orders_that_arrive_after_the_start(spark, scratch_dir):
    feed, orders_path, sink, ck = (os.path.join(scratch_dir, x) for x in ("feed", "orders", "alerts", "ck"))

    def land(i):
        order = spark.createDataFrame([(f"o{i}", f"c{i}")], "order_id string, customer_id string")
        order.write.mode("append").parquet(orders_path)
        review = spark.createDataFrame([(f"r{i}", f"o{i}", 1)], "review_id string, order_id string, review_score int")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["raw_reviews"] if f.name not in review.columns]
        review.select("*", *missing).write.mode("append").parquet(feed)

    land(1)
    read_orders = lambda session: session.read.parquet(orders_path)
    query = reviews.start_low_score_alerts(spark, feed, read_orders, sink, ck, available_now=False, interval="0 seconds")
    try:
        query.processAllAvailable()
        land(2)
        query.processAllAvailable()
    finally:
        query.stop()
    found = reviews.read_low_score_alerts(spark, sink).select("order_id", "customer_id").collect()
    assert sorted(map(tuple, found)) == [("o1", "c1"), ("o2", "c2")]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.streaming_order_dedup, orders.ORDER_LOG_SQL),
        (queries.streaming_daily_orders, orders.DAILY_ORDERS_SQL),
        (queries.streaming_hourly_item_revenue, items.HOURLY_ITEM_REVENUE_SQL),
        (queries.streaming_low_score_alerts, reviews.LOW_SCORE_ALERTS_SQL),
    ],
)
def test_tables_stored_as_folders_of_files_are_streamed(spark, scratch_dir, folder, query, sql):
    for name in RAW_SCHEMAS:
        RawTables(spark, folder)[name].repartition(2).write.parquet(f"{scratch_dir}/{name}.parquet")
    compare_with_sql(query(spark, scratch_dir), folder, sql, query.__name__)
