"""Approximate reports stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports
from starmart.plans.star import StarSchema
from starmart.sources.tables import RawTables
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_heavy_sellers_bounds(spark, folder):
    items = RawTables(spark, folder)["raw_order_items"]
    got = {r.seller_id: r.items for r in reports.approx_heavy_sellers(items).collect()}
    exact = items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").count()
    n = sum(r["count"] for r in exact.collect())
    for r in exact.collect():
        if r["count"] >= 0.01 * n:
            assert r.seller_id in got
        if r["count"] < 0.009 * n:
            assert r.seller_id not in got
        if r.seller_id in got:
            assert abs(got[r.seller_id] - r["count"]) <= 0.001 * n


def test_heavy_sellers_on_a_skewed_feed(spark):
    # One made-up seller holds a third of the rows; many others share the rest.
    rows = [("hot",)] * 3000 + [(f"s{i % 700}",) for i in range(6000)]
    items = spark.createDataFrame(rows, "seller_id string").repartition(16)
    got = {r.seller_id: r.items for r in reports.approx_heavy_sellers(items).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 9


def test_distinct_buyers_within_five_percent(spark, folder):
    s = StarSchema.from_raw_dir(spark, folder)
    approx = {(r.year, r.month): r.buyers for r in reports.approx_distinct_buyers_by_month(s.silver_orders, s.silver_customers).collect()}
    ts = F.col("order_purchase_timestamp")
    exact = (
        s.silver_orders.join(s.silver_customers.select("customer_id", "customer_unique_id"), "customer_id")
        .groupBy(F.year(ts).alias("y"), F.month(ts).alias("m"))
        .agg(F.countDistinct("customer_unique_id").alias("n"))
        .collect()
    )
    assert set(approx) == {(r.y, r.m) for r in exact}
    for r in exact:
        assert abs(approx[(r.y, r.m)] - r.n) <= 0.05 * r.n


def test_delivery_percentiles_rank_within_one_percent(spark, folder):
    s = StarSchema.from_raw_dir(spark, folder)
    got = {r.customer_state: r for r in reports.approx_delivery_percentiles(s.silver_orders, s.silver_customers).collect()}
    rows = reports.delivered_with_state(s.silver_orders, s.silver_customers).select("customer_state", "delivery_days").collect()
    by_state = {}
    for r in rows:
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    assert set(got) == set(by_state)
    for state, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[state].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[state], col)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, col)
            assert min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n), (state, col)
