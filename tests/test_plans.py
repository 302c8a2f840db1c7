"""Plan shape: filters reach the scan, no Python in the hot path, no Cartesian products."""

from __future__ import annotations

import pytest

from starmart import queries as q
from starmart.plans.star import StarSchema
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["revenue_by_quarter_status", "fact_order", "fact_order_item", "seller_scorecard", "category_pair_counts",
     "quality_report", "column_profile", "payment_reconciliation", "review_word_counts", "top_products_per_category"],
)
def test_no_python_or_cartesian_operators(spark, name):
    plan = _plan(getattr(q, name)(spark, data_dir("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op


def test_silver_filters_and_pruning_reach_the_parquet_scan(spark):
    df = StarSchema.from_raw_dir(spark, data_dir("sf0.001")).silver_orders.select("order_id")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(customer_id), IsNotNull(order_status)" in plan
    df = q.revenue_by_quarter_status(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<order_id:string,product_id:string,seller_id:string,price:double,freight_value:double>" in plan


def test_top_products_keep_only_the_top_rows_per_task(spark):
    plan = _plan(q.top_products_per_category(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_keyed_tables_read_as_plain_scans(spark):
    # Key offsets are constants in the plan: reading a dimension needs no join, shuffle or broadcast.
    plan = _plan(q.dim_customer(spark, data_dir("sf0.001")))
    for op in ("Exchange", "Join", "BroadcastExchange"):
        assert op not in plan, op


def test_order_fact_reads_items_and_payments_once(spark, monkeypatch):
    from starmart.plans import facts

    monkeypatch.setattr(facts, "surrogate_key", lambda rows, *_: rows)
    star = StarSchema.from_raw_dir(spark, data_dir("sf0.001"))
    plan = _plan(star.fact_order)
    assert plan.count("raw_order_items.parquet") == 1 and plan.count("raw_payments.parquet") == 1


REPORTS = [
    "monthly_revenue", "daily_revenue_running_total", "revenue_7day_average", "revenue_by_category", "top_sellers_by_revenue",
    "top_products_per_category", "category_pair_counts", "freight_by_distance_band", "customer_lifetime_value",
    "seller_customer_state_flows", "payment_type_mix", "product_dimension_freight",
]


@pytest.mark.parametrize("name", REPORTS)
def test_reports_write_nothing_before_they_answer(spark, monkeypatch, name):
    def refuse(*_):
        raise AssertionError("staged rows")

    monkeypatch.setattr("starmart.operators.keys.staging_path", refuse)
    getattr(q, name)(spark, data_dir("sf0.001"))
