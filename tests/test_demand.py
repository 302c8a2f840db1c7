"""Weekly demand forecasts and product recommendations on small planted histories."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starmart.plans import demand

LAST = date(2022, 6, 30)
SALES = "customer_unique_id string, product_id string, product_category_name_english string, purchase_date date"


def _forecast(spark, days_ago):
    rows = [("u", "p", category, LAST - timedelta(days=age)) for category, ages in days_ago.items() for age in ages]
    found = demand.category_demand_forecast(spark.createDataFrame(rows, SALES)).orderBy("week_start").collect()
    return {c: [(r.week_start, r.actual_items, r.forecast_items) for r in found if r[0] == c] for c in days_ago}


def test_steady_sales_are_forecast_as_they_are(spark):
    found = _forecast(spark, {"toys": [day for week in range(10) for day in (7 * week, 7 * week + 6)], None: [0]})
    starts = [LAST + timedelta(days=1 + 7 * week) for week in range(-4, 4)]
    assert [week[0] for week in found["toys"]] == [week[0] for week in found[None]] == starts
    assert [week[1] for week in found["toys"]] == [2, 2, 2, 2, None, None, None, None]
    assert [week[2] for week in found["toys"]] == pytest.approx([2.0] * 8)
    assert [week[1] for week in found[None]] == [0, 0, 0, 1, None, None, None, None]
    assert [week[2] for week in found[None][:4]] == [0.0] * 4 and found[None][4][2] > 0


def test_past_weeks_are_forecast_without_later_sales(spark):
    quiet = _forecast(spark, {"toys": [0, 28, 35, 36, 60]})["toys"]
    busy = _forecast(spark, {"toys": [0, 28, 35, 36, 60] + [27, 14, 13, 1] * 50})["toys"]
    assert [week[2] for week in quiet[:4]] == [week[2] for week in busy[:4]]
    assert quiet[4][2] < busy[4][2]


def test_short_and_empty_histories(spark):
    assert [week[2] for week in _forecast(spark, {"toys": [0, 3]})["toys"]] == pytest.approx([0.0] * 4 + [2.0] * 4)
    assert _forecast(spark, {}) == {}
    assert demand.category_demand_forecast(spark.createDataFrame([], SALES)).count() == 0


def test_recommendations_follow_what_is_bought_together(spark):
    # Made-up buyers: camera buyers often come back for a bag, and never for a sofa.
    rows = [(f"both{n}", *what, LAST) for n in range(8) for what in (("camera", "photo"), ("bag", "bags"))]
    rows += [(f"sofa{n}", "sofa", "home", LAST) for n in range(30)]
    rows += [("new", "camera", "photo", LAST), ("new", "camera", "photo", LAST), ("all", None, None, LAST), (None, "lens", "photo", LAST)]
    rows += [("keen", "lens", "photo", LAST), ("keen", "camera", "photo", LAST)]
    found = demand.product_recommendations(spark.createDataFrame(rows, SALES)).orderBy("rank").collect()
    offers = {person: [r.product_id for r in found if r.customer_unique_id == person] for person in ("new", "keen", "both1", "sofa1")}
    assert offers == {"new": ["bag", "lens"], "keen": ["bag"], "both1": ["lens"], "sofa1": []}
    assert {r.customer_unique_id for r in found} <= {row[0] for row in rows if row[0]}


def test_frequent_buyers_and_ties(spark):
    rows = [("fan", f"p{n:03}", "toys", LAST) for n in range(40)] + [(f"u{n}", f"p{n:03}", "toys", LAST) for n in range(60)]
    found = demand.product_recommendations(spark.createDataFrame(rows, SALES), top=3, pool=50)
    assert [r.product_id for r in found.where("customer_unique_id = 'fan'").orderBy("rank").collect()] == ["p040", "p041", "p042"]
    assert found.groupBy("customer_unique_id").count().where("count != 3").count() == 0
