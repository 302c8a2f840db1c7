"""Each check catches faults planted in otherwise clean tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.quality import check_relationships, null_rule_rows
from starmart.plans import checks
from starmart.plans.star import StarSchema
from starmart.schemas import RAW_TABLES, SILVER_NAME
from starmart.sources.tables import RawTables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema.from_raw_dir(spark, data_dir("sf0.001"))


def test_rule_checks_see_nulls_when_run_on_uncleaned_rows(spark):
    raw = RawTables(spark, data_dir("odd"))
    # Run the order-key rule on the raw orders instead of the cleaned ones.
    faulty = StarSchema(silver={"silver_orders": raw["raw_orders"]})
    found = checks.check_order_keys(faulty).groupBy("issue").count().collect()
    expected = raw["raw_orders"].agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in ("order_id", "customer_id", "order_status", "order_purchase_timestamp")]
    ).first()
    got = {r["issue"]: r["count"] for r in found}
    for col, n in expected.asDict().items():
        assert got.get(f"{col} is null", 0) == n


def test_remaining_key_rule_counts_every_null(spark):
    raw = RawTables(spark, data_dir("odd"))
    faulty = StarSchema(silver={SILVER_NAME[t]: raw[t] for t in RAW_TABLES})
    rows = checks.check_remaining_keys(faulty)
    for table, cols in checks.REMAINING_KEY_RULES:
        raw_table = "raw_" + table[len("silver_"):]
        for c in cols:
            want = raw[raw_table].where(F.col(c).isNull()).count()
            got = rows.where((F.col("source_table") == table) & (F.col("issue") == f"{c} is null")).count()
            assert got == want, (table, c)


def test_relationship_check_reports_missing_dimension_rows(star):
    fact = star.fact_order_item
    dim = star.dim_product
    damaged = dim.where(F.col("product_key") % 10 != 0)
    bad = check_relationships(fact, "product_key", damaged, "product_key")
    want = fact.where(F.col("product_key").isNotNull() & (F.col("product_key") % 10 == 0)).count()
    assert want > 0
    assert bad.count() == want


def test_negative_measures_are_reported(star):
    neg = star.fact_order_item.withColumn(
        "price", F.when(F.col("order_item_key") % 100 == 0, -F.col("price")).otherwise(F.col("price"))
    )
    faulty = StarSchema(silver={}, gold={"fact_order_item": neg, "fact_order": star.fact_order.limit(0),
                                          "fact_order_payment": star.fact_order_payment.limit(0)})
    got = checks.check_no_negative_measures(faulty).count()
    want = neg.where(F.col("price") < 0).count()
    assert want > 0 and got == want


def test_order_totals_tolerate_a_cent_and_report_more(star):
    bumped = star.fact_order.withColumn(
        "total_order_value",
        F.col("total_order_value")
        + F.when(F.col("order_key") % 100 == 0, 0.5).when(F.col("order_key") % 100 == 1, 0.004).otherwise(0.0),
    )
    faulty = StarSchema(silver={}, gold={"fact_order": bumped, "fact_order_item": star.fact_order_item})
    clean = checks.check_order_totals(star).select("order_id").collect()
    flagged = {r.order_id for r in checks.check_order_totals(faulty).collect()}
    raised = {r.order_id for r in bumped.where(F.col("order_key") % 100 == 0).collect()}
    tolerated = {r.order_id for r in bumped.where(F.col("order_key") % 100 == 1).collect()}
    assert raised <= flagged
    assert not (tolerated - raised - {r.order_id for r in clean}) & flagged


def test_uniqueness_check_counts_repeats(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "id string")
    from starmart.operators.quality import check_unique

    assert sorted(tuple(r) for r in check_unique(df, "id").collect()) == [("a", 2)]


def test_null_rule_rows_emit_one_row_per_gap(spark):
    df = spark.createDataFrame([("x", None, None), (None, "y", None), ("z", "w", "v")], "order_id string, a string, b string")
    got = sorted((r.source_table, r.order_id or "", r.issue) for r in null_rule_rows(df, "t", ["order_id", "a", "b"]).collect())
    assert got == [("t", "", "b is null"), ("t", "", "order_id is null"), ("t", "x", "a is null"), ("t", "x", "b is null")]


def test_fused_report_checks_equal_one_check_at_a_time(star):
    from starmart.operators.quality import check_unique

    # Plant faults: drop every tenth product and date from their dimensions, and
    # repeat some customers and sellers, so both kinds of check have failures.
    gold = {n: star.gold(n) for n in ("dim_customer", "dim_seller", "dim_product", "dim_date", "dim_order_status",
                                      "dim_payment_type", "fact_order", "fact_order_item", "fact_order_payment")}
    gold["dim_product"] = gold["dim_product"].where(F.col("product_key") % 10 != 0)
    gold["dim_date"] = gold["dim_date"].where(F.col("date_key") % 10 != 0)
    gold["dim_customer"] = gold["dim_customer"].unionByName(gold["dim_customer"].where(F.col("customer_key") % 7 == 0))
    gold["dim_seller"] = gold["dim_seller"].unionByName(gold["dim_seller"].where(F.col("seller_key") < 4))
    silver = {SILVER_NAME[t]: star.silver(SILVER_NAME[t]) for t in RAW_TABLES}
    faulty = StarSchema(silver=silver, gold=gold)

    def table(name):
        return faulty.silver(name) if name.startswith("silver_") else faulty.gold(name)

    unique = {r.check_name: r.failures for r in checks.unique_failures(faulty).collect()}
    want_unique = {
        f"unique_{t}_{c}": check_unique(table(t), c).count() for t, cols in checks.UNIQUE_CHECKS.items() for c in cols
    }
    assert unique == want_unique
    assert unique["unique_dim_customer_customer_id"] > 0 and unique["unique_dim_seller_seller_key"] == 3

    rel = {r.check_name: r.failures for r in checks.relationship_failures(faulty).collect()}
    want_rel = {
        f"relationships_{f}_{c}_{d}": check_relationships(faulty.gold(f), c, faulty.gold(d), c).count()
        for f, c, d in checks.RELATIONSHIP_CHECKS
    }
    assert rel == want_rel
    assert rel["relationships_fact_order_item_product_key_dim_product"] > 0
    assert rel["relationships_fact_order_date_key_dim_date"] > 0
