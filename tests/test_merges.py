"""Order-state upserts in any batch order, and the incrementally refreshed item fact."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.plans import incremental
from starmart.plans.facts import FACT_ORDER_ITEM_SQL
from starmart.plans.incremental import IncrementalItemFact, merge_order_versions, upsert_orders
from starmart.plans.silver import silver_orders
from starmart.plans.star import StarSchema
from starmart.sources.tables import RawTables
from tests.conftest import compare_with_sql, data_dir


def _batches(df, n):
    b = F.pmod(F.xxhash64(*df.columns), F.lit(n))
    return [df.where(b == i) for i in range(n)]


def test_upsert_is_independent_of_batch_order(spark, scratch_dir):
    folder = data_dir("odd")
    orders = RawTables(spark, folder)["raw_orders"]
    parts = _batches(orders, 3)
    results = []
    for order in ([0, 1, 2], [2, 0, 1]):
        path = os.path.join(scratch_dir, "t" + "".join(map(str, order)))
        for pos, i in enumerate(order):
            out = upsert_orders(spark, parts[i], path, replace=pos == 0)
        results.append(sorted(tuple(r) for r in out.collect()))
    assert results[0] == results[1]
    whole = sorted(tuple(r) for r in merge_order_versions(silver_orders(orders)).collect())
    assert results[0] == whole
    assert len({r[0] for r in whole}) == len(whole)


def test_most_advanced_version_wins(spark):
    import datetime as dt

    from starmart.schemas import RAW_SCHEMAS

    d = dt.datetime
    rows = [
        ("o1", "c1", "shipped", d(2022, 1, 1), d(2022, 1, 2), d(2022, 1, 3), None, d(2022, 1, 20)),
        ("o1", "c1", "delivered", d(2022, 1, 1), d(2022, 1, 2), d(2022, 1, 3), d(2022, 1, 9), d(2022, 1, 20)),
        ("o2", "c2", "b", d(2022, 1, 1), None, None, None, d(2022, 1, 20)),
        ("o2", "c2", "a", d(2022, 1, 1), None, None, None, d(2022, 1, 20)),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["raw_orders"])
    got = {r.order_id: r.order_status for r in merge_order_versions(df).collect()}
    assert got == {"o1": "delivered", "o2": "a"}


def test_incremental_item_fact_equals_full_build_and_tolerates_replay(spark, scratch_dir):
    folder = data_dir("odd")
    raw = RawTables(spark, folder)
    star = StarSchema(raw)
    orders, items = raw["raw_orders"], raw["raw_order_items"]
    early_ids = orders.where(F.col("order_purchase_timestamp") < "2022-07-01").select("order_id")
    late_orders = orders.where(F.col("order_purchase_timestamp") >= "2022-07-01")
    early_orders = orders.where(~F.coalesce(F.col("order_purchase_timestamp") >= "2022-07-01", F.lit(False)))
    late_items = items.join(early_ids, "order_id", "left_anti").where(F.col("order_id").isNotNull())
    early_items = items.join(late_items.select("order_id").distinct(), "order_id", "left_anti")
    fact = IncrementalItemFact(spark, os.path.join(scratch_dir, "gold"), star.dim_customer, star.dim_product, star.dim_seller)
    fact.apply("early", early_orders, early_items)
    fact.apply("late", late_orders, late_items)
    replayed = fact.apply("late", late_orders, late_items)
    compare_with_sql(replayed, folder, FACT_ORDER_ITEM_SQL, "incremental fact")
    compare_with_sql(fact.apply("early", early_orders, early_items), folder, FACT_ORDER_ITEM_SQL, "older batch again")


@pytest.mark.parametrize("writes", [1, 2])
def test_incremental_item_fact_starts_again_after_a_stop(spark, scratch_dir, monkeypatch, writes):
    folder = data_dir("odd")
    raw = RawTables(spark, folder)
    star = StarSchema(raw)
    fact = IncrementalItemFact(spark, scratch_dir, star.dim_customer, star.dim_product, star.dim_seller)
    assert fact.apply("nothing yet", raw["raw_orders"].limit(0), raw["raw_order_items"].limit(0)).count() == 0
    write, left = incremental._write_batch, [None] * writes

    def stop_after(*args):
        if not left:
            raise InterruptedError
        left.pop()
        write(*args)

    monkeypatch.setattr(incremental, "_write_batch", stop_after if writes == 1 else write)
    monkeypatch.setattr(incremental, "key_order_items", lambda rows: 1 / 0)
    with pytest.raises((InterruptedError, ZeroDivisionError)):
        fact.apply("all", raw["raw_orders"], raw["raw_order_items"])
    monkeypatch.undo()
    compare_with_sql(fact.apply("all", raw["raw_orders"], raw["raw_order_items"]), folder, FACT_ORDER_ITEM_SQL, "after a stop")
