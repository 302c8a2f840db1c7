"""Erasing persons from the stored raw tables, also after a stop between any two tables."""

from __future__ import annotations

import pytest

from starmart.plans import erasure
from starmart.schemas import RAW_SCHEMAS
from starmart.sources.catalog import store_table, table_path
from starmart.sources.versions import earlier_versions, read_current

# Made-up rows: (order_id, customer_id) and so on, all other columns NULL.  Person "gone" asked to be erased.
KEYS = {
    "raw_customers": [("c1", "gone"), ("c1", "gone"), ("c2", "gone"), (None, "gone"), ("c3", "stays"), ("c4", None)],
    "raw_orders": [("o1", "c1"), ("o1", None), ("o2", "c2"), (None, "c2"), ("o3", "c3"), (None, None), ("o4", "c4")],
    "raw_order_items": [("o1",), ("o1",), ("o3",), (None,)],
    "raw_payments": [("o2",), ("o3",)],
    "raw_reviews": [("o3",), (None,)],
}
LEFT = {
    "raw_customers": {("c3", "stays"), ("c4", None)},
    "raw_orders": {("o3", "c3"), (None, None), ("o4", "c4")},
    "raw_order_items": {("o3",), (None,)},
    "raw_payments": {("o3",)},
    "raw_reviews": {("o3",), (None,)},
}
COLUMNS = {"raw_customers": ["customer_id", "customer_unique_id"], "raw_orders": ["order_id", "customer_id"]}


def _columns(name):
    return COLUMNS.get(name, ["order_id"])


@pytest.fixture
def stored(spark, scratch_dir):
    for name, rows in KEYS.items():
        full = [{**dict.fromkeys(RAW_SCHEMAS[name].fieldNames()), **dict(zip(_columns(name), row))} for row in rows]
        store_table(spark, spark.createDataFrame(full, RAW_SCHEMAS[name]), scratch_dir, "bronze", name)
    return scratch_dir


def _left(spark, root):
    tables = {name: read_current(spark, table_path(root, "bronze", name)) for name in KEYS}
    assert all(table.columns == RAW_SCHEMAS[name].fieldNames() for name, table in tables.items())
    return {name: {tuple(r) for r in table.select(_columns(name)).collect()} for name, table in tables.items()}


def test_rows_of_erased_persons_leave_every_table(spark, stored):
    persons = spark.createDataFrame([("gone",), ("gone",), (None,), ("unknown",)], "customer_unique_id string")
    report = {r.table_name: tuple(r)[1:] for r in erasure.erase_persons(spark, stored, persons).collect()}
    assert report == {"raw_customers": (6, 4, 2), "raw_orders": (7, 4, 3), "raw_order_items": (4, 2, 2), "raw_payments": (2, 1, 1), "raw_reviews": (2, 0, 2)}
    assert _left(spark, stored) == LEFT
    assert {tuple(r) for r in spark.table("bronze.raw_payments").select("order_id").collect()} == {("o3",)}
    assert len(earlier_versions(spark, table_path(stored, "bronze", "raw_orders"))) == 1


@pytest.mark.parametrize("written", range(5))
def test_a_stopped_run_can_be_repeated(spark, stored, monkeypatch, written):
    persons = spark.createDataFrame([("gone",)], "customer_unique_id string")
    done = []

    def stops(*args):
        if len(done) == written:
            raise RuntimeError("stopped")
        done.append(args[-1])
        return store_table(*args)

    monkeypatch.setattr(erasure, "store_table", stops)
    with pytest.raises(RuntimeError):
        erasure.erase_persons(spark, stored, persons)
    monkeypatch.undo()
    erasure.erase_persons(spark, stored, persons)
    assert _left(spark, stored) == LEFT
