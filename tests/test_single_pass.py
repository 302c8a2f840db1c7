"""Jobs that read their joined rows many times build them once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import reports


def counted(df):
    """The same rows, and an accumulator of how many have been built."""
    built = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for rows in batches:
            built.add(rows.num_rows)
            yield rows

    return df.mapInArrow(count, df.schema), built


def test_labels_spread_between_sellers_only(spark, monkeypatch):
    items = spark.createDataFrame([("o1", "s1"), ("o2", "s2"), ("o3", "s2"), ("o4", "s3"), ("o5", "s4")], "order_id string, seller_id string")
    orders = spark.createDataFrame([(f"o{i}", f"c{i}") for i in range(1, 6)], "order_id string, customer_id string")
    persons = [("c1", "p1"), ("c2", "p1"), ("c3", "p2"), ("c4", "a3"), ("c5", "s4")]
    customers = spark.createDataFrame(persons, "customer_id string, customer_unique_id string")
    spread = []
    find = reports.connected_components
    monkeypatch.setattr(reports, "connected_components", lambda edges: spread.append(edges) or find(edges))
    found = reports.buyer_seller_components(orders, items, customers)
    assert sorted(map(tuple, found.collect())) == [
        ("person", "a3", "a3", 2), ("person", "p1", "p1", 4), ("person", "p2", "p1", 4), ("person", "s4", "s4", 2),
        ("seller", "s1", "p1", 4), ("seller", "s2", "p1", 4), ("seller", "s3", "a3", 2), ("seller", "s4", "s4", 2),
    ]
    ends = spread[0].select(F.explode(F.array("a", "b")).alias("node")).distinct()
    assert {r.node for r in ends.collect()} == {"s1", "s2", "s3", "s4"}
