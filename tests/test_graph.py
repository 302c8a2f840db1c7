"""Connected components against a union-find over the same edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.plans import reports
from starmart.plans.star import StarSchema
from tests.conftest import data_dir


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    return groups


def test_chain_and_star_components(spark):
    # A long chain (many rounds) plus a hub with a repeated edge, labels by text.
    pairs = [(f"n{i:02d}", f"n{i + 1:02d}") for i in range(12)] + [("hub", f"x{i}") for i in range(5)] + [("hub", "x1")]
    edges = spark.createDataFrame([(a, b, a, b) for a, b in pairs], "a string, b string, label_a string, label_b string")
    got = {r.node: r.label for r in connected_components(edges).collect()}
    for members in _union_find(pairs).values():
        assert {got[m] for m in members} == {min(members)}


def test_buyer_seller_components_match_union_find(spark):
    s = StarSchema.from_raw_dir(spark, data_dir("odd"))
    out = reports.buyer_seller_components(s.silver_orders, s.silver_order_items, s.silver_customers).collect()
    persons = s.silver_customers.select("customer_id", "customer_unique_id")
    pairs = (
        s.silver_order_items.where(F.col("seller_id").isNotNull())
        .join(s.silver_orders.select("order_id", "customer_id").join(persons, "customer_id"), "order_id")
        .select("customer_unique_id", "seller_id")
        .distinct()
        .collect()
    )
    groups = _union_find([(("person", p), ("seller", q)) for p, q in pairs])
    expected = {}
    for members in groups.values():
        label = min(m[1] for m in members)
        for m in members:
            expected[m] = (label, len(members))
    assert {(r.node_type, r.node_id): (r.component, r.component_size) for r in out} == expected
