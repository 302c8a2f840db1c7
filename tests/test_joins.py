"""Joining to children with blank rows equals a left outer join, including hot and unmatched keys."""

from __future__ import annotations

from starmart.operators.joins import with_blank_rows
from tests.conftest import assert_same_rows


def test_join_to_blank_rows_matches_left_outer_join(spark):
    # Made-up orders and reviews: "hot" holds most reviews, "o2" appears twice on the
    # left, "none" has no review, one review carries a NULL key.
    orders = spark.createDataFrame([("hot", 1), ("o2", 2), ("o2", 2), ("none", 3), ("none", 3)], "order_id string, n int")
    reviews = spark.createDataFrame(
        [("hot", i % 5 + 1, f"r{i}") for i in range(200)] + [("o2", 4, "x"), (None, 1, "y"), ("lost", 2, "z")],
        "order_id string, review_score int, review_id string",
    )
    got = orders.join(with_blank_rows(reviews, orders, "order_id"), "order_id")
    want = orders.join(reviews, "order_id", "left")
    assert got.schema == want.schema
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "fan-out")


def test_blank_rows_for_keys_with_no_children_at_all(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "order_id string")
    reviews = spark.createDataFrame([], "order_id string, review_score int")
    assert sorted(tuple(r) for r in with_blank_rows(reviews, keys, "order_id").collect()) == [("a", None), ("b", None)]
