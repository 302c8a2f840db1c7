"""Reports on small made-up rows with results worked out by hand."""

from __future__ import annotations

from starmart.plans import reports


def test_words_are_split_before_they_are_lower_cased(spark):
    rows = spark.createDataFrame([("\u0130stanbul bom, BOM!",), ("bom 5x",), (" ",), (None,)], "review_comment_message string")
    found = {r.word: (r.occurrences, r.reviews) for r in reports.review_word_counts(rows).collect()}
    assert found == {"\u0130stanbul".lower(): (1, 1), "bom": (3, 2), "x": (1, 1)}


def test_components_with_equal_smallest_ids_are_counted_apart(spark):
    """Person "a" buys from seller "s"; person "p" buys from seller "a"."""
    orders = spark.createDataFrame([("o1", "c1"), ("o2", "c2")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "s"), ("o2", "a")], "order_id string, seller_id string")
    customers = spark.createDataFrame([("c1", "a"), ("c2", "p")], "customer_id string, customer_unique_id string")
    found = reports.buyer_seller_components(orders, items, customers).collect()
    assert sorted((r.node_type, r.node_id, r.component, r.component_size) for r in found) == [
        ("person", "a", "a", 2), ("person", "p", "a", 2), ("seller", "a", "a", 2), ("seller", "s", "a", 2),
    ]


def test_cancellation_rate(spark):
    orders = spark.createDataFrame([("o1", "canceled"), ("o2", "Canceled"), ("o3", "unavailable")], "order_id string, order_status string")
    items = [("o1", "a", "valid"), ("o1", "a", "valid"), ("o1", "b", "valid"), ("o2", "a", "valid"), ("o3", "c", "invalid"), ("o9", "c", "valid")]
    items = spark.createDataFrame(items, "order_id string, seller_id string, flag_valid string")
    found = {tuple(r) for r in reports.seller_cancellation_rate(orders, items).collect()}
    assert found == {("a", 2, 1, 0.5), ("b", 1, 1, 1.0)}
