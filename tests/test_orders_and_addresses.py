"""Order documents, settlements, city names, address periods and the review fact on rows worked out by hand."""

from __future__ import annotations

from datetime import datetime as d

import pytest

from starmart.plans import addresses, orders
from starmart.plans.star import StarSchema
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES

T = [d(2022, 1, day) for day in range(1, 29)]
ROWS = {
    "raw_orders": [
        ("o1", "c1", "shipped", T[4], None, None, None, T[20]),
        ("o1", "c1", "delivered", T[4], T[5], T[6], T[9], T[20]),
        ("o2", "c2", "created", T[6], None, None, None, T[20]),
        ("o3", "c3", "created", T[8], None, None, None, T[20]),
        ("o4", "c1", "created", d(2022, 2, 1), None, None, None, T[20]),
        (None, "c1", "created", T[0], None, None, None, T[20]),
    ],
    "raw_order_items": [
        ("o1", 2, "p1", "s2", T[9], 10.0, None), ("o1", 1, "p1", "s1", T[9], 20.0, 10.0), ("o1", 1, "p1", "s1", T[9], 20.0, 10.0),
        ("o1", 3, "p1", "s3", T[9], 15.0, 5.0), ("o1", 4, "p1", "s3", T[9], -1.0, 5.0), ("gone", 1, "p1", "s1", T[9], 1.0, 1.0),
    ],
    "raw_payments": [("o1", 1, "boleto", 1, 40.0), ("o2", 1, "boleto", 1, 7.0), ("o2", 2, None, 1, None)],
    "raw_reviews": [("r2", "o1", 5, None, None, T[10], None), ("r1", "o1", 0, None, "ok", T[10], T[11]), ("r1", "gone", 1, None, None, T[10], None)],
    "raw_customers": [("c1", "u", 100, "São Paulo", "SP"), ("c2", "u", 200, None, "RJ"), ("c2", "u", 200, "rio", "RJ"), ("c3", "u", 200, "Rio", "RJ"),
                      ("c9", "v", 300, " sao  paulo ", "SP")],
    "raw_sellers": [("s1", 100, "SAO PAULO", "SP"), ("s2", 100, "são paulo", "SP")],
    "raw_geolocation": [(100, -23.0, -46.0, "São\u00a0Paulo", "SP"), (200, -22.0, -43.0, "rio", None), (200, -22.0, -43.0, None, "RJ")],
}


@pytest.fixture(scope="module")
def star(spark):
    return StarSchema({name: spark.createDataFrame(ROWS.get(name, []), RAW_SCHEMAS[name]) for name in RAW_TABLES})


def test_documents_hold_every_row_of_their_order(star):
    found = orders.order_documents(star.silver_orders, star.silver_order_items, star.silver_payments, star.silver_reviews)
    documents = {r.order_id: r for r in found.collect()}
    assert sorted(documents) == ["o1", "o2", "o3", "o4"]
    first = documents["o1"]
    assert (first.order_status, [i.order_item_id for i in first["items"]]) == ("delivered", [1, 1, 2, 3, 4])
    assert [r.review_id for r in first.reviews] == ["r1", "r2"] and documents["o3"]["items"] == documents["o3"].payments == []
    assert [p.payment_value for p in documents["o2"].payments] == [7.0, None]


def test_settlement_splits_what_was_paid(star):
    found = orders.seller_settlement(star.silver_orders, star.silver_order_items, star.silver_payments).collect()
    rows = {(r.month, r.seller_id): (r.orders, r.billed, r.settled) for r in found}
    assert rows == {(1, "s1"): (1, 60.0, 30.0), (1, "s2"): (1, 0.0, 0.0), (1, "s3"): (1, 20.0, 10.0), (1, None): (2, 0.0, 7.0), (2, None): (1, 0.0, 0.0)}


def test_spellings_of_a_city_share_a_name(star):
    found = addresses.standard_city_names(star.silver_customers, star.silver_sellers, star.silver_geolocation).collect()
    assert {r.city: (r.occurrences, r.standard_city) for r in found} == {
        " sao  paulo ": (1, "São Paulo"), "SAO PAULO": (1, "São Paulo"), "São Paulo": (1, "São Paulo"), "são paulo": (1, "São Paulo"),
        "São\u00a0Paulo": (1, "São Paulo"), "rio": (2, "rio"), "Rio": (1, "rio"),
    }


def test_a_move_starts_a_period(star):
    found = addresses.customer_address_history(star.silver_orders, star.silver_customers).orderBy("period").collect()
    assert [tuple(r) for r in found] == [
        ("u", 1, 100, "São Paulo", "SP", T[4], T[6]), ("u", 2, 200, None, "RJ", T[6], d(2022, 2, 1)), ("u", 3, 100, "São Paulo", "SP", d(2022, 2, 1), None),
    ]


def test_reviews_of_clean_orders_are_numbered(star):
    found = [tuple(r)[:4] + (r.review_score,) for r in star.fact_review.orderBy("review_key").collect()]
    assert found == [(1, "o1", "r1", 20220105, 0), (2, "o1", "r1", 20220105, 0), (3, "o1", "r2", 20220105, 5), (4, "o1", "r2", 20220105, 5)]
