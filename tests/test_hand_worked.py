"""A tiny hand-worked warehouse: every gold table checked cell by cell.

The rows are made up for the test; the expected tables were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starmart.plans.checks import quality_report
from starmart.plans.star import StarSchema
from starmart.schemas import RAW_SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def _raw(spark, name, rows):
    fields = RAW_SCHEMAS[name].fieldNames()
    full = [tuple(r.get(f) for f in fields) for r in rows]
    return spark.createDataFrame(full, RAW_SCHEMAS[name])


@pytest.fixture(scope="module")
def star(spark):
    orders = [
        dict(order_id="o1", customer_id="c1", order_status="delivered", order_purchase_timestamp=ts("2018-03-30 23:59:00"),
             order_delivered_customer_date=ts("2018-03-31 00:01:00")),
        dict(order_id="o2", customer_id="c2", order_status="shipped", order_purchase_timestamp=ts("2018-03-31 10:00:00")),
        dict(order_id="o3", customer_id="c9", order_status="canceled", order_purchase_timestamp=ts("2018-04-01 08:00:00")),
        dict(order_id="o4", customer_id="c1", order_status="delivered", order_purchase_timestamp=ts("2018-04-01 09:00:00"),
             order_delivered_customer_date=ts("2018-03-30 12:00:00")),
        dict(order_id="o5", customer_id="c1", order_status=None, order_purchase_timestamp=ts("2018-04-02 09:00:00")),
    ]
    items = [
        dict(order_id="o1", order_item_id=1, product_id="p1", seller_id="s1", price=100.0, freight_value=10.0),
        dict(order_id="o1", order_item_id=2, product_id="p2", seller_id="s1", price=50.0, freight_value=None),
        dict(order_id="o2", order_item_id=1, product_id="p9", seller_id="s2", price=20.0, freight_value=5.0),
        dict(order_id="o2", order_item_id=2, product_id="p1", seller_id="s1", price=-1.0, freight_value=2.0),
        dict(order_id="o3", order_item_id=1, product_id=None, seller_id="s1", price=9.0, freight_value=1.0),
        dict(order_id="o4", order_item_id=None, product_id="p3", seller_id="s1", price=0.0, freight_value=0.0),
        dict(order_id="o5", order_item_id=1, product_id="p1", seller_id="s1", price=7.0, freight_value=1.0),
    ]
    payments = [
        dict(order_id="o1", payment_sequential=1, payment_type="credit_card", payment_installments=3, payment_value=160.0),
        dict(order_id="o2", payment_sequential=1, payment_type="boleto", payment_installments=1, payment_value=25.0),
        dict(order_id="o2", payment_sequential=2, payment_type="voucher", payment_installments=1, payment_value=-5.0),
        dict(order_id="o4", payment_sequential=1, payment_type=None, payment_installments=1, payment_value=None),
        dict(order_id="o5", payment_sequential=1, payment_type="debit_card", payment_installments=1, payment_value=8.0),
        dict(order_id=None, payment_sequential=1, payment_type="cash", payment_installments=1, payment_value=1.0),
    ]
    reviews = [
        dict(review_id="r1", order_id="o1", review_score=5),
        dict(review_id="r2", order_id="o1", review_score=3),
        dict(review_id="r3", order_id="o2", review_score=None),
        dict(review_id=None, order_id="o4", review_score=4),
    ]
    customers = [
        dict(customer_id="c1", customer_unique_id="u1", customer_zip_code_prefix=1001, customer_state="AA"),
        dict(customer_id="c2", customer_unique_id="u1", customer_zip_code_prefix=1999, customer_state=None),
        dict(customer_id=None, customer_unique_id="u2", customer_zip_code_prefix=1001, customer_state="AA"),
    ]
    sellers = [
        dict(seller_id="s1", seller_zip_code_prefix=1001, seller_state="AA"),
        dict(seller_id="s2", seller_zip_code_prefix=1002, seller_state=None),
        dict(seller_id=None, seller_zip_code_prefix=1001, seller_state="AA"),
    ]
    products = [
        dict(product_id="p1", product_category_name="livros"),
        dict(product_id="p2", product_category_name="outros"),
        dict(product_id="p3", product_category_name=None),
        dict(product_id=None, product_category_name="livros"),
    ]
    categories = [
        dict(product_category_name="livros", product_category_name_english="books"),
        dict(product_category_name=None, product_category_name_english="none"),
    ]
    geo = [
        dict(geolocation_zip_code_prefix=1001, geolocation_lat=-10.0, geolocation_lng=-40.0),
        dict(geolocation_zip_code_prefix=1001, geolocation_lat=-12.0, geolocation_lng=-42.0),
        dict(geolocation_zip_code_prefix=1001, geolocation_lat=None, geolocation_lng=-44.0),
        dict(geolocation_zip_code_prefix=1002, geolocation_lat=-20.0, geolocation_lng=-50.0),
        dict(geolocation_zip_code_prefix=None, geolocation_lat=0.0, geolocation_lng=0.0),
    ]
    raw = {
        "raw_orders": _raw(spark, "raw_orders", orders),
        "raw_order_items": _raw(spark, "raw_order_items", items),
        "raw_payments": _raw(spark, "raw_payments", payments),
        "raw_reviews": _raw(spark, "raw_reviews", reviews),
        "raw_customers": _raw(spark, "raw_customers", customers),
        "raw_sellers": _raw(spark, "raw_sellers", sellers),
        "raw_products": _raw(spark, "raw_products", products),
        "raw_categories": _raw(spark, "raw_categories", categories),
        "raw_geolocation": _raw(spark, "raw_geolocation", geo),
    }
    return StarSchema(raw)


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_small_dimensions(star):
    assert rows(star.dim_order_status, "order_status_key", "order_status") == [
        (1, "canceled"), (2, "delivered"), (3, "shipped")]
    assert rows(star.dim_payment_type, "payment_type_key", "payment_type") == [
        (1, "boleto"), (2, "credit_card"), (3, "debit_card"), (4, "voucher")]


def test_customer_seller_product_dimensions(star):
    assert rows(star.dim_customer, "customer_key", "customer_id", "customer_state", "geolocation_lat", "geolocation_lng") == [
        (1, "c1", "AA", -11.0, -42.0), (2, "c2", "unknown", None, None)]
    assert rows(star.dim_seller, "seller_key", "seller_id", "seller_state", "geolocation_lat", "geolocation_lng") == [
        (1, "s1", "AA", -11.0, -42.0), (2, "s2", "unknown", -20.0, -50.0)]
    assert rows(star.dim_product, "product_key", "product_id", "product_category_name_english") == [
        (1, "p1", "books"), (2, "p2", None), (3, "p3", None)]


def test_date_dimension(star):
    assert rows(star.dim_date, "date_key", "quarter", "day_of_week", "is_weekend") == [
        (20180330, 1, "Friday", False), (20180331, 1, "Saturday", True), (20180401, 2, "Sunday", True)]


def test_order_fact(star):
    assert rows(star.fact_order, *star.fact_order.columns) == [
        (1, "o1", 20180330, 1, 2, 150.0, 10.0, 110.0, 1, 3, 1, False),
        (2, "o1", 20180330, 1, 2, 150.0, 10.0, 110.0, 1, 5, 1, False),
        (3, "o2", 20180331, 2, 3, 20.0, 5.0, 25.0, None, None, 0, True),
        (4, "o3", 20180401, None, 1, 0.0, 0.0, 0.0, None, None, 0, False),
        (5, "o4", 20180401, 1, 2, 0.0, 0.0, 0.0, -2, None, 0, False),
    ]


def test_item_and_payment_facts(star):
    assert rows(star.fact_order_item, *star.fact_order_item.columns) == [
        (1, "o1", 20180330, 1, 1, 1, 100.0, 10.0, 110.0),
        (2, "o1", 20180330, 1, 2, 1, 50.0, None, None),
        (3, "o2", 20180331, 2, None, 2, 20.0, 5.0, 25.0),
        (4, "o4", 20180401, 1, 3, 1, 0.0, 0.0, 0.0),
    ]
    assert rows(star.fact_order_payment, *star.fact_order_payment.columns) == [
        (1, "o1", 20180330, 1, 2, 1, 160.0, 3),
        (2, "o2", 20180331, 2, 1, 1, 25.0, 1),
        (3, "o4", 20180401, 1, None, 1, None, 1),
    ]


def test_quality_report_flags_exactly_the_two_known_failures(star):
    report = quality_report(star)
    assert report.count() == 69
    failing = rows(report.where("not passed"), "check_name", "failures")
    assert failing == [
        ("not_null_silver_order_items_order_item_id", 1),
        ("unique_fact_order_order_id", 1),
    ]
