"""Lazy, memoised access to every table of the warehouse for one input.

``StarSchema`` builds silver tables from raw ones and gold tables from silver
ones on first use, and hands back the same DataFrame afterwards, so one job
that needs a table twice plans it once.  It can start from raw tables (a
standalone query) or from stored silver and gold tables (the refresh jobs).
"""

from __future__ import annotations

from typing import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.aggregates import zip_centroids
from starmart.plans import dimensions as dims
from starmart.plans import facts, sales
from starmart.plans.silver import CLEANERS
from starmart.schemas import SILVER_NAME
from starmart.sources.tables import RawTables


class StarSchema:
    def __init__(
        self,
        raw: Mapping[str, DataFrame] | RawTables | None = None,
        *,
        silver: Mapping[str, DataFrame] | None = None,
        gold: Mapping[str, DataFrame] | None = None,
    ):
        self.raw = raw
        self._silver: dict[str, DataFrame] = dict(silver or {})
        self._gold: dict[str, DataFrame] = dict(gold or {})

    @classmethod
    def from_raw_dir(cls, spark: SparkSession, raw_dir: str) -> "StarSchema":
        return cls(RawTables(spark, raw_dir))

    # -- silver -------------------------------------------------------------
    def silver(self, name: str) -> DataFrame:
        """Silver table by name, e.g. 'silver_orders'."""
        if name not in self._silver:
            raw_name = "raw_" + name[len("silver_"):]
            if raw_name not in SILVER_NAME or self.raw is None:
                raise KeyError(name)
            self._silver[name] = CLEANERS[raw_name](self.raw[raw_name])
        return self._silver[name]

    def __getattr__(self, attr: str) -> DataFrame:
        if attr.startswith("silver_"):
            return self.silver(attr)
        if attr.startswith(("dim_", "fact_")):
            return self.gold(attr)
        raise AttributeError(attr)

    # -- unnumbered rows for reports ------------------------------------------
    def _customers(self) -> DataFrame:
        columns = ["customer_id", "customer_unique_id", "customer_state", "customer_zip_code_prefix"]
        return self.silver("silver_customers").select(columns)

    def item_sales(self, located: bool = False) -> DataFrame:
        """Sold items with their buyer, product and seller; ``located`` adds both sides' coordinates."""
        customers = self._customers()
        sellers = self.silver("silver_sellers").select("seller_id", "seller_state", "seller_zip_code_prefix")
        if located:
            centroids = zip_centroids(self.silver("silver_geolocation"))
            customers = dims.with_centroid(customers, "customer_zip_code_prefix", centroids)
            sellers = dims.with_centroid(sellers, "seller_zip_code_prefix", centroids)
        products = dims.with_english_category(self.silver("silver_products"), self.silver("silver_categories"))
        return sales.item_sales(self.silver("silver_orders"), self.silver("silver_order_items"), customers, products, sellers)

    def payment_sales(self) -> DataFrame:
        """Valid payments of clean orders with the purchase date."""
        return sales.payment_sales(self.silver("silver_orders"), self.silver("silver_payments"), self._customers())

    # -- gold ---------------------------------------------------------------
    def _builders(self) -> dict[str, Callable[[], DataFrame]]:
        s = self.silver
        g = self.gold
        return {
            "dim_customer": lambda: dims.dim_customer(s("silver_customers"), s("silver_geolocation")),
            "dim_seller": lambda: dims.dim_seller(s("silver_sellers"), s("silver_geolocation")),
            "dim_product": lambda: dims.dim_product(s("silver_products"), s("silver_categories")),
            "dim_date": lambda: dims.dim_date(s("silver_orders")),
            "dim_order_status": lambda: dims.dim_order_status(s("silver_orders")),
            "dim_payment_type": lambda: dims.dim_payment_type(s("silver_payments")),
            "fact_order": lambda: facts.fact_order(
                s("silver_orders"),
                s("silver_order_items"),
                s("silver_payments"),
                s("silver_reviews"),
                g("dim_customer"),
                g("dim_order_status"),
            ),
            "fact_order_item": lambda: facts.fact_order_item(
                s("silver_orders"),
                s("silver_order_items"),
                g("dim_customer"),
                g("dim_product"),
                g("dim_seller"),
            ),
            "fact_review": lambda: facts.fact_review(s("silver_orders"), s("silver_reviews"), g("dim_customer")),
            "fact_order_payment": lambda: facts.fact_order_payment(
                s("silver_orders"), s("silver_payments"), g("dim_customer"), g("dim_payment_type")
            ),
        }

    def gold(self, name: str) -> DataFrame:
        """Gold table by name, e.g. 'dim_customer' or 'fact_order_item'."""
        if name not in self._gold:
            self._gold[name] = self._builders()[name]()
        return self._gold[name]
