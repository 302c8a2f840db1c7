"""Named queries: each takes a SparkSession and the folder of raw Parquet tables.

These are the entry points a scheduler or notebook calls; each returns a
DataFrame over the whole input.  Queries that assign keys, refresh stored tables,
fit models or run streams start jobs before they return; the others are lazy.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import aggregates
from starmart.plans import addresses, checks, demand, orders, profiling, refresh, reports
from starmart.plans.incremental import merge_order_versions
from starmart.plans.star import StarSchema
from starmart.session import staged_for_job, warehouse_root
from starmart.sources.catalog import store_table
from starmart.sources.tables import RawTables
from starmart.streaming import items as items_stream
from starmart.streaming import orders as orders_stream
from starmart.streaming import reviews as reviews_stream
from starmart.streaming.sources import run, table_files


def _star(spark: SparkSession, raw_dir: str) -> StarSchema:
    return StarSchema.from_raw_dir(spark, raw_dir)


def revenue_by_quarter_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.revenue_by_quarter_status(s.silver_orders, s.silver_order_items)


def _silver(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        root = warehouse_location(spark, raw_dir)
        return store_table(spark, _star(spark, raw_dir).silver(name), root, "silver", name)

    run.__name__ = name
    run.__doc__ = f"Clean the raw rows of {name}, store them as silver.{name} and return the stored rows."
    return run


def _gold(name: str):
    def run(spark: SparkSession, raw_dir: str) -> DataFrame:
        root = warehouse_location(spark, raw_dir)
        with staged_for_job(spark):
            return store_table(spark, _star(spark, raw_dir).gold(name), root, "gold", name)

    run.__name__ = name
    run.__doc__ = f"Build {name} from the raw tables, store it as gold.{name} and return the stored rows."
    return run


silver_orders = _silver("silver_orders")
silver_order_items = _silver("silver_order_items")
silver_payments = _silver("silver_payments")
silver_reviews = _silver("silver_reviews")
silver_products = _silver("silver_products")
silver_customers = _silver("silver_customers")
silver_sellers = _silver("silver_sellers")
silver_geolocation = _silver("silver_geolocation")
silver_categories = _silver("silver_categories")

dim_customer = _gold("dim_customer")
dim_seller = _gold("dim_seller")
dim_product = _gold("dim_product")
dim_date = _gold("dim_date")
dim_order_status = _gold("dim_order_status")
dim_payment_type = _gold("dim_payment_type")
fact_order = _gold("fact_order")
fact_order_item = _gold("fact_order_item")
fact_order_payment = _gold("fact_order_payment")
fact_review = _gold("fact_review")


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean coordinates per zip prefix over all raw geolocation points."""
    return aggregates.zip_centroids(RawTables(spark, raw_dir)["raw_geolocation"])


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return RawTables(spark, raw_dir)


# -- data-quality checks ----------------------------------------------------


def check_item_number_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_item_number_not_null(_star(spark, raw_dir))


def check_fact_order_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_fact_order_unique(_star(spark, raw_dir))


def check_natural_keys_unique(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_natural_keys_unique(_star(spark, raw_dir))


def check_fact_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_fact_relationships(_star(spark, raw_dir))


def check_order_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_order_keys(_star(spark, raw_dir))


def check_item_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_item_keys(_star(spark, raw_dir))


def check_remaining_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_remaining_keys(_star(spark, raw_dir))


def check_no_negative_measures(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_no_negative_measures(_star(spark, raw_dir))


def check_order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return checks.check_order_totals(_star(spark, raw_dir))


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failure counts and verdicts of all 69 checks over tables built from the raw input."""
    return checks.quality_report(_star(spark, raw_dir))


# -- raw-table audits -------------------------------------------------------


def load_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.load_row_counts(_raw(spark, raw_dir))


def preview_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.preview_rows(_raw(spark, raw_dir))


def orphan_children(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.orphan_children(_raw(spark, raw_dir))


def duplicate_rows_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.duplicate_rows_report(_raw(spark, raw_dir))


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.column_profile(_raw(spark, raw_dir))


def quarantine_rejected_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the rows that cleaning drops as silver.quarantine_rejected_rows and return them."""
    rejected = profiling.quarantine_rejected_rows(_raw(spark, raw_dir))
    return store_table(spark, rejected, warehouse_location(spark, raw_dir), "silver", "quarantine_rejected_rows")


def geolocation_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.geolocation_outliers(_raw(spark, raw_dir))


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return profiling.untranslated_categories(s.silver_products, s.silver_categories)


# -- reports ----------------------------------------------------------------


def customer_seller_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.customer_seller_distance(s.fact_order_item, s.dim_customer, s.dim_seller)


def freight_by_distance_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.freight_by_distance_band(s.item_sales(located=True))


def category_pair_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.category_pair_counts(s.item_sales())


def purchase_heatmap(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.purchase_heatmap(_star(spark, raw_dir).silver_orders)


def daily_revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.daily_revenue_running_total(s.item_sales(), s.dim_date)


def revenue_7day_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.revenue_7day_average(s.item_sales(), s.dim_date)


def seller_rank_in_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.seller_rank_in_state(s.fact_order_item, s.dim_seller)


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.delivery_performance_by_state(s.silver_orders, s.silver_customers)


def median_delivery_days_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.median_delivery_days_by_state(s.silver_orders, s.silver_customers)


def approx_delivery_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.approx_delivery_percentiles(s.silver_orders, s.silver_customers)


def late_deliveries(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.late_deliveries(_star(spark, raw_dir).silver_orders)


def review_score_by_delay(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.review_score_by_delay(s.silver_orders, s.silver_reviews)


def review_score_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_score_monthly(_star(spark, raw_dir).silver_reviews)


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.payment_type_mix(s.payment_sales())


def installment_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.installment_profile(_star(spark, raw_dir).silver_payments)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.payment_reconciliation(s.silver_orders, s.silver_order_items, s.silver_payments)


def top_sellers_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.top_sellers_by_revenue(s.item_sales())


def seller_revenue_pareto(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.seller_revenue_pareto(s.item_sales())


def monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.monthly_revenue(_star(spark, raw_dir).item_sales())


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.revenue_by_category(s.item_sales())


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.seller_scorecard(s.fact_order_item, s.dim_seller)


def seller_cancellation_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.seller_cancellation_rate(merge_order_versions(s.silver_orders), s.silver_order_items)


def top_products_per_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.top_products_per_category(s.item_sales())


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.customer_lifetime_value(s.item_sales())


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.repeat_purchase_rate(s.silver_orders, s.silver_customers)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.cohort_retention(s.silver_orders, s.silver_customers)


def rfm_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.rfm_scores(s.item_sales())


def approx_distinct_buyers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.approx_distinct_buyers_by_month(s.silver_orders, s.silver_customers)


def approx_heavy_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_heavy_sellers(_raw(spark, raw_dir)["raw_order_items"])


def seller_customer_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.seller_customer_state_flows(s.item_sales())


def review_word_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_word_counts(_star(spark, raw_dir).silver_reviews)


# -- stored-layer jobs --------------------------------------------------------


def warehouse_location(spark: SparkSession, raw_dir: str) -> str:
    """Root folder of the layers stored for one input folder, under the session's warehouse."""
    # URIs are kept as given, local paths made absolute.
    source = raw_dir.rstrip("/") if "://" in raw_dir else os.path.abspath(raw_dir)
    return f"{warehouse_root(spark)}/starmart/{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def silver_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild the silver layer under the session's warehouse from the raw tables as bronze."""
    raw = _raw(spark, raw_dir)
    return refresh.silver_refresh(spark, {t: raw[t] for t in raw.names()}, warehouse_location(spark, raw_dir))


def gold_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild silver, then the star schema from the stored silver tables."""
    root = warehouse_location(spark, raw_dir)
    raw = _raw(spark, raw_dir)
    refresh.silver_refresh(spark, {t: raw[t] for t in raw.names()}, root)
    return refresh.gold_refresh(spark, root)


# -- streaming jobs over the raw folder -----------------------------------------


def _stream_location(spark: SparkSession, name: str, raw_dir: str) -> str:
    return f"{warehouse_location(spark, raw_dir)}/streams/{name}"


def streaming_order_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the raw orders into a deduplicated order log; rerunning resumes from saved progress."""
    loc = _stream_location(spark, "order_log", raw_dir)
    run(orders_stream.start_order_log(spark, table_files(raw_dir, "raw_orders"), f"{loc}/log", f"{loc}/checkpoint"))
    return orders_stream.read_order_log(spark, f"{loc}/log")


def streaming_daily_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the raw orders into per-date distinct-order and row counts."""
    loc = _stream_location(spark, "daily_orders", raw_dir)
    source = table_files(raw_dir, "raw_orders")
    for query in orders_stream.start_daily_orders(spark, source, f"{loc}/result", f"{loc}/checkpoint"):
        run(query)
    return orders_stream.read_daily_orders(spark, f"{loc}/result")


def streaming_hourly_item_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the raw order items into item revenue per purchase hour of their clean orders."""
    loc = _stream_location(spark, "hourly_item_revenue", raw_dir)
    orders = lambda session: _star(session, raw_dir).silver_orders
    source = table_files(raw_dir, "raw_order_items")
    run(items_stream.start_hourly_item_revenue(spark, source, orders, f"{loc}/result", f"{loc}/checkpoint"))
    return items_stream.read_hourly_item_revenue(spark, f"{loc}/result")


def streaming_low_score_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stream the raw reviews into one alert per distinct low-score review."""
    loc = _stream_location(spark, "review_alerts", raw_dir)
    orders = lambda session: _star(session, raw_dir).silver_orders
    source = table_files(raw_dir, "raw_reviews")
    run(reviews_stream.start_low_score_alerts(spark, source, orders, f"{loc}/alerts", f"{loc}/checkpoint"))
    return reviews_stream.read_low_score_alerts(spark, f"{loc}/alerts")


def buyer_seller_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.buyer_seller_components(s.silver_orders, s.silver_order_items, s.silver_customers)


# -- models -----------------------------------------------------------------------


# -- per-order aggregates and timeline reports ------------------------------------


def order_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order id: item, freight and item-plus-freight totals over valid cleaned items."""
    return aggregates.order_totals(_star(spark, raw_dir).silver_order_items)


def order_invalid_payment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order id: whether any cleaned payment is flagged invalid."""
    return aggregates.order_invalid_payment(_star(spark, raw_dir).silver_payments)


def item_totals_by_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per order id: the item facts' totals summed back to order grain."""
    return aggregates.item_totals_by_order(_star(spark, raw_dir).fact_order_item)


def shipping_limit_compliance(spark: SparkSession, raw_dir: str) -> DataFrame:
    s = _star(spark, raw_dir)
    return reports.shipping_limit_compliance(s.silver_orders, s.silver_order_items)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.review_response_time(_star(spark, raw_dir).silver_reviews)


def order_status_funnel(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.order_status_funnel(_star(spark, raw_dir).silver_orders)


def seller_delivery_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: delivered items and orders, mean delivery days and late share."""
    s = _star(spark, raw_dir)
    return reports.seller_delivery_scorecard(s.silver_orders, s.silver_order_items)


def customer_state_basket_size(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer state and purchase month: clean orders, mean items and mean value per order."""
    s = _star(spark, raw_dir)
    return reports.customer_state_basket_size(s.silver_orders, s.silver_order_items, s.silver_customers)


def product_dimension_freight(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per English category: items, freight, and freight per kilogram and per litre of package."""
    s = _star(spark, raw_dir)
    return reports.product_dimension_freight(s.item_sales())


def seller_response_to_low_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per seller: low-score reviews of its clean orders, how many were answered and mean hours to answer."""
    s = _star(spark, raw_dir)
    return reports.seller_response_to_low_scores(s.silver_orders, s.silver_order_items, s.silver_reviews)


def standard_city_names(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each spelling of a city with its number of rows and the city's standard name."""
    s = _star(spark, raw_dir)
    return addresses.standard_city_names(s.silver_customers, s.silver_sellers, s.silver_geolocation)


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each person's addresses with the times between which they were valid."""
    s = _star(spark, raw_dir)
    return addresses.customer_address_history(s.silver_orders, s.silver_customers)


def order_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each clean order as one document with its items, payments and reviews."""
    s = _star(spark, raw_dir)
    return orders.order_documents(s.silver_orders, s.silver_order_items, s.silver_payments, s.silver_reviews)


def seller_settlement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month and seller: what it billed and its share of what customers paid."""
    s = _star(spark, raw_dir)
    return orders.seller_settlement(s.silver_orders, s.silver_order_items, s.silver_payments)


def category_demand_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per category and week: items sold and forecast, four weeks back and four ahead."""
    return demand.category_demand_forecast(_star(spark, raw_dir).item_sales())


def product_recommendations(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: the ten products they are likeliest to buy next."""
    return demand.product_recommendations(_star(spark, raw_dir).item_sales())
