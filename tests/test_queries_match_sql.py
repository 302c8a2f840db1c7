"""Each named query against its reference SQL in DuckDB, on the small and the dirty tables."""

from __future__ import annotations

import pytest

from starmart import queries as q
from starmart.operators import aggregates
from starmart.plans import checks, dimensions, facts, profiling, refresh, reports, silver
from starmart.streaming import items, orders, reviews
from tests.conftest import compare_with_sql, data_dir

CASES = {
    "revenue_by_quarter_status": (q.revenue_by_quarter_status, reports.REVENUE_BY_QUARTER_STATUS_SQL),
    "silver_orders": (q.silver_orders, silver.SILVER_ORDERS_SQL),
    "silver_order_items": (q.silver_order_items, silver.SILVER_ORDER_ITEMS_SQL),
    "silver_payments": (q.silver_payments, silver.SILVER_PAYMENTS_SQL),
    "silver_reviews": (q.silver_reviews, silver.SILVER_REVIEWS_SQL),
    "silver_products": (q.silver_products, silver.SILVER_PRODUCTS_SQL),
    "silver_customers": (q.silver_customers, silver.SILVER_CUSTOMERS_SQL),
    "silver_sellers": (q.silver_sellers, silver.SILVER_SELLERS_SQL),
    "silver_geolocation": (q.silver_geolocation, silver.SILVER_GEOLOCATION_SQL),
    "silver_categories": (q.silver_categories, silver.SILVER_CATEGORIES_SQL),
    "zip_centroids": (q.zip_centroids, dimensions.ZIP_CENTROIDS_SQL),
    "dim_customer": (q.dim_customer, dimensions.DIM_CUSTOMER_SQL),
    "dim_seller": (q.dim_seller, dimensions.DIM_SELLER_SQL),
    "dim_product": (q.dim_product, dimensions.DIM_PRODUCT_SQL),
    "dim_date": (q.dim_date, dimensions.DIM_DATE_SQL),
    "dim_order_status": (q.dim_order_status, dimensions.DIM_ORDER_STATUS_SQL),
    "dim_payment_type": (q.dim_payment_type, dimensions.DIM_PAYMENT_TYPE_SQL),
    "fact_order": (q.fact_order, facts.FACT_ORDER_SQL),
    "fact_order_item": (q.fact_order_item, facts.FACT_ORDER_ITEM_SQL),
    "fact_order_payment": (q.fact_order_payment, facts.FACT_ORDER_PAYMENT_SQL),
    "check_item_number_not_null": (q.check_item_number_not_null, checks.CHECK_ITEM_NUMBER_NOT_NULL_SQL),
    "check_fact_order_unique": (q.check_fact_order_unique, checks.CHECK_FACT_ORDER_UNIQUE_SQL),
    "check_natural_keys_unique": (q.check_natural_keys_unique, checks.CHECK_NATURAL_KEYS_UNIQUE_SQL),
    "check_fact_relationships": (q.check_fact_relationships, checks.CHECK_FACT_RELATIONSHIPS_SQL),
    "check_order_totals": (q.check_order_totals, checks.CHECK_ORDER_TOTALS_SQL),
    "load_row_counts": (q.load_row_counts, profiling.LOAD_ROW_COUNTS_SQL),
    "preview_rows": (q.preview_rows, profiling.PREVIEW_ROWS_SQL),
    "orphan_children": (q.orphan_children, profiling.ORPHAN_CHILDREN_SQL),
    "duplicate_rows_report": (q.duplicate_rows_report, profiling.DUPLICATE_ROWS_REPORT_SQL),
    "column_profile": (q.column_profile, profiling.COLUMN_PROFILE_SQL),
    "geolocation_outliers": (q.geolocation_outliers, profiling.GEOLOCATION_OUTLIERS_SQL),
    "untranslated_categories": (q.untranslated_categories, profiling.UNTRANSLATED_CATEGORIES_SQL),
    "customer_seller_distance": (q.customer_seller_distance, reports.CUSTOMER_SELLER_DISTANCE_SQL),
    "freight_by_distance_band": (q.freight_by_distance_band, reports.FREIGHT_BY_DISTANCE_BAND_SQL),
    "category_pair_counts": (q.category_pair_counts, reports.CATEGORY_PAIR_COUNTS_SQL),
    "purchase_heatmap": (q.purchase_heatmap, reports.PURCHASE_HEATMAP_SQL),
    "daily_revenue_running_total": (q.daily_revenue_running_total, reports.DAILY_REVENUE_RUNNING_TOTAL_SQL),
    "revenue_7day_average": (q.revenue_7day_average, reports.REVENUE_7DAY_AVERAGE_SQL),
    "seller_rank_in_state": (q.seller_rank_in_state, reports.SELLER_RANK_IN_STATE_SQL),
    "delivery_performance_by_state": (q.delivery_performance_by_state, reports.DELIVERY_PERFORMANCE_BY_STATE_SQL),
    "median_delivery_days_by_state": (q.median_delivery_days_by_state, reports.MEDIAN_DELIVERY_DAYS_BY_STATE_SQL),
    "late_deliveries": (q.late_deliveries, reports.LATE_DELIVERIES_SQL),
    "review_score_by_delay": (q.review_score_by_delay, reports.REVIEW_SCORE_BY_DELAY_SQL),
    "review_score_monthly": (q.review_score_monthly, reports.REVIEW_SCORE_MONTHLY_SQL),
    "payment_type_mix": (q.payment_type_mix, reports.PAYMENT_TYPE_MIX_SQL),
    "installment_profile": (q.installment_profile, reports.INSTALLMENT_PROFILE_SQL),
    "payment_reconciliation": (q.payment_reconciliation, reports.PAYMENT_RECONCILIATION_SQL),
    "top_sellers_by_revenue": (q.top_sellers_by_revenue, reports.TOP_SELLERS_BY_REVENUE_SQL),
    "seller_revenue_pareto": (q.seller_revenue_pareto, reports.SELLER_REVENUE_PARETO_SQL),
    "monthly_revenue": (q.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    "revenue_by_category": (q.revenue_by_category, reports.REVENUE_BY_CATEGORY_SQL),
    "seller_scorecard": (q.seller_scorecard, reports.SELLER_SCORECARD_SQL),
    "top_products_per_category": (q.top_products_per_category, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "customer_lifetime_value": (q.customer_lifetime_value, reports.CUSTOMER_LIFETIME_VALUE_SQL),
    "repeat_purchase_rate": (q.repeat_purchase_rate, reports.REPEAT_PURCHASE_RATE_SQL),
    "cohort_retention": (q.cohort_retention, reports.COHORT_RETENTION_SQL),
    "rfm_scores": (q.rfm_scores, reports.RFM_SCORES_SQL),
    "seller_customer_state_flows": (q.seller_customer_state_flows, reports.SELLER_CUSTOMER_STATE_FLOWS_SQL),
    "review_word_counts": (q.review_word_counts, reports.REVIEW_WORD_COUNTS_SQL),
    "buyer_seller_components": (q.buyer_seller_components, reports.BUYER_SELLER_COMPONENTS_SQL),
    "silver_refresh": (q.silver_refresh, refresh.SILVER_REFRESH_SQL),
    "gold_refresh": (q.gold_refresh, refresh.GOLD_REFRESH_SQL),
    "streaming_order_dedup": (q.streaming_order_dedup, orders.ORDER_LOG_SQL),
    "streaming_daily_orders": (q.streaming_daily_orders, orders.DAILY_ORDERS_SQL),
    "streaming_hourly_item_revenue": (q.streaming_hourly_item_revenue, items.HOURLY_ITEM_REVENUE_SQL),
    "streaming_low_score_alerts": (q.streaming_low_score_alerts, reviews.LOW_SCORE_ALERTS_SQL),
    "order_totals": (q.order_totals, aggregates.ORDER_TOTALS_SQL),
    "order_invalid_payment": (q.order_invalid_payment, aggregates.ORDER_INVALID_PAYMENT_SQL),
    "item_totals_by_order": (q.item_totals_by_order, facts.ITEM_TOTALS_BY_ORDER_SQL),
    "shipping_limit_compliance": (q.shipping_limit_compliance, reports.SHIPPING_LIMIT_COMPLIANCE_SQL),
    "review_response_time": (q.review_response_time, reports.REVIEW_RESPONSE_TIME_SQL),
    "order_status_funnel": (q.order_status_funnel, reports.ORDER_STATUS_FUNNEL_SQL),
    "seller_delivery_scorecard": (q.seller_delivery_scorecard, reports.SELLER_DELIVERY_SCORECARD_SQL),
    "customer_state_basket_size": (q.customer_state_basket_size, reports.CUSTOMER_STATE_BASKET_SIZE_SQL),
    "product_dimension_freight": (q.product_dimension_freight, reports.PRODUCT_DIMENSION_FREIGHT_SQL),
    "seller_response_to_low_scores": (q.seller_response_to_low_scores, reports.SELLER_RESPONSE_TO_LOW_SCORES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    run, sql = CASES[name]
    root = data_dir(folder)
    compare_with_sql(run(spark, root), root, sql, f"{name}@{folder}")
