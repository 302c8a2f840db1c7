"""Analytic reports over the cleaned tables and the star schema.

Each report is a function of DataFrames.  Aggregations run partial-then-final,
so a hot key (a seller with a tenth of the items, a dominant status) costs one
partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import delivery_days, haversine_km, weekday_name
from starmart.operators.cleaning import keep_valid
from starmart.operators.graph import connected_components
from starmart.operators.keys import dense_rank_within, ordered_running_total, stage
from starmart.plans.facts import STAR_CTES
from starmart.plans.silver import SILVER_CTES


def revenue_by_quarter_status(silver_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Item revenue and freight of clean orders by purchase year, quarter and exact status.

    Per-order totals over valid items are aggregated first (one row per order),
    then joined to the order rows, so an order's items are never multiplied by
    its reviews or repeated order rows more than the order rows themselves.
    """
    per_order = (
        keep_valid(silver_order_items)
        .groupBy("order_id")
        .agg(F.sum("price").alias("item_value"), F.sum("freight_value").alias("freight_value"))
    )
    ts = F.col("order_purchase_timestamp")
    orders = silver_orders.select(
        "order_id", F.year(ts).alias("year"), F.quarter(ts).alias("quarter"), "order_status"
    )
    return (
        orders.join(per_order, "order_id", "left")
        .groupBy("year", "quarter", "order_status")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.coalesce("item_value", F.lit(0.0))).alias("item_revenue"),
            F.sum(F.coalesce("freight_value", F.lit(0.0))).alias("freight_revenue"),
        )
    )


REVENUE_BY_QUARTER_STATUS_SQL = f"""
WITH {SILVER_CTES},
per_order AS (
  SELECT order_id, sum(price) AS iv, sum(freight_value) AS fv
  FROM silver_order_items WHERE flag_valid = 'valid' GROUP BY order_id)
SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year,
       CAST(quarter(o.order_purchase_timestamp) AS INTEGER) AS quarter, o.order_status,
       count(*) AS orders, sum(coalesce(p.iv, 0.0)) AS item_revenue,
       sum(coalesce(p.fv, 0.0)) AS freight_revenue
FROM silver_orders o LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1, 2, 3
"""


# ---------------------------------------------------------------------------
# Shared building blocks
# ---------------------------------------------------------------------------


def item_geography(fact_order_item: DataFrame, dim_customer: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Item facts whose buyer and seller both have zip-centroid coordinates, with the distance between them."""
    cust = dim_customer.select(
        "customer_key", F.col("geolocation_lat").alias("c_lat"), F.col("geolocation_lng").alias("c_lng")
    ).where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull())
    sell = dim_seller.select(
        "seller_key", F.col("geolocation_lat").alias("s_lat"), F.col("geolocation_lng").alias("s_lng")
    ).where(F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
    rows = fact_order_item.join(cust, "customer_key").join(sell, "seller_key")
    return rows.withColumn("distance_km", haversine_km("c_lat", "c_lng", "s_lat", "s_lng"))


def customer_seller_distance(fact_order_item: DataFrame, dim_customer: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Great-circle km between buyer and seller zip centroids for each item fact that has both."""
    return item_geography(fact_order_item, dim_customer, dim_seller).select(
        "order_item_key", "order_id", "distance_km", "freight_value"
    )


# Distance bands in km: (label, lower bound included).
DISTANCE_BANDS = (("0-100", 0.0), ("100-500", 100.0), ("500-1000", 500.0), ("1000-2000", 1000.0), ("2000+", 2000.0))


def distance_band(col: str = "distance_km"):
    d = F.col(col)
    expr = F.lit(DISTANCE_BANDS[0][0])
    for label, lower in DISTANCE_BANDS[1:]:
        expr = F.when(d >= lower, F.lit(label)).otherwise(expr)
    return expr


def freight_by_distance_band(item_sales: DataFrame) -> DataFrame:
    """Item count, mean freight and mean distance per buyer-seller distance band."""
    distance = haversine_km("geolocation_lat", "geolocation_lng", "seller_lat", "seller_lng")
    rows = item_sales.select("freight_value", distance.alias("distance_km")).where(F.col("distance_km").isNotNull())
    return rows.groupBy(distance_band().alias("distance_band")).agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("freight_value").alias("avg_freight"),
        F.avg("distance_km").alias("avg_distance_km"),
    )


def category_pair_counts(item_sales: DataFrame) -> DataFrame:
    """Orders holding items of two different English categories, per unordered category pair.

    Each order is first reduced to its distinct categories, so the pairs of one
    order are bounded by the number of categories, not by its item count.
    """
    cats = (
        item_sales.where(F.col("product_category_name_english").isNotNull())
        .select("order_id", F.col("product_category_name_english").alias("category"))
        .distinct()
    )
    a = cats.select("order_id", F.col("category").alias("category_a"))
    b = cats.select("order_id", F.col("category").alias("category_b"))
    pairs = a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))


def purchase_heatmap(silver_orders: DataFrame) -> DataFrame:
    """Distinct clean orders by weekday and hour of their earliest purchase time."""
    first = silver_orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("ts"))
    return first.groupBy(
        weekday_name("ts").alias("day_of_week"), F.hour("ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("orders"))


def daily_revenue(item_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Item revenue per date-dimension date (0 when no item was sold on it)."""
    per_day = item_sales.groupBy(F.col("purchase_date").alias("full_date")).agg(F.sum("price").alias("__rev"))
    return dim_date.select("full_date").join(per_day, "full_date", "left").select(
        "full_date", F.coalesce(F.col("__rev"), F.lit(0.0)).alias("revenue")
    )


def daily_revenue_running_total(item_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Daily item revenue with its running total since the first purchase date.

    The date dimension has one row per calendar day with a purchase, so the
    ordered pass runs over a few thousand rows.
    """
    daily = daily_revenue(item_sales, dim_date)
    upto = Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_revenue", F.sum("revenue").over(upto))


def revenue_7day_average(item_sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Seven-calendar-day moving average of daily item revenue (missing days count as 0)."""
    daily = daily_revenue(item_sales, dim_date).withColumn("__day", F.unix_date("full_date"))
    week = Window.orderBy("__day").rangeBetween(-6, 0)
    return daily.select("full_date", "revenue", (F.sum("revenue").over(week) / 7.0).alias("avg_7d"))


def _seller_revenue(items: DataFrame, seller: str) -> DataFrame:
    """Item revenue per known value of the ``seller`` column."""
    return items.where(F.col(seller).isNotNull()).groupBy(seller).agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))


def seller_rank_in_state(fact_order_item: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Each seller's item revenue and dense rank by revenue within its state.

    The rank is computed over one global range-bucketed order of (state,
    revenue), so a state holding most sellers is still spread over many tasks.
    """
    rev = stage(
        _seller_revenue(fact_order_item, "seller_key").join(dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key"),
        "seller-revenue",
    )
    ranked = dense_rank_within(rev, "seller_state", "revenue", "state_rank")
    return ranked.select("seller_key", "seller_id", "seller_state", "revenue", "state_rank")


def delivered_orders(silver_orders: DataFrame) -> DataFrame:
    """Distinct clean orders with status exactly 'delivered' and a customer-delivery time."""
    return silver_orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull()
    ).distinct()


def delivered_with_state(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Delivered order rows with delivery days, lateness and each distinct state of their customer."""
    states = silver_customers.select("customer_id", "customer_state").distinct()
    delivered = delivered_orders(silver_orders).select(
        "order_id",
        "customer_id",
        delivery_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )
    return delivered.join(states, "customer_id", "left")


def delivery_performance_by_state(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days and share delivered late."""
    rows = delivered_with_state(silver_orders, silver_customers)
    return rows.groupBy("customer_state").agg(
        F.countDistinct("order_id").alias("orders"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("late").cast("double")).alias("late_share"),
    )


def median_delivery_days_by_state(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per customer state: delivered rows, exact median and maximum delivery days.

    The exact percentile keeps a count per distinct value, and delivery days take
    few distinct values, so the aggregation buffer stays small for any state size.
    """
    rows = delivered_with_state(silver_orders, silver_customers)
    return rows.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile(F.col("delivery_days"), 0.5).alias("median_days"),
        F.max("delivery_days").alias("max_days"),
    )


def approx_delivery_percentiles(silver_orders: DataFrame, silver_customers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per customer state: exact row count and approximate 50th, 90th and 99th delivery-day percentiles."""
    rows = delivered_with_state(silver_orders, silver_customers)
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q")).select(
        "customer_state",
        "orders",
        F.col("__q")[0].cast("int").alias("p50"),
        F.col("__q")[1].cast("int").alias("p90"),
        F.col("__q")[2].cast("int").alias("p99"),
    )


def late_deliveries(silver_orders: DataFrame) -> DataFrame:
    """Delivered orders whose delivery date is after the estimated date, with days late."""
    d = delivered_orders(silver_orders)
    late = delivery_days("order_estimated_delivery_date", "order_delivered_customer_date")
    return d.where(late > 0).select(
        "order_id",
        "customer_id",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
        "order_delivered_customer_date",
        late.alias("days_late"),
    )


# Delay buckets in days against the estimate: (label, lower bound included).
DELAY_BUCKETS = (("early", None), ("on_time", 0), ("late_1_7", 1), ("late_8_plus", 8))


def review_score_by_delay(silver_orders: DataFrame, silver_reviews: DataFrame) -> DataFrame:
    """Review count, mean score and low-score share of delivered orders by delivery delay bucket."""
    d = delivered_orders(silver_orders).select(
        "order_id", delivery_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay")
    )
    reviews = silver_reviews.where(F.col("review_score").isNotNull()).distinct().select("order_id", "review_score")
    delay = F.col("delay")
    bucket = F.when(delay < 0, "early").when(delay == 0, "on_time").when(delay <= 7, "late_1_7").otherwise("late_8_plus")
    pairs = d.join(reviews, "order_id")
    return pairs.groupBy(bucket.alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("avg_score"),
        F.avg(F.col("review_score").isin(1, 2).cast("double")).alias("low_share"),
    )


def review_score_monthly(silver_reviews: DataFrame) -> DataFrame:
    """Review counts per creation year, month and stored score."""
    ts = F.col("review_creation_date")
    return silver_reviews.groupBy(
        F.year(ts).alias("year"), F.month(ts).alias("month"), "review_score"
    ).agg(F.count(F.lit(1)).alias("reviews"))


def payment_type_mix(payment_sales: DataFrame) -> DataFrame:
    """Monthly payment count, value and value share per payment type."""
    monthly = payment_sales.groupBy(
        F.year("purchase_date").alias("year"),
        F.month("purchase_date").alias("month"),
        "payment_type",
    ).agg(F.count(F.lit(1)).alias("payments"), F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("value"))
    # A month has a handful of payment types, so this window's partitions are tiny.
    month_total = F.sum("value").over(Window.partitionBy("year", "month"))
    return monthly.withColumn(
        "value_share", F.when(month_total != 0, F.col("value") / month_total)
    )


def installment_profile(silver_payments: DataFrame) -> DataFrame:
    """Count, total and mean value of valid payments per number of installments."""
    return keep_valid(silver_payments).groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_value"),
        F.avg("payment_value").alias("avg_value"),
    )


def payment_reconciliation(silver_orders: DataFrame, silver_order_items: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Clean orders whose valid payments differ from their valid items' price plus freight by over a cent."""
    billed = keep_valid(silver_order_items).groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("__billed")
    )
    paid = keep_valid(silver_payments).groupBy("order_id").agg(F.sum("payment_value").alias("__paid"))
    orders = silver_orders.select("order_id").distinct()
    rows = orders.join(billed, "order_id", "left").join(paid, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("__billed"), F.lit(0.0)).alias("billed"),
        F.coalesce(F.col("__paid"), F.lit(0.0)).alias("paid"),
    )
    return rows.withColumn("diff", F.col("paid") - F.col("billed")).where(F.abs(F.col("diff")) > 0.01)


def top_sellers_by_revenue(item_sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest item revenue, ties by seller_id."""
    top = _seller_revenue(item_sales, "seller_id").orderBy(F.col("revenue").desc(), F.col("seller_id").asc()).limit(n)
    w = Window.orderBy(F.col("revenue").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "revenue")


def seller_revenue_pareto(item_sales: DataFrame) -> DataFrame:
    """Sellers by descending revenue with their cumulative share of total revenue.

    Position and running revenue come from a range-bucketed ordered pass, so no
    single task sorts every seller.
    """
    ranked = ordered_running_total(
        _seller_revenue(item_sales, "seller_id"), [F.col("revenue").desc(), F.col("seller_id").asc()], "revenue", position="position", running="__cum"
    )
    total = ranked.agg(F.sum("revenue")).scalar()
    return ranked.select(
        "position", "seller_id", "revenue", F.when(total != 0, F.col("__cum") / total).alias("cumulative_share")
    )


def monthly_revenue(item_sales: DataFrame) -> DataFrame:
    """Items, orders, revenue and freight per purchase month."""
    return item_sales.groupBy(
        F.year("purchase_date").alias("year"),
        F.month("purchase_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
    )


def revenue_by_category(item_sales: DataFrame) -> DataFrame:
    """Items, revenue and revenue share per English category; the rest in one NULL group."""
    total = F.sum("revenue").over(Window.partitionBy())  # one row for each category
    return item_sales.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    ).withColumn("share", F.when(total != 0, F.col("revenue") / total))


def product_dimension_freight(item_sales: DataFrame) -> DataFrame:
    """Per English category: items, freight, and freight per kilogram and per litre of package.

    Untranslated or unknown products form one NULL group.  Freight per kilogram
    divides the freight of items whose product weight is positive by their total
    weight; freight per litre does the same with package volume (length x height
    x width in cm, / 1000).  An item of unknown size counts in items and freight
    only; a ratio is NULL when no item of the category has that size.
    """
    rows = item_sales.select(
        "freight_value",
        "product_category_name_english",
        (F.col("product_weight_g").cast("double") / 1000.0).alias("__kg"),
        (
            F.col("product_length_cm").cast("double")
            * F.col("product_height_cm").cast("double")
            * F.col("product_width_cm").cast("double")
            / 1000.0
        ).alias("__litres"),
    )

    def per_unit(size: str) -> Column:
        known = F.col(size) > 0
        return F.sum(F.when(known, F.col("freight_value"))) / F.sum(F.when(known, F.col(size)))

    return rows.groupBy("product_category_name_english").agg(
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        per_unit("__kg").alias("freight_per_kg"),
        per_unit("__litres").alias("freight_per_litre"),
    )


def seller_cancellation_rate(latest_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Per seller with a valid item: its orders and the share whose latest status is canceled or unavailable.

    ``latest_orders`` has one row per clean order.  An order with several sellers counts for each.
    """
    pairs = keep_valid(silver_order_items).select("seller_id", "order_id").distinct()
    lost = F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    orders = pairs.join(latest_orders.select("order_id", lost.alias("lost")), "order_id")
    counts = orders.groupBy("seller_id").agg(F.count(F.lit(1)).alias("orders"), F.count_if("lost").alias("canceled_orders"))
    return counts.withColumn("cancellation_rate", F.col("canceled_orders") / F.col("orders"))


def seller_scorecard(fact_order_item: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue, freight and mean item price.

    Aggregation runs on the seller key before the dimension join; the distinct
    order count is shuffled on (seller, order) first, so a seller with a large
    share of the items is spread over many tasks.
    """
    agg = (
        fact_order_item.where(F.col("seller_key").isNotNull())
        .groupBy("seller_key")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("items"),
            F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
            F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
            F.avg("price").alias("avg_price"),
        )
    )
    return agg.join(dim_seller.select("seller_key", "seller_id", "seller_state"), "seller_key").select(
        "seller_key", "seller_id", "seller_state", "orders", "items", "revenue", "freight", "avg_price"
    )


def top_products_per_category(item_sales: DataFrame, n: int = 3) -> DataFrame:
    """Per English category, its ``n`` products with the highest item revenue.

    The rank filter right after the window lets Spark keep only ``n`` rows per
    category inside each task before the shuffle, so a popular category does
    not bring all its products into one task.
    """
    rev = (
        item_sales.where(F.col("product_category_name_english").isNotNull())
        .groupBy("product_category_name_english", "product_id")
        .agg(F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    )
    w = Window.partitionBy("product_category_name_english").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    return rev.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "product_category_name_english", "rank", "product_id", "revenue"
    )


def customer_lifetime_value(item_sales: DataFrame) -> DataFrame:
    """Per person: orders, items, total spent and first and last purchase dates."""
    return item_sales.where(F.col("customer_id").isNotNull()).groupBy("customer_unique_id").agg(
        F.countDistinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
        F.coalesce(F.sum("total_value"), F.lit(0.0)).alias("spent"),
        F.min("purchase_date").alias("first_purchase"),
        F.max("purchase_date").alias("last_purchase"),
    )


def person_orders(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Distinct (person, order, purchase time) of clean orders that have a customer row."""
    persons = silver_customers.select("customer_id", "customer_unique_id")
    return (
        silver_orders.select("order_id", "customer_id", "order_purchase_timestamp")
        .join(persons, "customer_id")
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
        .distinct()
    )


def _cohorts(po: DataFrame) -> DataFrame:
    return po.groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("__first"), F.countDistinct("order_id").alias("__orders")
    ).select(
        "customer_unique_id",
        F.year("__first").alias("cohort_year"),
        F.month("__first").alias("cohort_month"),
        "__orders",
    )


def repeat_purchase_rate(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per first-purchase month: persons, persons with two or more orders, and their rate."""
    cohorts = _cohorts(person_orders(silver_orders, silver_customers))
    return cohorts.groupBy("cohort_year", "cohort_month").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("__orders") >= 2).alias("repeat_persons")
    ).withColumn("repeat_rate", F.col("repeat_persons") / F.col("persons"))


def cohort_retention(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Per first-purchase month and months since: persons active then, cohort size and retention."""
    po = person_orders(silver_orders, silver_customers)
    cohorts = _cohorts(po)
    ts = F.col("order_purchase_timestamp")
    active = (
        po.join(cohorts.select("customer_unique_id", "cohort_year", "cohort_month"), "customer_unique_id")
        .select(
            "customer_unique_id",
            "cohort_year",
            "cohort_month",
            ((F.year(ts) - F.col("cohort_year")) * 12 + F.month(ts) - F.col("cohort_month")).cast("int").alias("month_offset"),
        )
        .distinct()
        .groupBy("cohort_year", "cohort_month", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_persons"))
    )
    sizes = cohorts.groupBy("cohort_year", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, ["cohort_year", "cohort_month"]).withColumn(
        "retention", F.col("active_persons") / F.col("cohort_size")
    )


def _count_strictly_before(values: DataFrame, col: str, descending: bool) -> DataFrame:
    """For each distinct value of ``col``: how many rows hold a strictly smaller (or larger) value."""
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias("__cnt"))
    order = [F.col(col).desc() if descending else F.col(col).asc()]
    ranked = ordered_running_total(counts, order, "__cnt", position="__pos", running="__upto")
    return ranked.select(col, (F.col("__upto") - F.col("__cnt")).alias(f"__before_{col}"))


def recency_frequency_monetary(item_sales: DataFrame) -> DataFrame:
    """Per person: days between its last and the latest purchase of all, number of orders and money spent."""
    latest = item_sales.agg(F.max("purchase_date")).scalar()
    return customer_lifetime_value(item_sales).select(
        "customer_unique_id",
        F.datediff(latest, F.col("last_purchase")).alias("recency_days"),
        F.col("orders").alias("frequency"),
        F.col("spent").alias("monetary"),
    )


def rfm_scores(item_sales: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per person with quintile scores 1..5.

    A score is 1 + floor(5 * persons strictly worse / N).  The counts of strictly
    worse persons come from a distributed running total over the distinct values,
    so equal values get equal scores without a global sort in one task.
    """
    # Floating-point sums depend on summation order, so the per-person table is
    # staged once; the value counts below are joined back on exact values.
    people = stage(recency_frequency_monetary(item_sales), "rfm")
    n = people.agg(F.count(F.lit(1))).scalar()
    r = _count_strictly_before(people.select("recency_days"), "recency_days", descending=True)
    f = _count_strictly_before(people.select("frequency"), "frequency", descending=False)
    m = _count_strictly_before(people.select("monetary"), "monetary", descending=False)
    scored = people.join(r, "recency_days").join(f, "frequency").join(m, "monetary")

    def score(c):
        return (F.floor(F.col(c) * 5 / n) + 1).cast("int")

    return scored.select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        score("__before_recency_days").alias("r_score"),
        score("__before_frequency").alias("f_score"),
        score("__before_monetary").alias("m_score"),
    )


def approx_distinct_buyers_by_month(silver_orders: DataFrame, silver_customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct persons buying per purchase month (HyperLogLog++, 1% standard error)."""
    persons = silver_customers.select("customer_id", "customer_unique_id")
    ts = F.col("order_purchase_timestamp")
    return (
        silver_orders.select("customer_id", F.year(ts).alias("year"), F.month(ts).alias("month"))
        .join(persons, "customer_id")
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_unique_id", rsd).alias("buyers"))
    )


def approx_heavy_sellers(
    raw_order_items: DataFrame,
    share: float = 0.01,
    max_tracked: int = 10000,
    merge_groups: int = 64,
) -> DataFrame:
    """Sellers holding at least ``share`` of the item rows, with sketch-estimated counts.

    Every task builds a frequent-items sketch of ``max_tracked`` entries (error
    at most about 3.5 / ``max_tracked`` of the rows, under a tenth of the
    allowed error); sketches are merged in ``merge_groups`` groups and then
    once more, so no single task merges one sketch per input split.  Sellers
    are reported when their estimate reaches 95% of the threshold, which keeps
    every true heavy hitter and rejects anything under 0.9 of it.
    """
    items = raw_order_items.select("seller_id").where(F.col("seller_id").isNotNull())
    n = items.agg(F.count(F.lit(1))).scalar()
    k = int(1 / (share * 0.9)) + 1
    partial = items.groupBy((F.spark_partition_id() % merge_groups).alias("__g")).agg(
        F.expr(f"approx_top_k_accumulate(seller_id, {max_tracked})").alias("__s")
    )
    merged = partial.agg(F.expr("approx_top_k_combine(__s)").alias("__s"))
    top = merged.select(F.explode(F.expr(f"approx_top_k_estimate(__s, {k})")).alias("t"))
    return top.select(
        F.col("t.item").alias("seller_id"), F.col("t.count").cast("long").alias("items")
    ).where(F.col("items") >= F.lit(share * 0.95) * n).withColumn("share", F.col("items") / n)


def seller_customer_state_flows(item_sales: DataFrame) -> DataFrame:
    """Items and revenue per (seller state, customer state) pair."""
    return item_sales.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue")
    ).withColumn(
        "same_state", F.coalesce(F.col("seller_state") == F.col("customer_state"), F.lit(False))
    )


def review_word_counts(silver_reviews: DataFrame) -> DataFrame:
    """Occurrences and reviews per word of the comment messages.

    A word is a maximal run of Unicode letters, lower-cased after the split, since lower-casing can add
    marks that are no letters.  Words are counted inside each message first, so one row per message and
    distinct word is aggregated.
    """
    runs = F.filter(F.split("review_comment_message", r"[^\p{L}]+"), lambda w: w != "")
    messages = silver_reviews.select(F.transform(runs, F.lower).alias("words"))
    words = messages.select("words", F.explode(F.array_distinct("words")).alias("word"))
    inside = F.size("words") - F.size(F.array_remove("words", F.col("word")))
    return words.select("word", inside.alias("n")).groupBy("word").agg(
        F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("reviews")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over views named like the raw tables
# ---------------------------------------------------------------------------

_GEO = f"""
WITH {STAR_CTES},
geo AS (
  SELECT f.order_item_key, f.order_id, f.freight_value,
         2 * 6371.0 * asin(least(1.0, sqrt(
             pow(sin((radians(s.geolocation_lat) - radians(c.geolocation_lat)) / 2), 2)
           + cos(radians(c.geolocation_lat)) * cos(radians(s.geolocation_lat))
             * pow(sin((radians(s.geolocation_lng) - radians(c.geolocation_lng)) / 2), 2)))) AS distance_km
  FROM fact_order_item f
  JOIN dim_customer c ON f.customer_key = c.customer_key
  JOIN dim_seller s ON f.seller_key = s.seller_key
  WHERE c.geolocation_lat IS NOT NULL AND c.geolocation_lng IS NOT NULL
    AND s.geolocation_lat IS NOT NULL AND s.geolocation_lng IS NOT NULL)
"""
CUSTOMER_SELLER_DISTANCE_SQL = _GEO + "SELECT order_item_key, order_id, distance_km, freight_value FROM geo"
FREIGHT_BY_DISTANCE_BAND_SQL = _GEO + """
SELECT CASE WHEN distance_km >= 2000 THEN '2000+' WHEN distance_km >= 1000 THEN '1000-2000'
            WHEN distance_km >= 500 THEN '500-1000' WHEN distance_km >= 100 THEN '100-500' ELSE '0-100' END
         AS distance_band,
       count(*) AS items, avg(freight_value) AS avg_freight, avg(distance_km) AS avg_distance_km
FROM geo GROUP BY 1
"""
CATEGORY_PAIR_COUNTS_SQL = f"""
WITH {STAR_CTES},
oc AS (SELECT DISTINCT f.order_id, p.product_category_name_english AS cat
       FROM fact_order_item f JOIN dim_product p ON f.product_key = p.product_key
       WHERE p.product_category_name_english IS NOT NULL)
SELECT a.cat AS category_a, b.cat AS category_b, count(DISTINCT a.order_id) AS orders
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.cat < b.cat
GROUP BY 1, 2
"""
PURCHASE_HEATMAP_SQL = f"""
WITH {SILVER_CTES},
f AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM silver_orders GROUP BY order_id)
SELECT dayname(ts) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS orders FROM f GROUP BY 1, 2
"""
_DAILY = f"""
WITH {STAR_CTES},
daily AS (
  SELECT d.full_date, coalesce((SELECT sum(price) FROM fact_order_item f WHERE f.date_key = d.date_key), 0.0) AS revenue
  FROM dim_date d)
"""
DAILY_REVENUE_RUNNING_TOTAL_SQL = _DAILY + """
SELECT full_date, revenue, sum(revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS running_revenue
FROM daily
"""
REVENUE_7DAY_AVERAGE_SQL = _DAILY + """
SELECT d.full_date, d.revenue,
       (SELECT sum(x.revenue) FROM daily x WHERE x.full_date BETWEEN d.full_date - INTERVAL 6 DAY AND d.full_date) / 7.0
         AS avg_7d
FROM daily d
"""
SELLER_RANK_IN_STATE_SQL = f"""
WITH {STAR_CTES},
rev AS (SELECT seller_key, coalesce(sum(price), 0.0) AS revenue FROM fact_order_item
        WHERE seller_key IS NOT NULL GROUP BY seller_key)
SELECT r.seller_key, s.seller_id, s.seller_state, r.revenue,
       CAST(dense_rank() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC) AS INTEGER) AS state_rank
FROM rev r JOIN dim_seller s ON r.seller_key = s.seller_key
"""
_DELIVERED = f"""
WITH {SILVER_CTES},
delivered AS (SELECT DISTINCT * FROM silver_orders
              WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL),
drows AS (
  SELECT d.order_id,
         CAST(date_diff('day', CAST(d.order_purchase_timestamp AS DATE), CAST(d.order_delivered_customer_date AS DATE)) AS INTEGER)
           AS delivery_days,
         CAST(d.order_delivered_customer_date AS DATE) > CAST(d.order_estimated_delivery_date AS DATE) AS late,
         c.customer_state
  FROM delivered d
  LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM silver_customers) c ON d.customer_id = c.customer_id)
"""
DELIVERY_PERFORMANCE_BY_STATE_SQL = _DELIVERED + """
SELECT customer_state, count(DISTINCT order_id) AS orders, avg(delivery_days) AS avg_delivery_days,
       avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share
FROM drows GROUP BY customer_state
"""
MEDIAN_DELIVERY_DAYS_BY_STATE_SQL = _DELIVERED + """
SELECT customer_state, count(*) AS orders, median(delivery_days)::DOUBLE AS median_days, max(delivery_days) AS max_days
FROM drows GROUP BY customer_state
"""
LATE_DELIVERIES_SQL = _DELIVERED + """
SELECT order_id, customer_id, order_purchase_timestamp, order_estimated_delivery_date, order_delivered_customer_date,
       CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS INTEGER)
         AS days_late
FROM delivered
WHERE CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE)
"""
REVIEW_SCORE_BY_DELAY_SQL = _DELIVERED + """,
pairs AS (
  SELECT date_diff('day', CAST(d.order_estimated_delivery_date AS DATE), CAST(d.order_delivered_customer_date AS DATE)) AS delay,
         r.review_score
  FROM delivered d JOIN (SELECT DISTINCT * FROM silver_reviews WHERE review_score IS NOT NULL) r
    ON d.order_id = r.order_id)
SELECT CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN 'on_time' WHEN delay <= 7 THEN 'late_1_7'
            ELSE 'late_8_plus' END AS delay_bucket,
       count(*) AS reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM pairs GROUP BY 1
"""
REVIEW_SCORE_MONTHLY_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(year(review_creation_date) AS INTEGER) AS year, CAST(month(review_creation_date) AS INTEGER) AS month,
       review_score, count(*) AS reviews
FROM silver_reviews GROUP BY 1, 2, 3
"""
PAYMENT_TYPE_MIX_SQL = f"""
WITH {STAR_CTES},
m AS (
  SELECT CAST(f.date_key // 10000 AS INTEGER) AS year, CAST((f.date_key // 100) % 100 AS INTEGER) AS month,
         t.payment_type, count(*) AS payments, coalesce(sum(f.payment_value), 0.0) AS value
  FROM fact_order_payment f LEFT JOIN dim_payment_type t ON f.payment_type_key = t.payment_type_key
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN sum(value) OVER (PARTITION BY year, month) <> 0
               THEN value / sum(value) OVER (PARTITION BY year, month) END AS value_share
FROM m
"""
INSTALLMENT_PROFILE_SQL = f"""
WITH {SILVER_CTES}
SELECT payment_installments, count(*) AS payments, coalesce(sum(payment_value), 0.0) AS total_value,
       avg(payment_value) AS avg_value
FROM silver_payments WHERE flag_valid = 'valid' GROUP BY payment_installments
"""
PAYMENT_RECONCILIATION_SQL = f"""
WITH {SILVER_CTES},
b AS (SELECT order_id, sum(price + freight_value) AS billed FROM silver_order_items
      WHERE flag_valid = 'valid' GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid FROM silver_payments WHERE flag_valid = 'valid' GROUP BY order_id),
x AS (SELECT o.order_id, coalesce(b.billed, 0.0) AS billed, coalesce(p.paid, 0.0) AS paid
      FROM (SELECT DISTINCT order_id FROM silver_orders) o
      LEFT JOIN b ON o.order_id = b.order_id LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, billed, paid, paid - billed AS diff FROM x WHERE abs(paid - billed) > 0.01
"""
_SELLER_REV = f"""
WITH {STAR_CTES},
srev AS (SELECT s.seller_id, sum(f.price) AS revenue
         FROM fact_order_item f JOIN dim_seller s ON f.seller_key = s.seller_key
         GROUP BY s.seller_id)
"""
TOP_SELLERS_BY_REVENUE_SQL = _SELLER_REV + """
SELECT CAST(row_number() OVER (ORDER BY coalesce(revenue, 0.0) DESC, seller_id) AS INTEGER) AS rank, seller_id,
       coalesce(revenue, 0.0) AS revenue
FROM srev ORDER BY rank LIMIT 10
"""
SELLER_REVENUE_PARETO_SQL = _SELLER_REV + """,
r AS (SELECT seller_id, coalesce(revenue, 0.0) AS revenue FROM srev)
SELECT row_number() OVER (ORDER BY revenue DESC, seller_id) AS position, seller_id, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN
         sum(revenue) OVER (ORDER BY revenue DESC, seller_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(revenue) OVER () END AS cumulative_share
FROM r
"""
MONTHLY_REVENUE_SQL = f"""
WITH {STAR_CTES}
SELECT CAST(date_key // 10000 AS INTEGER) AS year, CAST((date_key // 100) % 100 AS INTEGER) AS month,
       count(*) AS items, count(DISTINCT order_id) AS orders,
       coalesce(sum(price), 0.0) AS revenue, coalesce(sum(freight_value), 0.0) AS freight
FROM fact_order_item GROUP BY 1, 2
"""
REVENUE_BY_CATEGORY_SQL = f"""
WITH {STAR_CTES}
SELECT p.product_category_name_english, count(*) AS items, coalesce(sum(f.price), 0.0) AS revenue,
       coalesce(sum(f.price), 0.0) / (SELECT sum(price) FROM fact_order_item) AS share
FROM fact_order_item f LEFT JOIN dim_product p ON f.product_key = p.product_key
GROUP BY 1
"""
SELLER_SCORECARD_SQL = f"""
WITH {STAR_CTES}
SELECT f.seller_key, s.seller_id, s.seller_state, count(DISTINCT f.order_id) AS orders, count(*) AS items,
       coalesce(sum(f.price), 0.0) AS revenue, coalesce(sum(f.freight_value), 0.0) AS freight, avg(f.price) AS avg_price
FROM fact_order_item f JOIN dim_seller s ON f.seller_key = s.seller_key
GROUP BY 1, 2, 3
"""
TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT p.product_category_name_english, p.product_id, coalesce(sum(f.price), 0.0) AS revenue
      FROM fact_order_item f JOIN dim_product p ON f.product_key = p.product_key
      WHERE p.product_category_name_english IS NOT NULL GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name_english
                                        ORDER BY revenue DESC, product_id) AS INTEGER) AS rank FROM r)
SELECT product_category_name_english, rank, product_id, revenue FROM k WHERE rank <= 3
"""
_CLV = f"""
WITH {STAR_CTES},
clv AS (
  SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS orders, count(*) AS items,
         coalesce(sum(f.total_value), 0.0) AS spent,
         min(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE) AS first_purchase,
         max(strptime(CAST(f.date_key AS VARCHAR), '%Y%m%d')::DATE) AS last_purchase
  FROM fact_order_item f JOIN dim_customer c ON f.customer_key = c.customer_key
  GROUP BY c.customer_unique_id)
"""
CUSTOMER_LIFETIME_VALUE_SQL = _CLV + "SELECT * FROM clv"
RFM_SCORES_SQL = _CLV + """,
lat AS (SELECT max(strptime(CAST(date_key AS VARCHAR), '%Y%m%d')::DATE) AS d FROM fact_order_item),
p AS (SELECT customer_unique_id, CAST(date_diff('day', last_purchase, (SELECT d FROM lat)) AS INTEGER) AS recency_days,
             orders AS frequency, spent AS monetary FROM clv)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM p
"""
_PERSON_ORDERS = f"""
WITH {SILVER_CTES},
po AS (SELECT DISTINCT c.customer_unique_id, o.order_id, o.order_purchase_timestamp
       FROM silver_orders o JOIN silver_customers c ON o.customer_id = c.customer_id),
coh AS (SELECT customer_unique_id, CAST(year(min(order_purchase_timestamp)) AS INTEGER) AS cohort_year,
               CAST(month(min(order_purchase_timestamp)) AS INTEGER) AS cohort_month,
               count(DISTINCT order_id) AS n_orders
        FROM po GROUP BY customer_unique_id)
"""
REPEAT_PURCHASE_RATE_SQL = _PERSON_ORDERS + """
SELECT cohort_year, cohort_month, count(*) AS persons, count(*) FILTER (WHERE n_orders >= 2) AS repeat_persons,
       (count(*) FILTER (WHERE n_orders >= 2)) / count(*) AS repeat_rate
FROM coh GROUP BY 1, 2
"""
COHORT_RETENTION_SQL = _PERSON_ORDERS + """,
act AS (SELECT c.cohort_year, c.cohort_month,
               CAST((year(po.order_purchase_timestamp) - c.cohort_year) * 12
                    + month(po.order_purchase_timestamp) - c.cohort_month AS INTEGER) AS month_offset,
               count(DISTINCT po.customer_unique_id) AS active_persons
        FROM po JOIN coh c ON po.customer_unique_id = c.customer_unique_id GROUP BY 1, 2, 3),
sz AS (SELECT cohort_year, cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1, 2)
SELECT a.cohort_year, a.cohort_month, a.month_offset, a.active_persons, s.cohort_size,
       a.active_persons / s.cohort_size AS retention
FROM act a JOIN sz s ON a.cohort_year = s.cohort_year AND a.cohort_month = s.cohort_month
"""
SELLER_CUSTOMER_STATE_FLOWS_SQL = f"""
WITH {STAR_CTES}
SELECT s.seller_state, c.customer_state, count(*) AS items, coalesce(sum(f.price), 0.0) AS revenue,
       coalesce(s.seller_state = c.customer_state, false) AS same_state
FROM fact_order_item f LEFT JOIN dim_seller s ON f.seller_key = s.seller_key
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY 1, 2
"""
REVIEW_WORD_COUNTS_SQL = f"""
WITH {SILVER_CTES},
m AS (SELECT row_number() OVER () AS rid, lower(review_comment_message) AS msg
      FROM silver_reviews WHERE review_comment_message IS NOT NULL),
w AS (SELECT rid, unnest(regexp_split_to_array(msg, '[^\\p{{L}}]+')) AS word FROM m)
SELECT word, count(*) AS occurrences, count(DISTINCT rid) AS reviews FROM w WHERE word <> '' GROUP BY word
"""


def buyer_seller_components(
    silver_orders: DataFrame, silver_order_items: DataFrame, silver_customers: DataFrame
) -> DataFrame:
    """Connected groups of persons and sellers linked by purchases.

    An edge joins a person and a seller when an item of one of the person's
    clean orders is sold by the seller.  The component is named by its smallest
    node id (persons and sellers compared by id text).

    A person joins all sellers it bought from, so labels only need to spread
    between sellers: each person links its first seller to its others, and takes
    that seller's component.  A seller's rank is the smallest id among itself and
    its buyers.
    """
    persons = silver_customers.select("customer_id", "customer_unique_id")
    buyers = silver_orders.select("order_id", "customer_id").join(persons, "customer_id")
    pairs = (
        silver_order_items.where(F.col("seller_id").isNotNull())
        .select("order_id", "seller_id")
        .join(buyers, "order_id")
        .select("customer_unique_id", "seller_id")
        .distinct()
    )
    pairs = stage(pairs, "purchases")
    buyers = pairs.groupBy("customer_unique_id").agg(F.min("seller_id").alias("a"))
    ranks = pairs.groupBy("seller_id").agg(F.min(F.least("seller_id", "customer_unique_id")).alias("rank"))
    links = pairs.join(buyers, "customer_unique_id").select("a", F.col("seller_id").alias("b")).distinct()
    edges = links.join(ranks.toDF("a", "label_a"), "a").join(ranks.toDF("b", "label_b"), "b")
    sellers = connected_components(edges)
    persons = buyers.join(sellers, F.col("a") == F.col("node"))
    nodes = sellers.select(F.lit("seller").alias("node_type"), F.col("node").alias("node_id"), "label", "root").unionByName(
        persons.select(F.lit("person").alias("node_type"), F.col("customer_unique_id").alias("node_id"), "label", "root")
    )
    sizes = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "root").select("node_type", "node_id", F.col("label").alias("component"), "component_size")


BUYER_SELLER_COMPONENTS_SQL = f"""
WITH RECURSIVE {SILVER_CTES},
edges AS (
  SELECT DISTINCT 'p:' || c.customer_unique_id AS a, 's:' || i.seller_id AS b
  FROM silver_order_items i
  JOIN silver_orders o ON i.order_id = o.order_id
  JOIN silver_customers c ON o.customer_id = c.customer_id
  WHERE i.seller_id IS NOT NULL),
e2 AS (SELECT a AS x, b AS y FROM edges UNION SELECT b, a FROM edges),
reach(node, other) AS (
  SELECT x, x FROM e2
  UNION
  SELECT r.node, e2.y FROM reach r JOIN e2 ON r.other = e2.x),
comp AS (SELECT node, min(substr(other, 3)) AS component FROM reach GROUP BY node)
SELECT CASE WHEN node LIKE 'p:%' THEN 'person' ELSE 'seller' END AS node_type, substr(node, 3) AS node_id,
       component, count(*) OVER (PARTITION BY component) AS component_size
FROM comp
"""


# ---------------------------------------------------------------------------
# Operational reports on the order timeline
# ---------------------------------------------------------------------------


def shipping_limit_compliance(silver_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Per seller: valid items whose order reached the carrier, and the share handed over late.

    An item is late when its clean order's first carrier hand-over (earliest
    non-NULL carrier date over the order's clean rows) falls after the item's
    shipping limit date.
    """
    handover = silver_orders.groupBy("order_id").agg(F.min("order_delivered_carrier_date").alias("__carrier"))
    items = keep_valid(silver_order_items).select("order_id", "seller_id", "shipping_limit_date")
    rows = items.join(handover.where(F.col("__carrier").isNotNull()), "order_id")
    return rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("__carrier") > F.col("shipping_limit_date")).alias("late_items"),
    ).withColumn("late_share", F.col("late_items") / F.col("items"))


def review_response_time(silver_reviews: DataFrame) -> DataFrame:
    """Answered reviews per creation month and score, with mean and longest hours to the answer."""
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3.6e9
    ts = F.col("review_creation_date")
    answered = silver_reviews.where(F.col("review_answer_timestamp").isNotNull())
    return answered.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(hours).alias("avg_response_hours"),
        F.max(hours).alias("max_response_hours"),
    )


def order_status_funnel(silver_orders: DataFrame) -> DataFrame:
    """Per purchase month: distinct clean orders and how many reached approval, carrier and customer.

    An order counts in the month of its earliest purchase time and reaches a
    step when any of its clean rows has that step's time.
    """
    per_order = silver_orders.groupBy("order_id").agg(
        F.min("order_purchase_timestamp").alias("__ts"),
        F.bool_or(F.col("order_approved_at").isNotNull()).alias("__approved"),
        F.bool_or(F.col("order_delivered_carrier_date").isNotNull()).alias("__carrier"),
        F.bool_or(F.col("order_delivered_customer_date").isNotNull()).alias("__delivered"),
    )
    return per_order.groupBy(F.year("__ts").alias("year"), F.month("__ts").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("__approved").alias("approved"),
        F.count_if("__carrier").alias("with_carrier"),
        F.count_if("__delivered").alias("delivered"),
    )


def seller_delivery_scorecard(silver_orders: DataFrame, silver_order_items: DataFrame) -> DataFrame:
    """Per seller: delivered items and orders, mean delivery days and share of orders delivered late.

    Ranks sellers by logistics rather than revenue.  An order counts once: its
    delivery runs from the earliest purchase time to the earliest customer
    delivery over its delivered clean rows, and it is late when that delivery's
    calendar date is after the earliest estimate's.  Items are valid cleaned
    items of such orders.  Both aggregations are two-stage (per seller and order,
    then per seller), so a seller holding most items is combined map-side.
    """
    per_order = (
        delivered_orders(silver_orders)
        .groupBy("order_id")
        .agg(
            F.min("order_purchase_timestamp").alias("__ts"),
            F.min("order_delivered_customer_date").alias("__delivered"),
            F.min("order_estimated_delivery_date").alias("__estimate"),
        )
        .select(
            "order_id",
            delivery_days("__ts", "__delivered").alias("__days"),
            (F.to_date("__delivered") > F.to_date("__estimate")).alias("__late"),
        )
    )
    items = keep_valid(silver_order_items).select("order_id", "seller_id")
    per_seller_order = (
        items.join(per_order, "order_id")
        .groupBy("seller_id", "order_id", "__days", "__late")
        .agg(F.count(F.lit(1)).alias("__items"))
    )
    return per_seller_order.groupBy("seller_id").agg(
        F.sum("__items").alias("delivered_items"),
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg("__days").alias("avg_delivery_days"),
        F.avg(F.col("__late").cast("double")).alias("late_share"),
    )


def customer_state_basket_size(
    silver_orders: DataFrame, silver_order_items: DataFrame, silver_customers: DataFrame
) -> DataFrame:
    """Per customer state and purchase month: clean orders, mean valid items and mean value per order.

    An order belongs to the month of its earliest purchase time and to each
    distinct state of its customers (no state when the customer is unknown).
    Its items and value (price plus freight) are summed over valid cleaned
    items; an order with none counts as 0 items and 0 value.
    """
    months = silver_orders.groupBy("order_id").agg(F.min("order_purchase_timestamp").alias("__ts"))
    states = silver_customers.select("customer_id", "customer_state").distinct()
    order_states = (
        silver_orders.select("order_id", "customer_id")
        .distinct()
        .join(states, "customer_id", "left")
        .select("order_id", "customer_state")
        .distinct()
    )
    totals = (
        keep_valid(silver_order_items)
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("__items"), F.sum(F.col("price") + F.col("freight_value")).alias("__value"))
    )
    rows = order_states.join(months, "order_id").join(totals, "order_id", "left")
    return rows.groupBy(
        "customer_state", F.year("__ts").alias("year"), F.month("__ts").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(F.coalesce(F.col("__items"), F.lit(0))).alias("avg_items"),
        F.avg(F.coalesce(F.col("__value"), F.lit(0.0))).alias("avg_value"),
    )


def seller_response_to_low_scores(
    silver_orders: DataFrame, silver_order_items: DataFrame, silver_reviews: DataFrame
) -> DataFrame:
    """Per seller: low-score reviews (score 1 or 2) of its clean orders, how many were answered, mean hours to answer.

    A review counts once for every seller with a valid item in the reviewed
    order.  Order-seller pairs are made distinct before the join, and the join
    is an inner one, so an order holding many reviews can be split by adaptive
    execution; the per-seller counts are partial aggregates.
    """
    clean = silver_orders.select("order_id")
    sellers = (
        keep_valid(silver_order_items).select("order_id", "seller_id").distinct().join(clean, "order_id", "left_semi")
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"), F.col("review_answer_timestamp")) / 3.6e9
    low = silver_reviews.where(F.col("review_score").isin(1, 2)).select("order_id", hours.alias("__hours"))
    return low.join(sellers, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("low_score_reviews"),
        F.count("__hours").alias("answered"),
        F.avg("__hours").alias("avg_answer_hours"),
    )

SHIPPING_LIMIT_COMPLIANCE_SQL = f"""
WITH {SILVER_CTES},
h AS (SELECT order_id, min(order_delivered_carrier_date) AS carrier FROM silver_orders GROUP BY order_id)
SELECT i.seller_id, count(*) AS items, count(*) FILTER (WHERE h.carrier > i.shipping_limit_date) AS late_items,
       (count(*) FILTER (WHERE h.carrier > i.shipping_limit_date)) / count(*) AS late_share
FROM silver_order_items i JOIN h ON i.order_id = h.order_id
WHERE i.flag_valid = 'valid' AND h.carrier IS NOT NULL
GROUP BY i.seller_id
"""
REVIEW_RESPONSE_TIME_SQL = f"""
WITH {SILVER_CTES},
a AS (SELECT CAST(year(review_creation_date) AS INTEGER) AS year, CAST(month(review_creation_date) AS INTEGER) AS month,
             review_score, epoch_us(review_answer_timestamp - review_creation_date) / 3.6e9 AS h
      FROM silver_reviews WHERE review_answer_timestamp IS NOT NULL)
SELECT year, month, review_score, count(*) AS reviews, avg(h) AS avg_response_hours, max(h) AS max_response_hours
FROM a GROUP BY 1, 2, 3
"""
ORDER_STATUS_FUNNEL_SQL = f"""
WITH {SILVER_CTES},
p AS (SELECT order_id, min(order_purchase_timestamp) AS ts,
             bool_or(order_approved_at IS NOT NULL) AS approved,
             bool_or(order_delivered_carrier_date IS NOT NULL) AS carrier,
             bool_or(order_delivered_customer_date IS NOT NULL) AS delivered
      FROM silver_orders GROUP BY order_id)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS orders,
       count(*) FILTER (WHERE approved) AS approved, count(*) FILTER (WHERE carrier) AS with_carrier,
       count(*) FILTER (WHERE delivered) AS delivered
FROM p GROUP BY 1, 2
"""
SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH {SILVER_CTES},
d AS (SELECT order_id, min(order_purchase_timestamp) AS ts, min(order_delivered_customer_date) AS delivered,
             min(order_estimated_delivery_date) AS estimate
      FROM silver_orders
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
      GROUP BY order_id),
so AS (SELECT i.seller_id, i.order_id, count(*) AS items,
              any_value(CAST(date_diff('day', CAST(d.ts AS DATE), CAST(d.delivered AS DATE)) AS INTEGER)) AS days,
              any_value(CAST(d.delivered AS DATE) > CAST(d.estimate AS DATE)) AS late
       FROM silver_order_items i JOIN d ON i.order_id = d.order_id
       WHERE i.flag_valid = 'valid'
       GROUP BY i.seller_id, i.order_id)
SELECT seller_id, sum(items) AS delivered_items, count(*) AS delivered_orders, avg(days) AS avg_delivery_days,
       avg(CASE WHEN late THEN 1.0 ELSE 0.0 END) AS late_share
FROM so GROUP BY seller_id
"""
CUSTOMER_STATE_BASKET_SIZE_SQL = f"""
WITH {SILVER_CTES},
m AS (SELECT order_id, min(order_purchase_timestamp) AS ts FROM silver_orders GROUP BY order_id),
os AS (SELECT DISTINCT o.order_id, c.customer_state
       FROM (SELECT DISTINCT order_id, customer_id FROM silver_orders) o
       LEFT JOIN (SELECT DISTINCT customer_id, customer_state FROM silver_customers) c ON o.customer_id = c.customer_id),
t AS (SELECT order_id, count(*) AS items, sum(price + freight_value) AS value
      FROM silver_order_items WHERE flag_valid = 'valid' GROUP BY order_id)
SELECT os.customer_state, CAST(year(m.ts) AS INTEGER) AS year, CAST(month(m.ts) AS INTEGER) AS month,
       count(*) AS orders, avg(coalesce(t.items, 0)) AS avg_items, avg(coalesce(t.value, 0.0)) AS avg_value
FROM os JOIN m ON os.order_id = m.order_id LEFT JOIN t ON os.order_id = t.order_id
GROUP BY 1, 2, 3
"""
PRODUCT_DIMENSION_FREIGHT_SQL = f"""
WITH {STAR_CTES},
r AS (SELECT p.product_category_name_english AS c, f.freight_value AS fr,
             CAST(p.product_weight_g AS DOUBLE) / 1000.0 AS kg,
             CAST(p.product_length_cm AS DOUBLE) * CAST(p.product_height_cm AS DOUBLE)
               * CAST(p.product_width_cm AS DOUBLE) / 1000.0 AS l
      FROM fact_order_item f LEFT JOIN dim_product p ON f.product_key = p.product_key)
SELECT c AS product_category_name_english, count(*) AS items, coalesce(sum(fr), 0.0) AS freight,
       sum(CASE WHEN kg > 0 THEN fr END) / sum(CASE WHEN kg > 0 THEN kg END) AS freight_per_kg,
       sum(CASE WHEN l > 0 THEN fr END) / sum(CASE WHEN l > 0 THEN l END) AS freight_per_litre
FROM r GROUP BY 1
"""
SELLER_RESPONSE_TO_LOW_SCORES_SQL = f"""
WITH {SILVER_CTES},
s AS (SELECT DISTINCT order_id, seller_id FROM silver_order_items
      WHERE flag_valid = 'valid' AND order_id IN (SELECT order_id FROM silver_orders)),
l AS (SELECT order_id, epoch_us(review_answer_timestamp - review_creation_date) / 3.6e9 AS h
      FROM silver_reviews WHERE review_score IN (1, 2))
SELECT s.seller_id, count(*) AS low_score_reviews, count(l.h) AS answered, avg(l.h) AS avg_answer_hours
FROM l JOIN s ON l.order_id = s.order_id
GROUP BY s.seller_id
"""
