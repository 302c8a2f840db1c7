"""What will sell: weekly demand for each category, and products that a person may buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 4
SMOOTHING = 0.25  # weight of the latest week; each week before weighs a quarter less


def _level(weeks_back: int):
    """Smoothed items a week, seen from ``weeks_back`` weeks before the last sale.

    Each item weighs by the age of its week, so one grouped sum gives the exponentially smoothed series, weeks
    without a sale included.  The weights of all weeks since the first sale of any category sum to one.
    """
    age = F.floor(F.col("age") / 7) - weeks_back
    weeks = F.floor(F.max("history") / 7) + 1 - weeks_back
    weighted = F.sum(F.when(age >= 0, F.col("items") * SMOOTHING * F.pow(F.lit(1 - SMOOTHING), age)))
    return F.coalesce(F.when(weeks > 0, weighted / (1 - F.pow(F.lit(1 - SMOOTHING), weeks))), F.lit(0.0))


def category_demand_forecast(item_sales: DataFrame) -> DataFrame:
    """Items of each category in the last four weeks and the next four, with a forecast for all eight.

    The last week ends on the day of the last sale.  Past weeks are forecast from the sales before them only, so
    they show how far the forecast can be trusted; coming weeks are forecast from all sales.
    """
    category = "product_category_name_english"
    daily = item_sales.groupBy(category, "purchase_date").agg(F.count("*").alias("items"))
    everything = Window.partitionBy()  # one row for each category and day
    daily = daily.withColumn("last", F.max("purchase_date").over(everything)).select(
        "*",
        F.date_diff("last", "purchase_date").alias("age"),
        F.date_diff("last", F.min("purchase_date").over(everything)).alias("history"),
    )
    sold = [F.coalesce(F.sum(F.when(F.floor(F.col("age") / 7) == week, F.col("items"))), F.lit(0)) for week in range(WEEKS)]
    by_category = daily.groupBy(category, "last").agg(
        F.array(*reversed(sold)).alias("sold"), _level(WEEKS).alias("before"), _level(0).alias("now")
    )
    weeks = by_category.withColumn("week", F.explode(F.sequence(F.lit(0), F.lit(2 * WEEKS - 1))))
    return weeks.select(
        category,
        F.date_add("last", F.col("week") * 7 + 1 - 7 * WEEKS).alias("week_start"),
        F.get("sold", "week").alias("actual_items"),
        F.when(F.col("week") < WEEKS, F.col("before")).otherwise(F.col("now")).alias("forecast_items"),
    )


def product_recommendations(item_sales: DataFrame, top: int = 10, pool: int = 100) -> DataFrame:
    """Up to ``top`` products for each person, best first, that the person has not bought.

    A product's score is the share of buyers in the person's latest category who also bought (something else) in
    the product's category, times the product's share of that category's buyers.  Recommendations come from the
    ``pool`` best products for the latest category.  What goes together is learned from each person's categories,
    never from pairs of products, so a person with very many purchases adds no more than the category list squared.
    """
    person = "customer_unique_id"
    category = F.coalesce("product_category_name_english", F.lit("")).alias("category")
    bought = (
        item_sales.where(F.col(person).isNotNull())
        .groupBy(person, category, "product_id")
        .agg(F.max("purchase_date").alias("bought_on"))
    )
    tastes = bought.groupBy(person, "category").agg(F.count("*").alias("products"), F.max("bought_on").alias("bought_on"))
    others = tastes.select(person, F.col("category").alias("other"))
    both = tastes.join(others, person).groupBy("category", "other").agg(
        F.count_if((F.col("category") != F.col("other")) | (F.col("products") > 1)).alias("both")
    )
    buyers = tastes.groupBy("category").agg(F.count("*").alias("buyers"))
    likely = both.join(buyers, "category").select("category", "other", ((F.col("both") + 1) / (F.col("buyers") + 1)).alias("likely"))

    sellers = bought.where("product_id IS NOT NULL").groupBy(F.col("category").alias("other"), "product_id").agg(F.count("*").alias("sold"))
    best = Window.partitionBy("other").orderBy(F.desc("sold"), "product_id")
    sellers = sellers.withColumn("place", F.row_number().over(best)).where(F.col("place") <= pool)
    sellers = sellers.join(buyers.withColumnRenamed("category", "other"), "other")
    scored = likely.join(sellers, "other").withColumn("score", F.col("likely") * F.col("sold") / F.col("buyers"))
    fitting = Window.partitionBy("category").orderBy(F.desc("score"), "product_id")
    choice = scored.withColumn("place", F.row_number().over(fitting)).where(F.col("place") <= pool)
    choice = choice.select("category", "place", "product_id", "score")

    latest = tastes.groupBy(person).agg(F.max_by("category", F.struct("bought_on", "category")).alias("category"))
    owned = bought.select(person, "product_id").join(latest, person).join(choice, ["category", "product_id"])
    owned = owned.groupBy(person).agg(F.collect_set("place").alias("owned"))  # at most ``pool`` places
    lists = choice.groupBy("category").agg(F.sort_array(F.collect_list(F.struct("place", "product_id", "score"))).alias("choice"))
    offers = latest.join(lists, "category").join(owned, person, "left")
    fresh = F.filter("choice", lambda c: ~F.array_contains(F.coalesce("owned", F.array().cast("array<int>")), c.place))
    ranked = offers.select(person, F.posexplode(F.slice(fresh, 1, top)).alias("position", "offer"))
    return ranked.select(person, (F.col("position") + 1).alias("rank"), "offer.product_id", "offer.score")
