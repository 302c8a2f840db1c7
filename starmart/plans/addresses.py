"""Where people live: one name for each city, and each person's addresses over time."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def without_accents(texts: pd.Series) -> pd.Series:
    """Texts with case and accents removed: combining marks go after canonical decomposition."""
    bare = lambda text: "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return texts.map(lambda text: bare(bare(text).casefold()))


def standard_city_names(silver_customers: DataFrame, silver_sellers: DataFrame, silver_geolocation: DataFrame) -> DataFrame:
    """Each spelling of a city with its rows in the three tables and the city's most frequent tidy spelling.

    Spellings that differ only in case, accents or extra white space name one city.  Ties go to the greatest
    spelling by code point, so lower case and accents win.  Texts are compared once for each spelling, not for
    each row.
    """
    tables = {"customer_city": silver_customers, "seller_city": silver_sellers, "geolocation_city": silver_geolocation}
    cities = reduce(DataFrame.union, [table.select(F.col(name).alias("city")) for name, table in tables.items()])
    spellings = cities.where("city IS NOT NULL").groupBy("city").agg(F.count("*").alias("occurrences"))
    tidy = F.regexp_replace(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")
    spellings = spellings.withColumn("tidy", tidy).withColumn("name", without_accents("tidy"))
    counted = spellings.groupBy("name", "tidy").agg(F.sum("occurrences").alias("rows"))
    standard = counted.groupBy("name").agg(F.max_by("tidy", F.struct("rows", "tidy")).alias("standard_city"))
    return spellings.join(standard, "name").select("city", "occurrences", "standard_city")


def customer_address_history(silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """Each person's addresses in order of purchase, with the time from which and up to which each was valid.

    A period starts with the first purchase and wherever the zip prefix differs from the purchase before.  Of
    several addresses at one time, the smallest counts.
    """
    address = ["customer_zip_code_prefix", "customer_city", "customer_state"]
    customers = silver_customers.where("customer_zip_code_prefix IS NOT NULL").select("customer_id", "customer_unique_id", *address)
    bought = silver_orders.select("customer_id", F.col("order_purchase_timestamp").alias("valid_from")).join(customers, "customer_id")
    bought = bought.groupBy("customer_unique_id", "valid_from").agg(F.min(F.struct(*address)).alias("address"))
    in_time = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    zip_code = F.col("address.customer_zip_code_prefix")
    moves = bought.withColumn("before", F.lag(zip_code).over(in_time)).where(F.col("before").isNull() | (F.col("before") != zip_code))
    return moves.select(
        "customer_unique_id",
        F.row_number().over(in_time).cast("int").alias("period"),
        "address.*",
        "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    )
