"""Profiles and audits of the raw exports: counts, previews, orphans, repeats and columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.scalar import nulls_first
from starmart.plans.silver import SILVER_CTES, rejected_rows
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES
from starmart.sources.tables import RawTables

CHILD_TABLES = ("raw_order_items", "raw_payments", "raw_reviews")


def load_row_counts(raw: RawTables) -> DataFrame:
    """Rows of each of the nine raw tables (repeats and NULL-bearing rows included)."""
    parts = [
        raw[t].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def preview_rows(raw: RawTables, n: int = 5) -> DataFrame:
    """The first ``n`` raw orders in a repeatable order: order_id, then the other columns, NULL first.

    ``orderBy`` + ``limit`` plans a per-partition top-n and one small merge.
    """
    orders = raw["raw_orders"]
    return orders.orderBy(*nulls_first(orders.columns)).limit(n)


def orphan_children(raw: RawTables) -> DataFrame:
    """Per child table: rows and distinct ids pointing to no raw order, and rows with no order id."""
    order_ids = raw["raw_orders"].select(F.col("order_id").alias("__oid")).where(F.col("__oid").isNotNull())
    parts = []
    for t in CHILD_TABLES:
        unmatched = raw[t].select("order_id").join(order_ids, F.col("order_id") == F.col("__oid"), "left_anti")
        parts.append(
            unmatched.agg(
                F.count("order_id").alias("orphan_rows"),
                F.countDistinct("order_id").alias("orphan_ids"),
                F.count_if(F.col("order_id").isNull()).alias("null_rows"),
            ).select(F.lit(t).alias("table_name"), "orphan_rows", "orphan_ids", "null_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows_report(raw: RawTables) -> DataFrame:
    """Per raw table: total rows, distinct rows, repeated rows and the largest number of copies.

    Grouping on all columns treats NULL as equal to NULL; partial aggregation
    collapses copies inside each task before the shuffle.
    """
    parts = []
    for t in RAW_TABLES:
        df = raw[t]
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.coalesce(F.max("__n"), F.lit(0)).cast("long").alias("max_copies"),
            ).select(
                F.lit(t).alias("table_name"),
                "total_rows",
                "distinct_rows",
                (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
                "max_copies",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_profile(raw: RawTables) -> DataFrame:
    """Rows, NULLs and exact distinct non-NULL values of every column of the nine raw tables.

    One aggregation per table; Spark plans the distinct counts of all columns
    together (expand + two-level aggregation), deduplicating inside each task.
    """
    parts = []
    for t in RAW_TABLES:
        df = raw[t]
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(cols):
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"__n{i}"))
            aggs.append(F.countDistinct(F.col(c)).alias(f"__d{i}"))
        wide = df.agg(*aggs)
        entries = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"__n{i}").alias("nulls"),
                    F.col(f"__d{i}").alias("distinct_values"),
                )
                for i, c in enumerate(cols)
            ]
        )
        parts.append(
            wide.select(F.col("__rows").alias("rows"), F.explode(entries).alias("e")).select(
                F.lit(t).alias("table_name"),
                "e.column_name",
                "rows",
                "e.nulls",
                "e.distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_rejected_rows(raw: RawTables) -> DataFrame:
    """Every raw row that cleaning drops: source table, missing required fields and the row as JSON."""
    return reduce(DataFrame.unionByName, [rejected_rows(raw[t], t) for t in RAW_TABLES])


# Country bounding box for geolocation points (degrees, bounds included).
LAT_MIN, LAT_MAX, LNG_MIN, LNG_MAX = -34.0, 6.0, -74.0, -34.0


def geolocation_outliers(raw: RawTables) -> DataFrame:
    """Raw points with both coordinates present that lie outside the country's bounding box."""
    g = raw["raw_geolocation"]
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    inside = lat.between(LAT_MIN, LAT_MAX) & lng.between(LNG_MIN, LNG_MAX)
    return g.where(lat.isNotNull() & lng.isNotNull() & ~inside)


def untranslated_categories(silver_products: DataFrame, silver_categories: DataFrame) -> DataFrame:
    """Product categories with no English name, their product counts, and whether the name is listed at all."""
    cats = silver_categories.groupBy("product_category_name").agg(
        F.bool_or(F.col("product_category_name_english").isNotNull()).alias("__translated")
    )
    used = (
        silver_products.where(F.col("product_category_name").isNotNull())
        .groupBy("product_category_name")
        .agg(F.count(F.lit(1)).alias("products"))
    )
    joined = used.join(cats, "product_category_name", "left")
    return joined.where(~F.coalesce(F.col("__translated"), F.lit(False))).select(
        "product_category_name", "products", F.col("__translated").isNotNull().alias("matched_name")
    )


def _union_sql(template: str, tables) -> str:
    return "\nUNION ALL\n".join(template.format(t=t) for t in tables)


LOAD_ROW_COUNTS_SQL = _union_sql("SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}", RAW_TABLES)
PREVIEW_ROWS_SQL = (
    "SELECT * FROM raw_orders ORDER BY "
    + ", ".join(f"{c} ASC NULLS FIRST" for c in RAW_SCHEMAS["raw_orders"].fieldNames())
    + " LIMIT 5"
)
ORPHAN_CHILDREN_SQL = _union_sql(
    """SELECT '{t}' AS table_name,
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_rows,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)) AS orphan_ids,
       count(*) FILTER (WHERE order_id IS NULL) AS null_rows
FROM {t}""",
    CHILD_TABLES,
)
DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, coalesce(sum(n), 0) AS total_rows, count(*) AS distinct_rows,
       coalesce(sum(n), 0) - count(*) AS repeated_rows, coalesce(max(n), 0) AS max_copies
FROM (SELECT count(*) AS n FROM {t} GROUP BY {", ".join(RAW_SCHEMAS[t].fieldNames())})"""
    for t in RAW_TABLES
)
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t in RAW_TABLES
    for c in RAW_SCHEMAS[t].fieldNames()
)
GEOLOCATION_OUTLIERS_SQL = f"""
SELECT * FROM raw_geolocation
WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
  AND NOT (geolocation_lat BETWEEN {LAT_MIN} AND {LAT_MAX} AND geolocation_lng BETWEEN {LNG_MIN} AND {LNG_MAX})
"""
UNTRANSLATED_CATEGORIES_SQL = f"""
WITH {SILVER_CTES}
SELECT p.product_category_name, count(*) AS products,
       p.product_category_name IN (SELECT product_category_name FROM silver_categories) AS matched_name
FROM silver_products p
WHERE p.product_category_name IS NOT NULL
  AND p.product_category_name NOT IN (
      SELECT product_category_name FROM silver_categories WHERE product_category_name_english IS NOT NULL)
GROUP BY p.product_category_name
"""
