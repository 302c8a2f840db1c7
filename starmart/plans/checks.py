"""The warehouse's data-quality checks and the report that runs them all.

Declared checks (not-null, unique, relationships) cover the silver and gold
tables; rule checks cover required keys, negative measures and the agreement
of order totals with their items.  ``quality_report`` counts failures for all
69 checks in one job: all checks on single rows of a table share one aggregation,
all uniqueness checks share another, and all relationship checks share one anti join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.operators.aggregates import item_totals_by_order
from starmart.operators.quality import (
    check_unique,
    negative_rule_rows,
    null_rule_rows,
)
from starmart.plans.facts import STAR_CTES
from starmart.plans.silver import SILVER_CTES
from starmart.plans.star import StarSchema

# Declared checks: per table, the not-null columns and the unique columns.
NOT_NULL_CHECKS: dict[str, tuple[str, ...]] = {
    "silver_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "silver_order_items": ("order_id", "order_item_id", "product_id", "seller_id"),
    "silver_payments": ("order_id",),
    "silver_reviews": ("review_id", "order_id"),
    "silver_products": ("product_id",),
    "silver_customers": ("customer_id",),
    "silver_sellers": ("seller_id",),
    "silver_categories": ("product_category_name",),
    "silver_geolocation": ("geolocation_zip_code_prefix",),
    "dim_date": ("date_key", "full_date"),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_seller": ("seller_key", "seller_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_order_status": ("order_status_key", "order_status"),
    "dim_payment_type": ("payment_type_key", "payment_type"),
    "fact_order": ("order_key", "order_id"),
    "fact_order_item": ("order_item_key", "order_id"),
    "fact_order_payment": ("order_payment_key", "order_id"),
}
UNIQUE_CHECKS: dict[str, tuple[str, ...]] = {
    "silver_orders": ("order_id",),
    "silver_products": ("product_id",),
    "silver_customers": ("customer_id",),
    "silver_sellers": ("seller_id",),
    "silver_categories": ("product_category_name",),
    "dim_date": ("date_key",),
    "dim_customer": ("customer_key", "customer_id"),
    "dim_seller": ("seller_key", "seller_id"),
    "dim_product": ("product_key", "product_id"),
    "dim_order_status": ("order_status_key", "order_status"),
    "dim_payment_type": ("payment_type_key", "payment_type"),
    "fact_order": ("order_key", "order_id"),
    "fact_order_item": ("order_item_key",),
    "fact_order_payment": ("order_payment_key",),
}
# (fact, key column, dimension); the dimension column has the same name.
RELATIONSHIP_CHECKS: tuple[tuple[str, str, str], ...] = (
    ("fact_order", "date_key", "dim_date"),
    ("fact_order", "customer_key", "dim_customer"),
    ("fact_order", "order_status_key", "dim_order_status"),
    ("fact_order_item", "date_key", "dim_date"),
    ("fact_order_item", "customer_key", "dim_customer"),
    ("fact_order_item", "product_key", "dim_product"),
    ("fact_order_item", "seller_key", "dim_seller"),
    ("fact_order_payment", "date_key", "dim_date"),
    ("fact_order_payment", "customer_key", "dim_customer"),
    ("fact_order_payment", "payment_type_key", "dim_payment_type"),
)
ITEM_KEYS = ("order_id", "product_id", "seller_id")
# Required columns checked by the rule checks on the other seven silver tables.
REMAINING_KEY_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("silver_payments", ("order_id",)),
    ("silver_reviews", ("review_id", "order_id")),
    ("silver_products", ("product_id",)),
    ("silver_customers", ("customer_id",)),
    ("silver_sellers", ("seller_id",)),
    ("silver_categories", ("product_category_name",)),
    ("silver_geolocation", ("geolocation_zip_code_prefix",)),
)
NEGATIVE_MEASURES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("fact_order", ("total_item_value", "total_freight_value", "total_order_value")),
    ("fact_order_item", ("price", "freight_value")),
    ("fact_order_payment", ("payment_value",)),
)
ORDER_TOTAL_TOLERANCE = 0.01


def _table(star: StarSchema, name: str) -> DataFrame:
    return star.silver(name) if name.startswith("silver_") else star.gold(name)


def check_item_number_not_null(star: StarSchema) -> DataFrame:
    """Cleaned item rows with a NULL item number (cleaning does not drop them)."""
    return star.silver("silver_order_items").where(F.col("order_item_id").isNull())


def check_fact_order_unique(star: StarSchema) -> DataFrame:
    """Order ids carried by more than one order-fact row."""
    return check_unique(star.gold("fact_order"), "order_id")


def check_natural_keys_unique(star: StarSchema) -> DataFrame:
    """Repeated natural keys of the cleaned orders, products, customers, sellers and categories."""
    parts = []
    for table in ("silver_orders", "silver_products", "silver_customers", "silver_sellers", "silver_categories"):
        for col in UNIQUE_CHECKS[table]:
            parts.append(
                check_unique(star.silver(table), col).select(
                    F.lit(table).alias("table_name"),
                    F.lit(col).alias("column_name"),
                    F.col("unique_field").cast("string").alias("unique_field"),
                    "n_records",
                )
            )
    return reduce(DataFrame.unionByName, parts)


def check_fact_relationships(star: StarSchema) -> DataFrame:
    """Per fact key, how many non-NULL keys are missing from their dimension (ten rows)."""
    return relationship_failures(star).select(
        F.col("table_name").alias("fact_table"), "key_column", F.col("failures").cast("long").alias("failures")
    )


def check_order_keys(star: StarSchema) -> DataFrame:
    """Cleaned orders lacking id, customer, status or purchase time (one row per gap)."""
    return null_rule_rows(star.silver("silver_orders"), "silver_orders", NOT_NULL_CHECKS["silver_orders"])


def check_item_keys(star: StarSchema) -> DataFrame:
    """Cleaned items lacking order, product or seller id (one row per gap)."""
    return null_rule_rows(star.silver("silver_order_items"), "silver_order_items", ITEM_KEYS)


def check_remaining_keys(star: StarSchema) -> DataFrame:
    """NULL required keys in the other seven cleaned tables (one row per gap)."""
    parts = [null_rule_rows(star.silver(t), t, cols, id_col=None) for t, cols in REMAINING_KEY_RULES]
    return reduce(DataFrame.unionByName, parts)


def check_no_negative_measures(star: StarSchema) -> DataFrame:
    """Negative measures of the three facts (one row per fact row and measure)."""
    parts = [negative_rule_rows(star.gold(t), t, cols) for t, cols in NEGATIVE_MEASURES]
    return reduce(DataFrame.unionByName, parts)


def check_order_totals(star: StarSchema, tolerance: float = ORDER_TOTAL_TOLERANCE) -> DataFrame:
    """Order-fact rows whose total differs from the sum of their item facts by more than ``tolerance``."""
    totals = item_totals_by_order(star.gold("fact_order_item"))
    joined = star.gold("fact_order").select("order_id", "total_order_value").join(totals, "order_id", "left")
    items_total = F.coalesce(F.col("items_total"), F.lit(0.0))
    diff = F.abs(F.col("total_order_value") - items_total)
    return joined.select(
        "order_id", "total_order_value", items_total.alias("items_total"), diff.alias("diff")
    ).where(F.col("diff") > tolerance)


def _with_all_checks(star: StarSchema, names: list[tuple], columns: str, failures: DataFrame) -> DataFrame:
    """Name the failure counts per check id and list every check; one with no failing row gets 0.

    ``names`` holds one tuple per check, in check-id order (ids count from 0).
    """
    spark = star.silver("silver_orders").sparkSession
    listed = spark.createDataFrame([(i, *row) for i, row in enumerate(names)], "__check int, " + columns)
    # At most one row per check on each side, so this join is tiny whatever the data size.
    return (
        listed.join(failures, "__check", "left")
        .withColumn("failures", F.coalesce(F.col("failures"), F.lit(0)).cast("long"))
        .drop("__check")
    )


def _tagged(star: StarSchema, columns: list[tuple[str, str]], value_type: str) -> DataFrame:
    """(check, value) for each non-NULL value of the listed (table, column) pairs; each table is read once."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        values = [
            F.struct(F.lit(i).alias("__check"), F.col(c).cast(value_type).alias("value"))
            for i, (t, c) in enumerate(columns)
            if t == table
        ]
        parts.append(_table(star, table).select(F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())


def _counted(tagged: DataFrame) -> DataFrame:
    """Rows per (check, value), counted before they are shuffled, so a frequent value is no hot key."""
    return tagged.groupBy("__check", "value").agg(F.count(F.lit(1)).alias("n"))


def unique_failures(star: StarSchema) -> DataFrame:
    """(check_name, table_name, failures) of every uniqueness check, from one shuffle.

    The check travels as a small integer and is named only on the final counts.  Values are compared as text,
    which keeps string and integer keys exactly as distinct as in their own type.
    """
    checked = [(table, c) for table, cols in UNIQUE_CHECKS.items() for c in cols]
    per_value = _counted(_tagged(star, checked, "string"))
    failures = per_value.groupBy("__check").agg(F.count_if(F.col("n") > 1).alias("failures"))
    names = [(f"unique_{table}_{c}", table) for table, c in checked]
    return _with_all_checks(star, names, "check_name string, table_name string", failures)


def relationship_failures(star: StarSchema) -> DataFrame:
    """(check_name, table_name, key_column, failures) of every relationship check, from one anti join.

    Fact keys are reduced to one row per check and key before they meet the dimensions' keys.  Surrogate keys
    are compared as integers.
    """
    integral = all(
        isinstance(star.gold(t).schema[col].dataType, IntegralType)
        for fact, col, dim in RELATIONSHIP_CHECKS
        for t in (fact, dim)
    )
    key_type = "long" if integral else "string"
    children = _counted(_tagged(star, [(fact, col) for fact, col, _ in RELATIONSHIP_CHECKS], key_type))
    parents = _tagged(star, [(dim, col) for _, col, dim in RELATIONSHIP_CHECKS], key_type)
    orphans = children.join(parents, ["__check", "value"], "left_anti")
    failures = orphans.groupBy("__check").agg(F.sum("n").alias("failures"))
    names = [(f"relationships_{fact}_{col}_{dim}", fact, col) for fact, col, dim in RELATIONSHIP_CHECKS]
    return _with_all_checks(star, names, "check_name string, table_name string, key_column string", failures)


def row_failures(star: StarSchema) -> DataFrame:
    """(check_name, table_name, kind, failures) of all checks on single rows; each table is read once.

    A rule over several columns or tables counts one failure for each row and column that breaks it.
    """
    rules = [("silver_keys_not_null", "silver_orders", "silver_orders", NOT_NULL_CHECKS["silver_orders"], F.isnull)]
    rules += [("silver_order_items_keys_not_null", "silver_order_items", "silver_order_items", ITEM_KEYS, F.isnull)]
    rules += [("silver_remaining_keys_not_null", "silver", table, cols, F.isnull) for table, cols in REMAINING_KEY_RULES]
    rules += [("gold_no_negative_measures", "gold", table, cols, lambda c: F.col(c) < 0) for table, cols in NEGATIVE_MEASURES]
    parts = []
    for table, required in NOT_NULL_CHECKS.items():
        checked = [(f"not_null_{table}_{c}", table, "not_null", F.count_if(F.isnull(c))) for c in required]
        for name, label, on, cols, broken in rules:
            if on == table:
                checked.append((name, label, "rule", reduce(lambda a, b: a + b, [F.count_if(broken(c)) for c in cols])))
        counts = _table(star, table).agg(*[n.alias(f"n{i}") for i, (*_, n) in enumerate(checked)])
        named = [
            F.struct(F.lit(name).alias("check_name"), F.lit(label).alias("table_name"), F.lit(kind).alias("kind"), F.col(f"n{i}").alias("n"))
            for i, (name, label, kind, _) in enumerate(checked)
        ]
        parts.append(counts.select(F.inline(F.array(*named))))
    # One row per table and check.
    return reduce(DataFrame.unionByName, parts).groupBy("check_name", "table_name", "kind").agg(F.sum("n").alias("failures"))


def quality_report(star: StarSchema) -> DataFrame:
    """All 69 checks: check_name, table_name, kind, failures and passed."""
    totals = check_order_totals(star).agg(F.count(F.lit(1)).alias("failures"))
    report = (
        row_failures(star)
        .unionByName(unique_failures(star).withColumn("kind", F.lit("unique")))
        .unionByName(relationship_failures(star).drop("key_column").withColumn("kind", F.lit("relationships")))
        .unionByName(
            totals.select(
                F.lit("gold_order_total_consistency").alias("check_name"), F.lit("fact_order").alias("table_name"),
                F.lit("rule").alias("kind"), "failures",
            )
        )
    )
    return report.withColumn("passed", F.col("failures") == 0)


# Reference SQL (DuckDB) for the named checks.
CHECK_ITEM_NUMBER_NOT_NULL_SQL = f"WITH {SILVER_CTES} SELECT * FROM silver_order_items WHERE order_item_id IS NULL"
CHECK_FACT_ORDER_UNIQUE_SQL = f"""
WITH {STAR_CTES}
SELECT order_id AS unique_field, count(*) AS n_records FROM fact_order
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""
CHECK_NATURAL_KEYS_UNIQUE_SQL = f"""
WITH {SILVER_CTES}
SELECT 'silver_orders' AS table_name, 'order_id' AS column_name, order_id AS unique_field, count(*) AS n_records
FROM silver_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_products', 'product_id', product_id, count(*)
FROM silver_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_customers', 'customer_id', customer_id, count(*)
FROM silver_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_sellers', 'seller_id', seller_id, count(*)
FROM silver_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'silver_categories', 'product_category_name', product_category_name, count(*)
FROM silver_categories WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
"""
CHECK_FACT_RELATIONSHIPS_SQL = f"""
WITH {STAR_CTES}
SELECT 'fact_order' AS fact_table, 'date_key' AS key_column,
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) AS failures FROM fact_order
UNION ALL SELECT 'fact_order', 'customer_key',
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact_order
UNION ALL SELECT 'fact_order', 'order_status_key',
       count(*) FILTER (WHERE order_status_key IS NOT NULL AND order_status_key NOT IN (SELECT order_status_key FROM dim_order_status)) FROM fact_order
UNION ALL SELECT 'fact_order_item', 'date_key',
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_order_item
UNION ALL SELECT 'fact_order_item', 'customer_key',
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact_order_item
UNION ALL SELECT 'fact_order_item', 'product_key',
       count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM dim_product)) FROM fact_order_item
UNION ALL SELECT 'fact_order_item', 'seller_key',
       count(*) FILTER (WHERE seller_key IS NOT NULL AND seller_key NOT IN (SELECT seller_key FROM dim_seller)) FROM fact_order_item
UNION ALL SELECT 'fact_order_payment', 'date_key',
       count(*) FILTER (WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)) FROM fact_order_payment
UNION ALL SELECT 'fact_order_payment', 'customer_key',
       count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact_order_payment
UNION ALL SELECT 'fact_order_payment', 'payment_type_key',
       count(*) FILTER (WHERE payment_type_key IS NOT NULL AND payment_type_key NOT IN (SELECT payment_type_key FROM dim_payment_type)) FROM fact_order_payment
"""
CHECK_ORDER_TOTALS_SQL = f"""
WITH {STAR_CTES},
it AS (SELECT order_id, sum(total_value) AS s FROM fact_order_item GROUP BY order_id)
SELECT f.order_id, f.total_order_value, coalesce(it.s, 0.0) AS items_total,
       abs(f.total_order_value - coalesce(it.s, 0.0)) AS diff
FROM fact_order f LEFT JOIN it ON f.order_id = it.order_id
WHERE abs(f.total_order_value - coalesce(it.s, 0.0)) > 0.01
"""
