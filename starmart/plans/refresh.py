"""Stored-layer jobs: bronze ingest, silver refresh, gold refresh and the end-to-end run.

Every table is rebuilt in full and written with an overwrite, so running a job
again, or again after it stopped part-way, ends with the same tables.  Each job
reports the row counts of the tables it stored, read back from storage.  A later
layer reads only what the earlier layer stored.
"""

from __future__ import annotations

from functools import reduce
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.checks import quality_report
from starmart.plans.facts import STAR_CTES
from starmart.plans.profiling import quarantine_rejected_rows
from starmart.plans.silver import CLEANERS, SILVER_CTES
from starmart.plans.star import StarSchema
from starmart.schemas import DIMENSIONS, FACTS, RAW_SCHEMAS, RAW_TABLES, SILVER_NAME
from starmart.session import staged_for_job
from starmart.sources.catalog import store_table, table_path
from starmart.sources.csv import csv_scan
from starmart.sources.versions import read_current

# Raw exports whose quoted texts may span lines.
MULTILINE_EXPORTS = frozenset({"raw_reviews"})


def _counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _stored(spark: SparkSession, root: str, layer: str, names, fmt: str) -> dict[str, DataFrame]:
    tables = {n: read_current(spark, table_path(root, layer, n), fmt) for n in names}
    missing = [n for n, df in tables.items() if df is None]
    if missing:
        raise ValueError(f"not stored under {root}/{layer} yet: {', '.join(missing)}")
    return tables


def bronze_ingest(spark: SparkSession, manifest: Mapping[str, str], root: str, fmt: str = "parquet") -> DataFrame:
    """Load each CSV export of ``manifest`` (table name -> file) into bronze table ``bronze.<name>``.

    Files are read with their header and the declared schema of the table; an
    earlier table of the same name is replaced and the table is registered in
    the ``bronze`` namespace.  Returns (table_name, row_count) per manifest entry.
    """
    stored = {}
    with staged_for_job(spark):
        for name, uri in manifest.items():
            df = csv_scan(spark, uri, RAW_SCHEMAS[name], multiline=name in MULTILINE_EXPORTS)
            stored[name] = store_table(spark, df, root, "bronze", name, fmt)
    return _counts(stored)


def silver_refresh(
    spark: SparkSession, bronze: Mapping[str, DataFrame], root: str, fmt: str = "parquet"
) -> DataFrame:
    """Rebuild the nine silver tables (and the quarantine of dropped rows) from bronze tables.

    Returns (table_name, row_count) for the nine silver tables.
    """
    stored = {}
    for raw_name in RAW_TABLES:
        name = SILVER_NAME[raw_name]
        stored[name] = store_table(spark, CLEANERS[raw_name](bronze[raw_name]), root, "silver", name, fmt)
    store_table(spark, quarantine_rejected_rows(bronze), root, "silver", "quarantine_rejected_rows", fmt)
    return _counts(stored)


def stored_silver(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return _stored(spark, root, "silver", [SILVER_NAME[t] for t in RAW_TABLES], fmt)


def stored_gold(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    return _stored(spark, root, "gold", DIMENSIONS + FACTS, fmt)


def gold_refresh(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Rebuild the six dimensions, then the three facts, from the stored silver tables.

    Facts take their keys from the dimensions stored in this run.  Keys are a
    pure function of the data, so a rerun gives the same keys.
    """
    silver = stored_silver(spark, root, fmt)
    with staged_for_job(spark):  # the stored tables do not read the rows staged for key assignment
        built = StarSchema(silver=silver)
        dims = {name: store_table(spark, built.gold(name), root, "gold", name, fmt) for name in DIMENSIONS}
        from_stored = StarSchema(silver=silver, gold=dims)
        facts = {name: store_table(spark, from_stored.gold(name), root, "gold", name, fmt) for name in FACTS}
    return _counts(dims | facts)


def store_quality_report(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Run all checks over the stored silver and gold tables and store the report beside gold."""
    star = StarSchema(silver=stored_silver(spark, root, fmt), gold=stored_gold(spark, root, fmt))
    return store_table(spark, quality_report(star), root, "gold", "quality_report", fmt)


def warehouse_refresh(
    spark: SparkSession, manifest: Mapping[str, str], root: str, fmt: str = "parquet"
) -> DataFrame:
    """CSV exports -> bronze -> silver -> gold -> stored quality report.

    Returns (layer, table_name, row_count) for the 27 stored tables.  A failing
    check is recorded in the report; it neither stops the run nor rolls back a table.
    """
    bronze_counts = bronze_ingest(spark, manifest, root, fmt)
    bronze = _stored(spark, root, "bronze", RAW_TABLES, fmt)
    silver_counts = silver_refresh(spark, bronze, root, fmt)
    gold_counts = gold_refresh(spark, root, fmt)
    store_quality_report(spark, root, fmt)
    return reduce(
        DataFrame.unionByName,
        [
            bronze_counts.select(F.lit("bronze").alias("layer"), "table_name", "row_count"),
            silver_counts.select(F.lit("silver").alias("layer"), "table_name", "row_count"),
            gold_counts.select(F.lit("gold").alias("layer"), "table_name", "row_count"),
        ],
    )


def _count_sql(layer_names, layer: str | None = None) -> str:
    label = f"'{layer}' AS layer, " if layer else ""
    return "\nUNION ALL\n".join(f"SELECT {label}'{n}' AS table_name, count(*) AS row_count FROM {n}" for n in layer_names)


# Reference SQL (DuckDB): row counts of the tables each refresh stores.
SILVER_REFRESH_SQL = f"WITH {SILVER_CTES}\n" + _count_sql([SILVER_NAME[t] for t in RAW_TABLES])
GOLD_REFRESH_SQL = f"WITH {STAR_CTES}\n" + _count_sql(DIMENSIONS + FACTS)
WAREHOUSE_REFRESH_COUNTS_SQL = (
    f"WITH {STAR_CTES}\n"
    + _count_sql(RAW_TABLES, "bronze")
    + "\nUNION ALL\n"
    + _count_sql([SILVER_NAME[t] for t in RAW_TABLES], "silver")
    + "\nUNION ALL\n"
    + _count_sql(DIMENSIONS + FACTS, "gold")
)
