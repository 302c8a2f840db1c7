"""Stored tables: write a table's new version and register it in a layer namespace.

A layer (bronze, silver, gold) is a catalog database; each table is an external
table whose versions live under ``<root>/<layer>/<name>``.  A write replaces the
whole table, so a rerun is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.versions import write_version


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def _described(spark: SparkSession, qualified: str) -> dict[str, str]:
    return {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()}


def register_table(spark: SparkSession, layer: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Create namespace ``layer`` if absent and let table ``layer.name`` read ``path``.

    An external table of that name is pointed to the new files; its old files stay.  A managed table owns
    its files, so it is left alone and an error is raised.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
    qualified = f"`{layer}`.`{name}`"
    if spark.catalog.tableExists(f"{layer}.{name}"):
        if _described(spark, qualified).get("Type") == "MANAGED":
            raise ValueError(f"{layer}.{name} is a managed table of another job; choose another name or layer")
        if spark.table(qualified).schema == spark.read.format(fmt).load(path).schema:
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            spark.catalog.refreshTable(f"{layer}.{name}")
            return
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")  # external: only the entry goes
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt} LOCATION '{path}'")


def list_tables(spark: SparkSession, layer: str) -> DataFrame:
    """The tables registered in a layer, whichever job registered them; session views are left out."""
    return spark.sql(f"SHOW TABLES IN `{layer}`").where("not isTemporary").selectExpr("tableName AS table_name")


def store_table(
    spark: SparkSession, df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet"
) -> DataFrame:
    """Store a new version of ``layer.name`` under ``root``, register it, and return a reader of its rows."""
    version = write_version(df, table_path(root, layer, name), fmt)
    register_table(spark, layer, name, version, fmt)
    return spark.read.format(fmt).load(version)
