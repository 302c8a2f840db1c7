"""Raw table access.

Raw exports live as one Parquet dataset per table under a root folder.  They are
read with the declared schema, so column order and types are fixed and Catalyst
can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_SCHEMAS, RAW_TABLES


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as Parquet under ``root``."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy mapping from raw table name to DataFrame for one root folder.

    Each table is read at most once per instance, so one query plan that uses
    a table twice shares the same relation (and Spark can reuse its exchange).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.root, name)
        return self._cache[name]

    def names(self) -> tuple[str, ...]:
        return RAW_TABLES

    def __getattr__(self, attr: str) -> DataFrame:
        key = "raw_" + attr
        if key in RAW_SCHEMAS:
            return self[key]
        raise AttributeError(attr)
