"""Shared fixtures: a local Spark session, the test-data folders and a DuckDB comparer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starmart.schemas import RAW_TABLES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="starmart-test-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("starmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="starmart-run-")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 3))
    if hasattr(v, "item"):
        v = v.item()
    return (1, v)


def _rows_spark(df):
    return [tuple(r) for r in df.collect()]


def _rows_duck(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26]
    return a == b


def assert_same_rows(spark_rows, duck_rows, label=""):
    assert len(spark_rows) == len(duck_rows), f"{label}: {len(spark_rows)} rows vs {len(duck_rows)} expected"
    def key(row):
        return tuple(_norm(v) for v in row)

    left = sorted(spark_rows, key=key)
    right = sorted(duck_rows, key=key)
    for a, b in zip(left, right):
        assert len(a) == len(b), f"{label}: width {len(a)} vs {len(b)}"
        assert all(_close(x, y) for x, y in zip(a, b)), f"{label}: {a} != {b}"


def compare_with_sql(df, folder: str, sql: str, label: str = ""):
    con = duck_for(folder)
    assert_same_rows(_rows_spark(df), _rows_duck(con, sql), label)
