"""Stored layers: a second run, or a run after a partial one, leaves the same tables."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starmart import queries as q
from starmart.operators.keys import surrogate_key
from starmart.plans import refresh
from starmart.schemas import DIMENSIONS, FACTS, RAW_SCHEMAS, RAW_TABLES
from starmart.sources.csv import write_csv_export
from starmart.session import staged_for_job
from starmart.sources.catalog import list_tables, register_table
from starmart.sources.tables import RawTables
from starmart.sources.versions import read_current, write_version
from tests.conftest import compare_with_sql, data_dir


def _sortable(row):
    return tuple((v is None, str(v)) for v in row)


def _snapshot(spark, root):
    out = {}
    for layer, names in (("silver", [f"silver_{t[4:]}" for t in RAW_TABLES]), ("gold", DIMENSIONS + FACTS)):
        for n in names:
            df = read_current(spark, f"{root}/{layer}/{n}")
            out[(layer, n)] = sorted((tuple(r) for r in df.collect()), key=_sortable)
    return out


def test_warehouse_refresh_is_idempotent_and_restartable(spark, scratch_dir):
    folder = data_dir("sf0.001")
    raw = RawTables(spark, folder)
    manifest = {}
    for name in RAW_TABLES:
        write_csv_export(raw[name].coalesce(1), os.path.join(scratch_dir, "exports", name))
        manifest[name] = os.path.join(scratch_dir, "exports", name)
    root = os.path.join(scratch_dir, "warehouse")
    counts = refresh.warehouse_refresh(spark, manifest, root)
    assert counts.count() == 27
    compare_with_sql(counts, folder, refresh.WAREHOUSE_REFRESH_COUNTS_SQL, "warehouse counts")
    first = _snapshot(spark, root)
    report = sorted(tuple(r) for r in read_current(spark, f"{root}/gold/quality_report").collect())
    # A stop part-way: silver rewritten from a truncated bronze, then a full rerun.
    refresh.silver_refresh(spark, {t: raw[t].limit(3) for t in RAW_TABLES}, root)
    refresh.warehouse_refresh(spark, manifest, root)
    assert _snapshot(spark, root) == first
    assert sorted(tuple(r) for r in read_current(spark, f"{root}/gold/quality_report").collect()) == report
    assert spark.table("gold.fact_order").count() == len(first[("gold", "fact_order")])
    assert read_current(spark, f"{root}/silver/quarantine_rejected_rows").where(F.col("source_table") == "raw_orders").count() > 0


def test_ingest_shares_out_one_large_review_export(spark, scratch_dir):
    # Made-up reviews whose texts span lines, exported as a single file of many splits.
    text = F.concat(F.lit('linha "'), F.col("id"), F.lit('"\n\nfim, '), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")))
    made = {"review_id": F.col("id").cast("string"), "review_comment_message": text}
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS["raw_reviews"]]
    reviews = spark.range(600).select(*columns)
    export, root = os.path.join(scratch_dir, "reviews"), os.path.join(scratch_dir, "warehouse")
    write_csv_export(reviews.coalesce(1), export)
    small = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        counts = refresh.bronze_ingest(spark, {"raw_reviews": export}, root).collect()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    stored = read_current(spark, f"{root}/bronze/raw_reviews")
    assert [tuple(r) for r in counts] == [("raw_reviews", 600)]
    assert stored.exceptAll(reviews).count() == reviews.exceptAll(stored).count() == 0
    assert stored.select(F.input_file_name()).distinct().count() > 1  # each task that had rows wrote a file


def test_silver_and_gold_refresh_can_run_at_once(spark):
    folder = data_dir("sf0.001")
    with ThreadPoolExecutor(2) as pool:
        silver, gold = (pool.submit(lambda f=f: f(spark, folder).collect()) for f in (q.silver_refresh, q.gold_refresh))
        silver, gold = silver.result(), gold.result()
    compare_with_sql(spark.createDataFrame(silver), folder, refresh.SILVER_REFRESH_SQL, "silver counts")
    compare_with_sql(spark.createDataFrame(gold), folder, refresh.GOLD_REFRESH_SQL, "gold counts")


def test_a_job_deletes_only_the_rows_it_staged(spark):
    rows = spark.range(50).withColumn("other", F.col("id") % 7)
    before = surrogate_key(rows, ["id"], "key")
    with staged_for_job(spark):
        inside = surrogate_key(rows, ["other"], "key")
        with ThreadPoolExecutor(1) as pool:
            elsewhere = pool.submit(surrogate_key, rows, ["id"], "key").result()
        files = inside.inputFiles()
    assert before.count() == elsewhere.count() == 50
    assert files and not any(os.path.exists(f.removeprefix("file://")) for f in files)


def test_managed_tables_are_never_replaced(spark, scratch_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS kept")
    spark.range(3).write.mode("overwrite").saveAsTable("kept.owned")
    path = write_version(spark.range(5), os.path.join(scratch_dir, "t"))
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "kept", "owned", path)
    assert spark.table("kept.owned").count() == 3
    register_table(spark, "kept", "pointed", path)
    register_table(spark, "kept", "pointed", write_version(spark.range(7), os.path.join(scratch_dir, "t")))
    assert spark.table("kept.pointed").count() == 7
    assert {r.table_name for r in list_tables(spark, "kept").collect()} == {"owned", "pointed"}


def test_an_unfinished_version_is_not_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    assert read_current(spark, path) is None
    write_version(spark.range(4), path)
    os.makedirs(os.path.join(path, "v-99999999999999999999-stopped"))
    assert read_current(spark, path).count() == 4
