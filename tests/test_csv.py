"""CSV exports: declared versus inferred types, quoted line breaks and doubled quotes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starmart.schemas import RAW_SCHEMAS
from starmart.sources.csv import csv_scan, write_csv_export
from starmart.sources.tables import RawTables
from tests.conftest import data_dir

# Made-up export rows: a zip with a leading zero, an empty field, a quoted
# multi-line comment with CR-LF and doubled quotes, and a blank-only text.
SELLERS_CSV = 'seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,sao paulo,SP\ns2,,,\n'
REVIEWS_CSV = (
    "review_id,order_id,review_score,review_comment_title,review_comment_message,"
    "review_creation_date,review_answer_timestamp\n"
    'r1,o1,5,,"linha um\r\nlinha ""dois"", fim",2022-01-01 00:00:00,2022-01-02 10:11:12\n'
    'r2,o2,1,"  ","   ",2022-01-03 00:00:00,\n'
)


def _write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_declared_schema_keeps_types_and_inference_drops_leading_zero(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sellers.csv")
    _write(path, SELLERS_CSV)
    declared = csv_scan(spark, path, RAW_SCHEMAS["raw_sellers"]).collect()
    assert declared[0].seller_zip_code_prefix == 1037
    assert declared[1].seller_city is None and declared[1].seller_zip_code_prefix is None
    inferred = csv_scan(spark, path).schema
    assert inferred["seller_zip_code_prefix"].dataType.typeName() == "integer"


def test_multiline_quoted_review_is_one_record(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    _write(path, REVIEWS_CSV)
    rows = csv_scan(spark, path, RAW_SCHEMAS["raw_reviews"], multiline=True).orderBy("review_id").collect()
    assert len(rows) == 2
    assert rows[0].review_comment_message == 'linha um\r\nlinha "dois", fim'
    assert rows[0].review_score == 5
    assert rows[1].review_comment_message == "   "
    assert rows[1].review_answer_timestamp is None


def test_record_split_at_a_line_break_stops_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "sellers.csv")
    _write(path, SELLERS_CSV + 's3,2000,"sao\npaulo",SP\n')
    with pytest.raises(Exception, match="MALFORMED"):
        csv_scan(spark, path, RAW_SCHEMAS["raw_sellers"]).collect()
    assert csv_scan(spark, path, RAW_SCHEMAS["raw_sellers"], multiline=True).count() == 3


def test_export_round_trip_is_exact(spark, scratch_dir):
    raw = RawTables(spark, data_dir("odd"))
    for name in ("raw_reviews", "raw_orders", "raw_customers"):
        out = os.path.join(scratch_dir, name)
        write_csv_export(raw[name].coalesce(1), out)
        back = csv_scan(spark, out, RAW_SCHEMAS[name], multiline=True)
        assert back.count() == raw[name].count()
        assert back.exceptAll(raw[name]).count() == 0
        assert raw[name].exceptAll(back).count() == 0


def test_a_multiline_file_is_read_in_splits(spark, scratch_dir):
    # Made-up reviews: texts with line breaks and quotes, one of them longer than several splits.
    texts = [f'linha {i}\n"dois", \r\n\n{"x" * (i % 90)}\n' for i in range(400)] + ["linha\n" * 3000, 'fim "\n"']
    rows = "".join('r{},o,5,,"{}",2022-01-01 00:00:00,\n'.format(i, t.replace('"', '""')) for i, t in enumerate(texts))
    path = os.path.join(scratch_dir, "reviews.csv")
    _write(path, REVIEWS_CSV.split("\n")[0] + "\n" + rows)
    small = {
        "spark.sql.files.maxPartitionBytes": "4096",
        "spark.sql.files.openCostInBytes": "4096",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        read = csv_scan(spark, path, RAW_SCHEMAS["raw_reviews"], multiline=True)
        found = {r.review_id: r.review_comment_message for r in read.collect()}
        tasks = read.select(F.spark_partition_id()).distinct().count()
    finally:
        for key, value in old.items():
            spark.conf.set(key, value)
    assert found == {f"r{i}": t for i, t in enumerate(texts)}
    assert tasks > 1


def test_a_multiline_file_with_other_columns_stops_the_read(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reviews.csv")
    _write(path, REVIEWS_CSV.replace("review_score", "stars", 1))
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, path, RAW_SCHEMAS["raw_reviews"], multiline=True).collect()
