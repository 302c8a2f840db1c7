"""Surrogate keys and ordered running totals equal their single-task definitions."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from starmart.operators.keys import ordered_running_total, surrogate_key

SCHEMA = StructType(
    [StructField("k", StringType()), StructField("n", IntegerType()), StructField("v", DoubleType())]
)
ROWS = [
    ("b", 1, 1.0),
    ("a", 2, 2.0),
    (None, 3, 3.0),
    ("a", None, 4.0),
    ("a", 2, 2.0),  # exact repeat
    ("c", 1, None),
    (None, None, None),
    ("é", 5, 5.0),  # non-ASCII sorts after ASCII by code point
    ("Z", 6, 6.0),  # upper case sorts before lower case
]


def _reference(df, order, key):
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return sorted(tuple(r) for r in df.select(F.row_number().over(w).alias(key), *df.columns).collect())


@pytest.mark.parametrize("buckets", [None, 1, 3, 50])
def test_surrogate_key_equals_global_row_number(spark, buckets):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(tuple(r) for r in surrogate_key(df, ["k"], "key", num_buckets=buckets).collect())
    assert got == _reference(df, ["k", "n", "v"], "key")


def test_surrogate_key_on_empty_input(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert surrogate_key(df, ["k"], "key").collect() == []


def test_surrogate_key_all_equal_keys_spread_over_buckets(spark):
    rows = [("hot", i % 7, float(i)) for i in range(500)]
    df = spark.createDataFrame(rows, SCHEMA)
    keyed = surrogate_key(df, ["k"], "key", num_buckets=8)
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 501))
    assert sorted(tuple(r) for r in keyed.collect()) == _reference(df, ["k", "n", "v"], "key")


def test_surrogate_key_can_order_on_a_dropped_column(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    keyed = surrogate_key(df, ["n"], "key", output=["k", "v"])
    assert keyed.columns == ["key", "k", "v"]
    ref = [(r[0], r[2], r[3]) for r in _reference(df.select("n", "k", "v"), ["n", "k", "v"], "key")]
    assert sorted(tuple(r) for r in keyed.collect()) == sorted(ref)


@pytest.mark.parametrize("buckets", [None, 2, 40])
def test_ordered_running_total_matches_pandas(spark, buckets):
    rows = [(f"s{i:03d}", i % 5, float((i * 37) % 11)) for i in range(120)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = ordered_running_total(
        df, [F.col("v").desc(), F.col("k").asc()], "v", position="pos", running="run", num_buckets=buckets
    ).toPandas()
    ref = pd.DataFrame(rows, columns=["k", "n", "v"]).sort_values(["v", "k"], ascending=[False, True])
    ref["pos"] = range(1, len(ref) + 1)
    ref["run"] = ref["v"].cumsum()
    merged = out.merge(ref, on="k", suffixes=("", "_ref"))
    assert len(merged) == len(rows)
    assert (merged["pos"] == merged["pos_ref"]).all()
    assert ((merged["run"] - merged["run_ref"]).abs() < 1e-9).all()


def test_dense_rank_within_matches_window_with_a_hot_group(spark):
    from starmart.operators.keys import dense_rank_within

    # Made-up groups: one holds most rows, values repeat (ties), one group is NULL.
    rows = [("hot", float(i % 50)) for i in range(900)] + [("cold", float(i % 3)) for i in range(30)]
    rows += [(None, 1.0), (None, 1.0), ("solo", 7.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted((r.g or "", r.v, r.rk) for r in dense_rank_within(df, "g", "v", "rk", num_buckets=6).collect())
    w = Window.partitionBy("g").orderBy(F.col("v").desc())
    ref = sorted((r.g or "", r.v, r.rk) for r in df.select("g", "v", F.dense_rank().over(w).alias("rk")).collect())
    assert got == ref


def test_identical_rows_spread_over_buckets(spark):
    # Made-up table where one row is copied many times: the copies must not all share a bucket.
    from starmart.operators import keys

    rows = [("same", 1, 1.0)] * 3000 + [(f"k{i}", i, float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    staged = keys._bucketed(df, [F.col("k").asc_nulls_first(), F.col("n").asc_nulls_first(), F.col("v").asc_nulls_first()], 8)
    per_bucket = staged.where(F.col("k") == "same").groupBy(keys._BUCKET).count().collect()
    assert len(per_bucket) > 1
    keyed = surrogate_key(df, ["k"], "key", num_buckets=8)
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 3301))
    assert sorted(tuple(r) for r in keyed.collect()) == _reference(df, ["k", "n", "v"], "key")



def test_salt_does_not_depend_on_row_order_inside_input_partitions(spark):
    # A task run again after an executor is lost may read its shuffle input in
    # another order; each row must get the same salt, or a rerun would split a
    # run of equal rows differently from the range bounds already chosen.
    # Made-up rows: copies of one row mixed with distinct rows, in 8 input
    # slices, once in order and once shuffled inside each slice.
    import random
    from collections import Counter

    from starmart.operators import keys

    chunks = [[("same", 1, 1.0)] * 30 + [(f"k{p}_{i}", i, float(i)) for i in range(10)] for p in range(8)]
    shuffled = [random.Random(p).sample(chunk, len(chunk)) for p, chunk in enumerate(chunks)]
    order = [F.col("k").asc_nulls_first(), F.col("n").asc_nulls_first(), F.col("v").asc_nulls_first()]

    def salted_rows(slices):
        rows = [row for chunk in slices for row in chunk]
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, len(slices)), SCHEMA)
        return Counter(tuple(r) for r in keys._salted(df, order).collect())

    first = salted_rows(chunks)
    assert len({salt for k, _, _, salt in first if k == "same"}) == 240
    assert salted_rows(shuffled) == first
