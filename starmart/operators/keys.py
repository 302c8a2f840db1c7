"""Gap-free surrogate keys in a global sort order, computed in parallel.

A plain ``row_number()`` over an unpartitioned window moves every row through
one task.  Instead the rows are range-partitioned on the full sort order (so a
hot leading key spreads over several buckets when other columns differ), sorted
inside each bucket, and the position inside the bucket is read off
``monotonically_increasing_id``.  The bucketed rows are staged as Parquet in the
session's reliable checkpoint folder before counting: range bounds come from a
sample, so re-evaluating the plan could bucket rows differently, and the staged
copy also survives executor loss and serves later reads column-pruned.  Per-bucket counts (one row per
bucket, so bounded by the partition count, not the data) give running offsets, which are folded into the
plan as a constant array indexed by bucket; the key is offset + position, and every later read of the
keyed table is a plain scan and projection.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.scalar import nulls_first
from starmart.session import ensure_checkpoint_dir, note_staged

_BUCKET = "__sk_bucket"
_POS = "__sk_pos"
_SALT = "__sk_salt"


def staging_path(spark, purpose: str) -> str:
    """A new folder under the session's reliable checkpoint folder for one staged table."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/starmart-staging/{purpose}-{uuid.uuid4().hex}"
    note_staged(path)
    return path


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the reliable checkpoint folder and read it back.

    Cuts the lineage so every later use sees exactly the same rows (floating-point
    sums, for instance, can differ between two evaluations of one plan).
    """
    spark = df.sparkSession
    path = staging_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _salted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Append a salt that orders rows equal in every ordering column.

    Such rows are interchangeable, and the salt spreads a long run of them over
    buckets.  It is the row's position after a local sort on the ordering
    columns, so it depends only on which rows an input partition holds, not on
    the order they arrive in: a map task run again after an executor is lost
    gives every row the same salt and sends the same rows to each bucket.  (A
    random salt would let a rerun split a run of equal rows differently from the
    range bounds already fixed, duplicating or losing copies.)
    """
    return df.sortWithinPartitions(*order).withColumn(_SALT, F.monotonically_increasing_id())


def _bucketed(df: DataFrame, order: Sequence[Column], num_buckets: int | None) -> DataFrame:
    """Range-partition on ``order``, sort each bucket, tag bucket and position, and stage as Parquet.

    The staged copy fixes the bucketing (range bounds come from a sample, so a
    re-evaluation could differ), survives executor loss, and lets later reads
    prune columns: a dimension lookup reads only its key columns.
    """
    spark = df.sparkSession
    part_id = F.spark_partition_id()
    salted = _salted(df, order)
    order = list(order) + [F.col(_SALT)]
    ranged = salted.repartitionByRange(num_buckets, *order) if num_buckets else salted.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn(_BUCKET, part_id)
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(part_id.cast("long"), 33))
        .drop(_SALT)
    )
    path = staging_path(spark, "keys")
    tagged.write.parquet(path)
    return spark.read.schema(tagged.schema).parquet(path)


def _constant_array(values: list, element_type: str) -> Column:
    """A constant array column; one string literal that Catalyst folds once, however many values."""
    return F.split(F.lit(",".join(values)), ",").cast(f"array<{element_type}>")


def _bucket_offsets(staged: DataFrame, value: str | None = None) -> tuple[Column, Column | None]:
    """Rows (and ``value`` totals) of all earlier buckets, as columns looked up by the row's bucket.

    One row per bucket comes back to the driver, bounded by the number of
    range partitions; the running sums are fixed into the plan as constants.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    value_type = None
    if value is not None:
        total = F.sum(value)
        value_type = staged.select(total).schema[0].dataType.simpleString()
        aggs.append(total.alias("__v"))
    per_bucket = staged.groupBy(_BUCKET).agg(*aggs).collect()
    size = max((r[_BUCKET] for r in per_bucket), default=-1) + 1
    counts, sums = [0] * size, [0] * size
    for r in per_bucket:
        counts[r[_BUCKET]] = r["__n"]
        if value is not None and r["__v"] is not None:
            sums[r[_BUCKET]] = r["__v"]
    row_offsets, value_offsets, rows_before, value_before = [], [], 0, 0
    for n, v in zip(counts, sums):
        row_offsets.append(str(rows_before))
        value_offsets.append(repr(value_before) if isinstance(value_before, float) else str(value_before))
        rows_before += n
        value_before += v
    if size == 0:
        # No rows to number: the offsets are never read.
        zero = F.lit(0).cast("bigint")
        return zero, (None if value is None else zero.cast(value_type))
    index = F.col(_BUCKET) + 1
    rows_col = F.element_at(_constant_array(row_offsets, "bigint"), index)
    if value is None:
        return rows_col, None
    return rows_col, F.element_at(_constant_array(value_offsets, value_type), index)


def surrogate_key(
    df: DataFrame,
    order_by: Sequence[str],
    key: str,
    *,
    output: Sequence[str] | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Prepend ``key`` = 1..N in ascending, NULL-first order of ``order_by``.

    Ties are broken by the remaining ``output`` columns in order; rows still tied
    are identical, so which of them gets which key does not matter.  ``order_by``
    may name columns that are not in ``output`` (they order rows but are dropped).
    """
    output = list(output if output is not None else df.columns)
    order_cols = list(order_by) + [c for c in output if c not in order_by]
    staged = _bucketed(df.select(*dict.fromkeys(order_cols + output)), nulls_first(order_cols), num_buckets)
    offset, _ = _bucket_offsets(staged)
    return staged.select((offset + F.col(_POS) + 1).cast("long").alias(key), *output)


def ordered_running_total(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    *,
    position: str = "position",
    running: str = "running_total",
    num_buckets: int | None = None,
) -> DataFrame:
    """Append the 1-based ``position`` in ``order`` and the running sum of ``value`` up to each row.

    ``order`` must be a total order (end it with a unique column) for the result
    to be deterministic.  Works like :func:`surrogate_key`: bucket totals become
    constant offsets, and the running sum inside a bucket is a window over one
    bucket, so no task sees more than its range of the data.
    """
    staged = _bucketed(df, list(order), num_buckets)
    offset, value_offset = _bucket_offsets(staged, value)
    inside = Window.partitionBy(_BUCKET).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    return staged.select(
        *df.columns,
        (offset + F.col(_POS) + 1).cast("long").alias(position),
        (value_offset + F.sum(value).over(inside)).alias(running),
    )


def dense_rank_within(
    df: DataFrame, group: str, value: str, rank: str, *, descending: bool = True, num_buckets: int | None = None
) -> DataFrame:
    """Append ``rank``: 1 + number of distinct larger (or smaller) ``value`` in the row's ``group``.

    Distinct (group, value) pairs are numbered in one global range-bucketed
    order of (group, value); a pair's rank is its position minus the position of
    its group's first pair, plus one.  No group is sorted inside a single task,
    however many rows it holds.  ``df`` should be staged (see :func:`stage`) when
    ``value`` is a floating-point aggregate, so the pairs and the rows agree.
    """
    pairs = df.select(group, value).distinct().withColumn("__one", F.lit(1))
    val = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_first()
    numbered = ordered_running_total(
        pairs, [F.col(group).asc_nulls_first(), val], "__one", position="__p", running="__r", num_buckets=num_buckets
    )
    firsts = numbered.groupBy(group).agg(F.min("__p").alias("__p0")).withColumnRenamed(group, "__g")
    ranks = numbered.join(firsts, F.col(group).eqNullSafe(F.col("__g"))).select(
        F.col(group).alias("__rg"), F.col(value).alias("__rv"), (F.col("__p") - F.col("__p0") + 1).cast("int").alias(rank)
    )
    cond = F.col(group).eqNullSafe(F.col("__rg")) & F.col(value).eqNullSafe(F.col("__rv"))
    return df.join(ranks, cond).drop("__rg", "__rv")
