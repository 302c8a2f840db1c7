"""Incremental maintenance: order-state upserts and an incrementally refreshed item fact.

Without a transactional table format, a merge is expressed as a DataFrame
(stored rows plus new rows, reduced by key) that is written as the table's new
version.  Incremental
inputs are stored under a ``batch`` partition, and a batch is written with
dynamic partition overwrite, so replaying a batch after a failure replaces it
instead of adding it twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.plans.facts import fact_order_item_rows, key_order_items
from starmart.plans.silver import silver_order_items, silver_orders
from starmart.schemas import RAW_SCHEMAS
from starmart.session import staged_for_job
from starmart.sources.versions import read_current, write_version

ORDER_COLUMNS = RAW_SCHEMAS["raw_orders"].fieldNames()
PROGRESS_COLUMNS = ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")
TIMELINE_COLUMNS = ("order_purchase_timestamp",) + PROGRESS_COLUMNS + ("order_estimated_delivery_date",)


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def version_rank(df: DataFrame):
    """A struct whose minimum picks the most advanced version of an order.

    Fields, compared in order: progress missing (0 before 1), progress negated
    (latest first), number of present timeline columns negated (most first),
    status (code-point order), then every column so that the pick is total.
    """
    progress = F.greatest(*[F.col(c) for c in PROGRESS_COLUMNS])
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, progress)
    present = sum(F.col(c).isNotNull().cast("int") for c in TIMELINE_COLUMNS)
    return F.struct(
        progress.isNull().cast("int").alias("k0"),
        (-micros).alias("k1"),
        (-present).alias("k2"),
        F.col("order_status").alias("k3"),
        *[F.col(c).alias(c) for c in ORDER_COLUMNS],
    )


def merge_order_versions(rows: DataFrame) -> DataFrame:
    """Reduce clean order rows to the most advanced version per order_id.

    A grouped ``min`` over :func:`version_rank` is associative and runs partial
    aggregation in every task, so an order with very many versions costs one
    row per task before the shuffle, and batches merge in any order.
    """
    best = rows.groupBy("order_id").agg(F.min(version_rank(rows)).alias("__v"))
    return best.select(*[F.col(f"__v.{c}").alias(c) for c in ORDER_COLUMNS])


def upsert_orders(spark: SparkSession, batch: DataFrame, table_path: str, *, replace: bool = False) -> DataFrame:
    """Merge a batch of raw order rows into the current-state order table at ``table_path``.

    With ``replace`` the table is started afresh from this batch.  The merged table is a new version, so a
    stop part-way keeps the earlier one.
    """
    incoming = silver_orders(batch)
    current = None if replace else read_current(spark, table_path)
    rows = incoming if current is None else current.unionByName(incoming)
    return spark.read.parquet(write_version(merge_order_versions(rows), table_path))


def _write_batch(df: DataFrame, path: str, batch: str) -> None:
    (
        df.withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(path)
    )


class IncrementalItemFact:
    """The order item fact kept up to date batch by batch under ``root``.

    Stored: the clean orders and items seen so far (partitioned by batch), the unkeyed fact rows, and the
    published keyed fact.  A batch rebuilds the rows of the orders that it names, from all batches, and keeps the
    others; then the fact is renumbered so its keys stay gap-free and equal to a full rebuild.  Any batch can be
    replayed at any time, also after a stop part-way.
    """

    def __init__(self, spark: SparkSession, root: str, dim_customer: DataFrame, dim_product: DataFrame, dim_seller: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.dims = (dim_customer, dim_product, dim_seller)

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_order_item"

    def _path(self, name: str) -> str:
        return f"{self.root}/_incremental/{name}"

    def _stored(self, name: str, new: DataFrame) -> DataFrame:
        """All batches stored under a name, with the columns of ``new`` and ``batch``; no rows if there are none."""
        schema = StructType([*new.schema.fields, StructField("batch", StringType())])
        if not _exists(self.spark, self._path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(name))

    def apply(self, batch: str, raw_orders: DataFrame, raw_order_items: DataFrame) -> DataFrame:
        """Merge one batch of raw orders and items, publish the renumbered fact, and return it."""
        new = {"orders": silver_orders(raw_orders), "items": silver_order_items(raw_order_items)}
        stored = {name: self._stored(name, rows) for name, rows in new.items()}
        replaced = [rows.where(F.col("batch") == batch) for rows in stored.values()]
        touched = [rows.select("order_id") for rows in (*new.values(), *replaced)]
        touched = reduce(DataFrame.union, touched).distinct()
        orders, items = (
            stored[name].where(F.col("batch") != batch).drop("batch").unionByName(rows).join(touched, "order_id", "left_semi")
            for name, rows in new.items()
        )
        rows = fact_order_item_rows(orders, items, *self.dims)
        earlier = read_current(self.spark, self._path("rows"))
        if earlier is not None:
            rows = earlier.join(touched, "order_id", "left_anti").unionByName(rows)
        rows = self.spark.read.parquet(write_version(rows, self._path("rows")))
        for name, clean in new.items():
            _write_batch(clean, self._path(name), batch)
        with staged_for_job(self.spark):
            return self.spark.read.parquet(write_version(key_order_items(rows), self.fact_path))
