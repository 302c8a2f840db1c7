"""Order feed jobs: a deduplicated order log and per-day order counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.cleaning import require_columns
from starmart.plans.silver import SILVER_CTES
from starmart.schemas import REQUIRED_COLUMNS
from starmart.streaming.sources import overwrite_sink, raw_stream, trigger_options


def start_order_log(
    spark: SparkSession,
    source: str,
    log_path: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append each distinct raw order row once to the Parquet order log at ``log_path``.

    Exact repeats are dropped by streaming deduplication on all eight columns
    (NULL equal to NULL); an earlier version of an order that differs in any
    column is a distinct row and is kept.  The file sink and the checkpoint
    make a restart continue without losing or repeating rows.  The
    deduplication state holds one entry per distinct row; on large feeds run
    it with the RocksDB state store provider.
    """
    rows = raw_stream(spark, "raw_orders", source, max_files_per_trigger, file_filter).dropDuplicates()
    return (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now, interval))
        .start(log_path)
    )


def read_order_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.parquet(log_path)


def start_daily_orders(
    spark: SparkSession,
    source: str,
    sink_root: str,
    checkpoint_root: str,
    *,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> list[StreamingQuery]:
    """Maintain per purchase date the distinct clean orders and the kept rows.

    Two queries share the source: one counts kept rows per date, the other
    deduplicates (date, order_id) and counts per date.  Both keep every date in
    state (one small row per calendar day), so a row weeks late still updates
    its date, and each trigger rewrites the whole small result, which makes a
    replayed trigger harmless.
    """
    kept = require_columns(raw_stream(spark, "raw_orders", source, max_files_per_trigger, file_filter), REQUIRED_COLUMNS["raw_orders"])
    dated = kept.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    rows = dated.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("rows"))
    orders = dated.dropDuplicates(["purchase_date", "order_id"]).groupBy("purchase_date").agg(
        F.count(F.lit(1)).alias("orders")
    )
    started = []
    for name, frame in (("rows", rows), ("orders", orders)):
        started.append(
            frame.writeStream.outputMode("complete")
            .foreachBatch(overwrite_sink(f"{sink_root}/{name}"))
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .trigger(**trigger_options(available_now, interval))
            .start()
        )
    return started


def read_daily_orders(spark: SparkSession, sink_root: str) -> DataFrame:
    """Join the two per-date results: purchase_date, orders, rows."""
    rows = spark.read.parquet(f"{sink_root}/rows")
    orders = spark.read.parquet(f"{sink_root}/orders")
    return orders.join(rows, "purchase_date").select("purchase_date", "orders", "rows")


# Reference SQL (DuckDB) for the final results once the whole feed has arrived.
ORDER_LOG_SQL = "SELECT DISTINCT * FROM raw_orders"
DAILY_ORDERS_SQL = f"""
WITH {SILVER_CTES}
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(DISTINCT order_id) AS orders, count(*) AS rows
FROM silver_orders GROUP BY 1
"""
