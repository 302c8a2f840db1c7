"""Order item feed: item revenue per hour of purchase."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.cleaning import keep_valid
from starmart.plans.silver import SILVER_CTES, silver_order_items
from starmart.streaming.sources import overwrite_sink, raw_stream, trigger_options


def start_hourly_item_revenue(
    spark: SparkSession,
    items_source: str,
    read_orders: Callable[[SparkSession], DataFrame],
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Keep, per one-hour window of purchase time, the valid items and their revenue.

    Streamed items are cleaned like the silver layer and added up by order.
    Every order's totals stay in state and meet the clean orders at each batch
    of items, so an item whose order arrives later counts from the next batch
    on (each repeated order row counts again).  ``read_orders`` returns the
    clean orders and is called for each batch.  Each batch rewrites the small
    result.  The state holds one entry per order; on large feeds run it with the
    RocksDB state store provider.
    """
    items = keep_valid(silver_order_items(raw_stream(spark, "raw_order_items", items_source, max_files_per_trigger, file_filter)))
    totals = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    replace = overwrite_sink(sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        orders = read_orders(batch.sparkSession).select("order_id", "order_purchase_timestamp")
        hourly = batch.join(orders, "order_id").groupBy(F.window("order_purchase_timestamp", "1 hour").alias("w")).agg(
            F.sum("items").alias("items"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
        )
        replace(hourly.select(F.col("w.start").alias("window_start"), "items", "revenue"), batch_id)

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_hourly_item_revenue(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)


# Reference SQL (DuckDB) for the final result once the whole feed has arrived.
HOURLY_ITEM_REVENUE_SQL = f"""
WITH {SILVER_CTES}
SELECT date_trunc('hour', o.order_purchase_timestamp) AS window_start, count(*) AS items,
       coalesce(sum(i.price), 0.0) AS revenue
FROM silver_order_items i JOIN silver_orders o ON i.order_id = o.order_id
WHERE i.flag_valid = 'valid'
GROUP BY 1
"""
