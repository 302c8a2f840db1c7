"""Review feed: one alert per low-score review."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.plans.silver import SILVER_CTES, silver_reviews
from starmart.streaming.sources import raw_stream, trigger_options

LOW_SCORES = (1, 2)


def start_low_score_alerts(
    spark: SparkSession,
    reviews_source: str,
    read_orders: Callable[[SparkSession], DataFrame],
    sink: str,
    checkpoint: str,
    *,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append one alert per distinct clean review scored 1 or 2, with the order's customer.

    Exact repeats alert once (streaming deduplication on the whole review row);
    the customer is the smallest customer_id of the clean order rows, NULL if
    the order is unknown.  ``read_orders`` returns the clean orders and is called
    for each batch, so orders that arrive after the stream has started are known
    too.  A batch that is repeated after a stop replaces its own folder, so each
    alert is stored once.
    """
    reviews = silver_reviews(raw_stream(spark, "raw_reviews", reviews_source, max_files_per_trigger, file_filter))
    low = reviews.where(F.col("review_score").isin(*LOW_SCORES)).dropDuplicates()

    def write(batch: DataFrame, batch_id: int) -> None:
        customers = read_orders(batch.sparkSession).groupBy("order_id").agg(F.min("customer_id").alias("customer_id"))
        alerts = batch.join(customers, "order_id", "left").select(
            "review_id", "order_id", "review_score", "review_creation_date", "customer_id"
        )
        alerts.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return (
        low.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(available_now, interval))
        .start()
    )


def read_low_score_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).drop("batch")


# Reference SQL (DuckDB) for the final alerts once the whole feed has arrived.
LOW_SCORE_ALERTS_SQL = f"""
WITH {SILVER_CTES},
c AS (SELECT order_id, min(customer_id) AS customer_id FROM silver_orders GROUP BY order_id)
SELECT r.review_id, r.order_id, r.review_score, r.review_creation_date, c.customer_id
FROM (SELECT DISTINCT * FROM silver_reviews WHERE review_score IN (1, 2)) r
LEFT JOIN c ON r.order_id = c.order_id
"""
