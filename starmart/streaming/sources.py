"""Streaming sources: raw export files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.schemas import RAW_SCHEMAS


def raw_stream(
    spark: SparkSession,
    table: str,
    source: str,
    max_files_per_trigger: int | None = None,
    file_filter: str | None = None,
) -> DataFrame:
    """Stream the Parquet files of raw table ``table`` landing in folder ``source``.

    ``file_filter`` is a glob on file names, for folders shared by several feeds.
    Each new file is read once; progress is kept in the consuming query's checkpoint.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(source)


def table_files(root: str, table: str) -> str:
    """The source of the raw table stored under ``root``, be it one Parquet file or a folder of them.

    A stream takes a plain path for a folder; a pattern may also name a single file.
    """
    return f"{root.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an available-now trigger to finish, re-raising its failure."""
    query.awaitTermination()
    return query


def trigger_options(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def overwrite_sink(path: str):
    """A foreachBatch writer that replaces the Parquet result at ``path`` with each batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write
