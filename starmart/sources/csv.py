"""CSV exports in and out.

Reading uses a declared schema by default (no inference pass).  ``multiline``
parses quoted fields that span lines.  Where a record of such a file begins
depends on all quotes before it, so its lines are staged and their quotes counted
before records are put together; it is only turned on for exports that need it
(review texts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.keys import stage

# Text form of timestamps in the exports (microseconds, no zone).
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _quoted_records(spark: SparkSession, uri: str) -> DataFrame:
    """The records of CSV files as (file, text, first), also those whose quoted fields span lines.

    A file is read in splits.  The lines at the start of a split that finish a
    record begun before it go to the split where that record began; then each
    split's lines are joined into records by themselves.  ``first`` marks a file's
    first record.
    """
    lines = spark.read.option("lineSep", "\n").text(uri).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"),
        "value",
    )
    lines = stage(lines, "csv-lines")
    odd = F.col("quotes") % 2 == 1
    # One row per split: whether it starts inside quotes, and the line that ends them.
    before = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy("file", "split").agg(F.sum("quotes").alias("quotes"), F.min(F.when(odd, F.col("line"))).alias("closing"))
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1)
    begins = ~F.col("inside") | F.col("closing").isNotNull()
    splits = splits.withColumn("origin", F.last(F.when(begins, F.col("split")), ignorenulls=True).over(before)).drop("quotes")
    carried = F.col("inside") & (F.col("closing").isNull() | (F.col("line") <= F.col("closing")))
    owned = lines.join(F.broadcast(splits), ["file", "split"]).select(
        "file", F.when(carried, F.col("origin")).otherwise(F.col("split")).alias("owner"), "split", "line", "quotes", "value"
    )
    earlier = Window.partitionBy("file", "owner").orderBy("split", "line")
    opens = F.coalesce(F.sum("quotes").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2 == 0
    numbered = owned.withColumn("opens", opens.cast("long"))
    numbered = numbered.withColumn("record", F.sum("opens").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    return numbered.groupBy("file", "owner", "record").agg(parts.alias("parts")).select(
        "file",
        F.regexp_replace(F.array_join("parts.value", "\n"), "\r\\z", "").alias("text"),
        ((F.col("owner") == 0) & (F.col("record") == 1)).alias("first"),
    )


def _multiline_scan(spark: SparkSession, uri: str, schema: StructType, options: dict[str, str]) -> DataFrame:
    """Parse the records of headered CSV files whose quoted fields may span lines."""
    options = options | {"multiLine": "true", "lineSep": "\n", "mode": "FAILFAST"}
    names = StructType([StructField(f"_{i}", StringType()) for i in range(len(schema))])
    header = F.from_csv(F.ltrim(F.col("text"), F.lit("\ufeff")), names.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " "), options)
    expected = F.lit(",".join(schema.names).lower())
    wrong = F.raise_error(F.concat(F.lit("The header does not name the declared columns: "), "file"))
    is_row = F.when(~F.col("first"), True).when(F.lower(F.concat_ws(",", *(header[n] for n in names.names))) == expected, False)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    records = _quoted_records(spark, uri).where(F.col("text") != "").where(is_row.otherwise(wrong))
    return records.select(F.from_csv("text", ddl, options).alias("row")).select("row.*")


def csv_scan(
    spark: SparkSession,
    uri: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read a headered CSV export.

    With ``schema`` the columns get the declared types; without it types are
    inferred from the data (an extra pass, and zip codes lose leading zeros).
    A record that does not fit the declared schema, such as half of one split at a
    line break inside quotes, stops the job instead of becoming a row of NULLs.
    Quotes inside quoted fields are doubled, as spreadsheet exporters write them;
    with ``multiline``, fields that hold a quote must be quoted.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    if multiline and schema is not None:
        return _multiline_scan(spark, uri, schema, options)
    reader = spark.read.options(**options).option("header", True).option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", False).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(uri)


def write_csv_export(df: DataFrame, path: str, timestamp_format: str = "yyyy-MM-dd HH:mm:ss.SSSSSS") -> None:
    """Write ``df`` as a headered CSV folder for :func:`csv_scan`.

    NULL becomes an empty unquoted field, and an empty string a quoted one, which
    :func:`csv_scan` reads back as NULL too; all other values come back exactly.
    Fields with commas, quotes or line breaks are quoted with inner quotes doubled.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("escapeQuotes", True)
        .option("emptyValue", '""')
        .option("nullValue", None)
        .option("timestampNTZFormat", timestamp_format)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
