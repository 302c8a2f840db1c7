"""Exports whose files differ in column order and hold damaged records."""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.csv import CSV_TIMESTAMP_FORMAT
from starmart.sources.versions import read_current, write_version

DAMAGED = "damaged_record"


def header_of(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in a file's first line; nothing else of the file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream = path.getFileSystem(conf).open(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(
        jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
    )
    try:
        line = reader.readLine()
    finally:
        reader.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), []))


def _scan(spark: SparkSession, files: list[str], header: tuple[str, ...], schema: StructType) -> DataFrame:
    """Read files that share one header; ``damaged_record`` holds the text of records that do not fit it."""
    missing = [name for name in schema.fieldNames() if name not in header]
    if missing:
        raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
    known = {name: header.index(name) for name in schema.fieldNames()}
    fields = [
        StructField(name, schema[name].dataType) if known.get(name) == place else StructField(f"__extra_{place}", StringType())
        for place, name in enumerate(header)
    ]
    rows = (
        spark.read.schema(StructType([*fields, StructField(DAMAGED, StringType())]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", DAMAGED)
        .option("columnPruning", False)  # a record's fields are only counted when all of them are read
        .csv(files)
    )
    return rows.select(*schema.fieldNames(), DAMAGED, F.col("_metadata.file_path").alias("file"))


def load_exports(spark: SparkSession, uri: str, schema: StructType, path: str) -> tuple[DataFrame, DataFrame]:
    """Load the headered CSV files under ``uri``; return the sound rows and the damaged records.

    Columns are matched by name, file by file, and columns that ``schema`` does not name are dropped.  A record is
    damaged if it has more or fewer fields than its file's header, or a field that does not fit its column's type.
    Damaged records come with their ``file`` and original text.  Both kinds are stored at ``path`` by one write, so
    each record is in exactly one of them.  Files with the same header are read together.  A file without one of the
    columns stops the load; files without any line, and empty lines, hold no record.
    """
    same_header = defaultdict(list)
    for file in spark.read.text(uri).inputFiles():
        same_header[header_of(spark, file)].append(file)
    same_header.pop((), None)
    if not same_header:
        return spark.createDataFrame([], schema), spark.createDataFrame([], f"file string, {DAMAGED} string")
    scans = [_scan(spark, files, header, schema) for header, files in same_header.items()]
    write_version(reduce(DataFrame.unionByName, scans), path)
    stored = read_current(spark, path)
    return (
        stored.where(F.col(DAMAGED).isNull()).select(schema.fieldNames()),
        stored.where(F.col(DAMAGED).isNotNull()).select("file", DAMAGED),
    )
