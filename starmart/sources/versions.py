"""Stored tables as complete versions: readers never see a table that is being written.

A table is a folder of versions. Each write makes a new one, and the newest version that was written to its
end is the table. A job that stops part-way leaves the earlier version in place, and a reader that has
started keeps the version it began with. Old versions stay until an operator removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "v-"


def _complete_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of the versions that were written to their end, newest first."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    complete = lambda name: fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}/_SUCCESS"))
    return [f"{path}/{name}" for name in names if name.startswith(PREFIX) and complete(name)]


def current_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, or None if none was ever written to its end."""
    return next(iter(_complete_versions(spark, path)), None)


def earlier_versions(spark: SparkSession, path: str) -> list[str]:
    """The folders of complete versions that a newer one has replaced."""
    return _complete_versions(spark, path)[1:]


def read_current(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table stored at ``path``, or None if nothing is stored yet."""
    version = current_version(spark, path)
    return None if version is None else spark.read.format(fmt).load(version)


def write_version(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Store ``df`` as the new version of the table at ``path`` and return the version's folder."""
    version = f"{path.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).save(version)
    return version
