"""Session-level helpers: where lineage cuts and stored tables go.

Both locations come from the session so that a cluster's shared storage is used:
``spark.checkpoint.dir`` for checkpoints and ``spark.sql.warehouse.dir`` for
tables.  A checkpoint folder is only chosen here when the session names none.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse location, the default home of stored layers."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one only when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


# The staging folders of the job that runs in this thread, if it cleans up after itself.
_STAGED: ContextVar[list[str] | None] = ContextVar("staged", default=None)


def note_staged(path: str) -> None:
    """Record a staging folder with the job that made it."""
    made = _STAGED.get()
    if made is not None:
        made.append(path)


@contextmanager
def staged_for_job(spark: SparkSession) -> Iterator[None]:
    """Delete the staging folders made inside the block when it ends.

    For jobs whose results are stored by then.  Each job has its own list, so folders of other jobs, and of
    tables built outside the block, stay.
    """
    made: list[str] = []
    token = _STAGED.set(made)
    try:
        yield
    finally:
        _STAGED.reset(token)
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
