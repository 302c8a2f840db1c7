"""Documents in chunks of a few megabytes, and lookups in tables that are spread over the cluster.

A chunk can ask about its distinct keys (words, windows, ...). The questions travel as packed arrays,
grouped by key range, so one shuffle row carries hundreds of keys and a key that a third of all
documents hold is sent once a chunk. Answers return in the order in which the chunk sorts its keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from starmart.llm.words import in_slices
from starmart.session import ensure_checkpoint_dir

QUESTION = "bucket int, chunk long, keys binary, told binary"
QUESTION_COLUMNS = pa.schema(
    {"bucket": pa.int32(), "chunk": pa.int64(), "keys": pa.binary(), "told": pa.binary()}
)


def pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=1))
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_next_batch()


def chunked(docs: DataFrame) -> DataFrame:
    """Pack documents (with a `text` column) into (chunk, rows), kept in the checkpoint folder.

    The stored chunks give every later step the same grouping, also after executors are lost.
    """

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for i, piece in enumerate(in_slices(batches)):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([task + i], pa.int64()), "rows": [pack(piece)]})

    ensure_checkpoint_dir(docs.sparkSession)
    return docs.mapInArrow(to_chunks, "chunk long, rows binary").checkpoint()


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Deal rows out by a key to all shuffle partitions: packed rows hold far more work than their bytes tell."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def key_ranges(spark: SparkSession) -> int:
    """How many ranges the 64-bit keys are dealt to: a few for each shuffle partition."""
    return 1 << (4 * int(spark.conf.get("spark.sql.shuffle.partitions"))).bit_length()


def ranged(
    keys: np.ndarray, told: np.ndarray, ranges: int, chunk: int = 0, short: bool = False
) -> Iterator[pa.RecordBatch]:
    """Sorted distinct keys and what is told about each, as one row for each key range.

    `short` sends only the 32 bits of each key that follow those of its range.
    """
    width = np.uint64(65 - ranges.bit_length())
    cuts = np.searchsorted(keys >> width, np.arange(ranges + 1, dtype=np.uint64))
    if short:
        keys = (keys >> (width - np.uint64(32))).astype(np.uint32)
    full = np.flatnonzero(np.diff(cuts))
    if len(full):
        parts = [slice(cuts[i], cuts[i + 1]) for i in full]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(full.astype(np.int32)),
                pa.array(np.full(len(full), chunk)),
                pa.array([keys[p].tobytes() for p in parts], pa.binary()),
                pa.array([told[p].tobytes() for p in parts], pa.binary()),
            ],
            schema=QUESTION_COLUMNS,
        )


def gathered(
    group: pa.Table, kind: np.dtype, key: type = np.uint64
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys of a range, what was told about each, and the number of keys in each question."""
    keys = [np.frombuffer(x, key) for x in group["keys"].to_pylist()]
    told = [np.frombuffer(x, kind) for x in group["told"].to_pylist()]
    return np.concatenate(keys), np.concatenate(told), np.array([len(x) for x in keys])


def look_up(
    questions: DataFrame,
    kind: np.dtype,
    resolve: Callable[[np.ndarray, np.ndarray], np.ndarray],
    key: type = np.uint64,
) -> DataFrame:
    """Answer questions: `resolve` gets all keys of a range with what was told, and answers each of them.

    `key` is the type of the keys sent: 32 bits for short ones.
    """

    def answer(group: pa.Table) -> pa.Table:
        keys, told, sizes = gathered(group, kind, key)
        parts = np.split(resolve(keys, told), np.cumsum(sizes)[:-1])
        return pa.table(
            {"chunk": group["chunk"], "bucket": group["bucket"], "answer": [x.tobytes() for x in parts]}
        )

    return spread(questions, "bucket").groupBy("bucket").applyInArrow(answer, "chunk long, bucket int, answer binary")


def with_answers(
    chunks: DataFrame,
    answers: DataFrame,
    kind: np.dtype,
    use: Callable[[int, pa.RecordBatch, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Bring each chunk together with its answers, in the order of its sorted distinct keys."""

    def both(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        told = b"".join(answers.sort_by("bucket")["answer"].to_pylist())
        return use(chunk["chunk"][0].as_py(), unpack(chunk["rows"][0].as_py()), np.frombuffer(told, kind))

    asked, told = spread(chunks, "chunk").groupBy("chunk"), spread(answers, "chunk").groupBy("chunk")
    return asked.cogroup(told).applyInArrow(both, schema)
