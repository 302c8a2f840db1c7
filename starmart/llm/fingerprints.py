"""Document fingerprints that tell how much two texts share, by invertible Bloom lookup sketches.

A text is a set of passages: paragraphs, cut further after words that a hash picks, so an edit changes only
the passages it touches. A sketch holds cells; each passage's digest is added to three of them. Subtracting
two sketches cancels what both texts hold. Peeling then recovers the rest: a cell with one digest left names
it, and taking it out of its other cells uncovers more. If some cells stay full, both texts are sketched
anew with four times as many cells. The recovered digests and the texts' sizes give the share in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.chunks import spread
from starmart.llm.words import SLICE_BYTES, find_words, mix

CELLS = 16
PLACES = 3
PASSAGE = 4
NO_ID = -(1 << 63)
RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct passage digests of each text, and the index of the text each belongs to."""
    words = find_words(pa.array(texts, pa.large_string()))
    n = len(words.starts)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, owner = words.hashes(), words.owner()
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    last = hashes % np.uint64(PASSAGE) == 0
    last[:-1] |= (breaks[words.starts[1:]] > breaks[words.starts[:-1]]) | (owner[1:] != owner[:-1])
    first = np.concatenate([[0], np.flatnonzero(last[:-1]) + 1])
    place = np.arange(n) - np.repeat(first, np.diff(np.append(first, n)))
    digests = mix(np.add.reduceat(mix(hashes + place.astype(np.uint64)), first))
    held = first_of_each(digests, owner[first])
    return digests[held], owner[first][held]


def cells_of(digests: np.ndarray, cells: int) -> np.ndarray:
    """The cells of each digest: one in each third of a sketch, so they never coincide."""
    part = cells // PLACES
    return np.stack([mix(digests + np.uint64(i + 1)) % np.uint64(part) + np.uint64(i * part) for i in range(PLACES)])


def places(digests: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    return (cells_of(digests, cells).astype(np.int64) + owner * cells).ravel()


def sketch(digests: np.ndarray, owner: np.ndarray, n: int, cells: int) -> list[np.ndarray]:
    """Cells of n sketches: how many digests each holds, and the sums of the digests and of their checks."""
    at = places(digests, owner, cells)
    out = [np.bincount(at, minlength=n * cells), np.zeros(n * cells, np.uint64), np.zeros(n * cells, np.uint64)]
    np.add.at(out[1], at, np.tile(digests, PLACES))
    np.add.at(out[2], at, np.tile(mix(digests), PLACES))
    return out


def first_of_each(digests: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One index for each distinct pair of text and digest."""
    return np.unique(digests ^ mix(owner.astype(np.uint64)), return_index=True)[1]


def peel(cells: list[np.ndarray], n: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of n subtracted sketches: how many digests only the first text has, and success."""
    count, digests, checks = cells
    only, look = np.zeros(n, np.int64), np.flatnonzero(np.abs(count) == 1)
    while len(look):
        look = look[np.abs(count[look]) == 1]
        sign = count[look]
        positive = sign > 0
        named = np.where(positive, digests[look], -digests[look])
        pure = np.flatnonzero(np.where(positive, checks[look], -checks[look]) == mix(named))
        pure = pure[first_of_each(named[pure], look[pure] // size)]
        owner, named, sign, taken = look[pure] // size, named[pure], sign[pure], digests[look[pure]]
        only += np.bincount(owner[sign > 0], minlength=n)
        taken_checks = checks[look[pure]]
        look = places(named, owner, size)  # only these cells can have become single
        np.subtract.at(count, look, np.tile(sign, PLACES))
        np.subtract.at(digests, look, np.tile(taken, PLACES))
        np.subtract.at(checks, look, np.tile(taken_checks, PLACES))
    return only, ((count == 0) & (digests == 0) & (checks == 0)).reshape(n, size).all(1)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n: int) -> np.ndarray:
    """The share of passages in common of n pairs of texts (1 for two texts without words)."""
    sizes = [np.bincount(owner, minlength=n) for _, owner in (a, b)]
    common, open_, cells = np.zeros(n), np.arange(n), CELLS * PLACES
    while len(open_):
        number = np.full(n, -1)
        number[open_] = np.arange(len(open_))
        sketches = []
        for digests, owner in (a, b):
            own = number[owner] >= 0
            sketches.append(sketch(digests[own], number[owner[own]], len(open_), cells))
        left, done = peel([x - y for x, y in zip(*sketches, strict=True)], len(open_), cells)
        common[open_[done]] = (sizes[0][open_] - left)[done]
        open_, cells = open_[~done], cells * 4
    total = sizes[0] + sizes[1] - common
    return np.where(total > 0, common / np.maximum(total, 1), 1.0)


def printed(held: tuple[np.ndarray, np.ndarray], n: int) -> list[str]:
    """The smallest sketches as text: each cell's count and digest sum."""
    count, digests, _ = sketch(*held, n, CELLS * PLACES)
    cells = np.rec.fromarrays([count.astype(">u2"), digests.astype(">u8")], dtype=[("n", ">u2"), ("d", ">u8")])
    data, size = cells.tobytes().hex(), 20 * CELLS * PLACES
    return [data[i : i + size] for i in range(0, n * size, size)]


def compare(ids: list[int | None], texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Fingerprint texts and their edited versions, whose second half is the start of the following text."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, following, strict=True)]
    n, own, changed = len(texts), passages(texts), passages(edited)
    columns = [
        ids,
        [len(x) for x in texts],
        [hashlib.sha256(x.encode()).hexdigest() for x in edited],
        printed(own, n),
        printed(changed, n),
        likeness(own, changed, n),
        likeness(own, passages(following), n),
    ]
    return pa.RecordBatch.from_pydict(dict(zip([x.split()[0] for x in RESULT.split(", ")], columns, strict=True)))


def with_following(docs: DataFrame) -> DataFrame:
    """Deal documents to ranges of ids, each ended by a copy of the next range's first document.

    Returns (bucket, borrowed, key, doc_id, text), partitioned by bucket and sorted; the last range ends with
    the very first document.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("key"), "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("at", F.col("key").cast("double"))
    bounds = docs.approxQuantile("at", [i / n for i in range(1, n)], 0.1 / n)
    splits = [-float("inf"), *sorted({*bounds, 0.0}), float("inf")]
    docs = Bucketizer(splits=splits, inputCol="at", outputCol="bucket").transform(docs).drop("at")
    before = F.lag("bucket").over(Window.orderBy("bucket"))  # one row for each range
    last = F.max("bucket").over(Window.partitionBy())
    heads = docs.groupBy("bucket").agg(F.min("key").alias("key"))
    heads = heads.select("key", F.coalesce(before, last).alias("bucket"))
    # One row for each range, so at most as many rows as shuffle partitions travel to all tasks.
    first = docs.drop("bucket").join(F.broadcast(heads), "key").groupBy("bucket", "key").agg(F.min("text").alias("text"))
    borrowed = first.select("bucket", F.lit(True).alias("borrowed"), "key", F.lit(None).cast("long").alias("doc_id"), "text")
    rows = docs.select("bucket", F.lit(False).alias("borrowed"), "key", "doc_id", "text").unionByName(borrowed)
    return spread(rows, "bucket").sortWithinPartitions("bucket", "borrowed", "key", "text")


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint all documents and an edited version of each, and compare them.

    Takes `doc_id` (integer) and `text` (null: empty); other columns are ignored. The edited version replaces
    the last half of a text by the start of the document with the next larger id (the last one's is the
    first). Returns doc_id, n_chars, edited_sha256, both fingerprints and the likeness (0 to 1) of the text to
    the edited text and to the next document, one row for each row. Rows without an id come first; rows with
    the same id are taken in the order of their texts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, held, last = [], 0, None
        for batch in batches:
            columns = [batch[x].to_pylist() for x in ("bucket", "borrowed", "doc_id", "text")]
            for bucket, borrowed, doc, text in zip(*columns, strict=True):
                if last and last[0] == bucket:
                    pairs.append((last[1], last[2], text))
                    held += len(last[2])
                last = None if borrowed else (bucket, doc, text)
                if held > SLICE_BYTES // 4:
                    yield compare(*map(list, zip(*pairs, strict=True)))
                    pairs, held = [], 0
        if pairs:
            yield compare(*map(list, zip(*pairs, strict=True)))

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return with_following(docs).drop("key").mapInArrow(run, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edited version and how alike they are."""
    return fingerprint_versions(spark.read.parquet(f"{folder}/documents.parquet"))
