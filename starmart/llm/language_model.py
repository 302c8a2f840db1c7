"""Language-model scores of documents, from n-gram counts of the documents chosen for training.

Each chunk of documents looks up its distinct words and word pairs, by key range. Word counts are exact.
Counts of word pairs are read from a log-frequency Bloom filter: a pair seen c times is stored at levels 1 to
1 + floor(log2 c), and its count is read back by probing one level after the other until one is missing.
The filter has one segment for each key range. The task that builds a segment gives it room for every level of
every pair and answers what is asked about them, so no worker ever holds the whole filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chunks import (
    QUESTION, chunked, gathered, key_ranges, look_up, ranged, spread, unpack, with_answers,
)
from starmart.llm.words import find_words, mix

PROBES = 3
BITS_PER_ENTRY = 20
PAIR_WEIGHT = 0.3
END = np.uint64(0x5851F42D4C957F2D)
COUNT = np.dtype("<u4")
TOTAL = np.dtype("<u8")
SCORES = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
)


def tokens_of(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Name every token of a chunk (each text's lower-cased words, then the end), and count them by text."""
    words = find_words(rows["text"], lower=True)
    return np.insert(words.hashes(), words.first[1:], END), words.counts + 1


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Name each token together with the one before it; a text follows an end."""
    before = np.concatenate([[END], tokens[:-1]])
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens)


def training(rows: pa.RecordBatch, sizes: np.ndarray) -> np.ndarray:
    held_out = pc.fill_null(rows["held_out"], False).to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, sizes)


def sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, their total counts, and the place of each key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(TOTAL)
    return distinct, totals, place


def positions(keys: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    """Where in its segment an entry sets, or is looked for at, its bit number `probe`."""
    salt = np.uint64((level * PROBES + probe + 1) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)
    return mix(keys.astype(np.uint64) + salt) & np.uint64(bits - 1)


def build_segment(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bits of one key range, as many as its entries need."""
    levels = np.frexp(counts.astype(float))[1]
    held = np.zeros(1 << (int(levels.sum()) * BITS_PER_ENTRY).bit_length(), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        chosen = keys[levels >= level]
        for probe in range(PROBES):
            held[positions(chosen, level, probe, len(held))] = True
    return held


def levels_held(held: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The highest level that each key reaches in a segment, 0 for pairs that are not held."""
    out, rows, level = np.zeros(len(keys), np.uint8), np.arange(len(keys)), 1
    while len(rows):
        for probe in range(PROBES):
            rows = rows[held[positions(keys[rows], level, probe, len(held))]]
        out[rows] = level
        level += 1
    return out


def counts_at(levels: np.ndarray) -> np.ndarray:
    """Estimated counts: the middle of each level."""
    return np.where(levels > 1, 0.75 * np.exp2(levels.astype(float)), levels)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score all documents by a model of those that are not held out.

    Takes `doc_id` (integer), `text` (null: empty) and `held_out` (null: used for training); other columns are
    ignored. Returns one row for each row: `n_tokens` (words and the end), `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 probability by word counts plus one) and `score` (log10
    probability when each word also depends on the one before it). Without training documents no token is
    known and every token has probability 1.
    """
    ranges = key_ranges(docs.sparkSession)
    chunks = chunked(docs.select(F.col("doc_id").cast("long"), "text", "held_out"))

    def ask(batches: Iterator[pa.RecordBatch], pairs: bool = False) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"], strict=True):
                rows = unpack(rows.as_py())
                tokens, sizes = tokens_of(rows)
                keys, counts, _ = sums(pairs_of(tokens) if pairs else tokens, training(rows, sizes))
                yield from ranged(keys, counts.astype(COUNT), ranges, chunk, short=pairs)

    def total(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        _, totals, place = sums(keys, counts)
        return totals[place]

    def level(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        pairs, totals, place = sums(keys, counts)
        return levels_held(build_segment(pairs, totals), pairs)[place]

    def extent(group: pa.Table) -> pa.Table:
        totals = sums(*gathered(group, COUNT)[:2])[1]
        return pa.table({"tokens": [int(totals.sum())], "distinct": [int((totals > 0).sum())]})

    asked = spread(chunks.mapInArrow(ask, QUESTION), "bucket")
    sizes = asked.groupBy("bucket").applyInArrow(extent, "tokens long, distinct long")
    n, v = (x or 0 for x in sizes.agg(F.sum("tokens"), F.sum("distinct")).first())
    levels = look_up(chunks.mapInArrow(lambda x: ask(x, pairs=True), QUESTION), COUNT, level, np.uint32)
    answers = look_up(asked, COUNT, total).union(levels.withColumn("bucket", F.col("bucket") + ranges))

    def score(_: int, rows: pa.RecordBatch, told: np.ndarray) -> pa.Table:
        tokens, sizes = tokens_of(rows)
        words, place = np.unique(tokens, return_inverse=True)
        counts, levels = np.split(told, [len(words) * TOTAL.itemsize])
        counts = counts.view(TOTAL)
        count = counts[place].astype(float)
        base = (count + 1) / (n + v + 1)
        before = np.concatenate([[counts[np.searchsorted(words, END)]], count[:-1]])
        pairs = counts_at(levels)[np.unique(pairs_of(tokens), return_inverse=True)[1]]
        held = np.minimum(pairs, np.minimum(before, count))
        mixed = PAIR_WEIGHT * held / np.maximum(before, 1) + (1 - PAIR_WEIGHT * (before > 0)) * base
        first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        columns = {
            "doc_id": rows["doc_id"],
            "held_out": pc.fill_null(rows["held_out"], False),
            "n_tokens": sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
            "train_tokens": np.full(len(sizes), n),
            "base_score": np.add.reduceat(np.log10(base), first),
            "score": np.add.reduceat(np.log10(mixed), first),
        }
        return pa.table(columns)

    return with_answers(chunks, answers, np.uint8, score, SCORES)


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that has not seen one seventh of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(docs.select("doc_id", "text", held_out.alias("held_out")))
