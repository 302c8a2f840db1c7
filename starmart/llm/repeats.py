"""Removal of long passages that repeat across documents.

Every run of `WINDOW` words that also starts in a document with a smaller id is cut out. Comparing all
windows would shuffle a key for each word of the corpus, so recompression first finds where repeats can
be: rounds of pair naming turn the words of a text into symbols. Two symbols merge when the left one's
name falls in one half of all names and the right one's in the other; names are hashes of what they
stand for, so all tasks agree on them without a shared dictionary. Whether a word's neighbours merge
depends on few words around it, so equal passages carry equal symbols but for their edges. A window is
known by its interior symbol with the smallest name, taken with the words next to it. Only windows
whose symbol some other chunk of documents holds too are then verified, by 96 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chunks import QUESTION, QUESTION_COLUMNS, chunked, key_ranges, look_up, ranged, unpack, with_answers
from starmart.llm.words import Words, find_words, mix, run_hashes, within_text

WINDOW = 13
NO_ID = np.iinfo(np.int64).max
WITNESS = np.dtype([("id", "<i8"), ("check", "<u4")])
RESULT = "doc_id long, n_words long, n_removed long, kept_text string"


def name_pairs(names: np.ndarray, first: np.ndarray, level: int) -> np.ndarray:
    """One round: which symbols merge with their right neighbour (never across texts)."""
    side = (mix(names + np.uint64(level)) & np.uint64(1)).astype(bool)
    joins = np.zeros(len(names), bool)
    joins[:-1] = ~side[:-1] & side[1:]
    inner = first[(first > 0) & (first < len(names))]
    joins[inner - 1] = False
    return joins


def recompress(words: Words, hashes: np.ndarray, levels: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Symbols after some rounds of pair naming: their names and the word each starts at.

    A run of equal words is never paired within itself; its symbols share one name, so it counts once
    wherever distinct names are gathered.
    """
    names, starts, first = hashes, np.arange(len(hashes)), words.first
    for level in range(1, levels + 1):
        joins = name_pairs(names, first, level)
        heads = np.ones(len(names), bool)
        heads[1:] = ~joins[:-1]
        pairs = np.flatnonzero(joins)
        merged = names.copy()
        merged[pairs] = mix(names[pairs] * np.uint64(0x9E3779B97F4A7C15) + names[pairs + 1])
        first = np.r_[0, np.cumsum(heads)][first]
        names, starts = merged[heads], starts[heads]
    return names, starts


def anchors(words: Words, hashes: np.ndarray) -> np.ndarray:
    """For each window, by first word, the name of its chosen interior symbol with three words each side.

    Two rounds look at most three words to either side, so words 3 to 9 of a window have the same symbols
    in all its copies; a symbol has at most four words, so one of these seven starts a symbol.
    """
    names, starts = recompress(words, hashes)
    rank = np.full(len(hashes), np.iinfo(np.uint64).max)
    rank[starts] = names
    n = len(hashes) - WINDOW + 1
    best, at = rank[3 : 3 + n].copy(), np.arange(3, 3 + n)
    for i in range(4, 10):
        smaller = rank[i : i + n] < best
        best[smaller] = rank[i : i + n][smaller]
        at[smaller] = np.flatnonzero(smaller) + i
    return run_hashes(hashes, 7)[at - 3]


class Windows:
    """The windows of one chunk, with the smallest document id that holds each."""

    def __init__(self, rows: pa.RecordBatch):
        self.ids = pc.fill_null(rows["doc_id"], NO_ID).to_numpy(zero_copy_only=False)
        self.words = find_words(rows["text"])
        hashes = self.words.hashes()
        self.whole = np.flatnonzero(within_text(self.words, WINDOW))
        self.names = run_hashes(hashes, WINDOW)[self.whole]
        self.checks = (run_hashes(hashes, WINDOW, 0xD6E8FEB86659FD93)[self.whole] >> np.uint64(32)).astype(np.uint32)
        self.anchors = anchors(self.words, hashes)[self.whole] if len(self.whole) else self.names
        self.owners = self.ids[self.words.owner()[self.whole]]

    def distinct(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted distinct windows, their witnesses, and the place of each chosen window among them."""
        names, place = np.unique(self.names[chosen], return_inverse=True)
        witness = np.empty(len(names), WITNESS)
        smallest = np.full(len(names), NO_ID)
        np.minimum.at(smallest, place, self.owners[chosen])
        witness["id"] = smallest
        witness["check"][place] = self.checks[chosen]
        return names, witness, place

    def shared(self, answers: np.ndarray) -> np.ndarray:
        """The windows whose anchor another chunk holds too."""
        return answers[np.searchsorted(np.unique(self.anchors), self.anchors)].astype(bool)


def held_elsewhere(keys: np.ndarray, _: np.ndarray) -> np.ndarray:
    """1 for keys that more than one chunk asks about (a chunk asks once about each)."""
    _, place, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts[place] > 1).astype(np.uint8)


def held_earlier(keys: np.ndarray, witness: np.ndarray) -> np.ndarray:
    """1 for windows that another chunk holds in a document with a smaller id."""
    order = np.lexsort((witness["id"], witness["check"], keys))
    k, c, ids = keys[order], witness["check"][order], witness["id"][order]
    new = np.r_[True, (k[1:] != k[:-1]) | (c[1:] != c[:-1])]
    smallest = ids[np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.empty(len(keys), np.uint8)
    out[order] = smallest < ids
    return out


def cut_passages(rows: pa.RecordBatch, answers: np.ndarray) -> pa.Table:
    """The chunk's documents without the words of repeated windows."""
    windows = Windows(rows)
    asked = len(np.unique(windows.anchors))
    shared = windows.shared(answers[:asked])
    _, _, place = windows.distinct(shared)
    repeated = np.zeros(len(windows.whole), bool)
    repeated[shared] = answers[asked:][place].astype(bool)
    _, witness, place = windows.distinct(np.ones(len(repeated), bool))
    repeated |= witness["id"][place] < windows.owners
    repeated &= windows.owners != NO_ID
    words, at = windows.words, windows.whole[repeated]
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + WINDOW, -1)
    keep = np.cumsum(edges[:-1]) == 0
    removed = words.counts - np.add.reduceat(np.r_[keep, 0], words.first)[:-1] * (words.counts > 0)
    texts = []
    for i, text in enumerate(rows["text"].to_pylist()):
        own = (text or "").encode().split()
        if removed[i]:
            own = compress(own, keep[words.first[i] : words.first[i + 1]].tolist())
        texts.append(b" ".join(own).decode())
    columns = {"doc_id": rows["doc_id"], "n_words": words.counts, "n_removed": removed, "kept_text": texts}
    return pa.table(columns)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut from each document the word runs that also start in a document with a smaller id.

    Takes `doc_id` (integer) and `text`; other columns are ignored. Returns (doc_id, n_words, n_removed,
    kept_text), one row for each row; kept words are joined by one space. A null text counts as empty. A row
    without an id neither loses words nor takes them from others; rows that share an id leave each other
    alone. Windows are judged on the input, not on what is left.
    """
    ranges = key_ranges(docs.sparkSession)
    chunks = chunked(docs.select(F.col("doc_id").cast("long"), "text"))

    def ask_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, rows in zip(batch["chunk"].to_pylist(), batch["rows"], strict=True):
                names = np.unique(Windows(unpack(rows.as_py())).anchors)
                yield from ranged(names, np.zeros(len(names), np.uint8), ranges, chunk)

    def ask_windows(chunk: int, rows: pa.RecordBatch, answers: np.ndarray) -> pa.Table:
        windows = Windows(rows)
        names, witness, _ = windows.distinct(windows.shared(answers))
        return pa.Table.from_batches(ranged(names, witness, ranges, chunk), QUESTION_COLUMNS)

    def cut(_: int, rows: pa.RecordBatch, answers: np.ndarray) -> pa.Table:
        return cut_passages(rows, answers)

    flag = np.dtype("u1")
    shared = look_up(chunks.mapInArrow(ask_anchors, QUESTION), flag, held_elsewhere).checkpoint()
    asked = with_answers(chunks, shared, flag, ask_windows, QUESTION)
    earlier = look_up(asked, WITNESS, held_earlier).withColumn("bucket", F.col("bucket") + ranges)
    return with_answers(chunks, shared.unionByName(earlier), flag, cut, RESULT)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of each document, as word counts and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
