"""Packing of tokenised documents into sequences of a fixed length, as a cutting-stock problem.

Documents are cut every `LENGTH` tokens, and what is left of each once more at half that length, because
items over half a sequence leave gaps that nothing fills. The length of an item is rounded up to a class of
`GRAIN` tokens, so the problem is as small as the histogram of classes, whatever the corpus. Column
generation solves it: a linear program chooses how often to use each pattern (a multiset of classes that fits
a sequence), and a knapsack over the program's prices finds the next pattern worth adding. Uses are rounded
down and the few remaining items are placed largest first. Every item has a rank within its class, which
names its sequence, so items are assigned without meeting in one place.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm.words import in_slices
from starmart.session import ensure_checkpoint_dir

LENGTH = 1024
GRAIN = 4
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]++")
WIDE_GAP = 100_000
PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part int, size int, place long, ids binary"
)


@cache
def load_encoding(ranks_file: str, split: str = SPLIT):
    """A byte-pair encoding from a file of ranks; the special token takes the first free id."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def encode(ranks_file: str, text: str) -> list[int]:
    """Token ids of a whole text.

    The splitting pattern's look-ahead fails on white space of about a million characters. Such a gap is one
    piece, but for its last character, which goes with what follows, so wide gaps are encoded by themselves.
    """
    encoding, ids, done = load_encoding(ranks_file), [], 0
    for gap in SPACES.finditer(text) if len(text) > WIDE_GAP else ():
        start, end = gap.span()
        if end - start > WIDE_GAP:
            end -= end < len(text) and not text.startswith(SPECIAL, end)
            ids += encoding.encode(text[done:start], allowed_special="all")
            ids += load_encoding(ranks_file, r"[\s\S]+").encode(text[start:end])
            done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes that fits a sequence (class i takes i + 1 grains)."""
    room = len(prices)
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        options = value[used - 1 :: -1][:used] + prices[:used]
        best = int(np.argmax(options))
        value[used] = value[used - 1]
        if options[best] > value[used - 1] + 1e-12:
            value[used], last[used] = options[best], best
    pattern, used = np.zeros(room, int), room
    while used > 0:
        if last[used] >= 0:
            pattern[last[used]] += 1
        used -= max(last[used], 0) + 1
    return value[room], pattern


def solve(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that the items of every class are placed exactly once."""
    held = np.flatnonzero(demand)
    room, m = len(demand), len(held)
    patterns = np.zeros((m, room), int)
    patterns[np.arange(m), held] = room // (held + 1)
    inverse = np.diag(1 / patterns[np.arange(m), held]) if m else np.zeros((0, 0))
    uses = inverse @ demand[held]
    for _ in range(20 * m):
        prices = np.zeros(room)
        prices[held] = inverse.sum(0)
        value, pattern = best_pattern(prices)
        if value <= 1 + 1e-7:
            break
        column = inverse @ pattern[held]
        ratios = np.where(column > 1e-9, uses / np.where(column > 1e-9, column, 1), np.inf)
        out = int(np.argmin(ratios))
        pivot = inverse[out] / column[out]
        uses = uses - column * ratios[out]
        uses[out] = ratios[out]
        inverse = inverse - np.outer(column, pivot)
        inverse[out] = pivot
        patterns[out] = pattern
    left, plan = demand.copy(), []
    for pattern, count in zip(patterns, np.floor(np.maximum(uses, 0) + 1e-9).astype(int), strict=True):
        most = int(min((left[i] // pattern[i] for i in np.flatnonzero(pattern)), default=0))
        if count := min(int(count), most):
            plan.append((pattern, count))
            left = left - count * pattern
    while left.any():  # fewer items than the patterns hold
        pattern, free = np.zeros(room, int), room
        for i in np.flatnonzero(left)[::-1]:
            pattern[i] = min(left[i], free // (i + 1))
            free -= pattern[i] * (i + 1)
        count = int(min(left[i] // pattern[i] for i in np.flatnonzero(pattern)))
        plan.append((pattern, count))
        left = left - count * pattern
    return plan


def slots(plan: list[tuple[np.ndarray, int]]) -> dict[int, np.ndarray]:
    """By class: rows of (first rank, items of the class in each sequence, first sequence), by first rank."""
    found: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for pattern, count in plan:
        for i in np.flatnonzero(pattern).tolist():
            found.setdefault(i, []).append((ranks[i], int(pattern[i]), sequence))
            ranks[i] += int(pattern[i]) * count
        sequence += count
    return {i: np.array(rows, np.int64) for i, rows in found.items()}


def cut_documents(docs: DataFrame, ranks_file: str, length: int, end_id: int, with_ids: bool) -> DataFrame:
    """Pieces of at most `length` tokens, each with its place among the pieces of its class in its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        seen: Counter = Counter()
        for rows in in_slices(batches):
            out = []
            for doc, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist(), strict=True):
                ids = np.array([*encode(ranks_file, text or ""), end_id], "<u4")
                whole = len(ids) // length * length
                starts = [*range(0, whole, length), *range(whole, len(ids), length // 2)]
                for start, end in zip(starts, [*starts[1:], len(ids)], strict=True):
                    piece = ids[start:end].tobytes()
                    size = -(-len(piece) // (4 * GRAIN)) - 1
                    content = piece if with_ids else None
                    out.append((doc, start, len(piece) // 4, zlib.crc32(piece), len(ids), part, size, seen[size], content))
                    seen[size] += 1
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out), PIECE_TYPES, strict=True)], PIECE_NAMES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE)


PIECE_NAMES = [x.split()[0] for x in PIECE.split(", ")]
PIECE_TYPES = [{"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]] for x in PIECE.split(", ")]


def pack_documents(
    docs: DataFrame, ranks_file: str, length: int = LENGTH, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens.

    Takes `doc_id` and `text` (null: empty); other columns are ignored. Each document is its tokens and
    `end_id`. Returns one row for each piece: doc_id, start and length within the document, ids_crc32,
    doc_tokens, sequence_id, offset within the sequence (pieces leave no gaps) and, with `with_ids`, its ids as
    little-endian 32-bit integers. `length` is a multiple of `GRAIN`. The file must be readable on every
    worker.
    """
    if length % GRAIN:
        raise ValueError(f"length must be a multiple of {GRAIN}")
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = cut_documents(docs, ranks_file, length, end_id, with_ids).checkpoint()
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n")).checkpoint()
    demand = np.zeros(length // GRAIN, np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():  # one row for each class
        demand[row["size"]] = row["n"]
    table = slots(solve(demand))
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("size", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            size, rank = rows["size"].to_numpy(), rows["rank"].to_numpy()
            sequence, slot = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for i in np.unique(size):
                own = size == i
                first, each, at = table[int(i)][np.searchsorted(table[int(i)][:, 0], rank[own], "right") - 1].T
                sequence[own], slot[own] = at + (rank[own] - first) // each, (rank[own] - first) % each
            names = [x for x in rows.schema.names if x not in ("rank", "size")]
            yield pa.RecordBatch.from_pydict(
                {x: rows[x] for x in names} | {"sequence_id": sequence, "slot": slot - 1000 * size.astype(np.int64)}
            )

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    ranked = pieces.join(earlier, ["size", "part"]).select(*kept, "size", (F.col("earlier") + F.col("place")).alias("rank"))
    types = dict(x.split() for x in PIECE.split(", "))
    schema = ", ".join(f"{x} {types[x]}" for x in kept) + ", sequence_id long, slot long"
    placed = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(placed), F.lit(0)).alias("offset")
    return ranked.mapInArrow(assign, schema).select(*kept[:5], "sequence_id", offset, *kept[5:])


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1,024 tokens."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks, with_ids=False)
