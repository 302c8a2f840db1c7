"""Token counts of whole documents.

A tokenizer needs memory in proportion to its text, so texts over `CHUNK` characters are encoded in
overlapping chunks. Two neighbouring chunks are spliced inside their overlap, at a place where both give the
same tokens at the same offsets for a stretch that holds several words. If there is none, the overlap is
widened, up to the rest of the text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import in_slices

CHUNK = 65_536
OVERLAP = 256
AGREED = 12
BATCH = 64
LIMIT = 2048
BEYOND = re.compile("[\u0300-\U0010ffff]")


@cache
def load_tokenizer(path: str):
    """A tokenizer for this worker process, on one thread: Spark already keeps all cores busy."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@cache
def load_bare_tokenizer(path: str):
    """The tokenizer without its normaliser, if that only composes and lower-cases characters, else None.

    Python does both several times faster. Such a normaliser also evens out white space, which makes no
    difference to a tokenizer that drops all of it.
    """
    from tokenizers import Tokenizer

    config = json.loads(load_tokenizer(path).to_str())
    steps = [x["type"] for x in (config["normalizer"] or {}).get("normalizers", [])]
    splits = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if steps != ["NFC", "Replace", "Lowercase"] or splits[0].get("behavior") != "Removed":
        return None
    return Tokenizer.from_str(json.dumps(config | {"normalizer": None, "truncation": None, "padding": None}))


def count_short(path: str, texts: list[str]) -> list[int]:
    """Tokens of each text.

    Python lower-cases only texts below U+0300: they are composed already, and both lower-case them alike. All
    others, and texts that may hold a special token's string, keep the full normaliser.
    """
    tokenizer, bare = load_tokenizer(path), load_bare_tokenizer(path)
    special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
    counts = [0] * len(texts)
    groups: tuple[list, list] = ([], [])
    for i, text in enumerate(texts):
        plain = None if bare is None or not text.isascii() and BEYOND.search(text) else text.lower()
        simple = plain is not None and not any(token in plain for token in special)
        groups[simple].append((i, plain if simple else text))
    for encoder, group in zip((tokenizer, bare), groups, strict=True):
        if group:
            for (i, _), found in zip(group, encoder.encode_batch_fast([x for _, x in group], add_special_tokens=False), strict=True):
                counts[i] = len(found)
    return counts


def splice_point(left: np.ndarray, right: np.ndarray, text: str) -> tuple[int, int] | None:
    """Where two encodings, as (start, end, id) rows, can be joined: (tokens of the left, of the right to skip).

    The middle of a stretch of `AGREED` equal tokens, if a white-space character precedes the token there: what
    a tokenizer does after one depends on no more text than such a stretch holds.
    """
    _, at_left, at_right = np.intersect1d(left[:, 0], right[:, 0], return_indices=True)
    for i, j in zip(at_left.tolist(), at_right.tolist(), strict=True):
        a, b = left[i - AGREED : i + AGREED] if i >= AGREED else (), right[j - AGREED : j + AGREED] if j >= AGREED else ()
        start = int(left[i, 0])
        if len(a) == 2 * AGREED and np.array_equal(a, b) and (text[start - 1].isspace() or text[start].isspace()):
            return i, j
    return None


def count_long(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoded in overlapping chunks."""

    def encoded(start: int, stop: int) -> np.ndarray:
        found = tokenizer.encode(text[start:stop], add_special_tokens=False)
        rows = np.array([(a, b, i) for (a, b), i in zip(found.offsets, found.ids, strict=True)], np.int64).reshape(-1, 3)
        return rows + [start, start, 0]

    total, start, skip, wide = 0, 0, 0, overlap
    left = encoded(0, chunk)
    stop = chunk
    while stop < len(text):
        start = max(0, stop - wide)
        after = min(len(text), start + max(chunk, 2 * wide))
        right = encoded(start, after)
        point = splice_point(left, right, text)
        if point and point[0] >= skip:
            total += point[0] - skip
            left, skip, stop, wide = right, point[1], after, overlap
        elif start == 0 or after == len(text) and wide >= chunk:
            return len(tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            wide *= 2
    return total + len(left) - skip


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT) -> DataFrame:
    """Count each text's tokens, without begin, end or other added tokens.

    Takes `doc_id` and `text` (null: empty); other columns are ignored. Returns (doc_id, n_bytes, n_tokens,
    over_limit), one row for each row. Strings of special tokens inside a text count as the tokenizer reads
    them by default. The file must be readable at the same path on every worker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for rows in in_slices(batches):
            texts = [x or "" for x in rows["text"].to_pylist()]
            counts = np.zeros(len(texts), np.int64)
            short = [i for i, x in enumerate(texts) if len(x) <= CHUNK]
            for at in range(0, len(short), BATCH):
                part = short[at : at + BATCH]
                counts[part] = count_short(tokenizer_file, [texts[i] for i in part])
            for i in set(range(len(texts))) - set(short):
                counts[i] = count_long(tokenizer, texts[i])
            sizes = [len(x.encode()) for x in texts]
            columns = {"doc_id": rows["doc_id"], "n_bytes": sizes, "n_tokens": counts, "over_limit": counts > limit}
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, by the lower-casing word tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
