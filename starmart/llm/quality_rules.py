"""Quality rules as a ledger: each rule is evaluated once, and policies are applied to the stored outcomes.

The ledger holds a document's measurements and one bit for each rule that it fails. A policy is a set of
rules with a version; applying it, or finding what each of its rules removes alone, takes only bitwise
operations on the ledger, not another pass over the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import SEPARATOR, find_words, in_slices, mix, run_hashes, within_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclaimed")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = ~SEPARATOR & ((np.arange(256) & 0xC0) != 0x80)  # first bytes of the characters that words hold

# Rules by bit, as conditions that a bad document meets.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "exclamations": "100 * n_exclaimed > 20 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "long_words": "word_chars > 20 * n_words",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "exclamations", "repeated_lines", "long_words"),
}


def mask(policy: str) -> int:
    """The policy's rules as bits of the ledger."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def repeated_words(words, hashes: np.ndarray) -> np.ndarray:
    """For each text, the words that lie in three-word windows found twice or more in it."""
    at = np.flatnonzero(within_text(words, 3))
    names = run_hashes(hashes, 3)[at] ^ mix(words.owner()[at].astype(np.uint64))
    _, place, counts = np.unique(names, return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes) + 1, bool)
    for i in range(3):
        covered[at[counts[place] > 1] + i] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])


def line_counts(text: str) -> tuple[int, int]:
    """Lines with a word, and those of them that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\r\v\f")]
    return len(lines), len(lines) - len(set(lines))


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in in_slices(batches):
        words = find_words(rows["text"])
        texts = [x or "" for x in rows["text"].to_pylist()]
        bounds = np.cumsum([0, *(len(x.encode()) for x in texts)])
        by_text = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[words.data])])[bounds])
        lines = np.array([line_counts(x) for x in texts], np.int64).reshape(-1, 2)
        last = np.concatenate([[0], np.cumsum(words.data[words.ends - 1] == ord("!"))]) if len(words.ends) else [0]
        columns = {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "word_chars": by_text(LETTERS),
            "n_symbols": by_text(SYMBOLS),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": repeated_words(words, words.hashes()),
            "n_lines": lines[:, 0],
            "n_exclaimed": np.diff(np.asarray(last)[words.first]),
        }
        yield pa.RecordBatch.from_pydict(columns)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """Measure all documents and evaluate every rule once.

    Takes `doc_id` and `text` (null: no words); other columns are ignored. Returns doc_id, the measurements and
    `failed`, the bits of the failed rules, one row for each row.
    """
    schema = ", ".join(f"{x} long" for x in ("doc_id", *MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    measured = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, schema)
    return measured.withColumn("failed", failed)


def fails(policy: str) -> Column:
    """Whether a ledger row fails a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that no other rule of the policy removes."""
    own = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    rules = [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[policy]]
    counts = [
        F.struct(F.lit(rule).alias("rule"), F.count_if(own.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                 F.count_if(own == bit).alias("failed_alone"))
        for rule, bit in rules
    ]
    return ledger.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements and verdict of every document under the current policy."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    return ledger.select("doc_id", *MEASURES[:5], fails("base").alias("base_failed"), (~fails("v1")).alias("kept"), "failed")
