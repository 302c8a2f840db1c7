"""Words of whole texts as flat numpy arrays: the shared first step of the text operators.

A word is a maximal run of bytes other than space and the control characters 9 to 13. Texts are
handled in slices of a few megabytes, so a task's memory does not grow with the batches Spark sends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of the splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of some texts: byte bounds in `data`, and each text's range in the word list."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # word index at which each text begins, then the number of words

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, read eight at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        masks = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)
        at, left = self.starts, self.ends - self.starts
        out = left.astype(np.uint64)
        rows = np.arange(len(at))
        while len(rows):
            out[rows] = mix(out[rows] * np.uint64(0x9E3779B97F4A7C15) ^ (eight[at] & masks[np.minimum(left, 8)]))
            longer = left > 8
            rows, at, left = rows[longer], at[longer] + 8, left[longer] - 8
        return out


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts (null: no words) into words; `lower` turns A-Z into a-z first."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None else np.zeros(0, np.uint8)
    data, bounds = LOWER[data] if lower else data, bounds - bounds[0]
    inside = ~SEPARATOR[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    begins[edges] = inside[edges]  # a word never crosses from one text into the next
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one piece stay near SLICE_BYTES (or are one text)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def run_hashes(hashes: np.ndarray, length: int, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of each run of `length` consecutive words, by its first word, whatever text they are in."""
    n = max(0, len(hashes) - length + 1)
    total = hashes[:n].copy()
    for i in range(1, length):
        total *= np.uint64(base)
        total += hashes[i : i + n]
    return mix(total)


def within_text(words: Words, length: int) -> np.ndarray:
    """Which runs of `length` words, by first word, lie in one text."""
    room = np.repeat(words.first[1:], words.counts) - np.arange(len(words.starts))
    return room[: max(0, len(room) - length + 1)] >= length
