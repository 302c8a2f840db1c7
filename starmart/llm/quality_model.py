"""Quality scores of documents by a small convolutional network over bytes.

A text is read in overlapping chunks that cover all of it. Learned filters slide over the embedded bytes of a
chunk, and each keeps its highest response. The mean and the maximum of these over all chunks are combined
into one probability. The network is written in numpy and fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.words import in_slices

SAMPLE = 600
CHUNK, OVERLAP = 512, 64
STEP = 4
DEPTH, FILTERS = 6, 24
BLOCK = 256
EPOCHS, BATCH, RATE = 8, 24, 0.01


def chunks_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The chunks of all texts as rows of bytes (zero after the end), and each text's first row."""
    data = [np.frombuffer((x or "").encode(), np.uint8) for x in texts]
    sizes = np.array([len(x) for x in data], np.int64)
    counts = np.maximum(1, -(-(sizes - OVERLAP) // (CHUNK - OVERLAP)))
    first = np.concatenate([[0], np.cumsum(counts)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], counts)
    within = place * (CHUNK - OVERLAP)
    begin = np.repeat(np.cumsum(sizes) - sizes, counts) + within
    flat = np.concatenate([*data, np.zeros(CHUNK, np.uint8)])
    at = begin[:, None] + np.arange(CHUNK)
    inside = within[:, None] + np.arange(CHUNK) < np.repeat(sizes, counts)[:, None]
    return np.where(inside, flat[np.minimum(at, len(flat) - 1)], 0), first


@dataclass
class Network:
    """Embedding of bytes, filters of two steps' width, and the weights that combine their responses."""

    embedding: np.ndarray
    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        shapes = [(256, DEPTH), (2 * STEP * DEPTH, FILTERS), (FILTERS,), (2 * FILTERS,), (1,)]
        scales = [0.5, 0.2, 0.0, 0.1, 0.0]
        return cls(*(rng.normal(0, 1, shape).astype(np.float32) * np.float32(s) for shape, s in zip(shapes, scales, strict=True)))

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.offsets, self.weights, self.bias]

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each chunk, and where it is."""
        top = np.empty((len(chunks), FILTERS), np.float32)
        where = np.empty((len(chunks), FILTERS), np.int64)
        half = STEP * DEPTH
        for i in range(0, len(chunks), BLOCK):
            steps = self.embedding[chunks[i : i + BLOCK]].reshape(-1, CHUNK // STEP, half)
            found = (steps @ self.filters[:half])[:, :-1] + (steps @ self.filters[half:])[:, 1:]
            where[i : i + BLOCK] = found.argmax(1)
            top[i : i + BLOCK] = found.max(1)
        return np.maximum(top + self.offsets, 0), where

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        chunks, first = chunks_of(texts)
        return self.combine(self.responses(chunks)[0], first)[1]

    def combine(self, top: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.add.reduceat(top, first[:-1]) / np.diff(first)[:, None]
        pooled = np.concatenate([mean, np.maximum.reduceat(top, first[:-1])], 1)
        return pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.bias, -30, 30)))

    def gradients(self, texts: list[str], labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; only the winning position of each filter passes a gradient on."""
        chunks, first = chunks_of(texts)
        top, where = self.responses(chunks)
        pooled, guess = self.combine(top, first)
        error = ((guess - labels) / len(labels)).astype(np.float32)
        owner = np.repeat(np.arange(len(texts)), np.diff(first))
        by_mean = error[owner, None] * self.weights[:FILTERS] / np.diff(first)[owner, None]
        by_top = error[owner, None] * self.weights[FILTERS:] * (top == pooled[owner, FILTERS:])
        back = (by_mean + by_top) * (top > 0)
        rows, filters = np.nonzero(back)
        back = back[rows, filters]
        read = chunks[rows[:, None], where[rows, filters][:, None] * STEP + np.arange(2 * STEP)]
        filter_gradient, embedding_gradient = np.zeros_like(self.filters.T), np.zeros_like(self.embedding)
        np.add.at(filter_gradient, filters, back[:, None] * self.embedding[read].reshape(len(rows), -1))
        np.add.at(embedding_gradient, read, (back[:, None] * self.filters.T[filters]).reshape(len(rows), -1, DEPTH))
        offsets = np.bincount(filters, back, FILTERS).astype(np.float32)
        return [embedding_gradient, filter_gradient.T, offsets, error @ pooled, error.sum(keepdims=True)]


def fit(texts: list[str], labels: np.ndarray, share: float, seed: int = 0) -> Network:
    """Fit a network by Adam; `share` is the share of label 1 among all labelled documents."""
    network, rng, step = Network.new(seed), np.random.default_rng(seed), 0
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in network.parameters()]
    for epoch in range(EPOCHS):
        order = rng.permutation(len(texts))
        for i in range(0, len(order), BATCH):
            part, step = order[i : i + BATCH], step + 1
            gradients = network.gradients([texts[j] for j in part], labels[part])
            for p, g, (m, v) in zip(network.parameters(), gradients, moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= RATE * (1 - epoch / EPOCHS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    sampled = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    share = np.clip(share, 0.01, 0.99)
    network.bias += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))
    return network


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, seed: int = 0) -> Network:
    """Fit a network on at most `sample` labelled documents of each label, chosen by a hash of their ids.

    `docs` has doc_id and text, `labels` doc_id and quality (0 or 1; null: not used). Without labelled documents
    the network gives every text about even odds.
    """
    labels = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    texts, marks = [], []
    for quality in counts:
        chosen = labels.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(sample)
        found = docs.join(chosen, "doc_id").select("doc_id", "text").orderBy("doc_id", "text").limit(sample)
        texts += [r["text"] or "" for r in found.collect()]
        marks += [quality] * (len(texts) - len(marks))
    return fit(texts, np.array(marks, np.float32), counts.get(1, 0) / max(1, sum(counts.values())) if counts else 0.5, seed)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Score the whole text of every document (null: empty); keeps doc_id and adds `score`, 0 to 1."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            scores = network.probabilities(rows["text"].to_pylist())
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "score": scores.astype(float)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, network: Network, threshold: float = 0.5) -> DataFrame:
    """The documents whose score reaches a threshold, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            yield rows.filter(pa.array(network.probabilities(rows["text"].to_pylist()) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """One third of the documents, by their ids; a row without an id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a network that has not seen the labels of one third of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score_quality(docs, train(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
