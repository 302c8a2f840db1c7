"""Near-copies of documents by SimHash, joined into components.

Each text gets a 64-bit fingerprint: a bit is set if it is set in over half the hashes of the text's word
shingles. Fingerprints within `MAX_BITS` differing bits are linked. Four differing bits touch at most four
of the eight bytes, so linked fingerprints share at least four bytes at equal positions. An inverted index
of byte positions finds them: it is keyed by three positions at a time, in 20 combinations of which every
choice of four positions contains one, so lists stay short. Members of a list are compared by how many
positional bytes they share, then by their bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.chunks import key_ranges, spread
from starmart.llm.words import LOWER, in_slices
from starmart.operators.graph import connected_components
from starmart.session import ensure_checkpoint_dir

SHINGLE = 4
MAX_BITS = 4
COMMON = 1000
SEED = 42
BLOCK = 1024


def position_triples() -> list[tuple[int, ...]]:
    """Three of eight positions at a time, so that any four positions include one of the triples.

    The positions form three groups in a ring; a triple lies in one group, or two of it lie in one group
    and the third in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def chosen(triple: tuple[int, ...]) -> bool:
        counts = [sum(group[i] == g for i in triple) for g in range(3)]
        return 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if chosen(t)]


def shingle_hashes(text: str | None, length: int) -> list[int]:
    """XXH64 of each run of `length` lower-cased words; of all words if there are fewer."""
    words = (text or "").encode().translate(LOWER.tobytes()).split()
    joined, hashed = b" ".join(words), xxhash.xxh64_intdigest
    if len(words) <= length:
        return [hashed(joined, SEED)] if words else []
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    return [hashed(joined[a:b], SEED) for a, b in zip(starts[: 1 - length].tolist(), ends[length - 1 :].tolist())]


def simhash(texts: list[str | None], length: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text; zero for texts without words."""
    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        hashes = np.array(shingle_hashes(text, length), np.uint64)
        votes = np.zeros(64, np.int64)
        for part in range(0, len(hashes), 1 << 16):  # bounded memory for very long texts
            bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
            votes += bits.reshape(-1, 64).sum(0, dtype=np.int64)
        out[i] = np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Which of `other` are linked to any of `one`: enough equal positional bytes, then few differing bits."""
    differ = one[:, None] ^ other[None, :]
    shared = (differ.view(np.uint8).reshape(*differ.shape, 8) == 0).sum(-1, dtype=np.uint8)
    rows, at = np.nonzero(shared >= 8 - max_bits)
    found = np.zeros(len(other), bool)
    found[at[np.bitwise_count(differ[rows, at]) <= max_bits]] = True
    return found


def links(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect the members of one list as all their links would: a tree for each component."""
    while len(members) > 1:
        root, front, members = members[0], members[:1], members[1:]
        while len(front) and len(members):
            found = np.zeros(len(members), bool)
            for i in range(0, len(members), BLOCK):
                found[i : i + BLOCK] = near(front[:BLOCK], members[i : i + BLOCK], max_bits)
            yield from ((int(root), int(x)) for x in members[found])
            front, members = np.concatenate([front[BLOCK:], members[found]]), members[~found]


def joined_rows(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """Fingerprint rows (doc_id, text, row) and join near-copies: (doc_id, row, bits, component_id, component).

    `row` is any number to know a row by, and `component` is a fingerprint of the component, which tells apart
    components of equal or missing ids.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the byte index finds links of at most 4 differing bits")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ranges, triples = key_ranges(spark), position_triples()

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in in_slices(batches):
            prints = simhash(rows["text"].to_pylist(), shingle).view(np.int64)
            yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "row": rows["row"], "bits": prints})

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            prints = rows["bits"].to_numpy()
            octets = prints.view(np.uint8).reshape(-1, 8).astype(np.int64)
            for i, (a, b, c) in enumerate(triples):
                key = ((i << 8 | octets[:, a]) << 8 | octets[:, b]) << 8 | octets[:, c]
                bucket = (key * 0x9E3779B1 >> 7) % ranges
                yield pa.RecordBatch.from_pydict({"bucket": bucket.astype(np.int32), "key": key, "bits": prints})

    def compare(group: pa.Table) -> pa.Table:
        keys, prints = group["key"].to_numpy(), group["bits"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, keys))
        cuts = np.flatnonzero(np.diff(keys[order])) + 1
        bounds = np.concatenate([[0], cuts, [len(keys)]])
        found = [
            pair
            for i in np.flatnonzero(np.diff(bounds) > 1)
            for pair in links(prints[order[bounds[i] : bounds[i + 1]]], max_bits)
        ]
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    prints = docs.select(F.col("doc_id").cast("long"), "text", F.col("row").cast("long"))
    prints = prints.mapInArrow(fingerprint, "doc_id long, row long, bits long").checkpoint()
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).checkpoint()
    lists = spread(distinct.select("bits").mapInArrow(index, "bucket int, key long, bits long"), "bucket")
    pairs = lists.groupBy("bucket").applyInArrow(compare, "a long, b long").distinct()
    rank = F.struct(F.isnull("first").alias("none"), "first")  # missing ids come last
    first_of = {x: distinct.select(F.col("bits").alias(x), rank.alias(f"label_{x}")) for x in "ab"}
    labelled = pairs.join(first_of["a"], "a").join(first_of["b"], "b").checkpoint()
    joined = connected_components(labelled).withColumnRenamed("node", "bits")
    named = distinct.join(joined, "bits", "left").select(
        "bits", "copies", F.coalesce("label.first", "first").alias("component_id"), F.coalesce("root", "bits").alias("component")
    )
    # A fingerprint of very many rows would meet its name in one task. Fewer than COMMON fingerprints can have more
    # than one in COMMON of all rows, so those names are sent to the rows instead.
    many = F.col("copies") > (distinct.agg(F.sum("copies")).first()[0] or 0) / COMMON
    common = prints.join(F.broadcast(named.where(many)), "bits")
    others = prints.join(F.broadcast(distinct.where(many).select("bits")), "bits", "left_anti").join(named.where(~many), "bits")
    return common.unionByName(others).select("doc_id", "row", "bits", "component_id", "component")


def near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint all documents and join near-copies, directly or through others.

    Takes `doc_id` (integer) and `text`; other columns are ignored. Returns (doc_id, fingerprint,
    component_id), one row for each row; `component_id` is the smallest document id of the component. Null and
    blank texts have fingerprint zero and are linked like any other. A row without an id belongs to a
    component but never names it, unless no row of it has an id (then null). `max_bits` is 4 at most.
    """
    rows = joined_rows(docs.select("doc_id", "text", F.lit(0).alias("row")), shingle, max_bits)
    return rows.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one row of each component: the one with the smallest id (none comes last), then by a hash of the row.

    Rows that share an id, or have none, are told apart by that hash of all their columns.
    """
    row = F.xxhash64(*docs.columns, *(F.isnull(c) for c in docs.columns))
    rows = joined_rows(docs.select("doc_id", "text", row.alias("row")), shingle, max_bits)
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row"))
    firsts = rows.groupBy("component").agg(first.alias("first")).select(F.col("first.row").alias("__row"))
    kept = docs.withColumn("__row", row).join(firsts, "__row", "left_semi")
    return kept.dropDuplicates(["__row"]).select(docs.columns)


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"))
