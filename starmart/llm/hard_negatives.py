"""Hard negatives: rows of other labels that score almost as high as an anchor's own kind.

Vectors are whole numbers, so scores (inner products) are exact. Rows are dealt to blocks, and every block is
packed into an R-tree by sort-tile-recursion: sorted by one coordinate, cut into slabs, each sorted by the next.
The bounding box of a node gives the interval in which an anchor's scores with its rows lie. The anchors of a
group search a tree together, the node with the best bound first; an anchor skips nodes whose interval misses
its score window or lies strictly below its k-th best score. Spark then ranks what the trees found.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

TREE_ROWS = 16_384
GROUP_ANCHORS = 16_384
LEAF = 128
FANOUT = 8
TILED = 3
TOGETHER = 1024
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
LEAST, MOST = 30, 90  # a negative's score as a percentage of the positive's
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def tiled(rows: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    """Rows in the order of their leaves: sorted by the first column, in slabs that are tiled by the others."""
    rows = rows[np.argsort(columns[0][rows], kind="stable")]
    if len(columns) == 1 or len(rows) <= LEAF:
        return rows
    leaves = -(-len(rows) // LEAF)
    slab = LEAF * -(-leaves // int(np.ceil(leaves ** (1 / len(columns)))))
    return np.concatenate([tiled(rows[i : i + slab], columns[1:]) for i in range(0, len(rows), slab)])


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros, which add nothing to a score."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def exact_type(one: np.ndarray, other: np.ndarray) -> type:
    """The fastest number type in which no inner product of the rows is rounded."""
    most = np.abs(one).sum(1).max(initial=0) * np.abs(other).max(initial=0)
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


@dataclass
class Tree:
    """Rows in leaf order and, level by level from the leaves, the boxes of their nodes."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    boxes: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]  # low and high corners, least and greatest label

    @classmethod
    def pack(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Tree:
        widest = np.argsort(-vectors.astype(np.float64).var(0), kind="stable")[: TILED - 1]
        order = tiled(np.arange(len(ids)), [labels, *(vectors[:, i] for i in widest)])
        ids, labels, vectors = ids[order], labels[order], vectors[order]
        low, high, least, greatest, boxes, step = vectors, vectors, labels, labels, [], LEAF
        while not boxes or len(low) > 1:
            cuts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)
            least, greatest = np.minimum.reduceat(least, cuts), np.maximum.reduceat(greatest, cuts)
            boxes.append((low, high, least, greatest))
            step = FANOUT
        return cls(ids, labels, vectors, boxes)


@dataclass
class Searches:
    """Anchors with a score window each; `alike` looks for rows of the anchor's label, else for all others."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    alike: bool

    def fits(self, which: np.ndarray, least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        """Whether labels from `least` to `greatest` may hold one that the searches want."""
        own = self.labels[which][:, None]
        return (least <= own) & (own <= greatest) if self.alike else (least != own) | (greatest != own)


def search(tree: Tree, asked: Searches, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first k rows of each search by score, then id: (search, row id, score)."""
    count = len(asked.ids)
    everyone = np.arange(count)
    up, down = np.maximum(asked.vectors, 0), np.minimum(asked.vectors, 0)
    best, open_to = [], []
    for low, high, least, greatest in tree.boxes:
        most, fewest = up @ high.T + down @ low.T, up @ low.T + down @ high.T
        best.append(most)
        open_to.append((most >= asked.low[:, None]) & (fewest <= asked.high[:, None]) & asked.fits(everyone, least, greatest))
    kth = np.full(count, LOWEST)
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def entry(level: int, node: int) -> tuple[float, int, int] | None:
        active = open_to[level][:, node] & (best[level][:, node] >= kth)
        return (-float(best[level][active, node].max()), level, node) if active.any() else None

    queue = [e for e in [entry(len(tree.boxes) - 1, 0)] if e]
    while queue:
        _, level, node = heapq.heappop(queue)
        if level:
            children = range(node * FANOUT, min((node + 1) * FANOUT, len(tree.boxes[level - 1][0])))
            for e in filter(None, (entry(level - 1, child) for child in children)):
                heapq.heappush(queue, e)
            continue
        active = np.flatnonzero(open_to[0][:, node] & (best[0][:, node] >= kth))
        rows = slice(node * LEAF, (node + 1) * LEAF)
        scores = asked.vectors[active] @ tree.vectors[rows].T
        wanted = (scores >= np.maximum(asked.low, kth)[active][:, None]) & (scores <= asked.high[active][:, None])
        wanted &= asked.fits(active, tree.labels[rows], tree.labels[rows])
        at, row = np.nonzero(wanted)
        ids = tree.ids[rows][row]
        other = ids != asked.ids[active[at]]
        at, row, ids = at[other], row[other], ids[other]
        if len(at):
            found = first_k(*(np.concatenate(x) for x in zip(found, (active[at], ids, scores[at, row].astype(np.int64)), strict=True)), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=count) == k)
            kth[full] = found[2][np.searchsorted(found[0], full, "right") - 1]
    return found


def first_k(searches: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores, searches))
    searches, ids, scores = searches[order], ids[order], scores[order]
    first = np.arange(len(searches)) - np.searchsorted(searches, searches) < k
    return searches[first], ids[first], scores[first]


def window(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest whole scores from LEAST to MOST percent of a score, without leaving 64 bits."""
    hundreds, rest = score // 100, score % 100
    return LEAST * hundreds - (-LEAST * rest // 100), MOST * hundreds + MOST * rest // 100


def whole_vectors(rows: DataFrame) -> DataFrame:
    """Rows that can take part, as (vec_id, label, vector of whole numbers)."""
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~odd)
    whole = usable.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), numbers.alias("vector")).alias("row"))
    return whole.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def nearest(rows: DataFrame, anchors: DataFrame, trees: int, groups: int, k: int, alike: bool) -> DataFrame:
    """The first k rows for each anchor and each of its `bases`, the positive scores that set its windows."""

    def search_tree(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64),) * 4]
        vectors, wanted = matrix(rows["vector"]), matrix(anchors["vector"])
        if len(vectors) and len(wanted):
            width = max(vectors.shape[1], wanted.shape[1], 1)
            vectors, wanted = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, wanted))
            kind = exact_type(wanted, vectors)
            tree = Tree.pack(rows["vec_id"].to_numpy(), rows["label"].to_numpy(), vectors.astype(kind))
            bases = anchors["bases"].combine_chunks()
            owner = np.repeat(np.arange(len(wanted)), np.diff(bases.offsets.to_numpy()))
            base = bases.flatten().to_numpy()
            ids, labels, wanted = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), wanted.astype(kind)
            for at in range(0, len(owner), TOGETHER):
                who, score = owner[at : at + TOGETHER], base[at : at + TOGETHER]
                low, high = (np.full(len(who), LOWEST), np.full(len(who), HIGHEST)) if alike else window(score)
                which, found, scores = search(tree, Searches(ids[who], labels[who], wanted[who], low, high, alike), k)
                out.append((ids[who][which], score[which], found, scores))
        return pa.table(dict(zip(("anchor_id", "base", "found_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True)))

    group, tree = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)), F.pmod(F.xxhash64("vec_id"), F.lit(trees))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    dealt = rows.select("*", tree.alias("tree"), every(groups).alias("group"))
    renewed = [F.col(c).alias(c) for c in anchors.columns]  # so that Spark tells them from the columns of `rows`
    asking = anchors.select(*renewed, group.alias("group"), every(trees).alias("tree"))
    tasks = max(trees * groups, 1)
    pairs = [x.repartition(min(tasks, 10_000), "tree", "group").groupBy("tree", "group") for x in (dealt, asking)]
    found = pairs[0].cogroup(pairs[1]).applyInArrow(search_tree, "anchor_id long, base long, found_id long, score long")
    order = Window.partitionBy("anchor_id", "base").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, every: int = 100) -> DataFrame:
    """Mine negatives for the anchors, the rows whose vec_id is divisible by `every`.

    Takes `vec_id`, `label` (integers) and `embedding`; other columns are ignored. Rows with a null in any of them,
    or a component that is null or not finite, take no part; of rows that share a vec_id, the least by label and
    vector does. An anchor's positives are its first POSITIVES other rows of the same label. For each, returns the
    first NEGATIVES rows of other labels whose score is LEAST to MOST percent of the positive's: (anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score). Scores must fit 64 bits.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = whole_vectors(rows).checkpoint()
    is_anchor = F.col("vec_id") % every == 0
    size = rows.agg(F.count("*").alias("rows"), F.count_if(is_anchor).alias("anchors")).first()
    trees, groups = -(-size.rows // TREE_ROWS) or 1, -(-size.anchors // GROUP_ANCHORS) or 1
    anchors = rows.where(is_anchor)
    first = anchors.withColumn("bases", F.array(F.lit(0).cast("long")))
    positives = nearest(rows, first, trees, groups, POSITIVES, alike=True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    ).checkpoint()
    bases = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("bases"))
    negatives = nearest(rows, anchors.join(bases, "vec_id"), trees, groups, NEGATIVES, alike=False)
    negatives = negatives.withColumnRenamed("base", "positive_score")
    return positives.join(negatives, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
