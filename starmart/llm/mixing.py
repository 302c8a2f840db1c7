"""Mixing sources to target weights.

The words of each source, its documents in a pseudorandom order, form one stream that is cut into blocks of
`BLOCK` words. The mix is a list of slots, each filled by one block. Every slot of a source draws its output
shard, so the sources' counts in a shard are multinomial, while their totals meet the targets. A document goes
where its first block goes, each time that it is taken, so that no shard gets torn documents. A slot finds
its block through a pseudorandom permutation of the source's block numbers: a pass over the permutation uses
each block once before any is repeated. Slots and blocks are then joined by source and number. Positions in
the stream are sums over small cells of documents, so no source is ever read by one task. The last pass leaves
a source's short last block for its end, so the words taken are exactly the rounded target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 128
CELL = 10_000
SALTS = 64
RUN = 10_000
SHARD = 65_536
MOST_REPEATS = 3
PRIMES = (1_000_003, 1_000_033, 1_000_037, 1_000_039, 1_000_081, 1_000_099, 1_000_117, 1_000_121, 1_000_133)


def source_targets(sizes: DataFrame) -> DataFrame:
    """How many words to take of each source: (place, source_size, documents, target).

    Sources in code-point order (null last) weigh 1, 2, 3, 1, ... and share the size of the corpus. A target
    stops at MOST_REPEATS times its source's size, and what is over goes to the others by weight.
    """
    sources = sizes.groupBy("place").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    order = Window.orderBy("place")  # one row for each source
    weight = ((F.row_number().over(order) - 1) % 3 + 1).alias("weight")
    most = (MOST_REPEATS * F.col("source_size")).alias("most")
    sources = sources.select("*", weight, most)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "place")
    full = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = sources.withColumn("level", (total - full) / open_weight)
    has_room = F.col("most") > F.col("level") * F.col("weight")
    level = F.max(F.when(has_room, F.col("level"))).over(Window.partitionBy())
    target = F.least(F.col("most").cast("double"), F.coalesce(level * F.col("weight"), F.col("most").cast("double")))
    return sources.select("place", "source_size", "documents", target.alias("target"))


def draw_slots(targets: DataFrame, seed: int) -> DataFrame:
    """The slots of the mix: (place, block, words, round, shard); only a source's last slot takes part of a block."""
    blocks = F.ceil(F.col("source_size") / BLOCK)
    wanted = F.round("target").cast("long")
    rounds = F.floor(wanted / F.col("source_size"))
    rest = wanted - rounds * F.col("source_size")
    step = F.coalesce(*(F.when((F.col("blocks") % p != 0) & (F.col("full") % p != 0), F.lit(p)) for p in PRIMES))
    plan = targets.where("source_size > 0").select(
        "place", blocks.alias("blocks"), F.greatest(F.expr(f"source_size div {BLOCK}"), F.lit(1)).alias("full"),
        (rounds * blocks).alias("whole"), rest.alias("rest"),
        (F.sum(F.ceil(F.col("target") / BLOCK)).over(Window.partitionBy()) / SHARD + 1).cast("long").alias("shards"),
    )
    plan = plan.withColumn("step", step).withColumn("slots", F.col("whole") + F.ceil(F.col("rest") / BLOCK))
    runs = plan.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.expr(f"(slots - 1) div {RUN}"))))
    numbers = F.sequence(F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, "slots") - 1)
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # named, so that Spark does not merge the few runs
    slots = runs.repartition(tasks, "place", "run").withColumn("slot", F.explode(numbers))
    cycle = F.when(F.col("slot") < F.col("whole"), F.col("blocks")).otherwise(F.col("full"))
    at, shift = F.col("slot") % F.col("blocks"), F.pmod(F.xxhash64("place", F.lit(seed), F.expr("slot div blocks")), cycle)
    left = F.col("rest") - (F.col("slot") - F.col("whole")) * BLOCK
    return slots.select(
        "place",
        F.when(at < cycle, F.pmod(at * F.col("step") + shift, cycle)).otherwise(at).alias("block"),
        F.when(F.col("slot") < F.col("whole"), BLOCK).otherwise(F.least(left, F.lit(BLOCK))).alias("words"),
        F.expr("slot div blocks").alias("round"),
        F.pmod(F.xxhash64("place", "slot", F.lit(seed)), "shards").alias("shard"),
    )


def stream_positions(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each document begins in its source's stream of words.

    Every source's target is copied SALTS times, so the documents of a large source meet it in many tasks.
    """
    salted = targets.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    docs = sizes.withColumn("salt", F.pmod("key", F.lit(SALTS)).cast("int")).join(salted, ["place", "salt"]).drop("salt")
    docs = docs.withColumn("cell", F.pmod("key", F.expr(f"documents div {CELL} + 1")))
    before = (Window.unboundedPreceding, -1)
    cells = docs.groupBy("place", "cell").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy("place").orderBy("cell").rowsBetween(*before))
    cells = cells.select("place", "cell", F.coalesce(earlier, F.lit(0)).alias("cell_start"))
    inside = F.sum("size").over(Window.partitionBy("place", "cell").orderBy("key", "doc_id", "size").rowsBetween(*before))
    docs = docs.withColumn("inside", F.coalesce(inside, F.lit(0))).join(cells, ["place", "cell"])
    return docs.withColumn("start", F.col("cell_start") + F.col("inside")).drop("cell", "inside", "cell_start")


def mixed_sources(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Choose how often the mix takes each document's words, so that sources meet their target weights.

    Takes `doc_id` (integer), `source` and `text` (null: no words); other columns are ignored. Returns doc_id,
    size, source_size, target, taken (words, repeats counted), `key` (a hash of id and text), `whole` (how often
    the whole document is taken), `parts`, the (from, to) ranges of words taken once more, and `shards`, the
    output shard of each whole copy and then of the parts; one row for each row. The same input and seed give the
    same mix.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    place = F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))  # null sorts last
    sizes = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        place.alias("place"),
        row_key().alias("key"),
    ).checkpoint()
    targets = source_targets(sizes).checkpoint()
    placed = stream_positions(sizes, targets).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    used = draw_slots(targets, seed).groupBy("place", "block").agg(
        F.count_if(F.col("words") == BLOCK).alias("whole"), F.max(F.when(F.col("words") < BLOCK, F.col("words"))).alias("part"),
        F.array_sort(F.collect_list(F.struct("round", "shard")))["shard"].alias("draws"),  # one for each round
    )
    first, last = F.expr(f"start div {BLOCK}"), F.expr(f"(start + size - 1) div {BLOCK}")
    pieces = placed.where("size > 0").select("row", "place", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * BLOCK) - F.col("start")
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK) - F.col("start")
    cut = F.least(end, F.col("block") * BLOCK + F.coalesce("part", F.lit(0)) - F.col("start"))
    taken = pieces.join(used, ["place", "block"]).select("row", "whole", begin.alias("begin"), end.alias("end"), cut.alias("cut"), "draws")
    taken = taken.groupBy("row").agg(
        F.sum(F.col("whole") * (F.col("end") - F.col("begin")) + F.greatest(F.col("cut") - F.col("begin"), F.lit(0))).alias("taken"),
        F.collect_list(F.struct("begin", "end", "whole", "cut", "draws")).alias("pieces"),
    )
    rounds = F.floor(F.round("target") / F.col("source_size"))
    again = F.filter("pieces", lambda p: (p["whole"] > F.col("rounds")) | (p["cut"] > p["begin"]))
    part = lambda p: F.struct(p["begin"].alias("from"), F.when(p["whole"] > F.col("rounds"), p["end"]).otherwise(p["cut"]).alias("to"))
    none, draws = F.array().cast("array<long>"), lambda pieces: F.get(F.array_sort(pieces), F.lit(0))["draws"]
    copies = F.coalesce(F.slice(draws("pieces"), F.lit(1), F.col("rounds").cast("int")), none)
    rest = F.when(F.size(again) > 0, F.array(F.get(draws(again), F.col("rounds").cast("int")))).otherwise(none)
    return placed.join(taken, "row", "left").withColumn("rounds", F.coalesce(rounds, F.lit(0))).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "key",
        F.when(F.col("size") > 0, F.col("rounds")).otherwise(0).alias("whole"), F.array_sort(F.transform(again, part)).alias("parts"),
        F.concat(copies, rest).alias("shards"),
    )


def row_key() -> Column:
    """A hash that names a document's id and text."""
    return F.xxhash64("doc_id", "text")


def mixed_texts(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document as often as it is taken, then the part that is taken once more.

    Keeps all columns but drops documents of which nothing is taken; `text` holds the words taken, and `n_chars`, if there, its length. Equal rows are taken
    as one. `shard` is the output shard that the row is dealt to.
    """
    most = F.max(F.struct(F.col("whole").alias("__whole"), F.col("parts").alias("__parts"), F.col("shards").alias("__shards")))
    mix = mixed_sources(docs, seed).groupBy(F.col("key").alias("__key")).agg(most.alias("most")).select("__key", "most.*")
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda x: x != "")
    parts = F.transform("__parts", lambda p: F.array_join(F.slice(words, (p["from"] + 1).cast("int"), (p["to"] - p["from"]).cast("int")), " "))
    whole = F.array_repeat("text", F.col("__whole").cast("int"))
    texts = F.when(F.size("__parts") > 0, F.concat(whole, F.array(F.array_join(parts, " ")))).otherwise(whole)
    mixed = docs.withColumn("__key", row_key()).join(mix, "__key").select("*", F.posexplode(texts).alias("__copy", "__text"))
    mixed = mixed.withColumn("text", F.col("__text")).withColumn("shard", F.get("__shards", "__copy"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*(c for c in docs.columns if c != "shard"), "shard")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the output shards they go to."""
    mix = mixed_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "shards")
