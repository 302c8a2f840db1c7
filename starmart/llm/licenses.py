"""License notices in texts, found by a positional index of rare words.

Each template is a notice with a key phrase that must stand in full. The index lists a template under the
rarest word of its phrase, by document frequency in the texts at hand. A text looks up those of its licence
words; each posting found says where the notice would begin. The template's other words are then looked for
at their own distance from that place. All work is on rows of (text, position, word), so neither a long text
nor one with many notices has to fit in one group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"  # letters, digits and all characters beyond ASCII
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Label, notice, and the phrase of the notice that must stand in full.
TEMPLATES = [
    ("mit", "released under the mit license", "mit license"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("gpl", "licensed under the gnu general public license version 3", "general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("agpl", "licensed under the gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    ("cc-by", "licensed under cc by 4 0", "cc by"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
]
BASE_LABELS = ("apache", "gpl", "mit")
COMMON = {"the", "to", "of", "in", "use", "under", "0", "2", "3", "4"}  # not indexed outside key phrases


def template_words(spark: SparkSession) -> DataFrame:
    """The templates' postings: (label, word, offset, required), offsets counted from the key phrase's start."""
    rows = []
    for label, notice, phrase in TEMPLATES:
        words, key = notice.split(), phrase.split()
        start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        inside = range(start, start + len(key))
        rows += [(label, w, i - start, i in inside) for i, w in enumerate(words) if i in inside or w not in COMMON]
    return spark.createDataFrame(rows, "label string, word string, offset int, required boolean")


def letters_held(text: str, words: list[str]) -> Column:
    """The words whose letters stand somewhere in a text, perhaps inside other words; lower-cases the text once."""
    among = lambda t: F.array_compact(F.array(*(F.when(F.contains(t, F.lit(w)), F.lit(w)) for w in words)))
    return F.get(F.transform(F.array(F.lower(text)), among), F.lit(0))


def licence_words(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Where texts hold words of the vocabulary: (row, doc_id, n_words, held, position, word).

    Each text also has one row with a null word and with `held`, the words of key phrases whose letters it holds.
    Only texts that hold all letters of some phrase are split into words.
    """
    phrases = [phrase.split() for _, _, phrase in TEMPLATES]
    held = letters_held("text", sorted({w for phrase in phrases for w in phrase}))
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce(held, F.array().cast("array<string>")).alias("held"),
        "text",
    )
    possible = F.lit(False)
    for phrase in phrases:
        possible |= F.size(F.array_intersect("held", F.array(*map(F.lit, phrase)))) == len(set(phrase))
    # lower() is fast but also maps a few characters beyond ASCII to letters, so translate() decides
    known = lambda w: F.lower(w).isin(vocabulary) & F.translate(w, UPPER, LOWER).isin(vocabulary)
    place = lambda w, i: F.when(known(w), F.struct(i.alias("position"), F.translate(w, UPPER, LOWER).alias("word")))
    places = F.when(possible, F.array_compact(F.transform(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), place)))
    marked = F.concat(F.array(F.struct(F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("word"))),
                      F.coalesce(places, F.array().cast("array<struct<position:int,word:string>>")))
    hits = rows.select("row", "doc_id", "n_words", "held", F.inline(marked))
    return hits.withColumn("held", F.when(F.col("word").isNull(), F.col("held")))


def rare_word_index(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Each template under the word of its key phrase whose letters the fewest texts hold: (label, word, offset)."""
    frequency = hits.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    rated = postings.where("required").join(frequency, "word")  # a phrase with an unseen word stands nowhere
    complete = postings.where("required").groupBy("label").agg(F.count("*").alias("needed"))
    rarest = F.min_by(F.struct("word", "offset"), F.struct("texts", "offset")).alias("rarest")
    index = rated.groupBy("label").agg(rarest, F.count("*").alias("seen")).join(complete, "label")
    return index.where("seen = needed").select("label", "rarest.*")


def notice_places(hits: DataFrame, postings: DataFrame) -> DataFrame:
    """Every place where a template's key phrase stands in full: (row, label, start, score).

    `start` is the phrase's first word; `score` is the share of the notice's indexed words found around it.
    """
    words = hits.where("word is not null").select("row", "position", "word")
    index = F.broadcast(rare_word_index(hits, postings))  # one row for each template
    begins = words.join(index, "word").select("row", "label", (F.col("position") - F.col("offset")).alias("start"))
    wanted = begins.join(F.broadcast(postings), "label").withColumn("position", F.col("start") + F.col("offset"))
    met = wanted.join(words.withColumn("met", F.lit(True)), ["row", "position", "word"], "left")
    places = met.groupBy("row", "label", "start").agg(
        F.every(F.col("met").isNotNull() | ~F.col("required")).alias("stands"),
        (F.count("met") / F.count("*")).alias("score"),
    )
    return places.where("stands").drop("stands")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find license notices in whole texts.

    Takes `doc_id` (integer) and `text` (null: empty); other columns are ignored. Returns one row for each row:
    doc_id, n_words, `places` of the base labels (how many), first_word and last_word (where they start, null if
    there are none), base_labels, labels (sorted arrays) and score, the best share of a notice (0 without any).
    """
    ensure_checkpoint_dir(docs.sparkSession)
    postings = template_words(docs.sparkSession)
    vocabulary = sorted({w for _, notice, phrase in TEMPLATES for w in notice.split() if w not in COMMON or w in phrase.split()})
    hits = licence_words(docs, vocabulary).checkpoint()
    base = F.col("label").isin(*BASE_LABELS)
    found = notice_places(hits, postings).groupBy("row").agg(
        F.count_if(base).alias("places"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_sort(F.collect_set(F.when(base, F.col("label")))).alias("base_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    none = F.array().cast("array<string>")
    return hits.where("word is null").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("places", F.lit(0)).cast("long").alias("places"),
        F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", none).alias("base_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document, labels joined by commas."""
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select(
        "doc_id", "n_words", F.col("places").alias("n_base"), "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )
