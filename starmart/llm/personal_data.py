"""Personal data in texts: patterns for known kinds, and bootstrapped contexts for identifiers of other kinds.

E-mail and IP addresses, card and phone numbers are found by their form. They then serve as seeds: the word
before a seed is a lexical pattern, and patterns and the identifier-like words (instances) that follow them
form a graph. Each round scores a pattern by the share of its distinct instances that are known, and accepts
instances of patterns with a high score, which raises the scores of other patterns. Accepted instances are
marked wherever they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import ensure_checkpoint_dir

# The forms of the known kinds, each started only where a run of its characters starts, so that long runs
# are read once.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FOUND = "id"
SPACE = r"\x20\x09-\x0D"
MARKED_WORD = rf"(?<![^{SPACE}])[^{SPACE}0-9@]*+[0-9@][^{SPACE}]*+"
PIECE = r"(?s).{4096}.*?(?:(?<=[\x09-\x0D])|(?<=\x20)(?![\x20().0-9-])|\z)|.+"
MARKED_END = rf"(?s)^.*[0-9@][^{SPACE}]*"
CONTEXT = 48
ENOUGH = 0.7
DOUBT = 2
MATCH = "array<struct<start: long, end: long, text: string, before: string>>"
PIECES = "array<struct<at: long, before: string, text: string>>"


def pieces(text: Column) -> Column:
    """The text in pieces of a few thousand characters, each with its start and the text just before it.

    Positions within a piece are found by steps over all earlier ones, which would take too long for a whole
    book. A piece ends after white space that no form reads across.
    """
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("tail"), F.array().cast(PIECES).alias("cut"))

    def add(done: Column, piece: Column) -> Column:
        new = F.struct(done["at"].alias("at"), done["tail"].alias("before"), piece.alias("text"))
        return F.struct(
            (done["at"] + F.length(piece)).alias("at"), F.regexp_replace(F.substring(piece, -CONTEXT, CONTEXT), MARKED_END, "").alias("tail"),
            F.array_append(done["cut"], new).alias("cut"),
        )

    return F.aggregate(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), start, add)["cut"]


def matches(piece: Column, form: str) -> Column:
    """Matches in a piece with their code-point bounds in the whole text and the text just before them."""
    text = piece["text"]
    pairs = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("match"))
    start = F.struct(piece["at"].alias("at"), piece["before"].alias("tail"), F.array().cast(MATCH).alias("found"))

    def add(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        before = F.substring(F.concat(done["tail"], pair["gap"]), -CONTEXT, CONTEXT)
        match = F.struct(begin.alias("start"), end.alias("end"), pair["match"].alias("text"), before.alias("before"))
        return F.struct(end.alias("at"), F.lit("").alias("tail"), F.array_append(done["found"], match).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["match"].isNotNull()), start, add)["found"]


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the digits' check sum (every second one doubled, from the right) ends in zero."""
    figures = F.filter(F.split(F.reverse(number), ""), lambda x: x != "")
    doubled = F.transform(figures, lambda x, i: F.when(i % 2 == 0, x.cast("int")).otherwise((x.cast("int") * 2) % 10 + F.floor(x.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def valid(kind: str, text: Column) -> Column:
    if kind == "ip":
        return text.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits(text)).between(16, 19) & luhn(digits(text))
    return F.length(digits(text)).between(8, 15) if kind == "phone" else F.lit(True)


def spans_of(piece: Column, kind: str) -> Column:
    found = F.filter(matches(piece, FORMS[kind]), lambda m: valid(kind, m["text"]))
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def with_known(piece: Column) -> Column:
    """The piece with the valid spans of the known kinds in it."""
    known = F.concat(*(spans_of(piece, kind) for kind in FORMS))
    return F.struct(*(piece[x].alias(x) for x in ("at", "before", "text")), known.alias("known"))


def marked_words(piece: Column) -> Column:
    """Words with a digit or @ that begin a known span, or that touch none and look like an identifier."""
    text, known = piece["text"], piece["known"]

    def described(m: Column) -> Column:
        own = F.get(F.filter(known, lambda k: (m["start"] <= k["start"]) & (k["start"] < m["end"])), 0)
        begins = own.isNotNull()
        span = F.substring(text, (own["start"] - piece["at"] + 1).cast("int"), (own["end"] - own["start"]).cast("int"))
        touches = F.exists(known, lambda k: (m["start"] < k["end"]) & (k["start"] < m["end"]))
        likely = ~touches & (F.length(m["text"]) >= 8) & (F.length(digits(m["text"])) >= 3)
        before = F.lower(F.regexp_extract(m["before"], rf"([^{SPACE}]+)[{SPACE}]*$", 1))
        return F.struct(
            m["start"].alias("start"), m["end"].alias("end"), F.coalesce(span, m["text"]).alias("instance"), before.alias("pattern"),
            begins.alias("known"), (begins | likely).alias("counts"),
        )

    return F.filter(F.transform(matches(piece, MARKED_WORD), described), lambda w: w["counts"])


def accepted_instances(words: DataFrame) -> DataFrame:
    """Score patterns and instances in turn until no more are accepted; returns the accepted ones that were unknown.

    An accepted instance only raises the scores of patterns, so none is ever taken back and the rounds end.
    """
    graph = words.groupBy("pattern", "instance").agg(F.max("known").alias("known")).checkpoint()
    scored = graph.withColumn("score", F.col("known").cast("double"))
    before, accepted = -1, 0
    while before < accepted:
        patterns = scored.groupBy("pattern").agg((F.sum("score") / (F.count("*") + DOUBT)).alias("trust"))
        best = graph.join(patterns, "pattern").groupBy("instance").agg(F.max("trust").alias("trust"), F.max("known").alias("sure"))
        score = F.when(F.col("sure") | (F.col("trust") >= ENOUGH), 1.0).otherwise(0.0)
        scored = graph.join(best.select("instance", "sure", score.alias("score")), "instance").checkpoint()
        before, accepted = accepted, scored.where("score = 1 and not sure").count()
    return scored.where("score = 1 and not sure").select("instance").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in all documents.

    Takes `doc_id` and `text` (null: empty); other columns are ignored. Returns doc_id, `key` (a hash of id and
    text), `known` and `spans`, arrays of (kind, start, end) in code points, end exclusive, by kind, then start;
    one row for each row. `spans` adds the identifiers found by context, of kind "id", to the known ones.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    span = "array<struct<kind: string, start: long, end: long>>"
    marked = F.when(F.col("text").rlike("[0-9@]"), F.transform(pieces(F.col("text")), with_known))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), marked.alias("pieces"))
    known = F.concat(*(F.filter(F.flatten("pieces.known"), lambda s: s["kind"] == kind) for kind in FORMS))
    words = F.flatten(F.transform("pieces", marked_words)).alias("words")
    rows = rows.select("doc_id", "key", F.coalesce(known, F.array().cast(span)).alias("known"), words)
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    words = rows.select("row", F.inline("words"))
    found = words.where("not known").join(accepted_instances(words.where("pattern != ''")), "instance")
    found = found.groupBy("row").agg(F.sort_array(F.collect_set(F.struct(F.lit(FOUND).alias("kind"), "start", "end"))).alias("found"))
    spans = F.concat("known", F.coalesce("found", F.array().cast(span)))
    return rows.join(found, "row", "left").select("doc_id", "key", "known", spans.alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """All documents with each span of personal data replaced by its kind in brackets; keeps all columns."""
    spans = personal_data(docs).where(F.size("spans") > 0).groupBy(F.col("key").alias("__key")).agg(F.max("spans").alias("__spans"))
    ordered = F.array_sort(F.transform("__spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    spans = spans.select("__key", ordered.alias("__spans"))

    def hidden(piece: Column) -> Column:  # no span crosses the end of a piece
        text, first = piece["text"], piece["at"] - 1

        def replace(done: Column, s: Column) -> Column:
            kept = F.substring(text, (done["at"] - first).cast("int"), (s["start"] - done["at"]).cast("int"))
            more = F.concat(done["out"], kept, F.lit("["), s["kind"], F.lit("]"))
            new = s["start"] >= done["at"]
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(new, more).otherwise(done["out"]).alias("out"))

        own = F.filter("__spans", lambda s: (s["start"] > first) & (s["start"] <= first + F.length(text)))
        start = F.struct(piece["at"].alias("at"), F.lit("").alias("out"))
        rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] - first).cast("int"), F.length(text)))
        return F.aggregate(own, start, replace, rest)

    changed = F.array_join(F.transform(pieces(F.col("text")), hidden), "")
    text = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(changed)
    joined = docs.withColumn("__key", F.xxhash64("doc_id", "text")).join(spans, "__key", "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def count_of(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document, with counts of the known kinds."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", *map(count_of, FORMS), F.sha2(listed("known"), 256).alias("base_sha256"), listed("spans").alias("spans"))
