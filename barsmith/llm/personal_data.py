"""Personal data in texts: patterns of known kinds, and identifiers that keep their company.

Email addresses, IP addresses, card and phone numbers are found by their form.
They are the seeds of a bootstrapped search for identifiers of other forms. The
two words before a seed are a lexical pattern for its kind. Patterns and the
identifier-like tokens after them form a graph. In turns, a pattern is as good
as the tokens it finds, and a token as good as the patterns that find it, until
the scores settle. Seeds of the pattern's kind speak for it, those of other kinds
against it; a token that nothing is known of yet does neither. What the best
patterns find is reported too, as the kind they stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.matches import joined, matches, of_kind, tagged
from barsmith.llm.tables import checkpointed, read

KINDS = ("email", "ip", "card", "phone")
#: A pattern must stand before so many different seeds, and score so high.
SUPPORT, CONFIDENCE = 3, 0.8
#: Scores have settled once none changes by more than this in a turn.
SETTLED = 0.01

# A match can begin only where a run of its characters does or right after the
# match before (\G). Saying so keeps long runs from being searched again and again.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# a whole run of 16 to 19 digits with at most one space or hyphen between two
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TOKEN = r"(?<!\S)\S*[0-9]\S*"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the checksum of card numbers."""
    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda d: d.cast("int"))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _small(value: Column) -> Column:
    """Whether each part of a dotted number is at most 255."""
    part = lambda p: F.regexp_replace(p, "^0+(?=.)", "")
    return F.forall(F.split(value, r"\."), lambda p: (F.length(part(p)) < 4) & (F.right(part(p), F.lit(3)).cast("int") <= 255))


def known(text: Column) -> Column:
    """Matches of the four kinds in a text, by kind as listed, then by start."""
    email = matches(text, _EMAIL, "@")
    ip = F.filter(matches(text, _IP, r"[0-9]\.[0-9]"), lambda m: _small(m["value"]))
    card = F.filter(matches(text, _CARD), lambda m: _luhn(m["value"]))
    phone = F.filter(matches(text, _PHONE, r"\+[0-9]"), lambda m: F.length(_digits(m["value"])).between(8, 15))
    return F.concat(*(tagged(found, kind) for kind, found in zip(KINDS, (email, ip, card, phone))))


def _pattern(before: Column) -> Column:
    """The last two words before a match, in lower case; null without two."""
    found = F.regexp_extract(F.lower(before), r"(\S{1,40}\s+\S{1,40})\s+$", 1)
    return F.when(found != "", F.regexp_replace(found, r"\s+", " "))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, known, others): what a text holds of the four kinds,
    and its other tokens with five digits or more. No text is kept, and equal
    rows give equal results."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    found = texts.select("doc_id", "text_key", known(F.col("text")).alias("known"), matches(F.col("text"), _TOKEN, "[0-9]").alias("tokens"))
    clear = lambda t: (F.length(_digits(t["value"])) >= 5) & ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))
    return found.select("doc_id", "text_key", "known", F.filter("tokens", clear).alias("others"))


def discover(scanned: DataFrame) -> DataFrame:
    """(doc_id, text_key, found): further identifiers, from patterns that seeds induce."""
    row = ("doc_id", "text_key")
    seeds = scanned.select(F.explode("known").alias("m")).select(_pattern(F.col("m.before")).alias("pattern"), "m.kind", "m.value", F.lit(1.0).alias("seed"))
    seeds = seeds.where("pattern is not null").distinct()
    # only patterns before several seeds can pass, so only they enter the graph
    induced = checkpointed(seeds.groupBy("pattern", "kind").agg(F.count("*").alias("support")).where(F.col("support") >= SUPPORT))
    others = scanned.select(*row, F.explode("others").alias("m")).select(*row, "m.start", "m.end", "m.value", _pattern(F.col("m.before")).alias("pattern"))
    others = checkpointed(others.join(induced.select("pattern", "kind"), "pattern"))
    new = others.select("pattern", "kind", "value", F.lit(0.0).alias("seed")).distinct()
    # a seed of another kind speaks against a pattern
    wrong = seeds.alias("s").join(induced.alias("i"), F.expr("s.pattern = i.pattern and s.kind <> i.kind")).select("i.pattern", "i.kind", "s.value", F.lit(-1.0).alias("seed"))
    edges = checkpointed(seeds.join(induced.select("pattern", "kind"), ["pattern", "kind"]).unionByName(wrong).unionByName(new))
    belief = F.when(F.col("seed") > 0, 1.0).when(F.col("seed") < 0, 0.0)
    patterns = checkpointed(edges.groupBy("pattern", "kind").agg(F.avg(belief).alias("score")))
    change = 1.0
    while change > SETTLED:
        worth = edges.join(patterns, ["pattern", "kind"]).groupBy("kind", "value").agg(F.avg("score").alias("worth"))
        told = edges.join(worth, ["kind", "value"]).groupBy("pattern", "kind").agg(F.avg(F.coalesce(belief, "worth")).alias("score"))
        told = checkpointed(told.join(patterns.withColumnRenamed("score", "before"), ["pattern", "kind"]))
        change = told.agg(F.max(F.abs(F.col("score") - F.col("before")))).first()[0] or 0.0
        patterns = told.drop("before")
    good = patterns.where(F.col("score") >= CONFIDENCE)
    # of several kinds for one token, the surer pattern's counts, then the first by name
    best = others.join(good, ["pattern", "kind"]).groupBy(*row, "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return best.groupBy(*row).agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))


def personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text of ``docs`` (doc_id, text).

    Returns per row: doc_id, text_key (the text's hash), known and spans, both
    arrays of (kind, start, end) by kind as listed in KINDS, then by start, in
    code points. ``spans`` has what the patterns found besides. Null and empty
    texts have none. Repeated rows stay, each with the same spans.
    """
    scanned = checkpointed(scan(docs))
    short = F.transform("known", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    found = discover(scanned).withColumnsRenamed({"doc_id": "id", "text_key": "key"})
    both = scanned.select("doc_id", "text_key", short.alias("known")).join(found, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("text_key").eqNullSafe(F.col("key")), "left")
    every = F.concat("known", F.coalesce("found", F.array().cast("array<struct<kind: string, start: int, end: int>>")))
    ordered = F.concat(*(F.array_sort(of_kind(every, kind)) for kind in KINDS))
    return both.select("doc_id", "text_key", "known", ordered.alias("spans"))


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Put ``[KIND]`` in place of each span of each text; overlapping spans share one mark.

    ``spans`` is a result of ``personal_data`` for the same rows. All columns stay.
    """
    marked = spans.where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "spans").dropDuplicates(["_id", "_key"]).withColumnRenamed("spans", "_spans")
    both = docs.join(marked, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left")
    by_start = F.array_sort(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        piece = F.concat(done["text"], F.substring(docs["text"], done["at"] + 1, s["start"] - done["at"]), F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, piece).otherwise(done["text"]).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(docs["text"], done["at"] + 1, F.length(docs["text"])))
    clean = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add, rest)
    return both.select(*(F.coalesce(clean, docs["text"]).alias(c) if c == "text" else docs[c] for c in docs.columns))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = personal_data(read(spark, data_dir, "documents"))
    counts = [F.size(of_kind(F.col("known"), kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("known")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
