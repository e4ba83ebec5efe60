"""Secrets in texts, found through an inverted index of trigrams.

From each rule's expression follow trigrams that any match must contain, as a
Boolean query. The index lists the documents of each such trigram; intersecting
the lists leaves few candidates per rule, and only those are searched. A rule
without mandatory trigrams is searched for in every document.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.matches import joined, matches, of_kind, tagged
from barsmith.llm.tables import read


class Rule(NamedTuple):
    """A kind of secret: a pattern that reads the same in Java and Python, and
    the least length of its last group, or of the match without groups."""

    kind: str
    pattern: str
    least: int


#: Credentials by form: assignments, access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    # a match takes a whole run of digits, so only long runs need to be looked at
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 32),
)
#: Published formats of tokens and keys.
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}", 15),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


def required_trigrams(pattern: str) -> list[list[frozenset[str]]]:
    """A pattern's Boolean query: all of its clauses must hold, and a clause
    holds if all trigrams of one of its alternatives occur. Lower case
    throughout. Only plain text, optional characters, and groups of
    alternatives are looked into; anything else ends a stretch of text."""
    clauses, open_ends = [], [""]

    def close() -> None:
        nonlocal open_ends
        sets = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in open_ends]
        if all(sets):
            clauses.append(sorted(set(sets), key=sorted))
        open_ends = [""]

    token = re.compile(r"\(\?:\(\?i:([\w|?]+)\)\)|\((?:[^()\\]|\\.)*\)[*+?]?|\\.[0-9a-f]{0,2}[*+?]?|\[(?:\\.|[^\]])*\](?:[*+?]|\{[\d,]+\})?|([\w -])([*+?]?)|.", re.S)
    for part in token.finditer(pattern):
        if part[1]:
            expand = lambda word: {word.replace("?", ""), re.sub(r".\?", "", word)}
            open_ends = [s + w.lower() for s in open_ends for word in part[1].split("|") for w in sorted(expand(word))]
        elif part[2] and not part[3]:
            open_ends = [s + part[2].lower() for s in open_ends]
        else:
            close()
    close()
    return clauses


def _index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id, text_key) of the given trigrams."""
    lower = texts.select("doc_id", "text_key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lower.select("doc_id", "text_key", F.explode(held).alias("trigram")).distinct()


def _holds(query: list[list[frozenset[str]]]) -> Column:
    every = lambda terms: reduce(Column.__and__, (F.array_contains("trigrams", t) for t in sorted(terms)))
    return reduce(Column.__and__, (reduce(Column.__or__, map(every, clause)) for clause in query))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Spans of secrets in each text of ``docs`` (doc_id, text).

    Returns per row: doc_id, spans (array of kind, start, end and value, in
    code points, by start and then by the order of the rules). Null and empty
    texts have none. Repeated rows stay.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in queries.values() for clause in query for terms in clause for t in terms})
    scanned = texts.withColumn("kinds", F.array().cast("array<string>"))
    if trigrams:
        lists = _index(texts, trigrams).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(F.collect_list("trigram").alias("trigrams"))
        kinds = F.array_compact(F.array(*(F.when(_holds(query), F.lit(kind)) for kind, query in queries.items())))
        candidates = lists.select("id", "key", kinds.alias("kinds")).where(F.size("kinds") > 0)
        scanned = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")

    def search(rule: Rule) -> Column:
        grouped = re.compile(rule.pattern).groups
        length = lambda m: F.length(F.regexp_extract(m["value"], rule.pattern, grouped)) if grouped else F.length(m["value"])
        found = tagged(F.filter(matches(F.col("text"), rule.pattern), lambda m: length(m) >= rule.least), rule.kind)
        return F.when(F.array_contains("kinds", rule.kind), found) if rule.kind in queries else found

    found = scanned.select("doc_id", *(search(rule).alias(rule.kind) for rule in rules))
    order = lambda n: lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("rule"), m["kind"].alias("kind"), m["end"].alias("end"), m["value"].alias("value"))
    every = F.concat(*(F.coalesce(F.transform(rule.kind, order(n)), F.array()) for n, rule in enumerate(rules)))
    return found.select("doc_id", F.transform(F.array_sort(every), lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"), m["value"].alias("value"))).alias("spans"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets of every document; the secrets themselves stay out of the result."""
    found = find_secrets(read(spark, data_dir, "documents"))
    names = [rule.kind for rule in BASE_RULES]
    counts = [F.size(of_kind(F.col("spans"), kind)).cast("long").alias(f"n_{kind}") for kind in names]
    base = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
