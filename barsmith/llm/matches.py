"""Where a regular expression matches, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MATCHES = "array<struct<start: int, end: int, value: string, before: string>>"


def matches(text: Column, pattern: str, probe: str | None = None) -> Column:
    """All leftmost non-overlapping matches of a (Java) pattern, in order.

    Each has start and end in code points (end exclusive), the value, and up
    to 60 characters before it, back to the match before. Texts without a
    match of ``probe``, a cheaper test, are not searched. Null has no matches.
    """
    # pieces between matches and the matches themselves alternate; their lengths add up to positions
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(found, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(MATCHES).alias("all"))

    def add(so_far: Column, pair: Column) -> Column:
        start = so_far["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["m"])
        one = F.struct(start.alias("start"), end.alias("end"), pair["m"].alias("value"), F.right(pair["gap"], F.lit(60)).alias("before"))
        return F.struct(end.alias("at"), F.concat(so_far["all"], F.array(one)).alias("all"))

    return F.when(text.rlike(probe or pattern), F.aggregate(pairs, begin, add, lambda x: x["all"])).otherwise(F.array().cast(MATCHES))


def joined(spans: Column) -> Column:
    """Spans (kind, start, end) as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def tagged(found: Column, kind: str) -> Column:
    """The same matches, each with its kind in front."""
    return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), *(m[c].alias(c) for c in ("start", "end", "value", "before"))))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)
