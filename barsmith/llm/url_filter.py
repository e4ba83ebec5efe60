"""Verdicts on page URLs: site rules first, then a large list of blocked URLs.

The list, in canonical form, is packed into a blocked Bloom filter: each URL
sets a few bits of one 64-bit block. The filter is far smaller than the list, so
every page is tested against it in place. Only the possible hits are shuffled to
an exact hash join with the list, which removes the false ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed

#: Listed URLs per 64-bit block, and bits that each sets.
URLS_PER_BLOCK, BITS = 4, 4
#: Blocks that are broadcast at most (16 bytes each); a larger filter is joined by shuffling.
BROADCAST_BLOCKS = 1_000_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, and the paths that begin with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _rest(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    return F.translate(F.regexp_extract(_rest(url), r"^[^/?#]*", 0), _UPPER, _LOWER)


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(url), r"^[^/?#]*([^?#]*)", 1)


def canonical(url: Column) -> Column:
    """Host without ``www.``, path without a closing slash, and the query
    without parameters that only track visits. Null stays null."""
    query = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    kept = F.array_join(F.array_sort(F.filter(query, lambda p: (p != "") & ~p.rlike(r"^(utm_[a-z]+|ref|gclid|fbclid)(=|$)"))), "&")
    return F.when(url.isNotNull(), F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), r"/+$", ""), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def _mask(url: Column) -> Column:
    """The bits that a URL sets in its block."""
    bits = F.xxhash64(url, F.lit("bits"))
    one = lambda k: F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(bits, 6 * k).bitwiseAND(63).cast("int"))
    mask = one(0)
    for k in range(1, BITS):
        mask = mask.bitwiseOR(one(k))
    return mask


def judge(pages: DataFrame, listed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge each row of ``pages`` (page_id, url).

    ``listed`` has the blocked URLs (url), in any form. Returns per row:
    page_id, host, path, rule (the longest that fits, else null), verdict: the
    rule's, else ``block`` for a listed URL and ``allow`` for others. A null
    url, or one without ``://``, has an empty host and path, and is allowed. Of
    rules with the same length the first counts.
    """
    ranked = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = lambda r: ((F.col("host") == r.host) | F.endswith("host", F.lit("." + r.host))) & F.startswith("path", F.lit(r.path))
    choose = lambda value: F.coalesce(*(F.when(fits(r), F.lit(value(r))) for r in ranked), F.lit(None).cast("string"))
    seen = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), F.when(F.instr("url", "://") > 0, canonical(F.col("url"))).alias("canonical"))
    seen = seen.withColumn("rule", choose(lambda r: r.host + r.path)).withColumn("ruled", choose(lambda r: r.verdict))

    listed = checkpointed(listed.where(F.instr("url", "://") > 0).select(canonical(F.col("url")).alias("canonical")).distinct())
    blocks = listed.count() // URLS_PER_BLOCK + 1
    block = F.pmod(F.xxhash64("canonical"), F.lit(blocks))
    bloom = listed.groupBy(block.alias("block")).agg(F.bit_or(_mask(F.col("canonical"))).alias("bits"))
    bloom = F.broadcast(bloom) if blocks <= BROADCAST_BLOCKS else bloom
    # pages under a rule need no look-up; their own id keeps them apart in a shuffle
    open_block = F.when(F.col("ruled").isNull() & F.col("canonical").isNotNull(), block).otherwise(-1 - F.abs(F.xxhash64("page_id") % (1 << 40)))
    tested = seen.withColumn("block", open_block).join(bloom, "block", "left")
    mask = _mask(F.col("canonical"))
    tested = tested.withColumn("possible", F.coalesce(F.col("bits").bitwiseAND(mask) == mask, F.lit(False)))
    hits = tested.where("possible").join(listed.withColumn("listed", F.lit(True)), "canonical", "left")
    rest = tested.where(~F.col("possible")).withColumn("listed", F.lit(False))
    verdict = F.coalesce("ruled", F.when(F.col("listed"), "block").otherwise("allow"))
    return hits.unionByName(rest).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
