"""Document fingerprints from closed syncmers.

A stretch of ``SPAN`` bytes is an anchor if its smallest inner stretch of
``INNER`` bytes (by hash) lies at one of its two edges. That depends on nothing
outside the stretch, so an edit moves or removes only the anchors it touches.
A fingerprint keeps the anchors with the smallest hashes and their positions.
Two fingerprints are alike as far as they share anchors in the same order.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.tables import read

SPAN, INNER = 20, 8
#: Anchors that a fingerprint keeps.
ANCHORS = 48
_ENTRY = np.dtype([("hash", ">u8"), ("at", ">u4")])
#: Runs of neighbouring documents: rows in each, and how many at most.
RUN_ROWS, RUNS = 1_000, 10_000


def _anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all anchors that lie inside one text."""
    sums = hashing.prefix_sums(data)
    count = len(data) - SPAN + 1
    if count < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.arange(len(data) - INNER + 1)
    inner = hashing.span_hashes(sums, at, at + INNER)
    width = SPAN - INNER + 1
    low, size = inner, 1
    while size * 2 <= width:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:count], low[width - size : width - size + count])
    at = np.flatnonzero((inner[:count] == low) | (inner[width - 1 :] == low))
    inside = at + SPAN <= bounds[np.searchsorted(bounds, at, "right")]
    at = at[inside]
    return at, hashing.span_hashes(sums, at, at + SPAN)


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """A fingerprint per text: anchors by rising hash. A text without anchors
    is one itself; an empty or null one has none."""
    found = []
    for _, data, bounds in hashing.slices(texts):
        at, hashes = _anchors(data, bounds)
        first = np.searchsorted(at, bounds)
        sums = hashing.prefix_sums(data)
        whole = hashing.span_hashes(sums, bounds[:-1], bounds[1:])
        for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if a < b:
                h, where = np.unique(hashes[a:b], return_index=True)
                entry = np.empty(min(len(h), ANCHORS), _ENTRY)
                entry["hash"], entry["at"] = h[:ANCHORS], (at[a:b] - bounds[i])[where[:ANCHORS]]
            else:
                entry = np.zeros(int(bounds[i + 1] > bounds[i]), _ENTRY)
                entry["hash"] = whole[i]
            found.append(entry)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of the smallest anchors of both texts that both have, in the
    same order: 1 for equal texts, near 0 for unrelated ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    every = np.union1d(a["hash"], b["hash"])[:ANCHORS]
    _, i, j = np.intersect1d(a["hash"], b["hash"], assume_unique=True, return_indices=True)
    i, j = i[a["hash"][i] <= every[-1]], j[b["hash"][j] <= every[-1]]
    longest: list[int] = []  # of the rising runs so far, by length, the smallest end
    for x in b["at"][j][np.argsort(a["at"][i], kind="stable")].tolist():
        k = bisect_left(longest, x)
        longest[k : k + 1] = [x]
    return len(longest) / len(every)


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents out so that each is followed by the next one down.

    The order is by falling doc_id, then by the text's hash; null ids come
    last. It is cut into runs by id, and each run ends with a copy of the row
    that follows it (``follower`` 1), the first row of all for the last run.
    Rows come sorted, every run within one partition.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("key", F.xxhash64("text"))
    low, high, rows = docs.agg(F.percentile_approx("doc_id", F.array(F.lit(0.001), F.lit(0.999)), 10_000).alias("q"), F.count("*").alias("n")).select(F.col("q")[0], F.col("q")[1], "n").first()
    runs = min(RUNS, rows // RUN_ROWS + 1)
    low, high = low or 0, high or 0
    place = F.floor((F.col("doc_id") - low) * (runs / (high - low + 1)))
    docs = docs.withColumn("run", F.coalesce(F.least(F.greatest(place, F.lit(0)), F.lit(runs - 1)), F.lit(-1)).cast("long"))
    order = F.struct(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"), "key")
    # at most RUNS + 1 rows: the head of each run goes to the end of the one before
    heads = docs.groupBy("run").agg(F.max(order).alias("head"))
    falling = Window.orderBy(F.desc("run"))
    heads = heads.select("head.*", F.coalesce(F.lag("run").over(falling), F.min("run").over(Window.partitionBy())).alias("before"))
    followers = docs.join(F.broadcast(heads), F.coalesce("doc_id", F.lit(-(1 << 63))).eqNullSafe(F.col("id")) & (docs["key"] == heads["key"]))
    followers = followers.groupBy(F.col("before").alias("run")).agg(F.first("doc_id").alias("doc_id"), F.first("text").alias("text"), F.first(docs["key"]).alias("key"))
    both = docs.withColumn("follower", F.lit(0)).unionByName(followers.withColumn("follower", F.lit(1)))
    return both.repartition("run").sortWithinPartitions("run", "follower", F.desc_nulls_last("doc_id"), F.desc("key")).select("run", "follower", "doc_id", "text")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and a copy whose last third comes from the next document.

    Returns per row of ``docs`` (doc_id, text): doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next. Null texts count
    as empty. Repeated ids are each other's neighbours.
    """

    def run(batches):
        carry: list[tuple] = []
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                rows = carry + list(zip(*(part.column(c).to_pylist() for c in ("run", "follower", "doc_id", "text"))))
                carry = rows[-1:]
                pairs = [i for i in range(len(rows) - 1) if not rows[i][1]]
                if not pairs:
                    continue
                texts = [row[3] or "" for row in rows]
                edited = [texts[i][: len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][: len(texts[i]) // 3] for i in pairs]
                own, other = fingerprints(pa.array(texts, pa.large_string())), fingerprints(pa.array(edited, pa.large_string()))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array([rows[i][2] for i in pairs], pa.int64()),
                        "n_chars": pa.array([len(texts[i]) for i in pairs], pa.int64()),
                        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                        "fingerprint": [own[i].tobytes().hex() for i in pairs],
                        "edited_fingerprint": [e.tobytes().hex() for e in other],
                        "near_edited": pa.array([likeness(own[i], e) for i, e in zip(pairs, other)], pa.float64()),
                        "near_next": pa.array([likeness(own[i], own[i + 1]) for i in pairs], pa.float64()),
                    }
                )

    return with_neighbours(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and measure how well edits and strangers are told apart."""
    return compare_with_edits(read(spark, data_dir, "documents"))
