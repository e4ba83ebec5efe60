"""Language identification by naive Bayes over hashed character n-grams.

Letters are lower-cased and everything between words counts as one gap. The
n-grams of one to three characters fall into a fixed number of bins. Training
counts bins per language over a bounded sample of labelled texts; the matrix
of log-probabilities, a few hundred kilobytes per language, goes to every task,
which scores whole texts in batches.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.tables import bounded_sample, held_out, read

BINS = 1 << 16
ORDERS = (1, 2, 3)
#: Labelled texts that training reads at most, on average.
TRAINING_TEXTS = 50_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Each code point's lower-case letter or mark, or 0 for all others, and whether it is a letter."""
    table, letter = np.zeros(0x110000, np.uint32), np.zeros(0x110000, bool)
    for c in range(0x110000):
        kind = unicodedata.category(chr(c))[0]
        if kind in "LM":
            table[c], letter[c] = ord(chr(c).lower()[0]), kind == "L"
    return table, letter


def _bins(data: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The bin of each n-gram by order and start, the texts' bounds in code points, and the letter count of each text."""
    table, letter = _letters()
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    chars = table[points]
    heads = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    bounds = heads[bounds]
    # marks, such as those that colour an emoji, are no text of their own
    known = np.diff(np.concatenate(([0], np.cumsum(letter[points])))[bounds])
    for i in np.flatnonzero(known == 0):
        chars[bounds[i] : bounds[i + 1]] = 0
    letters = np.concatenate(([0], np.cumsum(chars > 0)))
    bins = []
    rolled = np.zeros(len(chars), np.uint32)
    for j in range(max(ORDERS)):
        rolled[: max(len(chars) - j, 0)] += chars[j:] * np.uint32((0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)[j])
        if j + 1 in ORDERS:
            b = ((rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * j) >> np.uint32(16)).astype(np.int64)
            # an n-gram without letters, or that leaves its text, says nothing
            b[letters[np.minimum(np.arange(len(chars)) + j + 1, len(chars))] == letters[:-1]] = BINS
            for k in range(j):
                ends = bounds[1:] - 1 - k
                b[ends[ends >= 0]] = BINS
            bins.append(b)
    return bins, bounds, known


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Fit on (text, lang), of which at most about ``texts`` rows are used.

    Rows without text or lang are ignored. Returns the languages in order and
    their log-probabilities per bin; the last column holds their priors.
    """

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for row, data, bounds in hashing.slices(batch.column("text")):
                bins, bounds, _ = _bins(data, bounds)
                for i, lang in enumerate(langs[row : row + len(bounds) - 1]):
                    mine = counts.setdefault(lang, np.zeros(BINS + 1, np.int64))
                    for b in bins:
                        held = np.bincount(b[bounds[i] : bounds[i + 1]], minlength=BINS + 1)
                        held[BINS] = 0
                        mine += held
                    mine[BINS] += 1
        for lang, mine in counts.items():
            held = np.flatnonzero(mine)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held), pa.string()), pa.array(held), pa.array(mine[held])], ["lang", "bin", "n"])

    usable = bounded_sample(labelled.select("text", "lang").dropna(), texts)
    rows = usable.mapInArrow(count, "lang string, bin long, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n"))
    rows = rows.groupBy("lang").agg(F.collect_list("bin").alias("bins"), F.collect_list("n").alias("n")).orderBy("lang").collect()
    weights = np.zeros((len(rows), BINS + 1), np.float32)
    for k, row in enumerate(rows):
        counts = np.zeros(BINS + 1)
        counts[row["bins"]] = row["n"]
        weights[k, :BINS] = np.log((counts[:BINS] + 0.5) / (counts[:BINS].sum() + 0.5 * BINS))
        weights[k, BINS] = np.log(counts[BINS])
    return [row["lang"] for row in rows], weights


def identify(docs: DataFrame, langs: list[str], weights: np.ndarray) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) per row of ``docs`` (doc_id, held_out, text).

    ``lang_pred`` is the likeliest language and ``score`` its posterior
    probability. A null text, one without letters, or a model without
    languages gives ``und`` and 0. Ties go to the first language by name.
    """
    model = docs.sparkSession.sparkContext.broadcast((weights[:, :BINS], weights[:, BINS]))

    def score(batches):
        table, priors = model.value
        table = np.concatenate((table, np.zeros((len(table), 1), np.float32)), axis=1)
        for batch in batches:
            names, scores = [], []
            for _, data, bounds in hashing.slices(batch.column("text")):
                bins, bounds, letters = _bins(data, bounds)
                known = np.flatnonzero(letters if len(langs) else letters * 0)
                sums = np.empty((len(langs), len(known)))
                for k in range(len(langs)):
                    each = sum(table[k][b] for b in bins) if len(known) else np.zeros(0)
                    # texts without letters between two others add nothing to the first
                    sums[k] = np.add.reduceat(each, bounds[:-1][known], dtype=np.float64) + priors[k] if len(known) else 0
                name, point = np.full(len(letters), UNKNOWN, object), np.zeros(len(letters))
                if len(known):
                    best = sums.argmax(axis=0)
                    name[known] = np.array(langs, object)[best]
                    point[known] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
                names += name.tolist()
                scores += point.tolist()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(score, "doc_id long, held_out boolean, lang_pred string, score double")


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn languages from three quarters of the labelled documents and name every document's."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out())
    langs, weights = train(docs.where("doc_id is not null and not held_out"))
    return identify(docs, langs, weights)
