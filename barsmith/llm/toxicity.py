"""Toxicity scores from the nearest labelled examples.

Training reads a bounded sample of labelled texts and indexes each over all its
terms (words and their beginnings). A term's TF-IDF weight is scaled by how well
it tells the labels apart, so that a rare insult outweighs a shared topic, but no
term is left out. A text's neighbours by cosine are found exactly: common terms
are multiplied as a matrix for many texts at once, the others by posting lists.
They vote with their similarity, against the share of toxic examples overall.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.tables import bounded_sample, checkpointed, held_out, read

#: Labelled texts that training reads at most, on average.
TRAINING_TEXTS = 20_000
#: Word beginnings that count as terms, in bytes.
BEGINNINGS = (5, 6, 7, 8)
#: Bits of a term's hash. An Arrow batch has fewer texts than the others can count.
HASH_BITS = 48
#: Terms in more than this share of the examples are common ones.
COMMON = 0.05
#: Examples in a block, and texts that are compared with a block at once.
BLOCK, ROWS = 128, 256
#: Postings that are added up at once, about.
POSTINGS = 1 << 14
#: Examples that the others are sorted by when the blocks are made.
LANDMARKS = 64
NEIGHBOURS = 15
#: Weight of the overall share of toxic examples, in neighbours.
PRIOR = 1.0
TOXIC_FROM = 0.3

#: 1 + log(n), what n occurrences of a term weigh; more than the last count as that.
LOGS = 1 + np.log(np.maximum(np.arange(1 << 16), 1))

_WORD = np.zeros(256, bool)
_WORD[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all terms of a slice, the text each is from, and the texts' word counts."""
    starts, ends, first = hashing.spans(_WORD[data], bounds)
    sums = hashing.prefix_sums(data)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(first))
    found = [hashing.span_hashes(sums, starts, ends)]
    owners = [owner]
    for n in BEGINNINGS:
        long = ends - starts > n
        found.append(hashing.span_hashes(sums, starts[long], starts[long] + n) + np.uint64(n))
        owners.append(owner[long])
    return np.concatenate(found), np.concatenate(owners), np.diff(first)


def _counted(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct terms of each text, by text: hash, text and count. One sort serves
    both, as a hash of 48 bits leaves room for the text's number in the slice."""
    mask = np.uint64((1 << HASH_BITS) - 1)
    keys = np.sort(owners.astype(np.uint64) << np.uint64(HASH_BITS) | hashes & mask)
    fresh = np.ones(len(keys), bool)
    fresh[1:] = keys[1:] != keys[:-1]
    at = np.flatnonzero(fresh)
    keys = keys[at]
    return keys & mask, (keys >> np.uint64(HASH_BITS)).astype(np.int64), np.diff(np.append(at, len(fresh)))


@dataclass
class Examples:
    """Labelled examples as an inverted index over all their terms, in blocks."""

    terms: np.ndarray  # sorted hashes
    gain: np.ndarray  # by term: inverse document frequency, scaled by evidence
    share: float  # of toxic texts in the sample
    labels: np.ndarray  # by example
    ids: np.ndarray
    list: np.ndarray  # by term: its posting list; terms that always occur together share one
    first: np.ndarray  # where each list begins
    posting: np.ndarray  # example * 65,536 + count of the term in it, rising within a list
    length: np.ndarray  # of each example's vector

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray]:
        """Each list's column in the matrix of common ones, or -1, and that matrix."""
        often = np.flatnonzero(np.diff(self.first) > COMMON * len(self.labels))
        column = np.full(len(self.first) - 1, -1)
        column[often] = np.arange(len(often))
        matrix = np.zeros((len(self.labels), len(often)), np.float32)
        for k, t in enumerate(often.tolist()):
            postings = self.posting[self.first[t] : self.first[t + 1]]
            matrix[postings >> 16, k] = LOGS[postings & 0xFFFF] / self.length[postings >> 16]
        return column, matrix

    @cached_property
    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Where each block begins, and the greatest weight of each common term in it."""
        starts = np.arange(0, len(self.labels), BLOCK)
        return starts, np.maximum.reduceat(self.common[1], starts, axis=0)

    def weigh(self, hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The posting lists of each text's known terms: text, list, and what the
        list's counts are worth to a text whose own vector has length 1."""
        if not len(self.terms):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        hashes, text, counts = _counted(hashes, owners)
        term = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = (self.terms[term] == hashes) & (self.gain[term] > 0)
        text, term = text[hit], term[hit]
        weight = LOGS[np.minimum(counts[hit], 0xFFFF)] * self.gain[term]
        weight *= self.gain[term] / np.sqrt(np.bincount(text, weight**2, texts))[text]
        lists = len(self.first)
        both, at = np.unique(text * lists + self.list[term], return_inverse=True)
        return both // lists, both % lists, np.bincount(at, weight, len(both))

    def nearest(self, term: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The examples nearest to one text (lists and weights) and their cosines; ties go to the one that stands first."""
        return next(self.neighbours([(term, weight)]))

    def neighbours(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``nearest`` for each of several texts, given as lists and weights."""
        (column, matrix), (starts, greatest) = self.common, self.blocks
        for start in range(0, len(texts), ROWS):
            some = texts[start : start + ROWS]
            asked, dots = np.zeros((len(some), matrix.shape[1])), np.empty((len(some), len(matrix)))
            for i, (lists, weight) in enumerate(some):
                often = column[lists] >= 0
                asked[i, column[lists[often]]] = weight[often]
                dots[i] = self._rare(lists[~often], weight[~often])
            single = asked.astype(np.float32)
            # the best of each block by rarer terms alone: so near are a text's neighbours
            # at least; the margin is far above the error of single precision
            best = np.maximum.reduceat(dots, starts, axis=1)
            least = np.partition(best, -NEIGHBOURS)[:, -NEIGHBOURS] - 1e-4 if len(starts) > NEIGHBOURS else np.zeros(len(some))
            reach = best + single @ greatest.T >= least[:, None]
            cosines = np.full(dots.shape, -1, np.float32)
            for k, begin in enumerate(starts.tolist()):
                rows, block = np.flatnonzero(reach[:, k]), slice(begin, begin + BLOCK)
                if len(rows):
                    cosines[rows, block] = dots[rows, block] + single[rows] @ matrix[block].T
            for i in range(len(some)):
                near = np.flatnonzero(cosines[i] >= least[i])
                if len(near) > NEIGHBOURS:
                    near = near[cosines[i, near] >= np.partition(cosines[i, near], -NEIGHBOURS)[-NEIGHBOURS] - 1e-4]
                exact = np.round(dots[i, near] + matrix[near].astype(float) @ asked[i], 9)
                order = np.lexsort((near, -exact))[:NEIGHBOURS]
                order = order[exact[order] > 0]
                yield near[order], exact[order]

    def _rare(self, lists: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The part of every example's cosine that is due to these posting lists."""
        dots = np.zeros(len(self.labels))
        begin, end = self.first[lists], self.first[lists + 1]
        # some lists at a time, so that what is made of them stays in the processor's cache
        cuts = np.searchsorted(np.cumsum(end - begin), np.arange(0, (end - begin).sum(), POSTINGS)).tolist()
        for a, b in zip(cuts, [*cuts[1:], len(lists)]):
            if a < b:
                postings = np.concatenate([self.posting[i:j] for i, j in zip(begin[a:b].tolist(), end[a:b].tolist())])
                weights = np.repeat(weight[a:b], end[a:b] - begin[a:b])
                weights *= LOGS.take(postings & 0xFFFF, mode="clip")
                np.add.at(dots, postings >> 16, weights)
        return dots / self.length


@dataclass
class Index:
    """The trained examples as compressed bytes. They are unpacked where texts are
    compared; the driver only passes them on."""

    packed: bytes

    @cached_property
    def examples(self) -> Examples:
        return pickle.loads(zlib.decompress(self.packed))

    def unpack(self) -> Examples:
        """The examples, for a task that has no more use for the bytes."""
        examples = self.examples
        self.packed = b""
        return examples

    def __getstate__(self) -> dict[str, bytes]:
        return {"packed": self.packed}


def _packed(examples: Examples) -> bytes:
    return zlib.compress(pickle.dumps(examples), 1)


def _ratio(toxic: np.ndarray, clean: np.ndarray, toxics: int, cleans: int) -> np.ndarray:
    """How much better two rates explain a term's counts than one (log-likelihood ratio)."""
    both = toxic + clean
    part = lambda seen, expected: seen * np.log(np.maximum(seen, 1e-9) / expected)
    share = toxics / max(toxics + cleans, 1)
    return 2 * (part(toxic, np.maximum(both * share, 1e-9)) + part(clean, np.maximum(both * (1 - share), 1e-9)))


def _gains(rates: DataFrame, toxics: int, cleans: int) -> tuple[np.ndarray, np.ndarray]:
    """All terms, sorted, and what each is worth, from its counts by label."""
    told = rates.groupBy("term").agg(F.sum("toxic").cast("int").alias("toxic"), F.sum("clean").cast("int").alias("clean")).toArrow()
    terms, toxic, clean = (told.column(c).to_numpy() for c in ("term", "toxic", "clean"))
    order = np.argsort(terms.view(np.uint64))
    terms, toxic, clean = terms.view(np.uint64)[order], toxic[order].astype(float), clean[order].astype(float)
    gain = np.log((toxics + cleans + 1) / (toxic + clean)) * np.sqrt(np.maximum(_ratio(toxic, clean, toxics, cleans), 0))
    if not toxics or not cleans:
        gain[:] = 0
    return terms, gain.astype(np.float32)


def _in_blocks(index: Examples, lists: list[tuple[np.ndarray, np.ndarray]]) -> None:
    """Fill the postings of ``index`` from each example's terms and counts. An
    example stands beside those that are nearest to the same landmark."""

    def fill(order: np.ndarray) -> None:
        index.first = np.concatenate(([0], np.cumsum(sizes)))
        index.posting = np.zeros(index.first[-1], np.int64 if len(lists) >> 15 else np.int32)
        index.length = np.ones(len(lists))
        free = index.first[:-1].copy()
        for i, row in enumerate(order.tolist()):
            term, times = lists[row]
            index.posting[free[term]] = i << 16 | np.minimum(times, 0xFFFF)
            free[term] += 1
            index.length[i] = np.linalg.norm(LOGS[np.minimum(times, 0xFFFF)] * index.gain[term]) or 1

    sizes = np.zeros(len(index.terms), np.int64)
    for term, _ in lists:
        sizes[term] += 1
    order = np.argsort(index.ids, kind="stable")
    index.ids, index.labels = index.ids[order], index.labels[order]
    fill(order)
    if len(lists) > BLOCK:
        matrix = index.common[1]
        matrix *= index.gain[index.common[0] >= 0]  # in place, as it may take hundreds of megabytes
        like = matrix @ matrix[:: -(-len(lists) // LANDMARKS)].T
        groups = np.argsort(like.argmax(axis=1), kind="stable")
        index.ids, index.labels = index.ids[groups], index.labels[groups]
        del index.common, matrix
        fill(order[groups])
    if len(lists):
        # equal lists have equal sums of mixed postings
        sums = np.add.reduceat(hashing.mix(index.posting + 1), index.first[:-1])
        _, one, index.list = np.unique(sums, return_index=True, return_inverse=True)
        kept = np.zeros(len(sums), bool)
        kept[one] = True
        index.list = (np.cumsum(kept) - 1)[one][index.list]
        index.posting = index.posting[np.repeat(kept, sizes)]
        index.first = np.concatenate(([0], np.cumsum(sizes[kept])))


def train(labelled: DataFrame) -> Index:
    """Index (doc_id, text, toxic), a sample that fits in one task's memory.

    Null texts are empty; rows with a null label are ignored. Without rows of
    both labels no term tells anything, and every score is the overall share.
    """
    labelled = checkpointed(labelled.where("toxic is not null"))
    counts = {row["toxic"]: row["n"] for row in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxics, cleans = counts.get(1, 0), sum(n for label, n in counts.items() if label != 1)

    def count(batches):
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int64) == 1
            for row, data, bounds in hashing.slices(batch.column("text")):
                hashes, owners, _ = _counted(*_terms(data, bounds)[:2])
                term, at = np.unique(hashes, return_inverse=True)
                held = np.bincount(at, toxic[row + owners], len(term)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(held), pa.array(np.bincount(at, minlength=len(term)) - held)], ["term", "toxic", "clean"])

    rates = labelled.select("text", "toxic").mapInArrow(count, "term long, toxic long, clean long")
    terms, gain = _gains(rates, toxics, cleans)
    nothing = np.zeros(0, np.int64)
    index = Examples(terms, gain, toxics / max(toxics + cleans, 1), nothing, nothing, nothing, nothing, nothing, nothing)
    shared = labelled.sparkSession.sparkContext.broadcast(index)

    def look_up(batches):
        for batch in batches:
            for row, data, bounds in hashing.slices(batch.column("text")):
                hashes, text, times = _counted(*_terms(data, bounds)[:2])
                term = np.searchsorted(shared.value.terms, hashes)
                cuts = pa.array(np.searchsorted(text, np.arange(len(bounds))), pa.int32())
                rows = batch.slice(row, len(bounds) - 1)
                lists = [pa.ListArray.from_arrays(cuts, pa.array(values)) for values in (term.astype(np.int32), times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("toxic"), *lists], ["doc_id", "toxic", "terms", "times"])

    def build(batches):
        index, ids, labels, lists = shared.value, [], [], []
        for batch in batches:
            ids.append(batch.column("doc_id").to_numpy(zero_copy_only=False))
            labels.append(batch.column("toxic").to_numpy())
            lists += [(terms.values.to_numpy(), times.values.to_numpy()) for terms, times in zip(batch.column("terms"), batch.column("times"))]
        index = replace(index, ids=np.concatenate([nothing, *ids]), labels=np.concatenate([nothing, *labels]))
        _in_blocks(index, lists)
        fields = {name: getattr(index, name) for name in Examples.__dataclass_fields__}
        yield pa.RecordBatch.from_arrays([pa.array([_packed(Examples(**fields))], pa.binary())], ["packed"])

    examples = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(look_up, "doc_id long, toxic int, terms array<int>, times array<int>")
    # the sample is bounded, so one task can sort it into blocks
    packed = examples.repartition(1).mapInArrow(build, "packed binary").toArrow()["packed"]
    shared.destroy()
    return Index(packed[0].as_py() if len(packed) else _packed(index))


def score(docs: DataFrame, index: Index) -> DataFrame:
    """Add toxicity (0 to 1) and evidence (doc_ids of the nearest toxic
    examples, at most three) to ``docs``, for each whole text.

    A text that shares no term with any example, null and empty ones too, gets
    the overall share of toxic examples. Earlier columns of these names are replaced.
    """
    docs = docs.drop("toxicity", "evidence")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        index = shared.value.unpack()
        for batch in batches:
            scores, proofs = np.full(batch.num_rows, index.share), [[] for _ in range(batch.num_rows)]
            for row, data, bounds in hashing.slices(batch.column("text")):
                text, term, weight = index.weigh(*_terms(data, bounds)[:2], len(bounds) - 1)
                some, first = np.unique(text, return_index=True)
                found = index.neighbours(list(zip(np.split(term, first[1:]), np.split(weight, first[1:])))) if len(some) else ()
                for i, (near, cosines) in zip(some.tolist(), found):
                    toxic = index.labels[near] == 1
                    scores[row + i] = (cosines[toxic].sum() + PRIOR * index.share) / (cosines.sum() + PRIOR)
                    proofs[row + i] = index.ids[near[toxic]][:3].tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores), pa.array(proofs, pa.list_(pa.int64()))], [*batch.schema.names, "toxicity", "evidence"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{schema}, toxicity double, evidence array<bigint>")


def train_on_labels(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS) -> Index:
    """Learn from the labelled documents that aren't held out for tests. Of
    repeated labels of a document the highest counts."""
    marks = labels.where("doc_id is not null and toxic is not null").where(~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marks = checkpointed(bounded_sample(marks, texts))  # bounded, so it may be broadcast
    return train(docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the examples that speak for it."""
    docs = read(spark, data_dir, "documents")
    index = train_on_labels(docs, read(spark, data_dir, "labels"))
    return score(docs.select("doc_id", held_out().alias("held_out"), "text"), index).select(
        "doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence"
    )
