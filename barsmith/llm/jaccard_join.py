"""Near-duplicate documents by an exact Jaccard join on word shingles.

The order of all shingles (by hash) is cut into fragments, and overlaps are
counted fragment by fragment and summed:

1. Each fragment counts, per distinct shingle set, the shingles that some
   other set holds too. A set similar to another shares at least the threshold
   of its own shingles, so sets whose summed count is lower have no partner.
   In ordinary text this leaves a few per cent of the documents.
2. The rest are put into blocks: sets that share one of their rarest shingles,
   directly or through others. By the prefix principle every similar pair lies
   in one block.
3. In a block, the overlaps of all pairs are sums of one small matrix product
   per fragment. Large blocks are cut into tiles of bounded size, so no task
   holds a whole block, and pairs never become rows.

Equal sets are handled once. Set identities are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import hashing
from barsmith.llm.components import connected_components
from barsmith.llm.tables import checkpointed, read

#: Shingles that one task holds of a fragment, on average.
FRAGMENT_SHINGLES = 4_000_000
#: Shingles that are sorted together before they are dealt to fragments.
BATCH_SHINGLES = 1_000_000
#: Sets on one side of a tile.
TILE_SETS = 2048
#: Shingles whose partial overlaps are counted in one matrix product.
COLUMNS = 2048


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray]]:
    """The rows of each slice of text, their shingle sets, and the sets' signatures."""
    for batch in batches:
        for row, data, bounds in hashing.slices(batch.column("text")):
            sets = hashing.shingle_sets(data, bounds, size)
            yield batch.slice(row, len(sets)), sets, hashing.signatures(sets)


def document_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, text_key, n_shingles, signature) per row of ``docs``."""

    def run(batches):
        for rows, sets, signatures in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array([len(s) for s in sets], pa.int64()), pa.array(signatures)],
                ["doc_id", "text_key", "n_shingles", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, "doc_id long, text_key long, n_shingles long, signature long"
    )


def _deal(sets: list[np.ndarray], signatures: np.ndarray, fragments: int) -> Iterator[tuple]:
    """Deal the shingles of distinct sets to fragments.

    A shingle that several of these sets hold is settled here: it counts for
    each of them and travels once. The others travel with their set.
    """
    _, keep = np.unique(signatures, return_index=True)
    sets, signatures = [sets[i] for i in keep], signatures[keep]
    batch = int(hashing.mix(signatures).sum().view(np.int64))
    shingles = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(shingles)
    opens = np.ones(len(order), bool)
    opens[1:] = shingles[order[1:]] != shingles[order[:-1]]
    alone = opens & np.append(opens[1:], True)
    common = np.zeros(len(order), bool)
    common[order[~alone]] = True
    # top 24 bits choose the fragment, the low 32 bits name the shingle in it
    part = lambda x: ((x >> np.uint64(40)) * np.uint64(fragments) >> np.uint64(24)).astype(np.int64)
    name = lambda x: x.astype(np.uint32)
    settled = shingles[order[opens & ~alone]]
    where = part(shingles)
    width = len(sets)
    known = np.bincount(where[common] * width + owners[common], minlength=fragments * width).reshape(fragments, width)
    sent = np.bincount(where[~common] * width + owners[~common], minlength=fragments * width).reshape(fragments, width)
    own = name(shingles[~common])[np.argsort(where[~common], kind="stable")]
    cuts = np.concatenate(([0], np.cumsum(sent.sum(axis=1))))
    settled_cuts = np.searchsorted(part(settled), np.arange(fragments + 1))
    for f in range(fragments):
        held = np.flatnonzero(known[f] + sent[f])
        if len(held):
            yield (
                batch,
                f,
                signatures[held].tobytes(),
                known[f][held].astype(np.uint32).tobytes(),
                sent[f][held].astype(np.uint32).tobytes(),
                own[cuts[f] : cuts[f + 1]].tobytes(),
                name(settled[settled_cuts[f] : settled_cuts[f + 1]]).tobytes(),
            )


def _count_shared(group: pd.DataFrame) -> pd.DataFrame:
    """Per batch, how many shingles in this fragment each set shares with others."""
    joined = lambda column, kind: np.frombuffer(b"".join(group[column]), kind)
    signatures, known, sent = joined("signatures", np.int64), joined("known", np.uint32), joined("sent", np.uint32)
    own, settled = joined("own", np.uint32), joined("settled", np.uint32)
    _, which = np.unique(signatures, return_inverse=True)
    # settled shingles are held by many: as owner, -1 differs from any set
    names = np.concatenate((own, settled))
    owners = np.concatenate((np.repeat(which, sent), np.full(len(settled), -1))).astype(np.int64)
    order = np.argsort(names)
    names, owners = names[order], owners[order]
    shared = known.astype(np.int64)
    if len(names):
        opens = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        low = np.minimum.reduceat(owners, opens)
        many = (low == -1) | (low != np.maximum.reduceat(owners, opens))
        hit = np.empty(len(names), bool)
        hit[order] = np.repeat(many, np.diff(np.append(opens, len(names))))
        rows = np.repeat(np.arange(len(signatures)), sent)
        shared = shared + np.bincount(rows[hit[: len(own)]], minlength=len(signatures))
    ends = np.cumsum([len(x) // 8 for x in group["signatures"]])[:-1]
    counts = [part.astype(np.uint32).tobytes() for part in np.split(shared, ends)]
    return pd.DataFrame({"batch": group["batch"], "fragment": group["fragment"], "signatures": group["signatures"], "shared": counts})


def _sum_fragments(group: pd.DataFrame) -> pd.DataFrame:
    """Add up one batch's counts; batches of the same sets share a name, and their counts are equal."""
    group = group.drop_duplicates("fragment")
    signatures, which = np.unique(np.frombuffer(b"".join(group["signatures"]), np.int64), return_inverse=True)
    shared = np.bincount(which, np.frombuffer(b"".join(group["shared"]), np.uint32), len(signatures))
    return pd.DataFrame({"signature": signatures, "shared": shared.astype(np.int64)})


def shared_counts(docs: DataFrame, fragments: int, words: int = 5) -> DataFrame:
    """(signature, shared): how many shingles of each set occur in other sets."""
    names = ["batch", "fragment", "signatures", "known", "sent", "own", "settled"]

    def run(batches):
        def dealt():
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*_deal(sets, np.concatenate(marks), fragments)), types)], names)

        types = [pa.int64(), pa.int64(), *[pa.binary()] * 5]
        sets, marks, held = [], [], 0
        for _, more, signatures in _sets(batches, words):
            full = [i for i, s in enumerate(more) if len(s)]
            if full:
                sets += [more[i] for i in full]
                marks.append(signatures[full])
                held += sum(len(more[i]) for i in full)
            if held >= BATCH_SHINGLES:
                yield dealt()
                sets, marks, held = [], [], 0
        if sets:
            yield dealt()

    dealt = docs.select("text").mapInArrow(run, "batch long, fragment long, signatures binary, known binary, sent binary, own binary, settled binary")
    counted = dealt.groupBy("fragment").applyInPandas(_count_shared, "batch long, fragment long, signatures binary, shared binary")
    # a batch's counts come back in one row per fragment, not one per set and fragment
    summed = counted.groupBy("batch").applyInPandas(_sum_fragments, "signature long, shared long")
    return summed.groupBy("signature").agg(F.max("shared").alias("shared"))


def _linked(overlap: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    union = left[:, None] + right[None, :] - overlap
    return 100 * overlap >= percent * union


def _overlaps(left: list[np.ndarray], right: list[np.ndarray] | None) -> np.ndarray:
    """Sizes of all intersections, as a sum over fragments of the shingle order."""
    sides = [left] if right is None else [left, right]
    sets = [s for side in sides for s in side]
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[keep]
    column = place[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(left), len(sides[-1])), np.float32)
    last = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, last, COLUMNS):
        a, b = np.searchsorted(column, (start, start + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, last - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        total += held[: len(left)] @ held[len(sets) - len(sides[-1]) :].T
    return total.astype(np.int64)


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric link matrix reaches."""
    label = np.arange(len(links))
    while True:
        low = np.where(links, label[None, :], len(links)).min(axis=1)
        low = np.minimum(label, low)
        low = low[low]
        if (low == label).all():
            return label
        label = low


def _solve(members: pd.DataFrame, cross: bool, percent: int) -> pd.DataFrame:
    """Links among one side of a tile, or only between its two sides."""
    sides = [members[members["side"] == k] for k in (0, 1)] if cross else [members]
    sets = [[np.asarray(s, np.int64) for s in side["shingles"]] for side in sides]
    sizes = [np.array([len(s) for s in side], np.int64) for side in sets]
    between = _linked(_overlaps(sets[0], sets[1] if cross else None), sizes[0], sizes[-1], percent)
    copies = [side["copies"].to_numpy() for side in sides]
    if cross:
        a, b = between.shape
        links = np.zeros((a + b, a + b), bool)
        links[:a, a:], links[a:, :a] = between, between.T
        count = np.concatenate((between @ copies[1], between.T @ copies[0]))
    else:
        np.fill_diagonal(between, True)  # shingles that only one set holds weren't counted
        links, count = between, between @ copies[0] - 1
    signatures = np.concatenate([side["signature"].to_numpy() for side in sides])
    return pd.DataFrame({"signature": signatures, "root": signatures[_roots(links)], "links": count})


def similar_sets(sets: DataFrame, percent: int = 80) -> DataFrame:
    """Join sets with a Jaccard similarity of at least ``percent`` per cent.

    ``sets`` has (signature, copies, shingles), a row for each distinct set.
    Returns (signature, root, links): sets of one component share a root;
    links counts the documents a set's document is similar to.
    """
    postings = sets.select("signature", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = postings.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ranked = postings.join(held, "shingle").groupBy("signature", "n").agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common"))
    # the rarest n - ceil(n * percent / 100) + 1 shingles, of which those that no other set holds come first
    prefix = F.expr(f"n - ceil(n * {percent} / 100) + 1 - (n - size(common))").cast("int")
    rare = checkpointed(ranked.where(prefix > 0).select("signature", F.explode(F.slice("common", 1, F.greatest(prefix, F.lit(1)))).alias("x")).select("signature", "x.shingle"))
    heads = rare.groupBy("shingle").agg(F.min("signature").alias("head"), F.count("*").alias("held")).where("held > 1")
    blocks = connected_components(rare.join(heads, "shingle").select("signature", "head").distinct(), "signature", "head")

    members = checkpointed(sets.join(blocks.select(F.col("node").alias("signature"), F.col("component").alias("block")), "signature"))
    lots = max(1, members.count() // TILE_SETS)
    sizes = members.groupBy("block").agg(F.count("*").alias("size"))
    cuts = F.ceil(F.col("size") / TILE_SETS).cast("int")
    chunk = F.pmod(F.xxhash64("signature"), "cuts").cast("int")
    tiles = (
        members.join(sizes, "block")
        .withColumn("cuts", cuts)
        .withColumn("chunk", chunk)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
        .withColumn("i", F.least("chunk", "other"))
        .withColumn("j", F.greatest("chunk", "other"))
        .withColumn("side", (F.col("chunk") != F.col("i")).cast("int"))
        # small blocks travel together; a tile of a large one is a group of its own
        .withColumn("lot", F.when(F.col("cuts") > 1, F.col("block")).otherwise(F.pmod(F.xxhash64("block"), F.lit(lots))))
    )

    def run(group: pd.DataFrame) -> pd.DataFrame:
        cross = bool(group["i"].iat[0] != group["j"].iat[0])
        return pd.concat([_solve(block, cross, percent) for _, block in group.groupby("block")])

    solved = tiles.select("lot", "cuts", "i", "j", "block", "side", "signature", "copies", "shingles").groupBy("lot", F.col("cuts") > 1, "i", "j").applyInPandas(
        run, "signature long, root long, links long"
    )
    solved = checkpointed(solved)
    joined = connected_components(solved, "signature", "root").select(F.col("node").alias("signature"), F.col("component").alias("root"))
    return solved.groupBy("signature").agg(F.sum("links").alias("links")).where("links > 0").join(joined, "signature", "left").select(
        "signature", F.coalesce("root", "signature").alias("root"), "links"
    )


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar text.

    Two rows of ``docs`` (doc_id, text) are linked when their sets of distinct
    ``words``-word shingles, over white-space words with A-Z lower-cased, have
    a Jaccard similarity of at least ``percent`` per cent. A text with fewer
    words counts as one shingle. Null, empty and blank texts have none and are
    linked with nothing. Repeated rows are copies of each other. Columns other
    than doc_id and text are ignored.

    Returns per row: doc_id, n_shingles, component_id (the smallest doc_id the
    row reaches by links, its own included; null ids only if it reaches no
    other), n_links (rows it is linked with), text_key (the text's hash) and group
    (the same for all rows of a component; null without links).
    """
    found = checkpointed(document_sets(docs, words))
    total = found.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_counts(docs, int(total // FRAGMENT_SHINGLES) + 1, words)
    distinct = found.where("n_shingles > 0").groupBy("signature").agg(
        F.count("*").alias("copies"), F.max("n_shingles").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("first")
    )
    candidates = checkpointed(distinct.join(shared, "signature").where(F.expr(f"100 * shared >= {percent} * n")).select("signature", "copies", "first.doc_id", "first.text_key"))

    def run(batches):
        for rows, sets, signatures in _sets(batches, words):
            yield pa.RecordBatch.from_arrays(
                [pa.array(signatures), rows.column("copies"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["signature", "copies", "shingles"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        candidates, F.col("id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("text") == F.col("text_key"))
    )
    sets = texts.select("copies", "text").mapInArrow(run, "signature long, copies long, shingles array<long>")
    similar = similar_sets(checkpointed(sets.dropDuplicates(["signature"])), percent)

    copies = distinct.select("signature", "copies")
    placed = found.join(copies, "signature", "left").join(similar, "signature", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.coalesce("root", "signature")).alias("root"),
        F.when(F.col("n_shingles") > 0, F.coalesce(F.col("links"), F.col("copies") - 1)).otherwise(0).alias("n_links"),
    )
    placed = checkpointed(placed)
    lowest = placed.where("n_links > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return placed.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"), "n_links", "text_key", F.when(F.col("n_links") > 0, F.col("root")).alias("group"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates, to keep one of each."""
    return near_duplicates(read(spark, data_dir, "documents"))
