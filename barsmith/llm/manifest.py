"""A Merkle manifest of a data set, with a proof of membership for every row.

Each source's leaves, in order of id, form a tree of runs of three; the roots of
the sources form one more. Leaves are dealt into partitions of neighbours. A
partition works out the smallest set of nodes that it can't derive from its own
leaves (the Octopus way to merge proofs), fetches them once, derives the
interiors that its leaves share, and writes out each leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed

#: Nodes in a run, and levels that a partition of neighbouring leaves spans: 2,187 leaves.
RUN, LEVELS = 3, 7
PROOF = "array<struct<before: string, after: string>>"


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes and its text, ``-`` if null."""
    parts = []
    for field in fields:
        text = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def siblings(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the manifest's root if both are sound."""
    return F.aggregate(proof, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _height(leaves: int) -> int:
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // RUN), levels + 1
    return levels


def missing(places: range | list[int], leaves: int) -> Iterator[tuple[int, int]]:
    """(level, place) of every node that proofs of the leaves at ``places`` need
    and that these leaves don't yield, in a tree of so many leaves."""
    own, level = set(places), 0
    while leaves > 1:
        runs = {place // RUN for place in own}
        for run in sorted(runs):
            yield from ((level, place) for place in range(run * RUN, min(run * RUN + RUN, leaves)) if place not in own)
        own, leaves, level = runs, -(-leaves // RUN), level + 1


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add place (from 0, within its tree) and leaves (of the tree).

    Rows are sorted over all partitions, so a large tree is never in one task.
    A row's place is its number in its partition, plus the rows of its tree before that.
    """
    rows = checkpointed(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)).withColumn("at", F.monotonically_increasing_id())
    part = F.shiftright("at", 33).alias("part")
    runs = rows.groupBy(part, "tree").agg(F.count("*").alias("size"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("part", "tree", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("leaves"))
    return rows.select("*", part).join(runs, ["part", "tree"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _packed(nodes: DataFrame) -> DataFrame:
    """One row per partition of neighbours: tree, leaves, part and rows, in order of place."""
    rest = [c for c in nodes.columns if c not in ("tree", "leaves", "place")]
    part = F.floor(F.col("place") / RUN**LEVELS).alias("part")
    return nodes.groupBy("tree", "leaves", part).agg(F.array_sort(F.collect_list(F.struct("place", *rest))).alias("rows"))


def _lists(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int, pa.StructArray]]:
    heads = zip(*(batch.column(c).to_pylist() for c in ("tree", "leaves", "part")))
    for i, head in enumerate(heads):
        yield *head, batch.column("rows")[i].values


def _above(parts: DataFrame, base: int) -> DataFrame:
    """Nodes over packed ones of level ``base``: up to LEVELS levels, from leaves only the highest."""

    def climb(batches):
        for batch in batches:
            found = []
            for tree, leaves, part, rows in _lists(batch):
                nodes, level, top = rows.field("hash").to_pylist(), base, min(base + LEVELS, _height(leaves))
                place = part * RUN**LEVELS
                while level < top:
                    nodes = [_hash("".join(nodes[i : i + RUN])) for i in range(0, len(nodes), RUN)]
                    level, place = level + 1, place // RUN
                    if base or level == top:
                        found += [(tree, leaves, level, place + i, node) for i, node in enumerate(nodes)]
                if not base and not top:  # a lone leaf is its tree's root
                    found.append((tree, leaves, 0, 0, nodes[0]))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 5, (pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.string()))], ["tree", "leaves", "level", "place", "hash"])

    return parts.mapInArrow(climb, "tree string, leaves long, level int, place long, hash string")


def _upper(parts: DataFrame) -> DataFrame:
    """All nodes above the partitions of leaves: tree, leaves, level, place and hash."""
    highest = _height(parts.agg(F.max("leaves")).first()[0] or 0)
    nodes = checkpointed(_above(parts, 0))
    for base in range(LEVELS, highest, LEVELS):
        # trees that end here have one node left
        going = nodes.where((F.col("level") == base) & (F.col("leaves") > RUN**base)).drop("level")
        nodes = checkpointed(nodes.unionByName(_above(_packed(going), base)))
    return nodes


def _fetched(parts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The nodes that each partition lacks: tree, part and nodes, a row per partition."""

    def ask(batches):
        for batch in batches:
            found = [(tree, part, *node) for tree, leaves, part, rows in _lists(batch) for node in missing(rows.field("place").to_pylist(), leaves)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else [()] * 4, (pa.string(), pa.int64(), pa.int32(), pa.int64()))], ["tree", "part", "level", "place"])

    places = F.transform("rows", lambda row: F.struct(row["place"].alias("place")))
    wanted = parts.select("tree", "leaves", "part", places.alias("rows")).mapInArrow(ask, "tree string, part long, level int, place long")
    found = wanted.join(nodes.drop("leaves"), ["tree", "level", "place"]).groupBy("tree", "part").agg(F.collect_list(F.struct("level", "place", "hash")).alias("nodes"))
    return parts.select("tree", "part").join(found, ["tree", "part"], "left")


def _sides(own: dict[int, str], leaves: int, fetched: list[dict[int, str]]) -> list[dict[int, tuple[str, str]]]:
    """By level and place, what stands before and after a node in its run, for
    all nodes above the leaves in ``own``. Shared ones are derived once."""
    levels = []
    for level in range(_height(leaves)):
        known, above, sides = own | fetched[level], {}, {}
        for run in dict.fromkeys(place // RUN for place in own):
            hashes = [known[place] for place in range(run * RUN, run * RUN + RUN) if place in known]
            above[run] = _hash("".join(hashes))
            for k in range(len(hashes)):
                sides[run * RUN + k] = "".join(hashes[:k]), "".join(hashes[k + 1 :])
        levels.append(sides)
        own = above
    return levels


def _expanded(parts: DataFrame) -> DataFrame:
    """A row per leaf again: hash, row, the columns of ``top``, and the proof up to
    the tree's root and on through top.proof."""
    row, top = parts.schema["rows"].dataType.elementType["row"].dataType, parts.schema["top"].dataType

    def expand(batches):
        for batch in batches:
            for i, (_, leaves, _, rows) in enumerate(_lists(batch)):
                fetched = [{} for _ in range(_height(leaves))]
                for node in batch.column("nodes")[i].as_py() or ():
                    fetched[node["level"]][node["place"]] = node["hash"]
                places, hashes, top = rows.field("place").to_pylist(), rows.field("hash"), batch.column("top")[i].as_py()
                sides = _sides(dict(zip(places, hashes.to_pylist())), leaves, fetched)
                rest = [(run["before"], run["after"]) for run in top["proof"]]
                runs = [run for place in places for run in (*(level[place // RUN**k] for k, level in enumerate(sides)), *rest)]
                steps = pa.StructArray.from_arrays([pa.array([run[k] for run in runs], pa.string()) for k in (0, 1)], ["before", "after"])
                ends = pa.array([n * (len(sides) + len(rest)) for n in range(len(places) + 1)], pa.int32())
                same = [pa.array([top[name]] * len(places), pa.string()) for name in ("subroot", "root")]
                yield pa.RecordBatch.from_arrays([hashes, rows.field("row"), *same, pa.ListArray.from_arrays(ends, steps)], ["hash", "row", "subroot", "root", "proof"])

    return parts.mapInArrow(expand, f"hash string, row {row.simpleString()}, subroot string, root string, proof {PROOF}")


def proofs(leaves: DataFrame) -> DataFrame:
    """Prove that each row belongs to the data set.

    ``leaves`` has doc_id, source, leaf (a digest, as :func:`leaf` makes) and
    any other columns, which stay; small ones, as they are shuffled. Adds subroot
    (of the row's source), root (of all) and proof: for each level from the leaf
    up to the root, the siblings before and after. Earlier columns of these
    names are replaced. Leaves of a source are ordered by doc_id, then leaf, null
    first; sources by their bytes, null first. Repeated rows are leaves of their own.
    """
    rows = leaves.drop("subroot", "root", "proof")
    # a null source is a tree of its own, before all others
    tree = F.coalesce(F.concat(F.lit("s"), "source"), F.lit(""))
    parts = checkpointed(_packed(_placed(rows.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("hash"), F.struct(*rows.columns).alias("row")), ["doc_id", "hash"])))
    nodes = _upper(parts)
    subroots = nodes.where(F.col("leaves") <= F.pow(F.lit(RUN), "level")).select(F.lit("").alias("tree"), "hash", F.struct("tree").alias("row"))
    heads = checkpointed(_packed(_placed(subroots, ["row"])))
    nothing = F.struct(F.lit("").alias("subroot"), F.lit("").alias("root"), F.array().cast(PROOF).alias("proof"))
    crown = _expanded(heads.join(_fetched(heads, _upper(heads)), ["tree", "part"]).withColumn("top", nothing))
    top = F.struct(F.col("hash").alias("subroot"), folded(F.col("hash"), F.col("proof")).alias("root"), "proof")
    # by partition, so that a large source's leaves don't meet its root in one task
    lacking = _fetched(parts, nodes).join(crown.select("row.tree", top.alias("top")), "tree")
    proved = _expanded(parts.join(lacking, ["tree", "part"]))
    return proved.select(*(F.col("row")[c].alias(c) for c in rows.columns), "subroot", "root", "proof")
