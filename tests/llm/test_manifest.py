"""The Merkle manifest against a plain tree. All rows are made up for the tests."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from barsmith.llm import manifest

digest = lambda *parts: sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def path(levels, i):
    runs = []
    for level in levels[:-1]:
        first = i // 3 * 3
        runs.append(("".join(level[first:i]), "".join(level[i + 1 : first + 3])))
        i //= 3
    return runs


def plain(rows):
    """(doc_id, source, leaf, subroot, root, proof) for rows of doc_id, source and leaf."""
    sources = defaultdict(list)
    for i, source, leaf in rows:
        sources[source].append((i is not None, i or 0, leaf, i))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf, _ in sorted(sources[s], key=lambda r: r[:3])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    return sorted(
        (
            (i, s, leaf, trees[s][-1][0], top[-1][0], path(trees[s], k) + path(top, j))
            for j, s in enumerate(names)
            for k, (_, _, leaf, i) in enumerate(sorted(sources[s], key=lambda r: r[:3]))
        ),
        key=repr,
    )


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_proofs(spark, monkeypatch, levels):
    """Trees that span several rounds of partitions, one, or a part of one."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {"large": 100, "Größe": 28, "one": 1, "": 3, None: 4, "three": 9, "two": 2}
    rows = [(i * 7 % 101, s, digest(f"{s} {i}")) for s, n in sizes.items() for i in range(n)]
    rows += [(None, "large", digest("no id")), (5, "large", digest("same id")), (5, "large", digest("same id"))]
    leaves = spark.createDataFrame([(*row, "earlier", "kept") for row in rows], "doc_id long, source string, leaf string, root string, place string")
    found = manifest.proofs(leaves.repartition(5)).withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    told = [(r["doc_id"], r["source"], r["leaf"], r["subroot"], r["root"], [tuple(run) for run in r["proof"]]) for r in found]
    assert sorted(told, key=repr) == plain(rows)
    assert all(r["folded"] == r["root"] and r["place"] == "kept" for r in found)


@pytest.mark.parametrize("n", [0, 1])
def test_few_rows(spark, n):
    leaves = spark.createDataFrame([(1, "a", digest("x"))][:n], "doc_id long, source string, leaf string")
    found = manifest.proofs(leaves).collect()
    assert [(r["subroot"], r["root"], r["proof"]) for r in found] == [(digest("x"), digest("x"), [])] * n


def test_missing_nodes_are_the_fewest():
    assert list(manifest.missing(range(27), 27)) == []
    assert list(manifest.missing([0], 1)) == []
    assert list(manifest.missing([0, 1, 3], 10)) == [(0, 2), (0, 4), (0, 5), (1, 2), (2, 1)]


def test_leaf_of_fields(spark):
    row = spark.createDataFrame([(12, "é", None)], "a long, b string, c string").select(manifest.leaf(F.col("a"), F.col("b"), F.col("c")).alias("leaf")).first()
    assert row["leaf"] == digest("2:12", "2:é", "-")
