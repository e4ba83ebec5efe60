"""Lines that documents share, against a plain version. All texts are made up for the tests."""

import random
from collections import defaultdict

import pytest

from barsmith.llm import line_dedup

SCHEMA = "doc_id long, text string, lines string, keep int"


def key(line):
    return "".join(c.lower() if c < "\x7f" else c for c in line.strip(" \t\n\x0b\f\r"))


def plain(rows, documents):
    """(doc_id, text, lines, dropped) for each row."""
    seen = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add((i, text))
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or len(seen[key(line)]) < documents]
        out.append((i, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    common = ["Menu", " menu\t", "MENU", "All rights reserved", "Übersicht", "übersicht", "", "  ", "\x0b"]
    rows = [(i, "\n".join(rng.choice(common) if rng.random() < 0.5 else f"line {rng.randrange(40)}" for _ in range(rng.randrange(1, 12)))) for i in range(40)]
    rows += [(1, "menu"), (1, "menu"), (None, "Menu\nown"), (None, None), (50, None), (51, ""), (52, "\n\n")]
    # a long text: many bitmap words, most of them without a repeated line
    rows.append((53, "\n".join("menu" if i in (0, 63, 64, 700, 9_999) else f"own {i}" for i in range(10_000))))
    return rows


@pytest.mark.parametrize(("documents", "pieces"), [(3, 5_000), (10, 5_000), (10, 1), (1, 5_000), (1_000, 5_000)])
def test_repeated_lines_go(spark, rows, monkeypatch, documents, pieces):
    """Whether frequent lines are cut into many pieces or none."""
    monkeypatch.setattr(line_dedup, "PIECES", pieces)
    docs = spark.createDataFrame([(*row, "kept column", 7) for row in rows], SCHEMA)
    clean = line_dedup.without_repeated(docs, line_dedup.repeated_lines(docs, documents))
    assert clean.columns == ["doc_id", "text", "lines", "keep", "n_lines", "n_dropped"]
    found = clean.collect()
    assert {(r["lines"], r["keep"]) for r in found} == {("kept column", 7)}
    assert sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found), key=repr) == plain(rows, documents)


def test_bitmaps_are_compressed(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    keep = {r["doc_id"]: r["keep"] for r in line_dedup.repeated_lines(docs).where("doc_id > 50").collect()}
    assert {i: [w["word"] for w in words] for i, words in keep.items()} == {53: [0, 1, 10, 156]}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert line_dedup.without_repeated(docs, line_dedup.repeated_lines(docs)).count() == 0


def test_query_columns(spark, sf_dir):
    found = line_dedup.deduplicated_documents(spark, sf_dir)
    assert found.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    docs = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()]
    expected = {i: (lines, dropped) for i, _, lines, dropped in plain(docs, 10)}
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"]) for r in found.collect()} == expected
