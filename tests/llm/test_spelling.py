"""Spelling variants against a plain version. All words are made up for the tests."""

import random
from itertools import combinations

from barsmith.llm import spelling


def edited(a, b):
    """Whether one inserted, deleted or replaced code point makes ``a`` to ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def plain(words):
    near = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if edited(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for w, others in near.items():
        if others and words[best := min(others, key=lambda x: (-words[x], x))] >= 2 * words[w]:
            form[w] = best
    rows = []
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.append((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return sorted(rows, key=repr)


def test_variants(spark):
    rng = random.Random(3)
    letters = ("ab", "abcdé", "abcdefghij")
    words = {"".join(rng.choice(alphabet) for _ in range(rng.randrange(5, 9))): rng.randrange(3, 200) for alphabet in letters for _ in range(250)}
    # a chain of forms, each twice as common as the one before
    words |= {"z" * 6 + "y" * k + "x" * (8 - k): 3 * 2**k for k in range(9)} | {"aaaaa": 9, "aaaaaa": 9, "aaaaaaa": 18}
    rows = spark.createDataFrame([*words.items(), (None, 5)], "word string, n long").repartition(4)
    found = spelling.variants(rows)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((tuple(r) for r in found.collect()), key=repr) == plain(words)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 10)
    texts = ["Amber AMBER-amber\nÉcole École école", "cedar" * 3 + "1cedar,cedar", "cedar four", None, "", "e" * 500, "amber " * 200]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string")
    found = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    assert found == {"amber": 203, "cedar": 3}
    # only A-Z is lower-cased
    assert {r["word"] for r in spelling.count_words(docs, occurrences=1).collect()} == {"amber", "cedar", "École", "école", "cedarcedarcedar", "e" * 500}
