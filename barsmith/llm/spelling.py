"""Spelling variants: words one edit apart, grouped under the form that is used most.

An edit spoils one half of a word and leaves the other whole. So one word of a
pair contributes its two disjoint halves as chunks, the other the grams that
stand at the same place or one further, and they meet in a join. As many words
share a half, the spoilt half is cut in two once more by the same rule: a key is
a half and the quarter that is whole as well. Each pair that meets is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed

#: Shortest words, and fewest occurrences of a word, that take part.
LENGTH, OCCURRENCES = 5, 3
#: A variant's form must be so many times as common.
TIMES = 2
#: Texts are searched in pieces of about so many characters.
PIECE = 1 << 20

LETTERS = "A-Za-zÀ-ÿ"
_NO_LETTER = re.compile(f"[^{LETTERS}]")


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces that end between two words."""
    start = 0
    while len(text) - start > PIECE:
        end = _NO_LETTER.search(text, start + PIECE)
        if not end:
            break
        yield text[start : end.end()]
        start = end.end()
    yield text[start:]


def count_words(docs: DataFrame, length: int = LENGTH, occurrences: int = OCCURRENCES) -> DataFrame:
    """(word, n) for the words in all whole texts of ``docs``: runs of Latin
    letters, with only A-Z lower-cased. Shorter and rarer words are left out.
    Null texts have no words; repeated rows count each."""
    word = re.compile(f"[{LETTERS}]{{{length},}}")

    def count(batches):
        for batch in batches:
            found = Counter()
            for text in batch.column("text").to_pylist():
                for piece in _pieces(text or ""):
                    # as bytes, lower() changes A-Z alone
                    found.update(word.findall(piece.encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences)


def _keys(word: Column, more: int) -> list[Column]:
    """What is left of a word when one of its quarters is spoilt, for each quarter.

    The quarters are those of a word that is ``more`` code points shorter. What
    stands after the spoilt quarter is then so much further on.
    """
    size = F.char_length(word) - more
    half = F.floor(size / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    keys = []
    for quarter in range(4):
        before = F.substring(word, F.lit(1), cuts[quarter].cast("int"))
        after = F.substring(word, (cuts[quarter + 1] + more + 1).cast("int"), F.char_length(word))
        keys.append(F.xxhash64(size, F.lit(quarter), before, after))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, n): all pairs, in both directions, of ``words`` (word, n) that
    differ by one inserted, deleted or replaced code point, with the near word's n."""
    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("n_a"), F.explode(F.array(*_keys(F.col("word"), 0))).alias("key"))
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("n_b"), F.explode(F.array(*_keys(F.col("word"), 0), *_keys(F.col("word"), 1))).alias("key"))
    longer = F.char_length("b") - F.char_length("a")
    ordered = (longer == 1) | ((longer == 0) & (F.col("a") < F.col("b")))
    # two of a pair's quarters can be the spoilt one, as in "aab" and "aaab"
    pairs = chunks.join(grams, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "n_a", "b", "n_b").distinct()
    both = F.array(*(F.struct(F.col(x).alias("word"), F.col(y).alias("near"), F.col(f"n_{y}").alias("n")) for x, y in ("ab", "ba")))
    return pairs.select(F.inline(both))


def _roots(links: DataFrame) -> DataFrame:
    """The last form that each word of ``links`` (word, form) leads to. Every pass
    doubles the steps taken; as a form is more common than its variant, there is no way round."""
    roots = checkpointed(links.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def variants(words: DataFrame, times: int = TIMES) -> DataFrame:
    """Group the spelling variants in ``words`` (word, n), which has each word once.

    Returns for each word: word, form (the most common near word, if at least
    ``times`` as common, else null; of equally common ones the first), root
    (where forms lead in the end; the word itself without a form), n, n_near (how
    many near words there are) and form_n (the form's n). Null words are left out.
    """
    words = checkpointed(words.where("word is not null").select("word", "n"))
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("n"), "near")).alias("best"))
    common = -F.col("best.n") >= times * F.col("n")
    told = words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, -F.col("best.n")).alias("form_n")
    )
    told = checkpointed(told)
    return told.join(_roots(told.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
