"""Benchmark passages in training documents, found by spaced seeds.

A seed hashes the words at fixed places of a stretch and ignores those between,
so a substituted word breaks only the seeds that look at it. Seeds of all
benchmark items meet those of all documents in a hash join. At each hit the
whole item is laid over the document. Words that were added or left out shift
the rest of a passage, so what agrees at neighbouring shifts counts together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed, read

#: Places, within a stretch of words, at which each seed looks. Whichever six of
#: ten words are kept, one of these finds four of them.
MASKS = (
    (0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 1, 4, 6), (0, 1, 5, 9),
    (0, 1, 7, 8), (0, 2, 3, 7), (0, 2, 5, 6), (0, 2, 6, 7), (0, 3, 5, 6),
)
STRETCH = 1 + max(map(max, MASKS))
#: Least share of an item's words that a document must repeat in place.
SHARE = 0.6
#: So many words of an item in one piece are a leak whatever their share.
QUOTE = 25
#: Benchmark items whose seeds are broadcast at once (some megabytes).
BLOCK_ITEMS = 1_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _seeds(df: DataFrame, column: str, short: list[int], whole: bool) -> DataFrame:
    """Add (at, before, seed) for every place in the word hashes of ``column`` and
    every mask that fits there. Items of a length in ``short`` are one seed as a
    ``whole``; documents have seeds of each such length. ``before`` is the seed
    of the first mask one place earlier, if there is one."""
    size = F.size(column)
    # outer: else the optimiser repeats the split of every text to drop short ones first
    df = df.withColumn("at", F.explode_outer(F.when(size > 0, F.sequence(F.lit(0), size - 1))))
    seeds = []
    for k, mask in enumerate([*MASKS, *(tuple(range(n)) for n in short)]):
        fits = F.col("at") + mask[-1] < size
        if whole:
            fits &= size >= STRETCH if k < len(MASKS) else size == len(mask)
        seeds.append(F.when(fits, F.xxhash64(F.lit(k), *(F.get(column, F.col("at") + i) for i in mask))))
    before = F.when(F.col("at") > 0, F.xxhash64(*(F.get(column, F.col("at") + i - 1) for i in MASKS[0])))
    return df.where("at is not null").withColumn("before", before).withColumn("seed", F.explode(F.array(*seeds)))


def contaminated(docs: DataFrame, benchmark: DataFrame, share: float = SHARE) -> DataFrame:
    """Documents that repeat benchmark items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns a row
    per document and item: doc_id, text_key (the text's hash, which tells rows
    with the same id apart), item_id, n_words (of the item), n_same (words that
    one passage repeats), at least ``share`` of the item or ``QUOTE`` words in
    one piece. Items under ten words match as a whole only. Null and empty
    texts match nothing. Equal rows give one result.
    """
    codes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    items = checkpointed(
        benchmark.select("item_id", codes.alias("item"))
        .where(F.size("item") > 0)
        .dropDuplicates()
        .withColumn("key", F.xxhash64("item_id", "item"))
        .withColumn("block", F.pmod("key", F.lit(max(1, -(-benchmark.count() // BLOCK_ITEMS)))))
    )
    short = [row["n"] for row in items.select(F.size("item").alias("n")).where(F.col("n") < STRETCH).distinct().orderBy("n").collect()]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), codes.alias("words"))
    # the benchmark is the stated query set: blocks of bounded size, each against all documents
    blocks = [row["block"] for row in items.select("block").distinct().orderBy("block").collect()]
    found = [_overlaps(texts, items.where(F.col("block") == block), short, share) for block in blocks or [0]]
    return reduce(DataFrame.unionByName, found)


def _longest_run(places: Column) -> Column:
    """The most neighbouring numbers in a rising array."""
    begin = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("run"), F.lit(0).alias("best"))

    def add(done: Column, i: Column) -> Column:
        run = F.when(i == done["last"] + 1, done["run"] + 1).otherwise(1)
        return F.struct(i.alias("last"), run.alias("run"), F.greatest(done["best"], run).alias("best"))

    return F.aggregate(places, begin, add, lambda done: done["best"])


def _overlaps(texts: DataFrame, items: DataFrame, short: list[int], share: float) -> DataFrame:
    index = _seeds(items, "item", short, True).where("seed is not null").select("seed", "key", F.col("at").alias("item_at"), F.col("before").alias("item_before"))
    # One hit per shift is enough. Where the words one place earlier agree too, they
    # are a hit of the same shift, so a long passage or a repeated word gives few.
    fresh = F.coalesce(F.col("before") != F.col("item_before"), F.lit(True))
    hits = _seeds(texts, "words", short, False).join(F.broadcast(index), "seed").where(fresh).join(F.broadcast(items), "key")
    shift = F.col("at") - F.col("item_at")
    agrees = lambda i: F.when(i + shift >= 0, F.get("words", i + shift)) == F.get("item", i)
    n_words = F.size("item")
    same = F.filter(F.sequence(F.lit(0), n_words - 1), agrees)
    # passages up to an item's length apart share one of two overlapping zones
    zone = F.floor(shift / n_words)
    row = ("doc_id", "text_key", "item_id")
    passages = (
        hits.select(*row, "key", n_words.alias("n_words"), same.alias("same"), F.explode(F.array(zone, zone + 1)).alias("zone"))
        .groupBy(*row, "key", "n_words", "zone")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("same")))).alias("same"))
    )
    enough = (F.size("same") >= F.col("n_words") * share) | (_longest_run(F.col("same")) >= QUOTE)
    best = passages.where(enough).groupBy(*row).agg(F.max(F.struct(F.size("same").alias("n_same"), "n_words")).alias("best"))
    return best.select(*row, F.col("best.n_words").cast("long").alias("n_words"), F.col("best.n_same").cast("long").alias("n_same"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the overlap that proves it."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")).drop("text_key")
