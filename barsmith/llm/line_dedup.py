"""Lines that many documents repeat, such as menus and licence notices, and texts without them.

Every line is one short row: a hash of its key, its document and its place. The
rows are range-partitioned by hash and sorted by document and place, so that a
pass over them sees the first occurrence of a line in each document and counts
the documents. What comes back is a compressed bitmap per document that says
which of its lines stay; texts take no part until it is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import checkpointed, read

#: A line in so many documents is a repeated one.
DOCUMENTS = 10
#: Most frequent lines that are looked for, and pieces that all rows are worth.
#: Every line with more than 1 in 7,500 rows is found, and cut into pieces.
FREQUENT, PIECES = 10_000, 5_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\f\r"
_LINE = ("h1", "h2", "piece")


def lines_of(text: Column) -> Column:
    """A text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(lines: Column) -> Column:
    """What makes lines equal: white space at the ends and the case of A-Z don't count."""
    # the quick function lowers other letters too, so it serves ASCII lines only
    lower = lambda line: F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(F.translate(line, _UPPER, _LOWER))
    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE))), lower)


def _hashed(docs: DataFrame) -> DataFrame:
    """A row per line that isn't blank: doc_id, text_key, at, and 128 bits of its key's hash."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(_keys(lines_of(F.col("text")))).alias("at", "key"))
    return lines.where("key <> ''").select("doc_id", "text_key", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def _pieced(lines: DataFrame) -> DataFrame:
    """Add ``piece``: null, or for a very frequent line the part of its rows that a row is in."""
    top = lines.agg(F.count("*").alias("rows"), F.expr(f"approx_top_k(h1, {FREQUENT}, {FREQUENT})").alias("top"))
    pieces = F.ceil(F.col("t.count") * PIECES / F.col("rows")).alias("pieces")
    often = top.select("rows", F.explode("top").alias("t")).select(F.col("t.item").alias("h1"), pieces).where("pieces > 1")
    # at most FREQUENT rows of two numbers
    cut = lines.join(F.broadcast(often), "h1", "left")
    return cut.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_key"), "pieces")).drop("pieces")


def repeated_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Which lines of ``docs`` (doc_id, text) stay when those found in at least
    ``documents`` documents go everywhere.

    Returns a row for each document that loses lines: doc_id, text_key (the
    text's hash, which tells rows with the same id apart) and keep, an array of
    (word, bits) in order. Bit i of word w is set if line 64 * w + i stays; words
    that would have all bits set are left out. Blank lines always stay. Repeated
    rows are one document; a null id is an id like any other.
    """
    lines = _pieced(checkpointed(_hashed(docs))).repartitionByRange("h1", "piece")
    group = Window.partitionBy(*_LINE)
    in_order = group.orderBy("doc_id", "text_key", "at")
    document = F.struct("doc_id", "text_key")
    before = F.lag(document).over(in_order)
    first = lines.withColumn("first", F.when(before.eqNullSafe(document), 0).otherwise(1))
    found = first.withColumn("documents", F.sum("first").over(group)).where((F.col("documents") >= documents) | F.col("piece").isNotNull())
    found = checkpointed(found)
    # the pieces of a very frequent line count together; there are at most FREQUENT such lines
    whole = found.where("piece is not null").groupBy("h1", "h2").agg(F.sum("first").alias("all")).where(F.col("all") >= documents)
    dropped = found.where("piece is null").unionByName(found.where("piece is not null").join(F.broadcast(whole), ["h1", "h2"], "left_semi"))
    bit = F.expr("shiftleft(1L, at % 64)")
    words = dropped.groupBy("doc_id", "text_key", F.expr("at div 64").cast("int").alias("word")).agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
    return words.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def _unpacked(keep: Column) -> Column:
    """The bitmap with all its words up to the last given one."""
    full = lambda n: F.array_repeat(F.lit(-1).cast("long"), n.cast("int"))
    following = lambda i: F.coalesce(F.get(keep, i + 1)["word"], F.get(keep, i)["word"] + 1)
    rest = F.transform(keep, lambda w, i: F.concat(F.array(w["bits"]), full(following(i) - w["word"] - 1)))
    return F.concat(full(F.get(keep, F.lit(0))["word"]), F.flatten(rest))


def without_repeated(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with only the lines that stay in ``text``, and n_lines and n_dropped.

    ``repeated`` is a result of ``repeated_lines`` for the same rows. All rows
    and columns stay; earlier columns of these two names are replaced. A text
    that loses all lines is empty, a null text stays null.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*columns).alias("doc"), F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("row"))
    # a merge join at every size: the bitmaps grow with the documents
    bitmaps = repeated.select(F.struct("doc_id", "text_key").alias("row"), "keep", _unpacked(F.col("keep")).alias("bits")).hint("merge")
    both = rows.join(bitmaps, "row", "left").withColumn("lines", lines_of(F.col("doc.text")))
    bits = lambda i: F.coalesce(F.get("bits", F.floor(i / 64).cast("int")), F.lit(-1))
    kept = F.filter("lines", lambda line, i: F.getbit(bits(i), i % 64) == 1)
    text = F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    gone = F.aggregate("keep", F.lit(0).cast("long"), lambda n, w: n + 64 - F.bit_count(w["bits"]))
    fields = [(text if c == "text" else F.col("doc")[c]).alias(c) for c in columns]
    return both.select(*fields, F.size("lines").cast("long").alias("n_lines"), F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of lines, how many of them others repeat, and the digest of the rest."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    clean = without_repeated(docs, repeated_lines(docs))
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
