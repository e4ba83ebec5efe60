"""Prepare a training corpus from the documents table, in stages.

Toxic documents go; one document of each group of near duplicates stays; those
that hold benchmark passages go; personal data is masked; the rest is encoded
as token ids. Each stage is written as Parquet and read again by the next, so a
lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import byte_pairs, decontaminate, jaccard_join, personal_data, toxicity
from barsmith.llm.tables import checkpointed, read
from barsmith.session import run_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the threshold for toxicity."""
    examples = toxicity.train_on_labels(docs, read(spark, data_dir, "labels"))
    return toxicity.score(docs.select(*COLUMNS), examples).where(F.col("toxicity") < toxicity.TOXIC_FROM).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Documents that are linked with no other stay, empty ones too. A repeated
    row counts as a copy, so only one of it stays.
    """
    linked = checkpointed(jaccard_join.near_duplicates(docs).where("n_links > 0").select("group", "doc_id", "text_key"))
    first = linked.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
    rows = linked.groupBy("group", "doc_id", "text_key").agg(F.count("*").alias("rows"))
    fate = rows.join(first, "group").select(
        F.col("doc_id").alias("id"), "text_key", F.when(F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.text_key") == F.col("text_key")), F.col("rows")).otherwise(0).alias("rows")
    )
    told = docs.select(*COLUMNS).join(fate, docs["doc_id"].eqNullSafe(fate["id"]) & (F.xxhash64(docs["text"]) == fate["text_key"]), "left")
    told = told.where("rows is null or rows > 0").select(*COLUMNS, "rows")
    repeated = told.where("rows > 1").dropDuplicates(["doc_id", "text"])
    return told.where("rows is null or rows = 1").unionByName(repeated).select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item. Items of one or two words, such
    as "Yes", are ordinary language and don't count."""
    found = decontaminate.contaminated(docs, read(spark, data_dir, "benchmark")).where("n_words > 2")
    leaks = found.select(F.col("doc_id").alias("id"), "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (F.xxhash64(docs["text"]) == leaks["text_key"])
    return docs.select(*COLUMNS).join(leaks, same, "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each piece of personal data."""
    masked = personal_data.redact(docs.select(*COLUMNS), personal_data.personal_data(docs))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token ids."""
    tokens = byte_pairs.encode(docs.select("doc_id", "text", "lang", "source"), byte_pairs.read_ranks())
    return tokens.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's rows."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
