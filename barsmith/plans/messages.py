"""Batch jobs over the captured bar topic (``bar_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import deliveries as D
from barsmith.session import run_folder
from barsmith.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bar_messages")


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed against the tick schema and flattened."""
    return D.decode_messages(_messages(spark, data_dir))


def conform_to_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each message for the raw table, with the reason;
    rejected messages are kept in a quarantine folder."""
    checked = D.conform_to_storage(_messages(spark, data_dir)).persist()
    quarantine = run_folder(spark, "message-quarantine")
    checked.where(~F.col("accepted")).select("msg_id", "reason").write.mode("overwrite").parquet(quarantine)
    return checked.select("msg_id", "accepted", "reason")


def project_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows over every decoded message, repeats included."""
    return D.project_processed(_messages(spark, data_dir))


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars whose republished copies were revised, first against last copy."""
    return D.bar_revisions(_messages(spark, data_dir))


def duplicate_delivery_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated delivery on the topic per symbol."""
    return D.duplicate_delivery_stats(_messages(spark, data_dir))


def volume_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each window's volume with and without repeated deliveries."""
    return D.volume_inflation(_messages(spark, data_dir))


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages a 1-minute allowed lateness would treat as late, per symbol."""
    return D.late_messages(_messages(spark, data_dir))


def distinct_bars_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bars per symbol on the topic."""
    return D.distinct_bars_approx(_messages(spark, data_dir))


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the newest bar time on the topic (decoded messages), in
    the raw table and among the current kv windows, to spot a stage that has
    stopped receiving a symbol. Each side is one partial aggregation on
    symbol; a symbol missing from a stage has NULL there. Resolving
    versions does not change which windows exist, so the processed side
    needs no resolution."""
    topic = D.decode_messages(_messages(spark, data_dir)).where(F.col("ok")).groupBy("symbol").agg(
        F.max("timestamp").alias("topic_latest")
    )
    raw = read_table(spark, data_dir, "raw_bars").groupBy("symbol").agg(F.max("timestamp").alias("raw_latest"))
    stored = (
        read_table(spark, data_dir, "processed_windows")
        .where(F.col("store") == "kv")
        .groupBy("symbol")
        .agg(F.max("window_start").alias("processed_latest"))
    )
    return (
        topic.join(raw, "symbol", "full_outer")
        .join(stored, "symbol", "full_outer")
        .select("symbol", "topic_latest", "raw_latest", "processed_latest")
    )
