"""Streaming jobs over the captured bar topic.

Each job reads the message table as a stream, runs it to the end of what is
available, and returns what its sink holds. Sinks and checkpoints live in
a fresh folder of the shared scratch root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import sinks as S
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, WINDOW_COLUMNS
from barsmith.session import run_folder
from barsmith.sources.tables import table_path
from barsmith.sources.topic import stream_messages
from barsmith.streaming import report as LR
from barsmith.streaming import topic as T


def _stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream_messages(spark, table_path(data_dir, "bar_messages"), max_files=max_files)


def stream_topic_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic and land every message once, with
    checkpointed offsets."""
    root = run_folder(spark, "topic-source")
    T.run(T.copy_topic(_stream(spark, data_dir), f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema("msg_id bigint, published_at timestamp_ntz, value string").parquet(f"{root}/sink")


def stream_raw_feed_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay every decoded message, unaggregated, to an append-only sink."""
    root = run_folder(spark, "raw-feed")
    T.run(T.relay_raw_feed(_stream(spark, data_dir), f"{root}/sink", f"{root}/checkpoint"))
    return spark.read.schema(
        "msg_id bigint, symbol string, timestamp timestamp_ntz, price double, volume double, high double, low double"
    ).parquet(f"{root}/sink")


def stream_dedup_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decoded (symbol, timestamp) once, from its lowest msg_id copy."""
    root = run_folder(spark, "dedup-bars")
    T.run(T.dedup_bars(_stream(spark, data_dir), f"{root}/bars", f"{root}/checkpoint"))
    return T.read_dedup_bars(spark, f"{root}/bars").select(
        "symbol", "timestamp", "msg_id", "price", "volume", "high", "low"
    )


def stream_windows_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last complete-mode snapshot of all windows."""
    root = run_folder(spark, "windows-complete")
    T.run(T.windows_complete(_stream(spark, data_dir), f"{root}/snapshot", f"{root}/checkpoint"))
    return spark.read.schema(S.WINDOW_TABLE_SCHEMA).parquet(f"{root}/snapshot")


def stream_windows_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows in update mode with a 1-minute watermark, upserted by key."""
    root = run_folder(spark, "windows-update")
    T.run(T.windows_watermarked(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint"))
    return T.read_window_table(spark, f"{root}/table")


def stream_windows_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows emitted once each, after the 1-minute watermark passes their
    end; the newest windows stay open until later data arrives."""
    root = run_folder(spark, "windows-append")
    T.run(T.windows_watermarked(_stream(spark, data_dir), f"{root}/table", f"{root}/checkpoint", mode="append"))
    return T.read_window_table(spark, f"{root}/table")


def stream_topic_to_windows(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    """Decode, deduplicate and window the topic stream; upsert the windows
    into the processed table and return it. ``max_files`` bounds the files of
    the topic that one micro-batch takes, to work off a backlog in steps."""
    root = run_folder(spark, "topic-windows")
    T.run(
        T.topic_to_windows(
            _stream(spark, data_dir, max_files),
            f"{root}/bars",
            {"processed": f"{root}/processed"},
            f"{root}/quarantine",
            f"{root}/checkpoint",
        )
    )
    return T.read_window_table(spark, f"{root}/processed")


def live_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, folder: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Keep every symbol's trailing report current over the topic stream, and
    return it as the last micro-batch left it. ``folder`` holds its tables and
    checkpoint (default: a new one); another run there goes on where the last
    ended. ``barsmith.streaming.report.live_report`` keeps running until stopped."""
    folder = folder or run_folder(spark, "live-report")
    T.run(LR.live_report(_stream(spark, data_dir, max_files), folder, lambda: as_of, days))
    return LR.read_live_report(spark, folder)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand each micro-batch of deduplicated windows to both stores and
    return both stores' contents."""
    root = run_folder(spark, "fanout")
    stores = {"kv": f"{root}/kv", "rel": f"{root}/rel"}
    T.run(T.topic_to_windows(_stream(spark, data_dir), f"{root}/bars", stores, f"{root}/quarantine", f"{root}/checkpoint"))
    parts = [T.read_window_table(spark, path).select(F.lit(name).alias("store"), *WINDOW_COLUMNS) for name, path in stores.items()]
    return parts[0].unionByName(parts[1])
