"""Operators on topic messages: decoding, storage checks and delivery stats.

Every poll republishes up to 100 bars, newest first, so the topic holds the
same bar many times, event time runs backwards within a poll, and the
newest bar of a poll is still in progress. These operators measure and
undo that: copies of one (symbol, timestamp) are one bar, and the copy with
the lowest msg_id is its first delivery.

Grouping is always on (symbol, timestamp) or (symbol, window) first, so a
hot symbol spreads over many keys; per-symbol results aggregate those
partial results afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.messages import decode_columns, decoded_ticks
from barsmith.functions.numeric import to_price
from barsmith.operators.windows import aggregate_windows
from barsmith.schemas import MAX_SYMBOL_LENGTH, WINDOW

TICK_COLUMNS = ["msg_id", "symbol", "timestamp", "price", "open", "high", "low", "close", "volume"]
BAR_KEY = ["symbol", "timestamp"]


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per message: msg_id, the tick fields and ``ok``."""
    return decode_columns(messages).select(*TICK_COLUMNS, "ok")


def _is_integer(value: Column) -> Column:
    return value.isNotNull() & (value == F.floor(value)) & value.try_cast("bigint").isNotNull()


def conform_reason(decoded: DataFrame) -> Column:
    """First reason a decoded message cannot enter the raw table, or NULL:
    undecodable, symbol_too_long, bad_value (a price missing, or volume
    missing or not an integer), overflow (a price beyond decimal(18,4)
    after rounding half up)."""
    prices = ["open", "high", "low", "close"]
    missing = F.lit(False)
    overflow = F.lit(False)
    for name in prices:
        missing = missing | F.col(name).isNull()
        overflow = overflow | to_price(F.col(name)).isNull()
    return (
        F.when(~F.col("ok"), "undecodable")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(missing | ~_is_integer(F.col("volume")), "bad_value")
        .when(overflow, "overflow")
    )


def conform_to_storage(messages: DataFrame) -> DataFrame:
    """Every message with ``accepted`` and its first rejection reason."""
    decoded = decode_columns(messages)
    return decoded.withColumn("reason", conform_reason(decoded)).withColumn("accepted", F.col("reason").isNull())


def tick_windows(ticks: DataFrame, window: str = WINDOW) -> DataFrame:
    """Window aggregates of decoded ticks: mean of price (each as
    decimal(18,4)), sum of volume, highest high, lowest low."""
    typed = ticks.select(
        "symbol",
        "timestamp",
        to_price(F.col("price")).alias("price_dec"),
        to_price(F.col("high")).alias("high_dec"),
        to_price(F.col("low")).alias("low_dec"),
        "volume",
    )
    return aggregate_windows(typed, price="price_dec", high="high_dec", low="low_dec", volume="volume", window=window)


def project_processed(messages: DataFrame) -> DataFrame:
    """Windows over every decoded message, repeats included (the stream job
    as written, before deduplication), as the seven stored columns."""
    return tick_windows(decoded_ticks(messages, keep=("msg_id",)))


def first_copies(ticks: DataFrame) -> DataFrame:
    """Per (symbol, timestamp) the copy with the lowest msg_id."""
    rest = [c for c in ticks.columns if c not in (*BAR_KEY, "msg_id")]
    best = F.min(F.struct(F.col("msg_id"), *[F.col(c) for c in rest])).alias("_c")
    return ticks.groupBy(*BAR_KEY).agg(best).select(*BAR_KEY, "_c.*")


def bar_revisions(messages: DataFrame) -> DataFrame:
    """Bars whose copies disagree on (open, high, low, close, volume), with
    the first and last copy's close and volume.

    The pass over every message groups by bar and version and keeps only
    counts and the lowest and highest msg_id, all fixed-width, so it runs
    as a hash aggregation combined map-side. Picking the first and last
    version then works on versions, not messages.
    """
    ticks = decoded_ticks(messages)
    values = ["open", "high", "low", "close", "volume"]
    versions = ticks.groupBy(*BAR_KEY, *values).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("msg_id").alias("_lo"),
        F.max("msg_id").alias("_hi"),
    )
    per_bar = versions.groupBy(*BAR_KEY).agg(
        F.sum("_n").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("_versions"),
        F.min(F.struct("_lo", "close", "volume")).alias("_first"),
        F.max(F.struct("_hi", "close", "volume")).alias("_last"),
    )
    return per_bar.where(F.col("_versions") > 1).select(
        *BAR_KEY,
        "copies",
        F.col("_first.close").alias("first_close"),
        F.col("_first.volume").alias("first_volume"),
        F.col("_last.close").alias("last_close"),
        F.col("_last.volume").alias("last_volume"),
    )


def duplicate_delivery_stats(messages: DataFrame) -> DataFrame:
    """Per symbol: decoded messages, distinct bars and repeats."""
    per_bar = decoded_ticks(messages).groupBy(*BAR_KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_bar.groupBy("symbol").agg(
        F.sum("_n").cast("bigint").alias("messages"), F.count(F.lit(1)).alias("bars")
    ).withColumn("repeats", F.col("messages") - F.col("bars"))


def volume_inflation(messages: DataFrame, window: str = WINDOW) -> DataFrame:
    """Per symbol and window: volume summed over every copy and over first
    copies only (missing ignored, 0 if none).

    The pass over every message groups by bar and volume with fixed-width
    aggregates (hash aggregation); the first copy's volume is then chosen
    among the few distinct volumes of each bar.
    """
    per_volume = decoded_ticks(messages).groupBy(*BAR_KEY, "volume").agg(
        F.count(F.lit(1)).alias("_n"), F.min("msg_id").alias("_lo")
    )
    per_bar = per_volume.groupBy(*BAR_KEY).agg(
        F.sum(F.col("volume") * F.col("_n")).alias("_raw"),
        F.min(F.struct("_lo", "volume")).alias("_first"),
    )
    per_window = per_bar.groupBy("symbol", F.window("timestamp", window).alias("w")).agg(
        F.sum("_raw").alias("_raw"), F.sum("_first.volume").alias("_dedup")
    )
    return per_window.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.coalesce("_raw", F.lit(0.0)).alias("raw_volume"),
        F.coalesce("_dedup", F.lit(0.0)).alias("dedup_volume"),
    )


def distinct_bars_approx(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol, a HyperLogLog++ estimate of its distinct bar times.

    The sketch merges map-side, so a symbol holding a third of all rows
    costs one small sketch per partition, never a full set of its keys.
    """
    return decoded_ticks(messages).groupBy("symbol").agg(
        F.approx_count_distinct("timestamp", rsd).cast("bigint").alias("approx_bars")
    )


def late_messages(messages: DataFrame, lateness_seconds: int = 60, block: int = 1 << 20) -> DataFrame:
    """Per symbol: decoded messages, and those a watermark with
    ``lateness_seconds`` of allowed lateness would call late.

    A message is late when its timestamp is more than the allowed lateness
    before the greatest timestamp of all decoded messages with a smaller
    msg_id (of any symbol). That running maximum is a prefix scan over the
    whole log in msg_id order; it is computed in two levels so no task
    sees more than one block of msg_ids: per block the maximum (a small
    table, one row per block), an exclusive running maximum over blocks,
    and an exclusive running maximum inside each block.
    """
    ticks = decoded_ticks(messages).select("msg_id", "symbol", "timestamp").withColumn(
        "_block", F.floor(F.col("msg_id") / F.lit(block)).cast("long")
    )
    per_block = ticks.groupBy("_block").agg(F.max("timestamp").alias("_block_max"))
    before = per_block.select(
        "_block",
        F.max("_block_max").over(
            Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carry"),
    )
    inside = Window.partitionBy("_block").orderBy("msg_id").rowsBetween(Window.unboundedPreceding, -1)
    scanned = ticks.withColumn("_inside", F.max("timestamp").over(inside)).join(before, "_block", "left")
    previous = F.greatest(F.col("_carry"), F.col("_inside"))
    late = previous.isNotNull() & (
        F.col("timestamp") < F.timestamp_add("SECOND", F.lit(-lateness_seconds), previous)
    )
    return scanned.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(late, F.lit(1))).alias("late")
    )


__all__ = [
    "bar_revisions",
    "conform_to_storage",
    "decode_messages",
    "distinct_bars_approx",
    "duplicate_delivery_stats",
    "first_copies",
    "late_messages",
    "project_processed",
    "tick_windows",
    "volume_inflation",
]
