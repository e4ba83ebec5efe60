"""Structured Streaming jobs over the bar topic.

Each job reads the message log as an unbounded table, decodes it with the
same column functions as the batch jobs, and writes through a checkpointed
sink. By default a job processes what is there and then stops, so it is also a
repeatable batch over a folder of files; ``run`` waits for that. With another
``trigger``, such as ``{"processingTime": "10 seconds"}``, it keeps running.
Restarted on the same checkpoint it resumes after the last committed batch.

Event time: topic bar times are naive wall-clock values; watermarks need
instants, so streams carry ``event_time = to_instant(timestamp)`` and turn
window bounds back into wall-clock values on output.

Sinks that must be idempotent write through ``foreachBatch`` into the keyed
tables of :mod:`barsmith.operators.sinks`, tagging rows with the
micro-batch id: a replayed micro-batch rewrites its own rows only.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.messages import decode_columns
from barsmith.functions.numeric import to_price
from barsmith.functions.times import to_instant, to_wall_clock
from barsmith.operators import sinks as S
from barsmith.operators.current import first_wins
from barsmith.operators.windows import aggregate_windows
from barsmith.schemas import WINDOW, WINDOW_COLUMNS

#: Process everything available, then stop.
ALL_THEN_STOP: Mapping[str, object] = {"availableNow": True}
TICK_FIELDS = ["msg_id", "symbol", "timestamp", "price", "volume", "high", "low"]
BAR_TABLE_SCHEMA = (
    "symbol string, timestamp timestamp_ntz, msg_id bigint, price_dec decimal(18,4), "
    "high_dec decimal(18,4), low_dec decimal(18,4), volume double"
)


@dataclass
class RunStats:
    """What one ``run`` processed, from the query's progress reports."""

    batches: int
    input_rows: int
    dropped_by_watermark: int


def run(query: StreamingQuery) -> RunStats:
    """Wait for an ``availableNow`` query to finish and sum its progress."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    batches = input_rows = dropped = 0
    for progress in query.recentProgress:
        batches += 1
        input_rows += int(progress.get("numInputRows", 0) or 0) if isinstance(progress, dict) else int(progress.numInputRows)
        operators = progress.get("stateOperators", []) if isinstance(progress, dict) else progress.stateOperators
        for op in operators or []:
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else op.numRowsDroppedByWatermark
            dropped += int(value or 0)
    return RunStats(batches, input_rows, dropped)


def decoded_stream(messages: DataFrame) -> DataFrame:
    """Decoded ticks of a message stream (``ok`` kept) with ``event_time``."""
    decoded = decode_columns(messages, keep=("msg_id",))
    return decoded.withColumn("event_time", to_instant(F.col("timestamp")))


def _price_columns(ticks: DataFrame) -> DataFrame:
    return ticks.select(
        "msg_id",
        "symbol",
        "timestamp",
        "event_time",
        to_price(F.col("price")).alias("price_dec"),
        to_price(F.col("high")).alias("high_dec"),
        to_price(F.col("low")).alias("low_dec"),
        "volume",
    )


def window_stream(ticks: DataFrame, window: str = WINDOW) -> DataFrame:
    """5-minute window aggregates of a decoded tick stream, bounds returned
    as wall-clock values."""
    windows = aggregate_windows(
        _price_columns(ticks), price="price_dec", high="high_dec", low="low_dec", volume="volume", time="event_time", window=window
    )
    return windows.select(
        "symbol",
        to_wall_clock(F.col("window_start")).alias("window_start"),
        to_wall_clock(F.col("window_end")).alias("window_end"),
        *WINDOW_COLUMNS[3:],
    )


def copy_topic(messages: DataFrame, sink: str, checkpoint: str, trigger: Mapping[str, object] = ALL_THEN_STOP) -> StreamingQuery:
    """Subscribe to the topic and land every message once (append)."""
    return (
        messages.select("msg_id", "published_at", F.col("value").cast("string").alias("value"))
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def relay_raw_feed(messages: DataFrame, sink: str, checkpoint: str, trigger: Mapping[str, object] = ALL_THEN_STOP) -> StreamingQuery:
    """Relay every decoded message, unaggregated, to an append-only sink."""
    ticks = decoded_stream(messages).where(F.col("ok")).select(*TICK_FIELDS)
    return (
        ticks.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    )


def dedup_bars(messages: DataFrame, table: str, checkpoint: str, trigger: Mapping[str, object] = ALL_THEN_STOP) -> StreamingQuery:
    """Count each (symbol, timestamp) once: keep the copy with the lowest
    msg_id.

    Each micro-batch appends its own first copies to a keyed table, and
    reading that table keeps the lowest msg_id of each bar. No streaming state
    and no watermark is involved, so a copy or a backfill that arrives any
    time later counts, and a replayed batch changes nothing.
    """
    ticks = decoded_stream(messages).where(F.col("ok")).select(*TICK_FIELDS)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        firsts = first_wins(batch, ["symbol", "timestamp"], "msg_id", ["price", "volume", "high", "low"])
        S.write_batch(firsts, table, batch_id)

    return (
        ticks.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


DEDUP_TABLE_SCHEMA = "symbol string, timestamp timestamp_ntz, msg_id bigint, price double, volume double, high double, low double"


def read_dedup_bars(spark: SparkSession, table: str) -> DataFrame:
    rows = S.read_batches(spark, table, DEDUP_TABLE_SCHEMA)
    return first_wins(rows, ["symbol", "timestamp"], "msg_id", ["price", "volume", "high", "low"])


def windows_complete(messages: DataFrame, sink: str, checkpoint: str, trigger: Mapping[str, object] = ALL_THEN_STOP) -> StreamingQuery:
    """All windows of every decoded message, re-emitted whole on each
    trigger (complete mode); the sink's snapshot is replaced each time and
    no late row is dropped."""
    windows = window_stream(decoded_stream(messages).where(F.col("ok")))

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    return (
        windows.writeStream.foreachBatch(replace)
        .option("checkpointLocation", checkpoint)
        .outputMode("complete")
        .trigger(**trigger)
        .start()
    )


def windows_watermarked(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    lateness: str = "1 minute",
    mode: str = "update",
    trigger: Mapping[str, object] = ALL_THEN_STOP,
) -> StreamingQuery:
    """Windows with ``lateness`` of allowed lateness: rows behind the
    watermark are dropped and closed windows leave the state. ``update``
    upserts changed windows each trigger; ``append`` emits each window once,
    after the watermark passes its end. Rows land in a keyed table tagged
    with the micro-batch, the latest batch winning per window."""
    ticks = decoded_stream(messages).where(F.col("ok")).withWatermark("event_time", lateness)
    windows = window_stream(ticks)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        S.write_batch(batch, table, batch_id)

    return (
        windows.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(**trigger)
        .start()
    )


def read_window_table(spark: SparkSession, table: str) -> DataFrame:
    """A keyed window table with each (symbol, window_start) at its latest
    micro-batch."""
    return S.read_windows(spark, table)


def topic_to_windows(
    messages: DataFrame,
    bars_table: str,
    stores: Mapping[str, str | Callable[[DataFrame, int], None]],
    quarantine: str,
    checkpoint: str,
    window: str = WINDOW,
    trigger: Mapping[str, object] = ALL_THEN_STOP,
) -> StreamingQuery:
    """Decode, deduplicate and window the topic, upserting windows into one
    or more stores.

    Per micro-batch (``foreachBatch``, the batch cached once for every
    write): undecodable messages go to the quarantine (a keyed table, so a
    replay does not repeat them); the first copy of
    each bar in the batch is upserted into a keyed bar table (lowest msg_id
    wins on read); every window the batch touched is recomputed from the
    resolved bar table and upserted into each store, tagged with the
    batch id. Deduplication lives in the bar table rather than in
    streaming state, so a copy arriving any time later is still recognised
    and no row is dropped as late. A replayed batch rewrites the same rows.

    Each of ``stores`` is the path of a keyed table, or a function that writes a
    micro-batch's windows elsewhere. It gets the windows and the batch id, and
    may get the same batch again after a failure.
    """
    spark = messages.sparkSession
    decoded = decoded_stream(messages)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rejected = batch.where(~F.col("ok")).select("msg_id", F.lit("undecodable").alias("reason"))
            S.write_batch(rejected, quarantine, batch_id)
            ticks = _price_columns(batch.where(F.col("ok")))
            firsts = first_wins(ticks, ["symbol", "timestamp"], "msg_id", ["price_dec", "high_dec", "low_dec", "volume"])
            S.write_batch(firsts, bars_table, batch_id, date_from="timestamp")
            touched = ticks.select("symbol", F.window("timestamp", window).start.alias("window_start")).distinct()
            # A 5-minute window never crosses midnight, so only the dates of
            # this batch's bars can hold bars of the windows it touched.
            dates = S.dates_of(ticks, "timestamp")
            if not dates:
                return
            stored = S.read_batches(spark, bars_table, BAR_TABLE_SCHEMA, dated=True, dates=dates)
            bars = first_wins(stored, ["symbol", "timestamp"], "msg_id", ["price_dec", "high_dec", "low_dec", "volume"])
            affected = bars.withColumn("window_start", F.window("timestamp", window).start).join(
                touched, ["symbol", "window_start"], "left_semi"
            )
            windows = aggregate_windows(affected, price="price_dec", high="high_dec", low="low_dec", volume="volume", window=window)
            windows = windows.persist()
            try:
                for store in stores.values():
                    if callable(store):
                        store(windows, batch_id)
                    else:
                        S.write_batch(windows, store, batch_id)
            finally:
                windows.unpersist()
        finally:
            batch.unpersist()

    return (
        decoded.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )


QUARANTINE_SCHEMA = "msg_id bigint, reason string"


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined messages, each micro-batch at its latest write."""
    return S.read_batches(spark, table, QUARANTINE_SCHEMA)
