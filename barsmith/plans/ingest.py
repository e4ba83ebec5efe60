"""Ingestion jobs: landed quote responses to bars, raw table and topic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.messages import ENCODED_BAR_FIELDS, encode_bar_json
from barsmith.functions.times import parse_bar_time
from barsmith.operators import ingest as I
from barsmith.operators import sinks as S
from barsmith.schemas import PRICE, RAW_COLUMNS
from barsmith.session import run_folder
from barsmith.sources import topic
from barsmith.sources.tables import read_table, scan_intraday_responses as _scan

BAR_KEY = ["symbol", "timestamp"]
LANDED_SCHEMA = (
    "response_id bigint, symbol string, entries int, bar_time string, timestamp timestamp_ntz, "
    f"open {PRICE}, high {PRICE}, low {PRICE}, close {PRICE}, volume bigint, reject string"
)


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quote_responses")


def scan_intraday_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed responses read with the fixed schema, repeats kept."""
    return _scan(_responses(spark, data_dir))


def filter_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every landed row as accepted (status 200) or not, and keep the
    rejected ones in a quarantine folder with their status."""
    flagged = I.flag_ok_responses(_responses(spark, data_dir))
    quarantine = run_folder(spark, "response-quarantine")
    flagged.where(~F.col("accepted")).write.mode("overwrite").parquet(quarantine)
    return flagged


def forward_chart_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward each successful chart document, unchanged, to a topic folder
    and return the forwarded values."""
    target = run_folder(spark, "chart-topic")
    docs = I.chart_documents(_responses(spark, data_dir))
    topic.write_messages(docs.select(F.lit(None).cast("string").alias("key"), "value"), target)
    return topic.read_messages(spark, target).select("value")


def explode_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per series entry with its five raw value strings."""
    return I.explode_entries(_responses(spark, data_dir))


def normalize_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bars with ok and a reason for each refused entry."""
    bars = I.normalize_entries(I.explode_entries(_responses(spark, data_dir)))
    return bars.drop("bar_time")


def bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed response or bar that ingestion refuses, with the reason."""
    return I.bar_rejects(_responses(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses, status-200 responses and series entries per symbol."""
    return I.ingest_counts(_responses(spark, data_dir))


@dataclass
class LoadCounts:
    """What a load of landed responses held, counted while it was written."""

    entries: int
    refused_entries: int
    refused_responses: int


def land_responses(responses: DataFrame, table: str) -> LoadCounts:
    """Parse the responses that a keyed table doesn't hold yet, and add them to it:
    bars and refusals, typed, with the number of bars of each response and the
    reason of each refusal."""
    spark = responses.sparkSession
    batch = S.next_batch(spark, table)
    if batch:
        held = S.read_batches(spark, table, "response_id bigint").select("response_id").distinct()
        responses = responses.join(held, "response_id", "left_anti")
    counted = Observation()
    is_bar, refused = F.col("bar_time").isNotNull(), F.col("reject").isNotNull()
    counts = {"entries": is_bar, "refused_entries": is_bar & refused, "refused_responses": ~is_bar & refused}
    landed = I.landed_bars(responses).observe(counted, *[F.count(F.when(which, 1)).alias(name) for name, which in counts.items()])
    S.write_batch(landed, table, batch)
    return LoadCounts(**counted.get)


def load_landed_bars(spark: SparkSession, landed: str, raw: str) -> int:
    """Insert the good bars of landed batches that the raw table hasn't had yet;
    the first write of a bar wins. Returns the number of bars inserted."""
    newest = S.next_batch(spark, landed) - 1
    bars = S.read_batches(spark, landed, LANDED_SCHEMA).where(F.col(S.BATCH_COLUMN) >= S.next_batch(spark, raw))
    bars = bars.where("bar_time is not null and reject is null").select("symbol", "timestamp", *I.PRICE_FIELDS, "volume", F.col("response_id").alias("ingest_seq"))
    return 0 if bars.isEmpty() else S.insert_first_wins(bars, raw, newest, BAR_KEY, "ingest_seq", date_from="timestamp")


def ingest_responses_to_raw(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load landed responses into the raw table, first write wins.

    The responses are parsed once, into the table ``landed``, which keeps each
    refused response and bar with its reason, and the number of bars of each
    response. The good bars go from there to the table ``raw``, which is returned.
    Both are in ``folder`` (default: a new one). Loading the same responses again adds nothing.
    """
    folder = folder or run_folder(spark, "ingest")
    land_responses(_responses(spark, data_dir), f"{folder}/landed")
    load_landed_bars(spark, f"{folder}/landed", f"{folder}/raw")
    return S.read_first_wins(spark, f"{folder}/raw", S.RAW_TABLE_SCHEMA, BAR_KEY, "ingest_seq", dated=True).select(*RAW_COLUMNS)


def publish_bars_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed responses into one JSON message per bar, write them to
    a topic folder, and return the messages read back and decoded."""
    target = run_folder(spark, "bar-topic")
    bars = I.publishable_bars(_responses(spark, data_dir))
    messages = bars.select(
        F.col("symbol").alias("key"),
        encode_bar_json(
            F.col("symbol"), F.col("timestamp"), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume")
        ).alias("value"),
    )
    topic.write_messages(messages, target)
    m = F.from_json(F.col("value"), ENCODED_BAR_FIELDS)
    return topic.read_messages(spark, target).select(
        m["symbol"].alias("symbol"),
        parse_bar_time(m["timestamp"]).alias("timestamp"),
        *[m[c].alias(c) for c in ["open", "high", "low", "close", "volume"]],
    )
