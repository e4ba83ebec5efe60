"""Jobs over raw bar deliveries and the raw and processed stores.

Jobs that write a table write it under a fresh folder of the shared scratch
root (``spark.checkpoint.dir``) and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.messages import ENCODED_BAR_FIELDS
from barsmith.functions.times import ntz_literal, parse_bar_time, wall_micros
from barsmith.operators import bars as B
from barsmith.operators import sinks as S
from barsmith.operators.current import CURRENT_STORE, current_windows, first_wins, history, resolve_stores, resolve_windows
from barsmith.operators.repair import STORED_WINDOWS, backfill_stores, repair_stores as _repair_stores
from barsmith.operators.report import symbol_report
from barsmith.operators.windows import aggregate_windows
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, RAW_COLUMNS, WINDOW_COLUMNS
from barsmith.session import run_folder
from barsmith.sources import topic
from barsmith.sources.tables import read_table

BAR_KEY = ["symbol", "timestamp"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_bars")


def window_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute windows over first-wins raw bars (mean close, half up)."""
    return B.bar_windows(_raw(spark, data_dir))


def within_look_back(rows: DataFrame, time: str, as_of: dt.datetime, days: int) -> DataFrame:
    """Only rows whose 5-minute window can begin in the look-back; the bounds reach the scan."""
    start, end = as_of - dt.timedelta(days=days), as_of + dt.timedelta(minutes=5)
    return rows.where((F.col(time) >= ntz_literal(start)) & (F.col(time) < ntz_literal(end)))


def report_from_raw_bars(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The trailing report built straight from raw deliveries: first-wins
    dedup, windows, then the report over the look-back."""
    raw = within_look_back(_raw(spark, data_dir), "timestamp", as_of, days)
    windows = B.bar_windows(raw).withColumn("store", F.lit(CURRENT_STORE)).withColumn(
        "batch_id", F.lit(0).cast("bigint")
    )
    return symbol_report(history(windows, as_of, days))


def raw_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys delivered more than once with differing values."""
    return B.key_conflicts(_raw(spark, data_dir))


def raw_insert_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all deliveries into an empty raw table keeping the first write
    per key, and read the table back. Applying them again changes nothing.

    A later batch has larger ``ingest_seq`` values, so one pass that keeps the
    lowest per key equals inserting batch after batch."""
    table = run_folder(spark, "raw-first-wins")
    deliveries = _raw(spark, data_dir).select(*RAW_COLUMNS)
    S.insert_first_wins(deliveries, table, 0, BAR_KEY, "ingest_seq", date_from="timestamp")
    return S.read_first_wins(spark, table, S.RAW_TABLE_SCHEMA, BAR_KEY, "ingest_seq", dated=True).select(*RAW_COLUMNS)


def raw_upsert_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries (the last write wins) and read the resolved
    table back. Applying them again changes nothing."""
    table = run_folder(spark, "raw-last-wins")
    deliveries = _raw(spark, data_dir).select(*RAW_COLUMNS)
    S.write_batch(deliveries, table, 0)
    return S.read_last_wins(spark, table, S.RAW_TABLE_SCHEMA, BAR_KEY, "ingest_seq").select(*RAW_COLUMNS)


def raw_dual_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deliveries to a first-wins and a last-wins store in turn and
    return both stores' contents with a ``store`` column."""
    root = run_folder(spark, "raw-dual-write")
    first, last = f"{root}/first", f"{root}/last"
    result = S.dual_write_raw(_raw(spark, data_dir), first, last, 0)
    if not result.ok:
        raise RuntimeError(f"dual write failed for store(s) {sorted(result.failed)}: {result.failed}")
    first_rows = S.read_first_wins(spark, first, S.RAW_TABLE_SCHEMA, BAR_KEY, "ingest_seq", dated=True)
    last_rows = S.read_last_wins(spark, last, S.RAW_TABLE_SCHEMA, BAR_KEY, "ingest_seq")
    return first_rows.select(F.lit("first").alias("store"), *RAW_COLUMNS).unionByName(
        last_rows.select(F.lit("last").alias("store"), *RAW_COLUMNS)
    )


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each raw bar row as one UTF-8 JSON message (ingest_seq, value)."""
    return B.encode_bars(_raw(spark, data_dir))


def publish_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one JSON message per raw bar row to a topic folder and return
    the messages read back and decoded, with their ingest_seq."""
    target = run_folder(spark, "bar-topic")
    messages = B.encode_bars(_raw(spark, data_dir)).select(
        F.col("ingest_seq").cast("string").alias("key"), "value"
    )
    topic.write_messages(messages, target)
    back = topic.read_messages(spark, target)
    m = F.from_json(F.col("value"), ENCODED_BAR_FIELDS)
    return back.select(
        F.col("key").cast("bigint").alias("ingest_seq"),
        m["symbol"].alias("symbol"),
        parse_bar_time(m["timestamp"]).alias("timestamp"),
        m["open"].alias("open"),
        m["high"].alias("high"),
        m["low"].alias("low"),
        m["close"].alias("close"),
        m["volume"].alias("volume"),
    )


def filter_symbols(spark: SparkSession, data_dir: str, watchlist_id: int = 1) -> DataFrame:
    """Raw bars whose symbol is an item of one watchlist, exactly as typed."""
    lists = read_table(spark, data_dir, "watchlists").where(F.col("watchlist_id") == F.lit(watchlist_id))
    items = B.split_items(lists.select("symbols"))
    return B.restrict_to_items(_raw(spark, data_dir), items).select("ingest_seq", "symbol", "timestamp")


def watchlist_coverage(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Per watchlist: distinct non-empty items, and how many have history."""
    lists = read_table(spark, data_dir, "watchlists")
    items = B.split_items(lists.select("watchlist_id", "symbols")).distinct()
    covered = history(read_table(spark, data_dir, "processed_windows"), as_of, days).select("symbol").distinct()
    flagged = items.join(covered.withColumn("_has", F.lit(1)), "symbol", "left")
    counts = flagged.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.count("_has").alias("n_covered")
    )
    return (
        lists.select("watchlist_id")
        .join(counts, "watchlist_id", "left")
        .select(
            "watchlist_id",
            F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items"),
            F.coalesce("n_covered", F.lit(0)).cast("bigint").alias("n_covered"),
        )
    )


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the two stores hold differently after the dual write:
    kv_only, rel_only, or differ (NULL equals NULL)."""
    windows = read_table(spark, data_dir, "processed_windows")
    both = resolve_stores(windows, ("kv", "rel"))
    values = lambda store: F.struct(*[F.col(f"{store}.{c}").alias(c) for c in ("avg_price", "total_volume", "max_price", "min_price")])
    status = (
        F.when(F.col("rel").isNull(), "kv_only")
        .when(F.col("kv").isNull(), "rel_only")
        .when(~values("kv").eqNullSafe(values("rel")), "differ")
    )
    return both.select("symbol", "window_start", status.alias("status")).where(F.col("status").isNotNull())


def apply_bar_corrections(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Correct stored windows whose bars were delivered again with other values.

    ``table`` is a processed table, a keyed table dated by window_start. Without
    it, one is made in the shared scratch folder from every bar's first delivery,
    as a stream job that keeps first copies would have left it. Only windows
    with a revised bar are computed, and only those whose values change are
    written. Returns these, new and old values; none when applied again.
    """
    deliveries, root = _raw(spark, data_dir), run_folder(spark, "corrections")
    if table is None:
        table = f"{root}/processed"
        S.write_batch(B.bar_windows(deliveries), table, 0, "window_start")
    changed = S.upsert_changed_windows(B.revised_windows(deliveries), table, f"{root}/changes")
    return changed.drop("window_end")


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One open-high-low-close candle per symbol and trading day, with its
    change from the day before."""
    return B.daily_candles(_raw(spark, data_dir))


def correlated_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correlation of daily price changes for every two symbols, to see
    whether a watchlist is really spread out. The candles are written first, so
    the bars are read once."""
    path = f"{run_folder(spark, 'correlations')}/candles"
    daily_candles(spark, data_dir).select("symbol", "date", "change").write.parquet(path)
    return B.change_correlations(spark.read.parquet(path))


def _load_stores(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Load the 'kv' and 'rel' window batches into a keyed table each."""
    tables = {store: f"{root}/{store}" for store in ("kv", "rel")}
    windows = read_table(spark, data_dir, "processed_windows")
    for store, table in tables.items():
        S.write_batch(windows.where(F.col("store") == store).select(*WINDOW_COLUMNS, "batch_id"), table, 0)
    return tables


def backfill_windows(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add to both window stores the windows that neither holds, computed from
    the raw bars, for instance after the stream job was down.

    ``folder`` holds the stores' tables ``kv`` and ``rel`` and remembers what is
    planned between runs. Without it, both are loaded into a new one first.
    Returns the windows that were added; none when run again.
    """
    root = run_folder(spark, "backfill")
    tables = {store: f"{folder}/{store}" for store in ("kv", "rel")} if folder else _load_stores(spark, data_dir, root)
    return backfill_stores(spark, _raw(spark, data_dir), tables, f"{folder or root}/planned", f"{root}/report")


def repair_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 'kv' and 'rel' window batches into a table each, bring both
    tables to equal contents, and return what each one lacked."""
    root = run_folder(spark, "repair")
    tables = _load_stores(spark, data_dir, root)
    return _repair_stores(spark, tables, f"{root}/report").drop("batch_id")


def processed_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each store's appended window batches into its current table,
    write it (a re-run writes the same table), and read it back."""
    target = run_folder(spark, "processed-state")
    S.write_resolved_state(read_table(spark, data_dir, "processed_windows"), target)
    return spark.read.schema(f"{S.WINDOW_TABLE_SCHEMA}, batch_id bigint, store string").parquet(target).select(
        "store", *WINDOW_COLUMNS, "batch_id"
    )


def processed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 'rel' window batches under (symbol, window_start), the
    latest batch winning. Replaying a batch changes nothing. The order of
    writing doesn't matter, as the key is resolved by ``batch_id`` on reading."""
    table = run_folder(spark, "processed-upsert")
    rel = read_table(spark, data_dir, "processed_windows").where(F.col("store") == "rel").select(
        *WINDOW_COLUMNS, "batch_id"
    )
    S.write_batch(rel, table, 0)
    stored = S.read_batches(spark, table, STORED_WINDOWS)
    return resolve_windows(stored).select(*WINDOW_COLUMNS)


def batch_append_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all 'kv' micro-batches to the key-value window table in one
    load, whose rows name their micro-batch; loading it again replaces it.
    Returns every appended row with its batch_id, nothing merged."""
    table = run_folder(spark, "kv-append")
    kv = read_table(spark, data_dir, "processed_windows").where(F.col("store") == "kv").select(
        *WINDOW_COLUMNS, "batch_id"
    )
    S.write_batch(kv, table, 0)
    return S.read_batches(spark, table, STORED_WINDOWS).select("batch_id", *WINDOW_COLUMNS)


def table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write current windows partitioned by date and sorted newest first by
    symbol within files; return the table read back with its date."""
    table = run_folder(spark, "processed-layout")
    current = current_windows(read_table(spark, data_dir, "processed_windows")).select(*WINDOW_COLUMNS)
    S.write_processed_layout(current, table)
    return S.read_processed_layout(spark, table).select("date", *WINDOW_COLUMNS)


def events_bars(events: DataFrame) -> DataFrame:
    """Bars adapted from the shared events table (a synthetic price feed):
    symbol = event_type, time truncated to the second, close = value to two
    places, volume = props.k, ingest_seq = event_id."""
    close = F.col("value").try_cast("decimal(18,2)")
    cents = F.lit(0.01).cast("decimal(3,2)")
    ts = F.timestamp_add("MICROSECOND", -F.pmod(wall_micros(F.col("ts")), F.lit(1_000_000)), F.col("ts"))
    return events.select(
        F.col("event_type").alias("symbol"),
        ts.alias("timestamp"),
        close.alias("close"),
        (close + (F.lit(4) + F.pmod(F.col("event_id"), F.lit(7))).cast("decimal(3,0)") * cents).alias("high"),
        F.greatest(close - F.pmod(F.col("event_id"), F.lit(3)).cast("decimal(3,0)") * cents, F.lit(0).cast("decimal(3,2)")).alias("low"),
        F.get_json_object("props", "$.k").try_cast("bigint").alias("volume"),
        F.col("event_id").alias("ingest_seq"),
    )


EVENTS_AS_OF = dt.datetime(2024, 1, 31, 0, 0, 0)


def events_symbol_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = EVENTS_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Adapt the events table into bars, window them, and report per symbol."""
    bars = events_bars(within_look_back(read_table(spark, data_dir, "events"), "ts", as_of, days))
    deduped = first_wins(bars, BAR_KEY, "ingest_seq", ["high", "low", "close", "volume"])
    windows = aggregate_windows(deduped, price="close").withColumn("store", F.lit(CURRENT_STORE)).withColumn("batch_id", F.lit(0).cast("bigint"))
    return symbol_report(history(windows, as_of, days))
