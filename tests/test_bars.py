import pytest
from pyspark.sql import functions as F

from barsmith.functions.messages import ENCODED_BAR_DECIMAL_FIELDS
from barsmith.functions.times import parse_bar_time
from barsmith.plans import bars as P

JOBS = {
    "window_aggregates": P.window_aggregates,
    "report_from_raw_bars": P.report_from_raw_bars,
    "raw_insert_first_wins": P.raw_insert_first_wins,
    "raw_upsert_last_wins": P.raw_upsert_last_wins,
    "raw_dual_write": P.raw_dual_write,
    "raw_key_conflicts": P.raw_key_conflicts,
    "publish_bars": P.publish_bars,
    "filter_symbols": P.filter_symbols,
    "watchlist_coverage": P.watchlist_coverage,
    "store_reconciliation": P.store_reconciliation,
    "processed_current_state": P.processed_current_state,
    "processed_upsert": P.processed_upsert,
    "batch_append_store": P.batch_append_store,
    "table_layout": P.table_layout,
    "events_symbol_report": P.events_symbol_report,
    "daily_candles": P.daily_candles,
    "apply_bar_corrections": P.apply_bar_corrections,
    "repair_stores": P.repair_stores,
    "backfill_windows": P.backfill_windows,
    "correlated_symbols": P.correlated_symbols,
}


def test_events_report_known_values(spark, small_dir):
    rows = {r["symbol"]: r for r in P.events_symbol_report(spark, small_dir).collect()}
    assert len(rows) == 5
    click = rows["click"]
    assert click["last_price"] == pytest.approx(13.86)
    assert click["30_day_avg"] == pytest.approx(49.2679, abs=1e-4)
    assert click["30_day_high"] == pytest.approx(327.58)
    assert click["30_day_low"] == pytest.approx(0.50)
    assert click["30_day_volume"] == 9707


def test_encode_round_trip(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/raw_bars.parquet")
    encoded = P.encode_messages(spark, odd_dir)
    m = F.from_json("value", ENCODED_BAR_DECIMAL_FIELDS)
    back = encoded.select(
        "ingest_seq", m["symbol"].alias("symbol"), parse_bar_time(m["timestamp"]).alias("timestamp"),
        *[m[c].alias(c) for c in ["open", "high", "low", "close", "volume"]],
    )
    cols = ["ingest_seq", "symbol", "timestamp", "open", "high", "low", "close", "volume"]
    diff = raw.select(*cols).exceptAll(back.select(*cols))
    assert diff.count() == 0
    assert back.count() == raw.count()
