"""Corrections, repairs and daily candles on hand-made rows, against plain Python."""

import datetime as dt
from decimal import Decimal

import pytest

from barsmith.operators import bars as B
from barsmith.operators import repair as R
from barsmith.operators import sinks as S
from barsmith.operators.current import resolve_windows
from barsmith.plans import bars as P
from barsmith.schemas import TABLE_SCHEMAS, WINDOW_COLUMNS

DAY = dt.datetime(2025, 3, 3)


def at(minutes, days=0):
    return DAY + dt.timedelta(days=days, minutes=minutes)


def price(value):
    return None if value is None else Decimal(value)


def deliveries(spark, rows):
    """(time, open, high, low, close, volume) in order of delivery."""
    return spark.createDataFrame(
        [(i, 0, "AAA", t, *map(price, prices), volume) for i, (t, *prices, volume) in enumerate(rows)], TABLE_SCHEMAS["raw_bars"]
    )


def test_candles_skip_missing_values_and_days(spark):
    rows = [
        (at(600), None, 12, 9, 10, 5),
        (at(605), 11, None, None, None, None),
        (at(610), 12, 13, 8, 11, 5),
        (at(610), 12, 14, 8, None, 7),  # the last delivery counts, its NULL too
        (at(600, 3), 10, 10, 10, 0, 1),  # after days without a bar
        (at(600, 4), 10, 10, 10, 5, 1),  # from a close of 0 there is no change
        (at(600, 5), None, None, None, None, None),
        (at(600, 6), 1, 1, 1, 1, 1),
    ]
    found = B.daily_candles(deliveries(spark, rows)).orderBy("date").collect()
    told = [(r["date"].day, *[None if r[c] is None else float(r[c]) for c in ("open", "high", "low", "close", "volume", "change")]) for r in found]
    assert told == [
        (3, 11, 14, 8, 10, 12, None),
        (6, 10, 10, 10, 0, 1, -1),
        (7, 10, 10, 10, 5, 1, None),
        (8, None, None, None, None, None, None),
        (9, 1, 1, 1, 1, 1, None),
    ]


def test_corrections_touch_only_revised_windows(spark, tmp_path):
    first = [(at(600), 1, 1, 1, 1, 5), (at(602), 1, 3, 1, 3, 5), (at(610), 2, 2, 2, 2, 5), (at(620), 4, 4, 4, 4, 4)]
    later = [(at(600), 1, 5, 1, 5, None), (at(610), 2, 2, 2, 2, 5), (at(620), 9, 4, 4, 4, 4)]  # the last one revises only the open
    table = str(tmp_path / "windows")
    S.write_batch(B.bar_windows(deliveries(spark, first)), table, 0, "window_start")
    every = deliveries(spark, first + later)
    assert {r["window_start"] for r in B.revised_windows(every).collect()} == {at(600), at(620)}
    changed = S.upsert_changed_windows(B.revised_windows(every), table, str(tmp_path / "changes")).collect()
    values = ("avg_price", "total_volume", "max_price", "min_price")
    assert [(r["window_start"], *(r[c] for c in values), *(r[f"old_{c}"] for c in values)) for r in changed] == [(at(600), 4, 5, 5, 1, 2, 10, 3, 1)]
    assert S.read_windows(spark, table, dated=True).count() == 3
    # applied again, nothing is written
    assert S.upsert_changed_windows(B.revised_windows(every), table, str(tmp_path / "again")).count() == 0
    assert S.next_batch(spark, table) == 2


def test_corrections_end_with_last_versions(spark, sf_dir, tmp_path):
    raw = spark.read.schema(TABLE_SCHEMAS["raw_bars"]).parquet(f"{sf_dir}/raw_bars.parquet")
    table = str(tmp_path / "windows")
    S.write_batch(B.bar_windows(raw), table, 0, "window_start")
    assert P.apply_bar_corrections(spark, sf_dir, table).count() > 0
    held, wanted = S.read_windows(spark, table, dated=True), B.aggregate_windows(B.last_delivery(raw)).select(*WINDOW_COLUMNS)
    assert held.exceptAll(wanted).isEmpty() and wanted.exceptAll(held).isEmpty()
    assert P.apply_bar_corrections(spark, sf_dir, table).count() == 0


def test_repair_goes_on_after_a_stop(spark, sf_dir, tmp_path, monkeypatch):
    windows = spark.read.schema(TABLE_SCHEMAS["processed_windows"]).parquet(f"{sf_dir}/processed_windows.parquet")
    tables = {store: str(tmp_path / store) for store in ("kv", "rel")}
    for store, table in tables.items():
        S.write_batch(windows.where(f"store = '{store}'").select(*WINDOW_COLUMNS, "batch_id"), table, 0)
    write = S.write_batch

    def stopped(rows, table, batch, date_from=None):
        if table == tables["rel"]:
            raise OSError("made up: stopped between the stores")
        write(rows, table, batch, date_from)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped between"):
        patched.setattr(S, "write_batch", stopped)
        R.repair_stores(spark, tables, str(tmp_path / "first"))
    counts = lambda told: {(r["kv_action"], r["rel_action"]) for r in told.select("kv_action", "rel_action").distinct().collect()}
    begun = spark.read.parquet(str(tmp_path / "first"))
    assert {kv for kv, _ in counts(begun)} >= {"added", "kept"}
    second = R.repair_stores(spark, tables, str(tmp_path / "second"))
    assert {kv for kv, _ in counts(second)} == {"kept"} and {rel for _, rel in counts(second)} >= {"added", "kept"}
    assert counts(R.repair_stores(spark, tables, str(tmp_path / "third"))) == {("kept", "kept")}
    kv, rel = (resolve_windows(S.read_batches(spark, t, R.STORED_WINDOWS)).select(*WINDOW_COLUMNS) for t in tables.values())
    assert kv.exceptAll(rel).isEmpty() and rel.exceptAll(kv).isEmpty()


def test_backfill_goes_on_after_a_stop(spark, sf_dir, tmp_path, monkeypatch):
    windows = spark.read.schema(TABLE_SCHEMAS["processed_windows"]).parquet(f"{sf_dir}/processed_windows.parquet")
    tables = {store: str(tmp_path / store) for store in ("kv", "rel")}
    for store, table in tables.items():
        S.write_batch(windows.where(f"store = '{store}'").select(*WINDOW_COLUMNS, "batch_id"), table, 0)
    held = {store: S.read_batches(spark, table, R.STORED_WINDOWS).count() for store, table in tables.items()}
    write = S.write_batch

    def stopped(rows, table, batch, date_from=None):
        if table == tables["rel"]:
            raise OSError("made up: stopped between the stores")
        write(rows, table, batch, date_from)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped between"):
        patched.setattr(S, "write_batch", stopped)
        P.backfill_windows(spark, sf_dir, str(tmp_path))
    added = P.backfill_windows(spark, sf_dir, str(tmp_path)).count()
    assert added > 0 and P.backfill_windows(spark, sf_dir, str(tmp_path)).count() == 0
    for store, table in tables.items():
        assert S.read_batches(spark, table, R.STORED_WINDOWS).count() == held[store] + added


def test_correlations_cover_exactly_the_common_dates(spark):
    changes = {"A": [0.1, 0.2, 0.3, None], "B": [0.2, 0.4, 0.6, 9.0], "C": [None, 0.3, 0.1, 0.2], "D": [0.1, 0.1, 0.1, 0.5], "E": [None, None, None, 0.1]}
    rows = [(s, at(0, day).date(), c) for s, values in changes.items() for day, c in enumerate(values)]
    found = {(r["symbol_a"] + r["symbol_b"]): (r["n_days"], r["correlation"]) for r in B.change_correlations(spark.createDataFrame(rows, "symbol string, date date, change double")).collect()}
    assert {pair: n for pair, (n, _) in found.items()} == {"AB": 3, "AC": 2, "AD": 3, "BC": 3, "BD": 4, "BE": 1, "CD": 3, "CE": 1, "DE": 1}
    assert found["AB"][1] == pytest.approx(1) and found["AC"][1] == pytest.approx(-1)
    assert found["AD"][1] is None and found["BE"][1] is None and found["BD"][1] > 0.99
