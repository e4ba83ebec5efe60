import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from barsmith.operators import sinks as S

KEY = ["symbol", "timestamp"]


def _bars(spark, rows):
    return spark.createDataFrame(
        [("AAA", dt.datetime(2024, 1, 2, 9, m), Decimal(c), Decimal(c), Decimal(c), Decimal(c), 1, seq) for m, c, seq in rows],
        S.RAW_TABLE_SCHEMA,
    )


def _closes(df):
    return sorted((r["timestamp"].minute, float(r["close"])) for r in df.collect())


def test_first_and_last_wins_and_replay(spark, tmp_path):
    existing = _bars(spark, [(30, "10", 1)])
    incoming = _bars(spark, [(30, "11", 2), (35, "20", 3), (35, "21", 4)])
    first, last = str(tmp_path / "first"), str(tmp_path / "last")
    S.insert_first_wins(existing, first, 0, KEY, "ingest_seq", date_from="timestamp")
    S.write_batch(existing, last, 0)
    for _ in range(2):  # the second pass replays batch 1
        S.insert_first_wins(incoming, first, 1, KEY, "ingest_seq", date_from="timestamp")
        S.write_batch(incoming, last, 1)
        assert _closes(S.read_first_wins(spark, first, S.RAW_TABLE_SCHEMA, KEY, "ingest_seq", dated=True)) == [(30, 10.0), (35, 20.0)]
        assert _closes(S.read_last_wins(spark, last, S.RAW_TABLE_SCHEMA, KEY, "ingest_seq")) == [(30, 11.0), (35, 21.0)]
    # a replayed batch replaces only its own rows
    assert S.read_batches(spark, first, S.RAW_TABLE_SCHEMA, dated=True).count() == 2


def test_dual_write_reports_failed_store(spark, tmp_path):
    rows = _bars(spark, [(30, "10", 1)])
    blocker = tmp_path / "last"
    blocker.write_text("not a folder")  # made-up obstacle so the second store's write fails
    result = S.dual_write_raw(rows, str(tmp_path / "first"), str(blocker), 0)
    assert result.written == ["first"]
    assert list(result.failed) == ["last"]


def test_layout_is_partitioned_and_sorted(spark, sf_dir, tmp_path):
    from barsmith.operators.current import current_windows
    from barsmith.schemas import WINDOW_COLUMNS

    current = current_windows(spark.read.parquet(f"{sf_dir}/processed_windows.parquet")).select(*WINDOW_COLUMNS)
    table = str(tmp_path / "layout")
    S.write_processed_layout(current, table)
    dates = sorted(p.name for p in (tmp_path / "layout").iterdir() if p.name.startswith("date="))
    assert dates and all(d.startswith("date=2025-") for d in dates)
    one = spark.read.parquet(f"{table}/{dates[0]}").select("symbol", "window_start").collect()
    keys = [(r["symbol"], -r["window_start"].timestamp()) for r in one]
    assert keys == sorted(keys)
    pruned = S.read_processed_layout(spark, table).where(F.col("date") == F.lit(dates[0][5:]).cast("date"))
    assert "PartitionFilters: [isnotnull(date" in pruned._jdf.queryExecution().executedPlan().toString()


def test_store_round_trip_by_format(spark, sf_dir, tmp_path):
    from barsmith.operators.current import current_windows
    from barsmith.schemas import WINDOW_COLUMNS
    from barsmith.sources.stores import read_window_store, write_store

    current = current_windows(spark.read.parquet(f"{sf_dir}/processed_windows.parquet")).select(*WINDOW_COLUMNS)
    for fmt in ("parquet", "orc"):
        path = str(tmp_path / fmt)
        write_store(current, path, fmt=fmt)
        back = read_window_store(spark, path, fmt=fmt)
        assert back.exceptAll(current).count() == 0 and current.exceptAll(back).count() == 0


def test_cluster_settings_scale_with_input():
    from barsmith.session import cluster_settings

    small = cluster_settings(1024**3)
    big = cluster_settings(100 * 1024**4)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024**2)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_insert_reports_rows_and_reload_adds_nothing(spark, tmp_path):
    rows = _bars(spark, [(30, "10", 1), (35, "20", 2), (35, "21", 3)])
    table = str(tmp_path / "raw")
    assert S.insert_first_wins(rows, table, 0, KEY, "ingest_seq", date_from="timestamp") == 2
    # loading the same deliveries again as a later batch adds nothing
    assert S.insert_first_wins(rows, table, 1, KEY, "ingest_seq", date_from="timestamp") == 0
    assert _closes(S.read_first_wins(spark, table, S.RAW_TABLE_SCHEMA, KEY, "ingest_seq", dated=True)) == [(30, 10.0), (35, 20.0)]


def test_a_replayed_batch_replaces_only_itself(spark, tmp_path):
    for date_from in (None, "timestamp"):
        table = str(tmp_path / f"raw-{date_from}")
        assert S.next_batch(spark, table) == 0
        for minute, close, seq in [(30, "10", 1), (35, "20", 2), (40, "30", 3), (35, "21", 2)]:
            S.write_batch(_bars(spark, [(minute, close, seq)]), table, seq, date_from)
        assert _closes(S.read_batches(spark, table, S.RAW_TABLE_SCHEMA, dated=bool(date_from))) == [(30, 10.0), (35, 21.0), (40, 30.0)]
        assert S.next_batch(spark, table) == 4


def test_one_load_equals_batch_after_batch(spark, tmp_path):
    rows = [(30, "10", 1), (35, "20", 2), (30, "11", 3), (35, "21", 4), (40, "30", 5)]
    whole, steps = str(tmp_path / "whole"), str(tmp_path / "steps")
    S.insert_first_wins(_bars(spark, rows), whole, 0, KEY, "ingest_seq", date_from="timestamp")
    for batch in range(3):
        S.insert_first_wins(_bars(spark, rows[2 * batch : 2 * batch + 2]), steps, batch, KEY, "ingest_seq", date_from="timestamp")
    read = lambda table: _closes(S.read_first_wins(spark, table, S.RAW_TABLE_SCHEMA, KEY, "ingest_seq", dated=True))
    assert read(whole) == read(steps) == [(30, 10.0), (35, 20.0), (40, 30.0)]
