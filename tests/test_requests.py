import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from barsmith.operators import replay as RP
from barsmith.plans import reference_sql
from barsmith.plans import requests as P
from tests.oracle import assert_same, duckdb_rows

JOBS = {
    "report_requests_replay": P.report_requests_replay,
    "requests_without_data": P.requests_without_data,
    "trade_on_forecasts": P.trade_on_forecasts,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, name, which):
    data_dir = request.getfixturevalue(which)
    assert_same(JOBS[name](spark, data_dir), reference_sql(name), data_dir)


def _current(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, window_start timestamp_ntz, avg_price decimal(18,4), max_price decimal(18,4), "
        "min_price decimal(18,4), total_volume bigint"
    )


def test_range_edges_are_inclusive(spark):
    # Made-up windows placed on and just outside both range edges.
    t0 = dt.datetime(2024, 1, 31, 12, 0)
    rows = [
        ("A", t0 - dt.timedelta(days=30), Decimal("1"), Decimal("1"), Decimal("1"), 1),  # exactly at the start
        ("A", t0 - dt.timedelta(days=30, minutes=5), Decimal("100"), Decimal("100"), Decimal("100"), 100),  # before
        ("A", t0 - dt.timedelta(days=10), Decimal("2"), Decimal("2"), Decimal("2"), 2),
        ("A", t0, Decimal("3"), Decimal("3"), Decimal("3"), 3),  # exactly at the end
        ("A", t0 + dt.timedelta(minutes=5), Decimal("100"), Decimal("100"), Decimal("100"), 100),  # after
    ]
    requests = spark.createDataFrame([(1, "A", t0), (2, "B", t0), (3, "A", t0 - dt.timedelta(days=60))],
                                     "request_id bigint, symbol string, requested_at timestamp_ntz")
    got = {r["request_id"]: r for r in RP.range_reports(requests, _current(spark, rows), 30).collect()}
    assert got[1]["n_win"] == 3
    assert got[1]["last_price"] == 3.0
    assert got[1]["30_day_avg"] == pytest.approx(2.0)
    assert got[1]["30_day_volume"] == 6
    assert got[2]["n_win"] == 0 and got[3]["n_win"] == 0


def test_volume_changes_match_single_pass(spark, sf_dir):
    from barsmith.operators.current import current_windows
    from barsmith.operators.features import with_changes

    current = current_windows(spark.read.parquet(f"{sf_dir}/processed_windows.parquet"))
    split = RP.volume_changes_all(current).select("symbol", "window_start", "volume_change")
    whole = with_changes(current).select("symbol", "window_start", "volume_change")
    diff = split.join(whole.withColumnRenamed("volume_change", "v2"), ["symbol", "window_start"]).where(
        ~F.col("volume_change").eqNullSafe(F.col("v2")) & (F.abs(F.col("volume_change") - F.col("v2")) > 1e-12)
    )
    assert diff.count() == 0


def test_latest_at_or_before(spark, sf_dir):
    from barsmith.operators.current import current_windows

    current = current_windows(spark.read.parquet(f"{sf_dir}/processed_windows.parquet"))
    requests = spark.read.parquet(f"{sf_dir}/symbol_requests.parquet").select("request_id", "symbol", "requested_at")
    got = {r["request_id"]: r["window_start"] for r in RP.latest_at_or_before(requests, current, ["avg_price"]).collect()}
    _, expected = duckdb_rows(
        "WITH cur AS (SELECT symbol, window_start FROM processed_windows WHERE store = 'kv' GROUP BY ALL) "
        "SELECT r.request_id, max(c.window_start) FROM symbol_requests r LEFT JOIN cur c "
        "ON c.symbol = r.symbol AND c.window_start <= r.requested_at GROUP BY r.request_id", sf_dir)
    assert got == {k: v for k, v in expected}


def test_paper_trades_know_no_later_forecast(spark):
    # Made-up prices and forecasts.
    t = lambda minutes, seconds=0: dt.datetime(2025, 3, 3, 10) + dt.timedelta(minutes=minutes, seconds=seconds)
    windows = [("A", t(0), 10), ("A", t(5), 20), ("A", t(10), None), ("A", t(15), 10), ("A", t(60), 30), ("B", t(0), 5), ("C", t(0), 4), ("C", t(5), 0), ("C", t(10), 2)]
    current = spark.createDataFrame([(s, w, None if p is None else Decimal(p)) for s, w, p in windows], "symbol string, window_start timestamp_ntz, avg_price decimal(18,4)")
    log = [
        (1, "A", t(0), 0.1),  # known at the very start
        (2, "A", t(5), -0.1), (3, "A", t(2), 0.5),  # the later one counts
        (4, "A", t(15), 0.1), (5, "A", t(15), float("nan")), (6, "A", t(15), None),
        (7, "A", t(15, 1), -0.1),  # a second too late for the last step
        (8, "C", t(0, 1), 0.1),
    ]
    forecasts = spark.createDataFrame(log, "prediction_id long, symbol string, predicted_at timestamp_ntz, predicted_change double")
    found = {r["symbol"]: tuple(r)[1:] for r in RP.paper_trades(current, forecasts).collect()}
    assert found == {"A": (3, 2, 6.0, 3.0), "C": (1, 0, 1.0, 0.5)}
