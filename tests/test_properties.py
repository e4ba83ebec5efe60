"""Property checks on small generated inputs."""

import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators.bars import bar_windows, first_delivery
from barsmith.operators.current import resolve_windows
from barsmith.operators.features import with_changes

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 1, 2, 9, 30)

versions = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 5),  # window index
        st.integers(0, 3),  # batch id
        st.one_of(st.none(), st.integers(0, 50)),  # total volume
        st.one_of(st.none(), st.integers(1, 999)),  # price in cents
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=versions, seed=st.integers(0, 1000))
def test_resolution_ignores_order_and_partitioning(spark, rows, seed):
    data = [
        (s, T0 + dt.timedelta(minutes=5 * w), T0 + dt.timedelta(minutes=5 * w + 5), b, v,
         None if p is None else Decimal(p) / 100, Decimal(1), Decimal(1))
        for s, w, b, v, p in rows
    ]
    schema = ("symbol string, window_start timestamp_ntz, window_end timestamp_ntz, batch_id bigint, total_volume bigint, "
              "avg_price decimal(18,4), max_price decimal(18,4), min_price decimal(18,4)")
    df = spark.createDataFrame(data, schema)
    a = resolve_windows(df)
    b = resolve_windows(df.repartition(3).orderBy(F.rand(seed)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # the kept version is the greatest (batch, volume, price), NULL lowest
    best = {}
    for r in data:
        key = (r[0], r[1])
        rank = (r[3], -1 if r[4] is None else r[4], Decimal(-1) if r[5] is None else r[5])
        best[key] = max(best.get(key, rank), rank)
    for row in a.collect():
        rank = (row["batch_id"], -1 if row["total_volume"] is None else row["total_volume"],
                Decimal(-1) if row["avg_price"] is None else row["avg_price"])
        assert rank == best[(row["symbol"], row["window_start"])]


deliveries = st.lists(
    st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 40), st.integers(1, 999), st.one_of(st.none(), st.integers(0, 100))),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(rows=deliveries)
def test_windows_conserve_first_delivery_volume(spark, rows):
    data = [
        (i, 0, s, T0 + dt.timedelta(minutes=m), Decimal(p) / 100, Decimal(p) / 100, Decimal(p) / 100, Decimal(p) / 100, v)
        for i, (s, m, p, v) in enumerate(rows)
    ]
    schema = ("ingest_seq bigint, batch_id bigint, symbol string, timestamp timestamp_ntz, open decimal(18,4), "
              "high decimal(18,4), low decimal(18,4), close decimal(18,4), volume bigint")
    df = spark.createDataFrame(data, schema)
    bars = first_delivery(df)
    windows = bar_windows(df)
    total_bars = bars.agg(F.sum("volume")).first()[0]
    total_windows = windows.agg(F.sum("total_volume")).first()[0]
    assert total_bars == total_windows
    n_windows = bars.select("symbol", F.window("timestamp", "5 minutes")).distinct().count()
    assert windows.count() == n_windows


@SETTINGS
@given(prices=st.lists(st.one_of(st.none(), st.integers(0, 500)), min_size=2, max_size=25))
def test_price_change_matches_pandas_where_finite(spark, prices):
    data = [("A", T0 + dt.timedelta(minutes=5 * i), None if p is None else Decimal(p), 1, Decimal(1), Decimal(1))
            for i, p in enumerate(prices)]
    schema = ("symbol string, window_start timestamp_ntz, avg_price decimal(18,4), total_volume bigint, "
              "max_price decimal(18,4), min_price decimal(18,4)")
    got = [r["price_change"] for r in with_changes(spark.createDataFrame(data, schema)).orderBy("window_start").collect()]
    expected = pd.Series([None if p is None else float(p) for p in prices], dtype="float64").ffill().pct_change(fill_method=None)
    for g, e in zip(got, expected):
        if pd.isna(e) or e in (float("inf"), float("-inf")):
            assert g is None
        else:
            assert g == pytest.approx(e)


window_rows = st.lists(
    st.tuples(
        st.sampled_from(["A", "B"]),
        st.integers(0, 12 * 24 * 6),  # window slot over six days, 5 minutes each
        st.one_of(st.none(), st.integers(1, 999)),  # avg price in cents
        st.one_of(st.none(), st.integers(0, 50)),  # volume
    ),
    min_size=0,
    max_size=40,
    unique_by=lambda r: (r[0], r[1]),
)
request_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 6 * 24 * 3600)),  # seconds into the six days
    min_size=1,
    max_size=12,
)


@SETTINGS
@given(windows=window_rows, reqs=request_rows, days=st.integers(1, 3))
def test_range_reports_match_brute_force(spark, windows, reqs, days):
    from barsmith.operators.replay import range_reports

    base = dt.datetime(2024, 1, 1)
    wrows = [
        (s, base + dt.timedelta(minutes=5 * slot), None if p is None else Decimal(p) / 100, None if p is None else Decimal(p) / 100,
         None if p is None else Decimal(p) / 100, v)
        for s, slot, p, v in windows
    ]
    # Some requests fall exactly on a window start or a range edge.
    rrows = [(i, s, base + dt.timedelta(seconds=sec - sec % 300 if i % 3 == 0 else sec)) for i, (s, sec) in enumerate(reqs)]
    current = spark.createDataFrame(
        wrows, "symbol string, window_start timestamp_ntz, avg_price decimal(18,4), max_price decimal(18,4), "
        "min_price decimal(18,4), total_volume bigint")
    requests = spark.createDataFrame(rrows, "request_id bigint, symbol string, requested_at timestamp_ntz")
    got = {r["request_id"]: r for r in range_reports(requests, current, days).collect()}
    for rid, sym, t in rrows:
        inside = [w for w in wrows if w[0] == sym and t - dt.timedelta(days=days) <= w[1] <= t]
        row = got[rid]
        assert row["n_win"] == len(inside)
        if not inside:
            continue
        latest = max(inside, key=lambda w: w[1])
        assert row["last_price"] == (None if latest[2] is None else float(latest[2]))
        prices = [w[2] for w in inside if w[2] is not None]
        assert row["30_day_avg"] == (pytest.approx(float(sum(prices)) / len(prices)) if prices else None)
        vols = [w[5] for w in inside if w[5] is not None]
        assert row["30_day_volume"] == sum(vols)
