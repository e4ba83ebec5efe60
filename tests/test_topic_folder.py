"""Streams over a topic stored as a folder, with late and far-future bars."""

import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JError

from barsmith.functions.messages import decode_columns
from barsmith.operators.ingest import explode_entries
from barsmith.plans import bars, reports, streams
from barsmith.sources.topic import MESSAGE_TABLE_SCHEMA, stream_messages
from barsmith.streaming import topic as T

JOBS = [
    streams.stream_topic_source,
    streams.stream_raw_feed_relay,
    streams.stream_dedup_bars,
    streams.stream_windows_complete,
    streams.stream_topic_to_windows,
    streams.stream_fanout,
]


@pytest.fixture(scope="module")
def folder_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("parts"))
    spark.read.parquet(f"{small_dir}/bar_messages.parquet").repartition(3).write.parquet(f"{folder}/bar_messages.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_folder_gives_the_rows_of_one_file(spark, small_dir, folder_dir, job):
    rows = lambda d: sorted(map(repr, job(spark, d).collect()))
    found = rows(folder_dir)
    assert found and found == rows(small_dir)


def test_watermarked_streams_read_a_folder(spark, folder_dir):
    assert streams.stream_windows_watermarked(spark, folder_dir).count() > 0
    assert streams.stream_windows_append(spark, folder_dir).count() > 0


def test_a_missing_topic_is_an_error(spark, tmp_path):
    with pytest.raises((Py4JError, PySparkException), match="does not exist"):
        stream_messages(spark, f"{tmp_path}/none.parquet")


def _message(i, time):
    """A made-up bar message."""
    value = {"symbol": "A", "timestamp": time, "open": 1.0, "high": 1.0, "low": 1.0, "close": float(i), "volume": 1}
    return (i, 0, None, json.dumps(value))


def test_no_bar_is_too_late(spark, tmp_path):
    times = [["2099-01-01 10:00:00"], ["2025-03-03 10:00:00", "2025-01-02 10:00:00"], ["2025-03-03 10:00:00", "2025-03-04 10:00:00"]]
    number = 0
    for batch in times:
        rows = [_message(number := number + 1, time) for time in batch]
        spark.createDataFrame(rows, MESSAGE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        T.run(T.dedup_bars(stream_messages(spark, f"{tmp_path}/in"), f"{tmp_path}/bars", f"{tmp_path}/checkpoint"))
    kept = T.read_dedup_bars(spark, f"{tmp_path}/bars").collect()
    assert sorted((str(r["timestamp"]), r["msg_id"]) for r in kept) == [
        ("2025-01-02 10:00:00", 3),
        ("2025-03-03 10:00:00", 2),
        ("2025-03-04 10:00:00", 5),
        ("2099-01-01 10:00:00", 1),
    ]


def test_only_one_json_object_is_a_message(spark):
    """Deliberately broken variants of one made-up message."""
    good = _message(1, "2025-03-03 10:00:00")[3]
    values = [good, f"  {good}\n", good.replace('"', "'"), f"{good} trailing", f"{good},{good}", f"[{good}]", good[:-5], "", None, "{}"]
    table = spark.createDataFrame(list(enumerate(values)), "msg_id bigint, value string")
    assert [r["msg_id"] for r in decode_columns(table).orderBy("msg_id").collect() if r["ok"]] == [0, 1]


def test_a_bad_entry_spoils_no_other(spark):
    """A made-up response whose second entry is text instead of an object."""
    bar = {"1. open": "1", "2. high": "2", "3. low": "1", "4. close": "2", "5. volume": "7"}
    body = json.dumps({"Time Series (5min)": {"2025-03-03 10:00:00": bar, "2025-03-03 10:05:00": "oops"}})
    table = spark.createDataFrame([(1, "A", "intraday", 200, body)], "response_id bigint, symbol string, source string, status_code int, body string")
    assert {r["bar_time"]: r["volume"] for r in explode_entries(table).collect()} == {"2025-03-03 10:00:00": "7", "2025-03-03 10:05:00": None}


def test_look_back_and_symbols_reach_the_scan(spark, small_dir):
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in plan(bars.report_from_raw_bars(spark, small_dir))
    assert "GreaterThanOrEqual(ts" in plan(bars.events_symbol_report(spark, small_dir))
    symbol = reports.symbol_report(spark, small_dir).first()["symbol"]
    one = reports.symbol_report(spark, small_dir, symbols=[symbol])
    assert "EqualTo(symbol" in plan(one) or "In(symbol" in plan(one)
    assert [r["symbol"] for r in one.collect()] == [symbol]
    assert reports.symbol_report(spark, small_dir, symbols=[symbol.lower()]).count() == 0
