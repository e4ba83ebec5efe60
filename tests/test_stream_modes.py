"""Output modes on a hand-made feed: one symbol, one file per trigger, a
late row and a repeated row (all values are made up for the test)."""

import json
import os
from decimal import Decimal

import pytest

from barsmith.operators.sinks import WINDOW_TABLE_SCHEMA
from barsmith.sources.topic import stream_messages
from barsmith.streaming import topic as T

# (time, price, volume) per trigger; prices double as high and low.
BATCHES = [
    [("09:30:00", 10, 100), ("09:34:59", 20, 200), ("09:35:00", 30, 300)],
    [("09:50:00", 40, 400)],
    [("09:51:00", 50, 500)],
    [("09:31:00", 60, 600), ("09:51:00", 50, 500)],  # late row, then a repeat
    [("10:30:00", 1, 1)],
]


@pytest.fixture()
def feed(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    msg_id = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for clock, price, volume in batch:
            msg_id += 1
            value = json.dumps({"symbol": "AAA", "timestamp": f"2024-01-02 {clock}", "open": price, "high": price,
                                "low": price, "close": price, "volume": volume})
            rows.append((msg_id, 0, None, value))
        df = spark.createDataFrame(rows, "msg_id bigint, topic_partition int, published_at timestamp_ntz, value string")
        out = tmp_path / f"b{i}"
        df.coalesce(1).write.parquet(str(out))
        name = next(n for n in os.listdir(out) if n.endswith(".parquet"))
        os.replace(out / name, folder / f"{i:03d}.parquet")
        os.utime(folder / f"{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))
    return str(folder)


def _windows(df):
    return {r["window_start"].strftime("%H:%M"): (r["avg_price"], r["total_volume"]) for r in df.collect()}


def test_update_mode_drops_rows_behind_the_watermark(spark, feed, tmp_path):
    stats = T.run(T.windows_watermarked(stream_messages(spark, feed, max_files=1), str(tmp_path / "u"), str(tmp_path / "cu")))
    got = _windows(T.read_window_table(spark, str(tmp_path / "u")))
    assert got == {
        "09:30": (Decimal("15.0000"), 300),
        "09:35": (Decimal("30.0000"), 300),
        "09:50": (Decimal("46.6667"), 1400),
        "10:30": (Decimal("1.0000"), 1),
    }
    assert stats.dropped_by_watermark == 1


def test_append_mode_emits_closed_windows_once(spark, feed, tmp_path):
    T.run(T.windows_watermarked(stream_messages(spark, feed, max_files=1), str(tmp_path / "a"), str(tmp_path / "ca"), mode="append"))
    got = _windows(T.read_window_table(spark, str(tmp_path / "a")))
    # the newest window stays open: no later row moves the watermark past it
    assert got == {
        "09:30": (Decimal("15.0000"), 300),
        "09:35": (Decimal("30.0000"), 300),
        "09:50": (Decimal("46.6667"), 1400),
    }


def test_complete_mode_keeps_the_late_row(spark, feed, tmp_path):
    T.run(T.windows_complete(stream_messages(spark, feed, max_files=1), str(tmp_path / "c"), str(tmp_path / "cc")))
    got = _windows(spark.read.schema(WINDOW_TABLE_SCHEMA).parquet(str(tmp_path / "c")))
    assert got == {
        "09:30": (Decimal("30.0000"), 900),
        "09:35": (Decimal("30.0000"), 300),
        "09:50": (Decimal("46.6667"), 1400),
        "10:30": (Decimal("1.0000"), 1),
    }
