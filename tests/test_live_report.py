"""The live report: any cut into micro-batches, stops and restarts lead to the same report."""

import datetime as dt
import json
import os
import time

import pytest
from barsmith.sources.topic import stream_messages
from barsmith.streaming import report as L
from barsmith.streaming import topic as T

AS_OF = dt.datetime(2025, 3, 15)


def test_windows_leave_the_look_back(spark, tmp_path):
    """Hand-made messages; the clock moves on between refreshes."""
    day = dt.datetime(2025, 3, 3, 10)
    bars = [("OLD", day, 1.0), ("AAA", day, 2.0), ("AAA", day + dt.timedelta(minutes=5), 4.0), ("AAA", day + dt.timedelta(days=1), 6.0), ("AAA", day + dt.timedelta(days=2), None)]
    folder = str(tmp_path)

    def publish(number, rows):
        values = [json.dumps({"symbol": s, "timestamp": str(t), "close": p, "high": p, "low": p, "volume": 1}) for s, t, p in rows]
        messages = spark.createDataFrame([(10 * number + i, 0, day, v) for i, v in enumerate(values)], "msg_id bigint, topic_partition int, published_at timestamp_ntz, value string")
        messages.coalesce(1).write.mode("append").parquet(f"{folder}/topic")

    def refresh(as_of):
        T.run(L.live_report(stream_messages(spark, f"{folder}/topic"), f"{folder}/report", lambda: as_of, days=2))
        return {r["symbol"]: tuple(r)[1:] for r in L.read_live_report(spark, f"{folder}/report").collect()}

    publish(1, bars)
    assert refresh(day + dt.timedelta(days=2)) == {"OLD": (1, 1, 1, 1, 1), "AAA": (None, 4, 6, 2, 4)}
    publish(2, [("AAA", day + dt.timedelta(days=1), 9.0)])  # a later copy of a bar changes nothing
    assert refresh(day + dt.timedelta(days=2, minutes=5)) == {"AAA": (None, 5, 6, 4, 3)}
    # without new messages the report can still be read as of a later time
    later = L.current_report(spark, f"{folder}/report", day + dt.timedelta(days=3, minutes=1), 2)
    assert [tuple(r) for r in later.collect()] == [("AAA", None, None, None, None, 1)]
    publish(3, [("ZZZ", day, 1.0)])
    assert refresh(day + dt.timedelta(days=9)) == {}
