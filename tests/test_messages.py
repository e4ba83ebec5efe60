import pytest

from barsmith.operators import deliveries as D
from barsmith.plans import messages as P

JOBS = {
    "decode_messages": P.decode_messages,
    "conform_to_storage": P.conform_to_storage,
    "project_processed": P.project_processed,
    "bar_revisions": P.bar_revisions,
    "duplicate_delivery_stats": P.duplicate_delivery_stats,
    "volume_inflation": P.volume_inflation,
    "late_messages": P.late_messages,
    "symbol_freshness": P.symbol_freshness,
}


def test_late_messages_small_blocks_match_single_scan(spark, sf_dir):
    messages = spark.read.parquet(f"{sf_dir}/bar_messages.parquet")
    one = {r["symbol"]: (r["messages"], r["late"]) for r in D.late_messages(messages).collect()}
    many = {r["symbol"]: (r["messages"], r["late"]) for r in D.late_messages(messages, block=97).collect()}
    assert one == many


def test_decode_hand_cases(spark):
    # Made-up topic values for the test, including broken ones.
    rows = [
        (1, '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": 1, "high": 2, "low": 0.5, "close": 10.5, "volume": 100}'),
        (2, '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": 1, "high": 2, "low": 0.5, "close": 10.5, "price": 10.4, "volume": 100}'),
        (3, '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "close": NaN, "volume": 5}'),
        (4, '{"symbol": "AAA", "timestamp": "2024-01-02T09:30:00", "close": 1}'),
        (5, '{"symbol": "AAA", "timest'),
        (6, '{"chart": {"result": []}}'),
        (7, '[1, 2, 3]'),
        (8, '{"symbol": "ABCDEFGHIJK", "timestamp": "2024-01-02 09:30:00", "open": 1, "high": 2, "low": 0.5, "close": 1, "volume": 1}'),
        (9, '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": 1e14, "high": 1e14, "low": 0.5, "close": 1, "volume": 1}'),
        (10, '{"symbol": "AAA", "timestamp": "2024-01-02 09:30:00", "open": 1, "high": 2, "low": 0.5, "close": 1, "volume": 1.5}'),
    ]
    df = spark.createDataFrame(rows, "msg_id bigint, value string")
    got = {r["msg_id"]: r for r in D.decode_messages(df).collect()}
    assert got[1]["ok"] and got[1]["price"] == 10.5
    assert got[2]["price"] == 10.4
    assert got[3]["ok"] and got[3]["price"] is None and got[3]["close"] is None
    for bad in (4, 5, 6, 7):
        assert not got[bad]["ok"] and got[bad]["symbol"] is None
    reasons = {r["msg_id"]: r["reason"] for r in D.conform_to_storage(df).collect()}
    assert reasons[1] is None and reasons[2] is None
    assert reasons[3] == "bad_value"
    assert reasons[4] == "undecodable"
    assert reasons[8] == "symbol_too_long"
    assert reasons[9] == "overflow"
    assert reasons[10] == "bad_value"
