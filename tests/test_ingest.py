import pytest

from barsmith.operators import ingest as I
from barsmith.plans import ingest as P
from barsmith.sources.tables import read_table

JOBS = {
    "scan_intraday_responses": P.scan_intraday_responses,
    "filter_ok_responses": P.filter_ok_responses,
    "forward_chart_responses": P.forward_chart_responses,
    "explode_series": P.explode_series,
    "normalize_bars": P.normalize_bars,
    "bar_rejects": P.bar_rejects,
    "ingest_counts": P.ingest_counts,
    "ingest_responses_to_raw": P.ingest_responses_to_raw,
    "publish_bars_to_topic": P.publish_bars_to_topic,
}


GOOD = (
    '{"Time Series (5min)": {'
    '"2024-01-02 09:35:00": {"1. open": "10.50", "2. high": "11.00", "3. low": "10.25", "4. close": "10.75", "5. volume": "200"},'
    '"2024-01-02 09:30:00": {"1. open": "10.00", "2. high": "10.60", "3. low": "9.90", "4. close": "10.50", "5. volume": "100"}}}'
)


def _responses(spark, rows):
    return spark.createDataFrame(rows, "response_id bigint, symbol string, source string, status_code int, body string")


def test_hand_sized_cases(spark):
    # Made-up poll responses for the test; bodies mimic the provider's format.
    bad_close = GOOD.replace('"4. close": "10.75"', '"4. close": "x"')
    bad_volume = GOOD.replace('"5. volume": "100"', '"5. volume": "1.5"')
    no_volume = GOOD.replace(', "5. volume": "100"', "")
    huge = GOOD.replace('"2. high": "11.00"', '"2. high": "1e14"')
    rows = [
        (1, "AAA", "intraday", 200, GOOD),
        (1, "AAA", "intraday", 200, GOOD),
        (2, "AAA", "intraday", 500, GOOD),
        (3, "AAA", "intraday", 200, '{"Note": "slow down"}'),
        (4, "AAA", "intraday", 200, bad_close),
        (5, "AAA", "intraday", 200, bad_volume),
        (6, "AAA", "intraday", 200, no_volume),
        (7, "ABCDEFGHIJK", "intraday", 200, GOOD),
        (8, "AAA", "intraday", 200, huge),
        (9, "AAA", "chart", 200, '{"chart": {}}'),
        (10, "AAA", "intraday", 200, None),
        (11, "AAA", "intraday", 200, "<html>oops</html>"),
    ]
    df = _responses(spark, rows)
    rejects = {(r["response_id"], r["bar_time"]): r["reason"] for r in I.bar_rejects(df).collect()}
    assert rejects[(2, None)] == "status"
    assert rejects[(3, None)] == "not_series"
    assert rejects[(9, None)] == "not_series"
    assert rejects[(10, None)] == "not_series"
    assert rejects[(11, None)] == "not_series"
    assert rejects[(4, "2024-01-02 09:35:00")] == "bad_price"
    assert rejects[(5, "2024-01-02 09:30:00")] == "bad_volume"
    assert rejects[(6, "2024-01-02 09:30:00")] == "bad_volume"
    assert rejects[(7, "2024-01-02 09:35:00")] == "symbol_too_long"
    assert rejects[(8, "2024-01-02 09:35:00")] == "overflow"
    assert (1, "2024-01-02 09:35:00") not in rejects
    valid = I.valid_bars(df).collect()
    # response 1 counts once; 4, 5, 6 and 8 each keep their other bar
    assert sorted(r["response_id"] for r in valid) == [1, 1, 4, 5, 6, 8]
    counts = {r["symbol"]: r for r in I.ingest_counts(df).collect()}
    assert counts["AAA"]["responses"] == 10
    # responses 1, 2, 4, 5, 6 and 8 carry a two-entry series, whatever their status
    assert counts["AAA"]["entries"] == 2 * 6


def test_bodies_are_whole_json_objects(spark):
    # Made-up bodies that hold a series but aren't JSON objects.
    bodies = [GOOD + " trailing", GOOD.replace('"', "'"), f"[{GOOD}]", f"{GOOD}, {GOOD}", GOOD[:-1]]
    df = _responses(spark, [(i, "AAA", "intraday", 200, body) for i, body in enumerate(bodies)])
    assert I.explode_entries(df).count() == 0
    assert [r["entries"] for r in I.ingest_counts(df).collect()] == [0]
    assert {r["reason"] for r in I.bar_rejects(df).collect()} == {"not_series"}


def test_landed_once_with_counts(spark, tmp_path):
    # Made-up poll responses for the test.
    bad_close = GOOD.replace('"4. close": "10.75"', '"4. close": "x"')
    rows = [(1, "AAA", "intraday", 200, GOOD), (1, "AAA", "intraday", 200, GOOD), (2, "AAA", "intraday", 200, bad_close), (3, "AAA", "intraday", 500, "oops"),
            (4, "AAA", "intraday", 200, '{"Time Series (5min)": {}}'), (5, "", "intraday", 200, GOOD)]
    df = _responses(spark, rows)
    counts = P.land_responses(df, str(tmp_path / "landed"))
    assert counts == P.LoadCounts(entries=6, refused_entries=3, refused_responses=1)
    landed = spark.read.parquet(str(tmp_path / "landed"))
    assert {r["response_id"]: r["entries"] for r in landed.collect()} == {1: 2, 2: 2, 3: 0, 4: 0, 5: 2}
    refused = landed.where("reject is not null").select("response_id", "bar_time", "symbol", "reject")
    assert sorted(refused.collect(), key=str) == sorted(I.bar_rejects(df).collect(), key=str)
    assert {r["reject"] for r in refused.where("response_id = 5").collect()} == {"bad_symbol"}
    raw = str(tmp_path / "raw")
    assert P.load_landed_bars(spark, str(tmp_path / "landed"), raw) == 2  # both responses deliver the same two bars
    # the same responses again add nothing, new ones only themselves
    assert P.land_responses(df, str(tmp_path / "landed")) == P.LoadCounts(0, 0, 0)
    assert P.load_landed_bars(spark, str(tmp_path / "landed"), raw) == 0
    more = df.unionByName(_responses(spark, [(6, "BBB", "intraday", 200, GOOD)]))
    assert P.land_responses(more, str(tmp_path / "landed")) == P.LoadCounts(2, 0, 0)
    assert P.load_landed_bars(spark, str(tmp_path / "landed"), raw) == 2


def test_each_value_is_checked_once(spark, sf_dir):
    """Neither the typed columns nor the reason of a refusal repeat the checks of an entry."""
    plan = I.landed_bars(read_table(spark, sf_dir, "quote_responses"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE(close") == plan.count("RLIKE(bar_time") == 1
