"""Physical-plan checks: filters reach the scan, only needed columns are
read, and nothing leaves the JVM for Python."""

import re

import pytest

from barsmith.plans import bars, ingest, messages, reports, requests, training

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    reports.symbol_report,
    reports.trailing_history,
    reports.history_newest_first,
    reports.chart_series,
    reports.window_gaps,
    bars.window_aggregates,
    bars.raw_key_conflicts,
    bars.store_reconciliation,
    bars.watchlist_coverage,
    ingest.bar_rejects,
    ingest.ingest_counts,
    messages.decode_messages,
    messages.bar_revisions,
    messages.late_messages,
    messages.volume_inflation,
    training.training_rows,
    training.score_r2,
    requests.report_requests_replay,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def _formatted(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_look_back_reaches_the_scan(spark, sf_dir):
    plan = _formatted(reports.symbol_report(spark, sf_dir))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed
    assert "GreaterThanOrEqual(window_start" in pushed[0]
    assert "LessThanOrEqual(window_start" in pushed[0]
    assert "EqualTo(store,kv)" in pushed[0]


def test_report_reads_only_needed_columns(spark, sf_dir):
    plan = _formatted(bars.raw_key_conflicts(spark, sf_dir))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "batch_id" not in schema


def test_only_bounded_windows_are_unpartitioned(spark, sf_dir):
    # The lateness scan orders one row per block of msg_ids in a single
    # partition; every other window function is partitioned.
    for job in JOBS:
        plan = _plan(job(spark, sf_dir))
        for line in plan.split("\n"):
            if re.search(r"\bWindow \[", line) and "_carry" not in line:
                assert re.search(r"\], \[[^\]]+\], \[", line), (job.__name__, line)


def test_history_scan_skips_window_end(spark, sf_dir):
    plan = _formatted(reports.symbol_report(spark, sf_dir))
    schema = re.findall(r"ReadSchema: struct<([^>]*)>", plan)[0]
    assert "window_end" not in schema and "avg_price" in schema


def test_store_comparison_reads_the_windows_once(spark, sf_dir):
    plan = _formatted(bars.store_reconciliation(spark, sf_dir))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
