import pytest
from barsmith.plans import reports as P

JOBS = {
    "symbol_report": P.symbol_report,
    "report_job": P.report_job,
    "trailing_history": P.trailing_history,
    "range_history": P.range_history,
    "history_newest_first": P.history_newest_first,
    "latest_window": P.latest_window,
    "dashboard_chart_series": P.dashboard_chart_series,
    "chart_series": P.chart_series,
    "history_both_stores": P.history_both_stores,
    "scan_processed_table": P.scan_processed_table,
    "symbols_without_data": P.symbols_without_data,
    "window_gaps": P.window_gaps,
    "report_by_store": P.report_by_store,
}


def test_report_job_lists_symbols_without_history(spark, sf_dir, tmp_path):
    P.report_job(spark, sf_dir, target=str(tmp_path / "out"))
    listed = {r["symbol"] for r in spark.read.parquet(str(tmp_path / "out" / "without_history")).collect()}
    assert listed == {r["symbol"] for r in P.symbols_without_data(spark, sf_dir).collect()}
