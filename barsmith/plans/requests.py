"""Jobs that replay logged report and predict requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.times import ntz_literal
from barsmith.models import forest
from barsmith.operators import replay as RP
from barsmith.operators.current import current_windows, history
from barsmith.plans.training import split_rows
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, FEATURES
from barsmith.session import run_folder
from barsmith.sources.tables import read_table

REPORT_FIGURES = ["last_price", "30_day_avg", "30_day_high", "30_day_low", "30_day_volume"]


def _requests(spark: SparkSession, data_dir: str, route: str | None = None) -> DataFrame:
    requests = read_table(spark, data_dir, "symbol_requests")
    return requests if route is None else requests.where(F.col("route") == F.lit(route))


def _windows_for(spark: SparkSession, data_dir: str, requests: DataFrame, days: int) -> DataFrame:
    """Current kv windows, read only over the span the requests can reach
    (two scalars decide the bounds, which then prune the Parquet scan)."""
    span = requests.agg(F.min("requested_at").alias("lo"), F.max("requested_at").alias("hi")).first()
    windows = read_table(spark, data_dir, "processed_windows")
    if span["lo"] is None:
        return current_windows(windows.where(F.lit(False)))
    lo = span["lo"] - dt.timedelta(days=days)
    bounded = windows.where(
        (F.col("window_start") >= ntz_literal(lo)) & (F.col("window_start") <= ntz_literal(span["hi"]))
    )
    return current_windows(bounded)


def report_requests_replay(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Answer every logged report request with the report over the 30 days
    before its arrival; requests without history get no row."""
    requests = _requests(spark, data_dir, "report")
    reports = RP.range_reports(requests, _windows_for(spark, data_dir, requests, days), days)
    return reports.where(F.col("n_win") > 0).select("request_id", "symbol", *REPORT_FIGURES)


def requests_without_data(spark: SparkSession, data_dir: str, days: int = DEFAULT_DAYS) -> DataFrame:
    """Logged requests whose exact symbol has no current window in the 30
    days before arrival."""
    requests = _requests(spark, data_dir)
    reports = RP.range_reports(requests, _windows_for(spark, data_dir, requests, days), days)
    return reports.where(F.col("n_win") == 0).select("request_id", "route", "symbol")


def predict_requests_replay(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, seed: int = 42, models: str | None = None
) -> DataFrame:
    """Answer every logged predict request with the model's predicted next
    change from the symbol's latest window at request time.

    ``models`` is a folder of saved models. Without it they are trained as of
    ``as_of`` on the 30 days before it (symbols with at least 100 windows). The latest window at or before each request
    may lie any distance back; its volume_change is taken against the
    previous current window of the symbol.
    """
    windows = read_table(spark, data_dir, "processed_windows")
    if models is None:
        models = run_folder(spark, "models")
        train = split_rows(history(windows, as_of, days), seed)
        forest.train_per_symbol(train.where(~F.col("is_test")), models, seed=seed)
    current = current_windows(windows)
    rows = RP.volume_changes_all(current).select(
        "symbol", "window_start", *[F.col(c).cast("double").alias(c) for c in FEATURES[:4]], "volume_change"
    )
    requests = _requests(spark, data_dir, "predict").select("request_id", "symbol", "requested_at")
    latest = RP.latest_at_or_before(requests, rows, FEATURES)
    scored = forest.score(latest, models)
    return scored.select("request_id", "symbol", "window_start", "predicted_change")


def trade_on_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged forecasts as paper trades, each with only what was known
    at its moment, beside simply holding the symbol."""
    return RP.paper_trades(current_windows(read_table(spark, data_dir, "processed_windows")), read_table(spark, data_dir, "prediction_log"))
