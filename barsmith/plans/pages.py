"""The page of one symbol, and the dashboard of all, from landed responses on."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.models import forest
from barsmith.operators import report as R
from barsmith.operators import sinks as S
from barsmith.operators.current import current_windows, in_look_back
from barsmith.operators.windows import aggregate_windows
from barsmith.plans.ingest import ingest_responses_to_raw
from barsmith.plans.training import keep_history, latest_features, split_rows, train_models
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS
from barsmith.session import run_folder
from barsmith.sources.tables import read_table

log = logging.getLogger(__name__)


def _forecasts(history: DataFrame, models: str) -> DataFrame:
    """Each symbol's forecast from its latest window: symbol, predicted_change."""
    return forest.score(latest_features(history), models).select("symbol", "predicted_change")


def publish_pages(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    seed: int = 42,
    symbols: Sequence[str] | None = None,
) -> None:
    """Write what symbol pages are answered from to a new ``folder``: the current
    windows laid out by symbol, and a saved model per symbol with enough history.
    ``symbols`` limits both to some symbols."""
    stored = read_table(spark, data_dir, "processed_windows")
    if symbols is not None:
        stored = stored.where(F.col("symbol").isin(list(symbols)))
    S.write_by_symbol(current_windows(stored), f"{folder}/windows")
    windows = spark.read.schema(S.WINDOW_TABLE_SCHEMA).parquet(f"{folder}/windows")
    train_models(split_rows(in_look_back(windows, as_of, days), seed), seed, f"{folder}/models")


def stock_page(
    spark: SparkSession, data_dir: str, symbol: str = "QVRN", as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, pages: str | None = None
) -> DataFrame:
    """The page of one symbol, matched exactly: its report, its chart and the
    forecast of its saved model, in one row. A symbol without history has no
    row, and a warning says so.

    ``pages`` is a folder that :func:`publish_pages` wrote. Only the symbol's own
    files and model are read there. Without it, that symbol's page is published first.
    """
    if pages is None:
        pages = run_folder(spark, "pages")
        publish_pages(spark, data_dir, pages, as_of, days, symbols=[symbol])
    history = in_look_back(S.read_symbol(spark, f"{pages}/windows", symbol), as_of, days)
    if history.isEmpty():
        log.warning("symbol %r has no windows in the %d days before %s", symbol, days, as_of)
    page = R.symbol_report(history).join(R.chart_arrays(history), "symbol")
    return page.join(_forecasts(history, f"{pages}/models"), "symbol", "left")


def quotes_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, seed: int = 42, folder: str | None = None
) -> DataFrame:
    """From landed quote responses to each symbol's report and forecast.

    Each step adds to its own table in ``folder`` (default: a new one) what that
    doesn't hold yet: ``landed`` (typed bars and refusals with their reason),
    ``raw`` (first write wins), ``windows`` and ``models``. So a run after a stop
    goes on where the last one ended, a run on more responses adds those, and a
    run on the same ones changes nothing.
    """
    folder = folder or run_folder(spark, "dashboard")
    windows = f"{folder}/windows"
    bars = ingest_responses_to_raw(spark, data_dir, folder)
    S.upsert_changed_windows(aggregate_windows(bars), windows, run_folder(spark, "changed-windows"))
    history = keep_history(in_look_back(S.read_windows(spark, windows, dated=True), as_of, days))
    models = train_models(split_rows(history, seed), seed, f"{folder}/models")
    report = R.symbol_report(history).join(history.groupBy("symbol").agg(F.count("*").alias("n_windows")), "symbol")
    return report.join(_forecasts(history, models), "symbol", "left")
