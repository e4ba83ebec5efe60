"""Report and history jobs over the processed window table.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. ``as_of`` and ``days`` are explicit so a replay is repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions.times import days_before, ntz_literal
from barsmith.operators import report as R
from barsmith.operators.current import history, resolve_windows
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, WINDOW_COLUMNS
from barsmith.session import run_folder
from barsmith.sources.tables import read_table, scan_processed_table as _scan_store


def _history(spark: SparkSession, data_dir: str, as_of, days, symbols: Sequence[str] | None = None) -> DataFrame:
    """The look-back of all symbols, or only of those given, matched exactly.
    The bounds and the symbols reach the scan."""
    windows = read_table(spark, data_dir, "processed_windows")
    if symbols is not None:
        windows = windows.where(F.col("symbol").isin(list(symbols)))
    return history(windows, as_of, days)


def symbol_report(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """The trailing report for every symbol with history (case and spaces in
    symbols matter)."""
    return R.symbol_report(_history(spark, data_dir, as_of, days, symbols))


def report_job(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    symbols: Sequence[str] | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the report of every symbol with stored windows, and beside it the
    requested symbols that have no history; return the report read back.

    The tables are ``report`` and ``without_history`` in ``target``, a new
    folder of the caller's choice (default: one in the shared scratch folder).
    Only the look-back range is read (the bound is pushed to the scan).
    """
    target = target or run_folder(spark, "report")
    report = symbol_report(spark, data_dir, as_of, days, symbols)
    report.write.parquet(f"{target}/report")
    symbols_without_data(spark, data_dir, as_of, days).write.parquet(f"{target}/without_history")
    return spark.read.schema(report.schema).parquet(f"{target}/report")


def trailing_history(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Each symbol's current windows of the last ``days`` days before as_of."""
    return R.trailing_history(_history(spark, data_dir, as_of, days, symbols))


def range_history(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
) -> DataFrame:
    """Current windows lying wholly inside [start, end]: window_start >= start
    and window_end <= end. Defaults to the 30 days before the default as_of."""
    end = end or DEFAULT_AS_OF
    start = start or (end - dt.timedelta(days=DEFAULT_DAYS))
    windows = read_table(spark, data_dir, "processed_windows")
    bounded = windows.where(
        (F.col("window_start") >= ntz_literal(start)) & (F.col("window_start") <= ntz_literal(end))
    )
    current = resolve_windows(bounded.where(F.col("store") == "kv"))
    return current.where(F.col("window_end") <= ntz_literal(end)).select(*WINDOW_COLUMNS)


def history_newest_first(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """History with its rank, 1 for each symbol's newest window."""
    return R.newest_first(_history(spark, data_dir, as_of, days, symbols))


def latest_window(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Each symbol's latest current window in the look-back."""
    return R.latest_window(_history(spark, data_dir, as_of, days, symbols))


def chart_series(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Per symbol, the time-ordered price and volume lists for a chart."""
    return R.chart_arrays(_history(spark, data_dir, as_of, days, symbols))


def dashboard_chart_series(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Time-ordered price and volume points per symbol, numbered from 1."""
    return R.chart_points(_history(spark, data_dir, as_of, days, symbols))


def history_both_stores(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The last ``days`` days of windows from both stores, labelled by store
    and not reconciled: a window both stores hold appears twice."""
    end = ntz_literal(as_of)
    start = days_before(end, days)
    windows = read_table(spark, data_dir, "processed_windows").where(
        (F.col("window_start") >= start) & (F.col("window_start") <= end)
    )
    current = resolve_windows(windows, keys=("store", "symbol", "window_start"))
    return current.where(F.col("window_end") <= end).select("store", *WINDOW_COLUMNS)


def scan_processed_table(spark: SparkSession, data_dir: str, store: str = "kv") -> DataFrame:
    """Every stored row of one store, repeats kept, as named columns."""
    return _scan_store(read_table(spark, data_dir, "processed_windows"), store)


def symbols_without_data(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Requested symbols (exact, as typed) that have no history row."""
    requested = read_table(spark, data_dir, "symbol_requests").select("symbol").distinct()
    present = _history(spark, data_dir, as_of, days).select("symbol").distinct()
    return requested.join(present, "symbol", "left_anti")


def window_gaps(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """5-minute windows missing inside each symbol's trading days of the
    look-back: one row per missing window start."""
    return R.window_gaps(_history(spark, data_dir, as_of, days))


def report_by_store(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """The trailing report computed from each store's current windows, side
    by side per symbol, with the difference in volume: what a reader of one
    store sees versus the other after the non-transactional dual write."""
    windows = read_table(spark, data_dir, "processed_windows")
    kv = R.symbol_report(history(windows, as_of, days, store="kv"))
    rel = R.symbol_report(history(windows, as_of, days, store="rel"))
    figures = ["last_price", "30_day_avg", "30_day_volume"]
    left = kv.select("symbol", *[F.col(c).alias(f"kv_{c}") for c in figures])
    right = rel.select("symbol", *[F.col(c).alias(f"rel_{c}") for c in figures])
    both = left.join(right, "symbol", "full_outer")
    return both.select(
        "symbol",
        *[F.col(f"kv_{c}") for c in figures],
        *[F.col(f"rel_{c}") for c in figures],
        (F.coalesce(F.col("kv_30_day_volume"), F.lit(0)) - F.coalesce(F.col("rel_30_day_volume"), F.lit(0))).alias(
            "volume_gap"
        ),
    )
