"""The trailing report per symbol and the history views built on it.

The report reduces a symbol's history to five figures: the latest window's
``avg_price``, the unweighted mean of the window means, the highest high,
the lowest low and the total volume. One ``groupBy("symbol")`` with partial
aggregation serves every symbol; no rows are pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.numeric import exact_ratio
from barsmith.schemas import HISTORY_COLUMNS


def symbol_report(history: DataFrame, by: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Report rows per ``by`` over history rows.

    last_price is the avg_price of the greatest window_start (NULL if that
    is NULL); 30_day_avg is the mean of the non-null avg_price values;
    30_day_volume counts a NULL volume as 0.
    """
    agg = history.groupBy(*by).agg(
        F.max_by(F.col("avg_price"), F.col("window_start")).alias("_last"),
        F.sum("avg_price").alias("_sum"),
        F.count("avg_price").alias("_n"),
        F.max("max_price").alias("_high"),
        F.min("min_price").alias("_low"),
        F.sum("total_volume").alias("_volume"),
    )
    return agg.select(
        *by,
        F.col("_last").cast("double").alias("last_price"),
        exact_ratio(F.col("_sum"), F.col("_n")).alias("30_day_avg"),
        F.col("_high").cast("double").alias("30_day_high"),
        F.col("_low").cast("double").alias("30_day_low"),
        F.coalesce(F.col("_volume"), F.lit(0)).cast("bigint").alias("30_day_volume"),
    )


def trailing_history(history: DataFrame) -> DataFrame:
    """The six history columns (no window_end)."""
    return history.select(*HISTORY_COLUMNS)


def newest_first(history: DataFrame) -> DataFrame:
    """History with ``rank`` 1 for each symbol's greatest window_start.

    The window is per symbol, but a history is bounded by its look-back, so
    each partition holds at most one look-back of windows.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("window_start").desc())
    return history.select(*HISTORY_COLUMNS, F.row_number().over(w).cast("int").alias("rank"))


def latest_window(history: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest window_start, NULLs kept."""
    rest = [c for c in HISTORY_COLUMNS if c not in ("symbol", "window_start")]
    best = F.max(F.struct(F.col("window_start"), *[F.col(c) for c in rest])).alias("_w")
    return history.groupBy("symbol").agg(best).select("symbol", *[F.col(f"_w.{c}").alias(c) for c in ["window_start", *rest]])


def chart_points(history: DataFrame) -> DataFrame:
    """One row per history row with ``seq`` 1 for the earliest window."""
    w = Window.partitionBy("symbol").orderBy("window_start")
    return history.select(
        "symbol",
        F.row_number().over(w).cast("int").alias("seq"),
        "window_start",
        "avg_price",
        "total_volume",
    )


def chart_arrays(history: DataFrame) -> DataFrame:
    """Per symbol, three equal-length lists in ascending window_start:
    window_starts, prices and volumes (NULLs kept).

    Each list holds one look-back of windows, a bounded size per symbol.
    """
    points = F.array_sort(
        F.collect_list(F.struct(F.col("window_start"), F.col("avg_price"), F.col("total_volume")))
    )
    return history.groupBy("symbol").agg(points.alias("_p")).select(
        "symbol",
        F.transform("_p", lambda p: p["window_start"]).alias("window_starts"),
        F.transform("_p", lambda p: p["avg_price"]).alias("prices"),
        F.transform("_p", lambda p: p["total_volume"]).alias("volumes"),
    )


__all__ = [
    "chart_arrays",
    "chart_points",
    "latest_window",
    "newest_first",
    "symbol_report",
    "trailing_history",
    "window_gaps",
]


def window_gaps(history: DataFrame, step_minutes: int = 5) -> DataFrame:
    """Missing windows: per symbol and calendar day, every ``step_minutes``
    window start between the day's first and last stored window that has no
    stored window. A gap inside a day points at a feed outage.

    Expected starts are generated per (symbol, day), bounded by one day of
    windows, and anti-joined with the stored ones on the full key.
    """
    stored = history.select("symbol", "window_start").withColumn("day", F.to_date("window_start"))
    spans = stored.groupBy("symbol", "day").agg(F.min("window_start").alias("_lo"), F.max("window_start").alias("_hi"))
    expected = spans.select(
        "symbol",
        "day",
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL {int(step_minutes)} MINUTES"))).alias("window_start"),
    )
    return expected.join(stored, ["symbol", "day", "window_start"], "left_anti").select("symbol", "day", "window_start")
