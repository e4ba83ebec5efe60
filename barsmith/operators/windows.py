"""5-minute tumbling window aggregates per symbol, for batch and stream.

A window is epoch-aligned and half-open, [start, start + 5 minutes). Per
symbol and window: ``avg_price`` is the plain mean of the bar prices (not
volume-weighted) rounded half up to 4 places, ``total_volume`` the sum of
volumes, ``max_price`` the highest high and ``min_price`` the lowest low.
Missing values are ignored; an aggregate is NULL when all are missing.
Windows without a bar produce no row.

The same function serves batch DataFrames and streaming ones: every
aggregate is a sum, count, max or min, so Spark combines them map-side
(and in streaming state) before the shuffle on (symbol, window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import half_up_mean
from barsmith.schemas import PRICE, WINDOW, WINDOW_COLUMNS


def aggregate_windows(
    bars: DataFrame,
    price: str = "close",
    high: str = "high",
    low: str = "low",
    volume: str = "volume",
    time: str = "timestamp",
    window: str = WINDOW,
) -> DataFrame:
    """Window aggregates over ``bars``; prices must be ``decimal(18,4)``.

    Returns the seven stored columns. ``window_start``/``window_end`` have
    the type of ``time``.
    """
    grouped = bars.groupBy("symbol", F.window(F.col(time), window).alias("window")).agg(
        F.sum(F.col(price)).alias("_price_sum"),
        F.count(F.col(price)).alias("_price_n"),
        F.sum(F.col(volume)).alias("_volume"),
        F.max(F.col(high)).alias("_high"),
        F.min(F.col(low)).alias("_low"),
    )
    return grouped.select(
        "symbol",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        half_up_mean(F.col("_price_sum"), F.col("_price_n")).alias("avg_price"),
        F.col("_volume").try_cast("bigint").alias("total_volume"),
        F.col("_high").try_cast(PRICE).alias("max_price"),
        F.col("_low").try_cast(PRICE).alias("min_price"),
    ).select(*WINDOW_COLUMNS)
