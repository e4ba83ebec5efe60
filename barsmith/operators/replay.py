"""Replay logged requests against the window history as of their arrival.

A report request at time t covers the symbol's current windows with
window_start in [t - days, t]. Pairing each request with every window of its
symbol would not scale, so the work that requests share is done once per
distinct (symbol, day of arrival): the days wholly inside the range are summed,
and the windows of the two days at its edges, at most two days of 5-minute
windows, are listed. A request then meets one such row in an equi-join and adds
the listed windows that lie within its own bounds. No request is sorted, and a
busy symbol's requests can be split among tasks.

The "latest window at or before t" with no look-back limit works alike: the
day's windows are listed, beside the last window of any earlier day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.functions.times import day_of, wall_micros

_MEASURES = ["avg_price", "max_price", "min_price", "total_volume"]
_SUM = "decimal(38,4)"


def _whole_days(current: DataFrame) -> DataFrame:
    """One row per (symbol, day): its totals, and its windows as a list."""
    latest = F.struct("window_start", "avg_price")
    return current.groupBy("symbol", day_of(F.col("window_start")).alias("day")).agg(
        F.sum("avg_price").alias("sum_avg"),
        F.count("avg_price").alias("n_avg"),
        F.max("max_price").alias("high"),
        F.min("min_price").alias("low"),
        F.sum("total_volume").alias("vol"),
        F.count(F.lit(1)).alias("n_win"),
        F.max(latest).alias("latest"),
        F.collect_list(F.struct("window_start", *_MEASURES)).alias("windows"),
    )


def _spans(asked: DataFrame, current: DataFrame, days: int) -> DataFrame:
    """Per distinct (symbol, end_day) of ``asked``: ``inner``, the totals of the
    days between the two edge days, and ``edges``, the windows of these."""
    keys = asked.select("symbol", "end_day").distinct()
    keys = keys.withColumn("day", F.explode(F.sequence(F.col("end_day") - days, F.col("end_day"))))
    at_edge = F.col("day").isin(F.col("end_day"), F.col("end_day") - days)
    inner = lambda name: F.when(~at_edge, F.col(name))
    return (
        keys.join(_whole_days(current), ["symbol", "day"])
        .groupBy("symbol", "end_day")
        .agg(
            F.struct(
                F.coalesce(F.sum(inner("sum_avg")), F.lit(0)).cast(_SUM).alias("sum_avg"),
                F.coalesce(F.sum(inner("n_avg")), F.lit(0)).cast("bigint").alias("n_avg"),
                F.max(inner("high")).alias("high"),
                F.min(inner("low")).alias("low"),
                F.coalesce(F.sum(inner("vol")), F.lit(0)).cast("bigint").alias("vol"),
                F.coalesce(F.sum(inner("n_win")), F.lit(0)).cast("bigint").alias("n_win"),
                F.max(inner("latest")).alias("latest"),
            ).alias("inner"),
            F.flatten(F.collect_list(F.when(at_edge, F.col("windows")))).alias("edges"),
        )
    )


def _add_window(total: Column, window: Column) -> Column:
    """A span's totals with one more window."""
    price = window["avg_price"]
    latest = F.struct(window["window_start"].alias("window_start"), price.alias("avg_price"))
    return F.struct(
        (total["sum_avg"] + F.coalesce(price, F.lit(0))).cast(_SUM).alias("sum_avg"),
        (total["n_avg"] + price.isNotNull().cast("bigint")).alias("n_avg"),
        F.greatest(total["high"], window["max_price"]).alias("high"),
        F.least(total["low"], window["min_price"]).alias("low"),
        (total["vol"] + F.coalesce(window["total_volume"], F.lit(0))).cast("bigint").alias("vol"),
        (total["n_win"] + 1).alias("n_win"),
        F.greatest(total["latest"], latest).alias("latest"),
    )


def range_reports(requests: DataFrame, current: DataFrame, days: int) -> DataFrame:
    """Each request (symbol, requested_at and any other columns) with the report
    over the symbol's current windows with window_start in [requested_at - days,
    requested_at]: n_win (0 without windows) and the report figures."""
    if days < 1:
        raise ValueError("days must be at least 1")
    asked = requests.withColumn("end_day", day_of(F.col("requested_at")))
    start = F.col("requested_at") - F.expr(f"INTERVAL '{int(days)}' DAY")
    within = F.filter("edges", lambda w: w["window_start"].between(start, F.col("requested_at")))
    total = F.aggregate(within, F.col("inner"), _add_window)
    return asked.join(_spans(asked, current, days), ["symbol", "end_day"], "left").select(*requests.columns, total.alias("_t")).select(
        *requests.columns,
        F.coalesce("_t.n_win", F.lit(0)).cast("bigint").alias("n_win"),
        F.col("_t.latest.avg_price").cast("double").alias("last_price"),
        F.try_divide(F.col("_t.sum_avg").cast("double"), F.col("_t.n_avg").cast("double")).alias("30_day_avg"),
        F.col("_t.high").cast("double").alias("30_day_high"),
        F.col("_t.low").cast("double").alias("30_day_low"),
        F.coalesce("_t.vol", F.lit(0)).cast("bigint").alias("30_day_volume"),
    )


def volume_changes_all(current: DataFrame) -> DataFrame:
    """volume_change of every current window over the symbol's whole
    history (forward-filled, offsets in rows), computed per (symbol, day)
    with a carry-in from earlier days, so no partition holds more than one
    symbol-day of windows plus the symbol's day list."""
    rows = current.select("symbol", "window_start", *_MEASURES).withColumn("day", day_of(F.col("window_start")))
    last_vol = F.max(F.when(F.col("total_volume").isNotNull(), F.struct("window_start", "total_volume")))
    per_day = rows.groupBy("symbol", "day").agg(last_vol.alias("_last"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_day.select(
        "symbol", "day", F.last(F.col("_last.total_volume"), ignorenulls=True).over(earlier).cast("double").alias("_carry")
    )
    in_day = Window.partitionBy("symbol", "day").orderBy("window_start")
    upto = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = rows.join(carry, ["symbol", "day"]).withColumn(
        "_f", F.coalesce(F.last(F.col("total_volume"), ignorenulls=True).over(upto).cast("double"), F.col("_carry"))
    )
    previous = F.when(F.row_number().over(in_day) == 1, F.col("_carry")).otherwise(F.lag("_f").over(in_day))
    return staged.withColumn("volume_change", F.try_divide(F.col("_f"), previous) - F.lit(1.0)).drop("_f", "_carry")


def latest_at_or_before(requests: DataFrame, rows: DataFrame, payload: list[str]) -> DataFrame:
    """Per request (request_id, symbol, requested_at), the symbol's row with
    the greatest window_start at or before requested_at, with ``payload``
    columns; NULLs when there is none."""
    row = F.struct("window_start", *payload)
    by_day = rows.groupBy("symbol", day_of(F.col("window_start")).alias("day")).agg(F.collect_list(row).alias("_rows"))
    asked = requests.select("request_id", "symbol", "requested_at", day_of(F.col("requested_at")).alias("day"))
    # Days with windows and days with requests, each with the last row before it.
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.join(asked.select("symbol", "day").distinct(), ["symbol", "day"], "full_outer").select(
        "symbol", "day", "_rows", F.last(F.array_max("_rows"), ignorenulls=True).over(earlier).alias("_previous")
    )
    same_day = F.array_max(F.filter("_rows", lambda r: r["window_start"] <= F.col("requested_at")))
    found = asked.join(days, ["symbol", "day"], "left").select("request_id", "symbol", F.coalesce(same_day, "_previous").alias("_row"))
    return found.select("request_id", "symbol", *[F.col(f"_row.{c}").alias(c) for c in ("window_start", *payload)])


def paper_trades(current: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per symbol, what following its forecasts would have made of 1, beside holding it.

    ``current`` has one row per symbol and 5-minute window. A step leads from a
    window with a positive avg_price to the symbol's next. The stock is held during
    it if the last forecast (prediction_id, symbol, predicted_at, predicted_change)
    made by the step's start is above 0. Returns symbol, n_steps, n_held,
    traded_value and held_value, for symbols with a step.

    Forecasts are first reduced to the last one before each window start, so what
    a symbol's pass sorts grows with the calendar, not with the forecasts.
    """
    usable = forecasts.where(F.col("predicted_change").isNotNull() & ~F.isnan("predicted_change") & F.col("predicted_at").isNotNull())
    five = F.lit(300_000_000)
    wait = F.pmod(-wall_micros(F.col("predicted_at")), five)
    known = usable.groupBy("symbol", F.timestamp_add("MICROSECOND", wait, F.col("predicted_at")).alias("time")).agg(
        F.max(F.struct("predicted_at", "prediction_id", "predicted_change"))["predicted_change"].alias("forecast")
    )
    prices = current.where(F.col("avg_price") > 0).select("symbol", F.col("window_start").alias("time"), F.col("avg_price").cast("double").alias("price"))
    moments = prices.unionByName(known, allowMissingColumns=True).groupBy("symbol", "time").agg(F.max("price").alias("price"), F.max("forecast").alias("forecast"))
    by_time = Window.partitionBy("symbol").orderBy("time")
    told = moments.withColumn("forecast", F.last("forecast", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    steps = told.where(F.col("price").isNotNull()).withColumn("growth", F.lead("price").over(by_time) / F.col("price")).where(F.col("growth").isNotNull())
    held = F.when(F.col("forecast") > 0, F.col("growth"))
    return steps.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_steps"),
        F.count(held).alias("n_held"),
        F.coalesce(F.product(held), F.lit(1.0)).alias("traded_value"),
        F.product("growth").alias("held_value"),
    )
