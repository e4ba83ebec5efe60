"""Every symbol's trailing report, kept current while bars arrive on the topic.

A micro-batch changes few windows. The figures of a symbol's day (sums, counts,
extremes and the latest price) are stored, and only those of days with a changed
window are computed again. The report adds up a symbol's days; for the two days
at the ends of the look-back, which lie in it in part, it reads the windows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.functions.numeric import exact_ratio
from barsmith.functions.times import ntz_literal
from barsmith.operators import sinks as S
from barsmith.schemas import DEFAULT_DAYS, REPORT_COLUMNS
from barsmith.streaming.topic import ALL_THEN_STOP, topic_to_windows

FIGURES_SCHEMA = (
    "symbol string, day date, latest struct<window_start: timestamp_ntz, avg_price: decimal(18,4)>, price_sum decimal(38,4), "
    "prices bigint, high decimal(18,4), low decimal(18,4), volume bigint"
)
REPORT_SCHEMA = "symbol string, last_price double, `30_day_avg` double, `30_day_high` double, `30_day_low` double, `30_day_volume` bigint"


def _figures(windows: DataFrame) -> DataFrame:
    """What a symbol's day adds to its report."""
    return windows.groupBy("symbol", F.to_date("window_start").alias("day")).agg(
        F.max(F.struct("window_start", "avg_price")).alias("latest"),
        F.sum("avg_price").cast("decimal(38,4)").alias("price_sum"),
        F.count("avg_price").alias("prices"),
        F.max("max_price").alias("high"),
        F.min("min_price").alias("low"),
        F.sum("total_volume").alias("volume"),
    )


def current_report(spark: SparkSession, folder: str, as_of: dt.datetime, days: int = DEFAULT_DAYS) -> DataFrame:
    """The report of every symbol with a window from ``as_of - days`` to ``as_of``,
    both inclusive, from the tables that :func:`live_report` keeps in ``folder``.
    A later ``as_of`` lets old windows leave, also while no message arrives."""
    start = as_of - dt.timedelta(days=days)
    ends = [start.date(), as_of.date()]
    stored = S.read_batches(spark, f"{folder}/days", FIGURES_SCHEMA).where((F.col("day") > ends[0]) & (F.col("day") < ends[1]))
    figures = ["latest", "price_sum", "prices", "high", "low", "volume"]
    whole = stored.groupBy("symbol", "day").agg(F.max(F.struct(S.BATCH_COLUMN, *figures)).alias("d")).select("symbol", "day", *[f"d.{c}" for c in figures])
    windows = S.read_windows(spark, f"{folder}/windows", dated=True, dates=ends)
    partly = _figures(windows.where(F.col("window_start").between(ntz_literal(start), ntz_literal(as_of))))
    total = whole.unionByName(partly).groupBy("symbol").agg(
        F.max("latest")["avg_price"].alias("last"),
        exact_ratio(F.sum("price_sum"), F.sum("prices")).alias("30_day_avg"),
        F.max("high").cast("double").alias("30_day_high"),
        F.min("low").cast("double").alias("30_day_low"),
        F.coalesce(F.sum("volume"), F.lit(0)).alias("30_day_volume"),
    )
    return total.withColumn("last_price", F.col("last").cast("double")).select(*REPORT_COLUMNS)


def live_report(
    messages: DataFrame,
    folder: str,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
    days: int = DEFAULT_DAYS,
    trigger: Mapping[str, object] = ALL_THEN_STOP,
) -> StreamingQuery:
    """Refresh the report after every micro-batch of the topic, until stopped.

    ``clock`` tells the "now" of a refresh. Bars, windows, days, reports and the
    checkpoint are kept in ``folder``. Each table takes a micro-batch's rows as
    one batch, so a restart resumes, and a batch that runs again counts once.
    With a trigger such as ``{"processingTime": "10 seconds"}`` it keeps running.
    """
    spark = messages.sparkSession

    def refresh(windows: DataFrame, batch: int) -> None:
        S.write_batch(windows, f"{folder}/windows", batch, "window_start")
        day = F.to_date("window_start")
        changed = windows.select("symbol", day.alias("day")).distinct()
        held = S.read_windows(spark, f"{folder}/windows", dated=True, dates=S.dates_of(windows, "window_start"))
        S.write_batch(_figures(held.withColumn("day", day).join(changed, ["symbol", "day"], "left_semi")), f"{folder}/days", batch)
        report = current_report(spark, folder, clock(), days).withColumn("refresh", F.lit(batch).cast("bigint"))
        # a row without a symbol, so that a report that has become empty is one too
        mark = spark.range(1).select(F.lit(None).cast("string").alias("symbol"), F.lit(batch).cast("bigint").alias("refresh"))
        # two places take turns: a reader finds one report whole while the other is replaced
        S.write_batch(report.unionByName(mark, allowMissingColumns=True), f"{folder}/reports", batch % 2)

    return topic_to_windows(messages, f"{folder}/bars", {"report": refresh}, f"{folder}/rejected", f"{folder}/checkpoint", trigger=trigger)


def read_live_report(spark: SparkSession, folder: str) -> DataFrame:
    """The newest finished report in ``folder``; no rows before the first."""
    rows = S.read_batches(spark, f"{folder}/reports", f"{REPORT_SCHEMA}, refresh bigint")
    newest = rows.agg(F.max("refresh")).first()[0]
    return rows.where((F.col("refresh") == newest) & F.col("symbol").isNotNull()).select(*REPORT_COLUMNS)
