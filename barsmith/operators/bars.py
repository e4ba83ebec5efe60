"""Operators on raw bar deliveries: key resolution, windows and conflicts.

The raw store is keyed on (symbol, timestamp), but deliveries repeat keys,
sometimes with revised values. ``ingest_seq`` orders deliveries: a larger
value arrived later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions.messages import encode_bar_json
from barsmith.functions.numeric import exact_ratio
from barsmith.operators.current import first_wins, last_wins
from barsmith.operators.windows import aggregate_windows
from barsmith.schemas import RAW_COLUMNS, WINDOW

BAR_KEY = ["symbol", "timestamp"]
BAR_MEASURES = ["open", "high", "low", "close", "volume"]


def first_delivery(deliveries: DataFrame) -> DataFrame:
    """Per (symbol, timestamp) the delivery with the lowest ingest_seq."""
    return first_wins(deliveries, BAR_KEY, "ingest_seq", BAR_MEASURES).select(*RAW_COLUMNS)


def last_delivery(deliveries: DataFrame) -> DataFrame:
    """Per (symbol, timestamp) the delivery with the highest ingest_seq,
    NULL measures kept as delivered."""
    return last_wins(deliveries, BAR_KEY, "ingest_seq", BAR_MEASURES).select(*RAW_COLUMNS)


def bar_windows(deliveries: DataFrame) -> DataFrame:
    """First-wins bars aggregated into 5-minute windows (mean of close)."""
    return aggregate_windows(first_delivery(deliveries), price="close")


def key_conflicts(deliveries: DataFrame) -> DataFrame:
    """Keys delivered more than once with differing values.

    Two aggregations instead of a distinct count: first per (key, value
    tuple), then per key. Grouping treats NULL as equal to NULL, and the
    first pass shrinks repeated identical deliveries map-side.
    """
    versions = deliveries.groupBy(*BAR_KEY, *BAR_MEASURES).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("ingest_seq").alias("_first"),
        F.max("ingest_seq").alias("_last"),
    )
    per_key = versions.groupBy(*BAR_KEY).agg(
        F.sum("_n").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
        F.min("_first").alias("first_seq"),
        F.max("_last").alias("last_seq"),
    )
    return per_key.where(F.col("n_versions") > 1)


def revised_windows(deliveries: DataFrame) -> DataFrame:
    """The windows that revised bars touch, computed from every bar's last version.

    A bar is revised if its last delivery differs from its first. Windows
    without one are neither computed nor returned.
    """
    versions = deliveries.groupBy(*BAR_KEY, *BAR_MEASURES).agg(F.min("ingest_seq").alias("_lo"), F.max("ingest_seq").alias("_hi"))
    bars = versions.groupBy(*BAR_KEY).agg(F.min(F.struct("_lo", *BAR_MEASURES)).alias("_first"), F.max(F.struct("_hi", *BAR_MEASURES)).alias("_last"))
    values = lambda version: F.struct(*[F.col(f"{version}.{c}").alias(c) for c in BAR_MEASURES])
    window_start = F.window("timestamp", WINDOW).start.alias("_start")
    touched = bars.where(~values("_first").eqNullSafe(values("_last"))).select("symbol", window_start).distinct()
    last = bars.select(*BAR_KEY, "_last.*", window_start).join(touched, ["symbol", "_start"], "left_semi")
    return aggregate_windows(last, price="close")


def daily_candles(deliveries: DataFrame) -> DataFrame:
    """One open-high-low-close candle per symbol and date with a bar, from every
    bar's last delivery, and the close's change from the symbol's candle before.

    ``open`` is the day's earliest open that isn't NULL, ``close`` its latest
    such close. ``change`` is NULL without a candle before, if either close is
    NULL, or if the one before is 0.
    """
    at = lambda price: F.when(F.col(price).isNotNull(), F.struct("timestamp", price))
    days = last_delivery(deliveries).groupBy("symbol", F.to_date("timestamp").alias("date")).agg(
        F.min(at("open"))["open"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max(at("close"))["close"].alias("close"),
        F.sum("volume").alias("volume"),
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    return days.withColumn("change", exact_ratio(F.col("close"), before) - 1)


#: Parts that each side's symbols are dealt into, so that pairs spread over its square.
SYMBOL_PARTS = 16


def change_correlations(candles: DataFrame) -> DataFrame:
    """How alike the daily changes of every two symbols are: symbol_a < symbol_b,
    n_days (dates on which both have a change) and Pearson's correlation over them.

    ``candles`` has symbol, date and change, once per symbol and date, and is read
    twice. Pairs without a common date have no row. The correlation is NULL for a
    single date, or if either symbol's changes are all equal. Each symbol is one
    row of changes, as long as the calendar, so a pair is compared in one place.
    """
    changes = candles.where(F.col("symbol").isNotNull() & F.col("change").isNotNull())
    dates = [str(row["date"]) for row in changes.select("date").distinct().orderBy("date").collect()]
    days = changes.groupBy("symbol").pivot("date", dates).agg(F.first("change"))
    vectors = days.select("symbol", F.array(*[F.col(f"`{d}`") for d in dates]).cast("array<double>").alias("changes"))
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(SYMBOL_PARTS)), F.explode(F.sequence(F.lit(0), F.lit(SYMBOL_PARTS - 1)))
    a = vectors.select(F.col("symbol").alias("symbol_a"), F.col("changes").alias("a"), own.cast("int").alias("part_a"), other.alias("part_b"))
    b = vectors.select(F.col("symbol").alias("symbol_b"), F.col("changes").alias("b"), own.cast("int").alias("part_b"), other.alias("part_a"))
    both = F.filter(F.arrays_zip("a", "b"), lambda d: d["a"].isNotNull() & d["b"].isNotNull())
    pairs = a.join(b, ["part_a", "part_b"]).where("symbol_a < symbol_b").select("symbol_a", "symbol_b", both.alias("days")).where(F.size("days") > 0)
    mean = lambda side: F.aggregate(F.col("days")[side], F.lit(0.0), lambda total, x: total + x) / F.size("days")
    varies = lambda side: F.array_min(F.col("days")[side]) < F.array_max(F.col("days")[side])

    def spread(one: str, two: str) -> Column:
        return F.aggregate("days", F.lit(0.0), lambda total, d: total + (d[one] - F.col(f"mean_{one}")) * (d[two] - F.col(f"mean_{two}")))

    correlation = spread("a", "b") / F.sqrt(spread("a", "a")) / F.sqrt(spread("b", "b"))
    return pairs.withColumns({"mean_a": mean("a"), "mean_b": mean("b")}).select(
        "symbol_a",
        "symbol_b",
        F.size("days").cast("bigint").alias("n_days"),
        F.when(varies("a") & varies("b"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))).alias("correlation"),
    )


def encode_bars(bars: DataFrame) -> DataFrame:
    """One JSON message per bar row: ingest_seq and value."""
    return bars.select(
        "ingest_seq",
        encode_bar_json(
            F.col("symbol"), F.col("timestamp"), F.col("open"), F.col("high"), F.col("low"), F.col("close"), F.col("volume")
        ).alias("value"),
    )


def restrict_to_items(bars: DataFrame, items: DataFrame) -> DataFrame:
    """Bars whose symbol equals one of ``items.symbol`` exactly (semi join:
    each bar once however often the item repeats)."""
    return bars.join(items.select("symbol").distinct(), "symbol", "left_semi")


def split_items(lists: DataFrame, column: str = "symbols") -> DataFrame:
    """One row per non-empty comma-separated item, exactly as typed."""
    item = F.explode(F.split(F.col(column), ",", -1)).alias("symbol")
    return lists.select(*[c for c in lists.columns if c != column], item).where(F.col("symbol") != "")
