"""Training features from a symbol's trailing history.

Order matters, and it is the same for every symbol: count history rows to
decide who trains (before dropping anything), add the forward-filled
fractional changes of avg_price and total_volume, drop rows with any NULL
(which always drops each symbol's first row), label each surviving row with
the next surviving row's price change, and drop the last row, which has no
label. N clean rows give N - 2 training rows.

Offsets count rows, not time: after a gap the previous row is simply the
last one present. All windows are partitioned by symbol and ordered by
window_start; a history is bounded by its look-back (one look-back of
5-minute windows per symbol), so no partition grows with the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from barsmith.schemas import FEATURES, HISTORY_COLUMNS, MIN_TRAIN_ROWS, TEST_FRACTION



def by_time() -> Window:
    """Each symbol's rows in window_start order."""
    return Window.partitionBy("symbol").orderBy("window_start")


def filled_frame() -> Window:
    """From the symbol's first row up to the current row."""
    return by_time().rowsBetween(Window.unboundedPreceding, Window.currentRow)


CHANGE_COLUMNS = ["price_change", "volume_change"]
NUMERIC_HISTORY = ["avg_price", "total_volume", "max_price", "min_price"]


def with_changes(history: DataFrame) -> DataFrame:
    """History rows with price_change and volume_change added.

    A change is f / previous f - 1, with f the last non-null value of the
    measure up to the row; NULL on the first row, when either f is NULL, or
    when the previous f is 0 (growth from zero has no ratio).
    """
    filled = {
        "_fp": F.last(F.col("avg_price"), ignorenulls=True).over(filled_frame()).cast("double"),
        "_fv": F.last(F.col("total_volume"), ignorenulls=True).over(filled_frame()).cast("double"),
    }
    staged = history.select(*HISTORY_COLUMNS).withColumns(filled)
    return staged.select(
        *HISTORY_COLUMNS,
        (F.try_divide(F.col("_fp"), F.lag("_fp").over(by_time())) - F.lit(1.0)).alias("price_change"),
        (F.try_divide(F.col("_fv"), F.lag("_fv").over(by_time())) - F.lit(1.0)).alias("volume_change"),
    )


def drop_incomplete(rows: DataFrame) -> DataFrame:
    """Rows without a NULL in any history or change column."""
    return rows.na.drop("any", subset=[*HISTORY_COLUMNS, *CHANGE_COLUMNS])


def label_next_change(clean: DataFrame) -> DataFrame:
    """Each clean row labelled with the next clean row's price_change; the
    last row of each symbol has none and is dropped."""
    return clean.withColumn("label", F.lead("price_change").over(by_time())).where(F.col("label").isNotNull())


def trainable(history: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Symbols with at least ``min_rows`` history rows, with their count."""
    return history.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") >= min_rows)


def training_rows(history: DataFrame, min_rows: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Labelled training rows of the trainable symbols, measures as double."""
    whole = by_time().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # counted where the changes are computed anyway, so that the history is read once
    counted = history.where("symbol is not null").withColumn("_n", F.count(F.lit(1)).over(whole))
    gated = counted.where(F.col("_n") >= min_rows)
    labelled = label_next_change(drop_incomplete(with_changes(gated)))
    return labelled.select(
        "symbol",
        "window_start",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_HISTORY],
        "price_change",
        "volume_change",
        "label",
    )


def training_set(rows: DataFrame) -> DataFrame:
    """The five features, in order, and the label (price_change is not a
    feature)."""
    return rows.select("symbol", "window_start", *FEATURES, "label")


def test_count(n: Column, fraction: float = TEST_FRACTION) -> Column:
    """Held-out rows for ``n`` rows: the fraction rounded up."""
    return F.ceil(n * F.lit(fraction)).cast("long")


def split_shuffled(rows: DataFrame, seed: int = 42, fraction: float = TEST_FRACTION) -> DataFrame:
    """Mark exactly ceil(n * fraction) of each symbol's rows as test, chosen
    by a seeded hash of (seed, symbol, window_start): the same seed gives
    the same split on any partitioning."""
    order = Window.partitionBy("symbol").orderBy(F.xxhash64(F.lit(seed), "symbol", "window_start"), "window_start")
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return rows.withColumn("is_test", F.row_number().over(order) <= test_count(n, fraction))


def split_chronological(rows: DataFrame, fraction: float = TEST_FRACTION) -> DataFrame:
    """Mark each symbol's newest ceil(n * fraction) rows as test."""
    order = Window.partitionBy("symbol").orderBy(F.col("window_start").desc())
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    return rows.withColumn("is_test", F.row_number().over(order) <= test_count(n, fraction))


def r2_per_symbol(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n and R squared (1 - SSE/SST around the mean label) per symbol.

    Two passes: the per-symbol mean (one row per symbol), then the squared
    errors. r2 is NULL when SST is 0, which is decided exactly: all labels
    of the symbol are equal.
    """
    pairs = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull()).select(
        "symbol", F.col(label).alias("_y"), F.col(prediction).alias("_p")
    )
    stats = pairs.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_y").alias("_mean"),
        F.min("_y").alias("_lo"),
        F.max("_y").alias("_hi"),
    )
    sums = pairs.join(stats, "symbol").groupBy("symbol", "n", "_lo", "_hi").agg(
        F.sum((F.col("_y") - F.col("_p")) ** 2).alias("_sse"),
        F.sum((F.col("_y") - F.col("_mean")) ** 2).alias("_sst"),
    )
    return sums.select(
        "symbol",
        "n",
        F.when(F.col("_lo") != F.col("_hi"), F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"),
    )
