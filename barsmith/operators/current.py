"""Resolve appended window batches into current windows, and bars into keys.

The streaming job appends a window again each time it updates, so a stored
table holds several versions of one (symbol, window_start). The current
version is the one from the greatest ``batch_id``; ties go to the larger
``total_volume``, then the larger ``avg_price``, with NULL lowest.

Resolution is one hash-partitioned aggregation keyed on the window key:
``max`` over a struct ordered by (batch_id, total_volume, avg_price, ...),
which Spark combines map-side before the shuffle. A hot symbol does not
concentrate work because the key includes ``window_start``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.times import days_before, ntz_literal
from barsmith.schemas import DEFAULT_AS_OF, DEFAULT_DAYS, HISTORY_COLUMNS, WINDOW_COLUMNS

CURRENT_STORE = "kv"

_RANKED = ["batch_id", "total_volume", "avg_price"]
_CARRIED = ["max_price", "min_price", "window_end"]


def resolve_windows(
    windows: DataFrame, keys: tuple[str, ...] = ("symbol", "window_start"), carry: list[str] | None = None
) -> DataFrame:
    """One row per ``keys``: the version with the greatest batch_id (ties:
    larger total_volume, then larger avg_price, NULL lowest; the carried
    columns break any remaining tie). ``carry`` names the other columns to
    keep (all by default); leaving some out lets the scan skip them."""
    carried = _CARRIED if carry is None else [c for c in _CARRIED if c in carry]
    ranked = [*_RANKED, *carried]
    best = F.max(F.struct(*[F.col(c) for c in ranked])).alias("_best")
    return windows.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ranked])


def resolve_stores(windows: DataFrame, stores: tuple[str, ...]) -> DataFrame:
    """One row per (symbol, window_start) that any of ``stores`` holds, with a
    column per store: its current version, NULL where it has none. One pass
    over the table serves all stores."""
    version = F.struct(*_RANKED, *_CARRIED)
    newest = [F.max(F.when(F.col("store") == F.lit(store), version)).alias(store) for store in stores]
    return windows.where(F.col("store").isin(*stores)).groupBy("symbol", "window_start").agg(*newest)


def current_windows(windows: DataFrame, store: str = CURRENT_STORE) -> DataFrame:
    """Current windows of one store: symbol, window_start, window_end, the
    four aggregates and the winning batch_id."""
    return resolve_windows(windows.where(F.col("store") == F.lit(store))).select(*WINDOW_COLUMNS, "batch_id")


def look_back_bounds(as_of: dt.datetime | str, days: int) -> tuple[Column, Column]:
    end = ntz_literal(as_of)
    return days_before(end, days), end


def history(
    windows: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    store: str = CURRENT_STORE,
) -> DataFrame:
    """Current windows with window_start from ``as_of - days`` to ``as_of``,
    both inclusive: the six history columns and the winning batch_id.

    The bound is applied before resolution; it is on a grouping key, so it
    selects the same rows and reaches the Parquet scan as a pushed filter.
    window_end is not carried, so the scan does not read it.
    """
    start, end = look_back_bounds(as_of, days)
    in_range = windows.where(F.col("window_start").between(start, end) & (F.col("store") == F.lit(store)))
    current = resolve_windows(in_range, carry=["max_price", "min_price"])
    return current.select(*HISTORY_COLUMNS, "batch_id")


def in_look_back(current: DataFrame, as_of: dt.datetime | str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """The history columns of current windows, already resolved, with
    window_start from ``as_of - days`` to ``as_of``, both inclusive."""
    start, end = look_back_bounds(as_of, days)
    return current.where(F.col("window_start").between(start, end)).select(*HISTORY_COLUMNS)


def _pick(rows: DataFrame, keys: list[str], order: str, columns: list[str], lowest: bool) -> DataFrame:
    """Per key, the row with the lowest (or highest) ``order``.

    Deliveries repeat the same values many times, so the pass over every
    row groups by key and values and keeps one fixed-width number per
    version (a hash aggregation, combined map-side); the winning version is
    then chosen among the far fewer versions of each key.
    """
    edge = F.min if lowest else F.max
    versions = rows.groupBy(*keys, *columns).agg(edge(order).alias(order))
    best = edge(F.struct(F.col(order), *[F.col(c) for c in columns])).alias("_best")
    return versions.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{c}").alias(c) for c in columns]
    )


def first_wins(rows: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the lowest ``order`` value (a first write wins)."""
    return _pick(rows, keys, order, columns, lowest=True)


def last_wins(rows: DataFrame, keys: list[str], order: str, columns: list[str]) -> DataFrame:
    """Per key, the row with the highest ``order`` value (a last write wins)."""
    return _pick(rows, keys, order, columns, lowest=False)


__all__ = [
    "CURRENT_STORE",
    "current_windows",
    "first_wins",
    "history",
    "in_look_back",
    "last_wins",
    "look_back_bounds",
    "resolve_stores",
    "resolve_windows",
]
