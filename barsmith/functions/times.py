"""Time helpers for naive wall-clock timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.schemas import BAR_TIME_PATTERN

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def parse_bar_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as timestamp_ntz; NULL for any other text
    or an impossible date."""
    return F.when(text.rlike(BAR_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def ntz_literal(value: dt.datetime | str) -> Column:
    """A naive wall-clock literal, independent of any zone setting."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    text = value.replace(tzinfo=None).isoformat(sep=" ")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def days_before(ts: Column, days: int) -> Column:
    """``ts`` minus a whole number of 24-hour days."""
    return ts - F.expr(f"INTERVAL '{int(days)}' DAY")


def wall_micros(ts: Column) -> Column:
    """Microseconds of a naive timestamp since 1970-01-01 00:00:00.

    Built from the calendar fields of the naive value, so no session zone
    enters the computation.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    micros_of_minute = (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return (days * 86_400 + seconds) * 1_000_000 + micros_of_minute


def to_instant(ts: Column) -> Column:
    """A naive wall-clock time as the instant with the same UTC reading.

    Streaming watermarks need ``timestamp`` (an instant); this conversion
    does not depend on the session zone.
    """
    return F.timestamp_micros(wall_micros(ts))


def to_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`to_instant`: the UTC reading of an instant, as a
    naive timestamp (pure microsecond arithmetic, no zone)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH))


def day_of(ts: Column) -> Column:
    """Calendar day of a naive timestamp as whole days since 1970-01-01."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
