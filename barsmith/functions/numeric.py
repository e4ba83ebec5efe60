"""Numeric column helpers: strict parsing, finiteness and exact rounding.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from barsmith.schemas import PRICE

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. NaN, Infinity, empty and other words do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer written with digits only.
DIGITS_PATTERN = r"^[0-9]+$"

_INF = float("inf")


def finite(c: Column) -> Column:
    """``c`` when it is a finite double, else NULL (NaN and infinities)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(_INF)), c)


def is_finite_decimal_text(text: Column) -> Column:
    """True when ``text`` is a finite decimal number (NULL text gives false)."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def is_digits(text: Column) -> Column:
    """True when ``text`` is an integer written with digits only."""
    return F.coalesce(text.rlike(DIGITS_PATTERN), F.lit(False))


def to_price(value: Column) -> Column:
    """Round half up to 4 places as ``decimal(18,4)``; NULL when it does not fit."""
    return value.try_cast(PRICE)


def half_up_mean(total: Column, count: Column, scale: int = 4) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    ``total`` is an exact decimal sum. The quotient is taken by integer
    division of scaled units, so the result is exact for any row count,
    where decimal division would round twice. NULL when ``count`` is 0.
    """
    units = (total * F.lit(10**scale)).cast("decimal(38,0)")
    numerator = F.abs(units) * F.lit(2) + count.cast("decimal(20,0)")
    quotient = F.call_function("div", numerator, (count * F.lit(2)).cast("decimal(20,0)"))
    whole = F.when(count > 0, F.signum(units).cast("long") * quotient)
    return (whole.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))).try_cast(
        f"decimal(18,{scale})"
    )


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
