"""Topic message codec: decode JSON bar messages, encode bars as JSON.

A message value is decoded when it parses as a JSON object with a non-null
``symbol`` and a ``timestamp`` written exactly as ``yyyy-MM-dd HH:mm:ss``.
Numbers that are null, absent or not finite count as missing. ``price`` is
the message's own ``price`` when present, else its ``close``: bar messages
carry ``close`` and only some carry a separate ``price``. Unknown fields are
ignored. A number must be a JSON number; a quoted number counts as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.numeric import finite
from barsmith.functions.times import parse_bar_time
from barsmith.schemas import BAR_TIME_FORMAT, MESSAGE_FIELDS

_NUMBERS = ["open", "high", "low", "close", "price", "volume"]


def parse_message(value: Column) -> Column:
    """The message struct (see ``MESSAGE_FIELDS``); NaN and Infinity tokens
    are read as numbers so they can be told apart and dropped.

    The value is parsed as the only item of an array: a parser stops at the
    end of an object, and would accept any text after it."""
    options = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    items = F.from_json(F.concat(F.lit("["), value.cast("string"), F.lit("]")), f"array<struct<{MESSAGE_FIELDS}>>", options)
    return only_item(items)


def only_item(items: Column) -> Column:
    """The item of an array that has exactly one, else NULL.

    The lambda names ``items`` once, however often it looks at them, so that
    the expression behind it (here a JSON parser) runs once per row."""
    return F.get(F.transform(F.array(items), lambda a: F.when(F.size(a) == 1, F.get(a, F.lit(0)))), F.lit(0))


def decode_columns(messages: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Decode ``value`` into typed tick columns plus ``ok``.

    Output: ``keep`` columns, symbol, timestamp (timestamp_ntz), price, open,
    high, low, close and volume (doubles; NULL when missing or not finite),
    and ``ok``. Fields are NULL when the message is not decoded.

    The JSON is parsed once, in its own projection; later projections only
    read fields of the parsed struct.
    """
    parsed = messages.select(*keep, parse_message(F.col(value_col)).alias("_m"))
    fields = parsed.select(
        *keep,
        F.col("_m.symbol").alias("_symbol"),
        parse_bar_time(F.col("_m.timestamp")).alias("_ts"),
        *[finite(F.col(f"_m.{name}")).alias(f"_{name}") for name in _NUMBERS],
    )
    ok = F.col("_symbol").isNotNull() & F.col("_ts").isNotNull()
    return fields.select(
        *keep,
        F.when(ok, F.col("_symbol")).alias("symbol"),
        F.when(ok, F.col("_ts")).alias("timestamp"),
        F.when(ok, F.coalesce(F.col("_price"), F.col("_close"))).alias("price"),
        *[F.when(ok, F.col(f"_{name}")).alias(name) for name in ["open", "high", "low", "close", "volume"]],
        ok.alias("ok"),
    )


def decoded_ticks(messages: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Only the decoded messages, with typed tick columns."""
    return decode_columns(messages, keep=keep).where(F.col("ok"))


def encode_bar_json(
    symbol: Column,
    timestamp: Column,
    open_: Column,
    high: Column,
    low: Column,
    close: Column,
    volume: Column,
) -> Column:
    """One UTF-8 JSON object per bar; a null measure is written as JSON null."""
    payload = F.struct(
        symbol.alias("symbol"),
        F.date_format(timestamp, BAR_TIME_FORMAT).alias("timestamp"),
        open_.alias("open"),
        high.alias("high"),
        low.alias("low"),
        close.alias("close"),
        volume.alias("volume"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


# Schema used to read back what ``encode_bar_json`` wrote, with typed numbers.
ENCODED_BAR_FIELDS = "symbol string, timestamp string, open double, high double, low double, close double, volume bigint"
ENCODED_BAR_DECIMAL_FIELDS = (
    "symbol string, timestamp string, open decimal(18,4), high decimal(18,4), "
    "low decimal(18,4), close decimal(18,4), volume bigint"
)
