"""Ingestion of landed quote responses into bars.

A landed response is one poll of the quote provider: the requested symbol,
its source (``intraday`` bar series or an opaque ``chart`` document), the
HTTP status and the raw body. A response yields bars only if its status is
200, its source is ``intraday`` and its body is a JSON object holding a
``Time Series (5min)`` object; each entry of that object is one bar, keyed
by its bar time. Rows landed twice share a ``response_id`` and count once.

Everything below is expressed with built-in JSON, map and string functions,
so parsing runs in the JVM, one response at a time, on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions.messages import only_item
from barsmith.functions.numeric import is_digits, is_finite_decimal_text, to_price
from barsmith.functions.times import parse_bar_time
from barsmith.schemas import (
    CLOSE_KEY,
    HIGH_KEY,
    LOW_KEY,
    MAX_SYMBOL_LENGTH,
    OPEN_KEY,
    SERIES_KEY,
    VOLUME_KEY,
)

BODY_FIELDS = f"array<struct<`{SERIES_KEY}`: map<string, string>>>"
PRICE_FIELDS = ["open", "high", "low", "close"]
VALUE_KEYS = {"open": OPEN_KEY, "high": HIGH_KEY, "low": LOW_KEY, "close": CLOSE_KEY, "volume": VOLUME_KEY}


RESPONSE_COLUMNS = ["response_id", "symbol", "source", "status_code", "body"]
#: Shares per core, at least, that responses are dealt out to: parsing takes far longer than their size suggests.
SPREAD = 4


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per response_id (rows landed twice are identical copies),
    with only the columns ingestion reads."""
    spark = responses.sparkSession
    places = max(int(spark.conf.get("spark.sql.shuffle.partitions")), SPREAD * spark.sparkContext.defaultParallelism)
    return responses.select(*RESPONSE_COLUMNS).repartition(places, "response_id").dropDuplicates(["response_id"])


def series_of(body: Column) -> Column:
    """The ``Time Series (5min)`` map of a body; NULL when the body is not a
    JSON object or holds no series object. Each entry is parsed by itself, so
    one that isn't an object has NULL values and spoils no other. As the only
    item of an array, a body can't have text after its object."""
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), BODY_FIELDS, {"allowSingleQuotes": "false"})
    entries = only_item(items)[SERIES_KEY]
    return F.transform_values(entries, lambda _, entry: F.from_json(entry, "map<string, string>"))


def with_series(responses: DataFrame) -> DataFrame:
    return responses.withColumn("series", series_of(F.col("body")))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses with their parsed ``series`` map. Every operator
    below accepts either landed rows or this parsed form, so a job can
    parse the bodies once and cache the result."""
    if "series" in responses.columns:
        return responses
    return with_series(distinct_responses(responses)).drop("body")


def yields_bars(responses: DataFrame) -> Column:
    return (
        (F.col("status_code") == 200)
        & (F.col("source") == "intraday")
        & F.col("series").isNotNull()
    )


def explode_entries(responses: DataFrame) -> DataFrame:
    """One row per series entry of each bar-yielding response:
    response_id, symbol, bar_time and the five value strings."""
    # copies are equal, so the other responses can go before they are shuffled
    parsed = parse_responses(responses.where((F.col("status_code") == 200) & (F.col("source") == "intraday")))
    entries = parsed.where(yields_bars(parsed)).select(
        "response_id", "symbol", F.explode("series").alias("bar_time", "values")
    )
    return entries.select(
        "response_id",
        "symbol",
        "bar_time",
        *[F.col("values")[key].alias(name) for name, key in VALUE_KEYS.items()],
    )


def _checked(entries: DataFrame) -> DataFrame:
    """Entries with their ``timestamp``, and the ``reason`` why they are no good bars (or NULL)."""
    prices_ok = F.lit(True)
    for name in PRICE_FIELDS:
        prices_ok = prices_ok & is_finite_decimal_text(F.col(name))
    reason = (
        F.when(F.col("timestamp").isNull(), "bad_time")
        .when(~prices_ok, "bad_price")
        .when(~is_digits(F.col("volume")) | F.col("volume").try_cast("bigint").isNull(), "bad_volume")
    )
    # columns of their own, so that each is computed once for all that use it
    return entries.withColumn("timestamp", parse_bar_time(F.col("bar_time"))).withColumn("reason", reason)


def normalize_entries(entries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type and validate exploded entries, rejecting only the bad entry.

    ``reason`` is the first of bad_time, bad_price (a price that is not a
    finite decimal) and bad_volume (not digits only, or absent); NULL when
    the entry is a good bar. Prices become decimal(18,4), rounded half up.
    Measures are NULL when the entry is not ok. The columns in ``keep`` stay.
    """
    ok = F.col("reason").isNull()
    return _checked(entries).select(
        "response_id",
        "symbol",
        "timestamp",
        *[F.when(ok, to_price(F.col(name))).alias(name) for name in PRICE_FIELDS],
        F.when(ok, F.col("volume").try_cast("bigint")).alias("volume"),
        ok.alias("ok"),
        "reason",
        "bar_time",
        *keep,
    )


def storage_reason(bars: DataFrame) -> Column:
    """Why a normalized bar cannot enter the raw table, or NULL: bad_symbol
    (empty), symbol_too_long (over 10 characters), then overflow (a price
    beyond decimal(18,4)); the entry's own reason comes first."""
    overflow = F.lit(False)
    for name in PRICE_FIELDS:
        overflow = overflow | F.col(name).isNull()
    return (
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(F.coalesce(F.length("symbol"), F.lit(0)) == 0, "bad_symbol")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(overflow, "overflow")
    )


def response_rejects(responses: DataFrame) -> DataFrame:
    """Responses refused whole: 'status' when not 200, else 'not_series'
    for chart documents and bodies without a series object."""
    parsed = parse_responses(responses)
    reason = (
        F.when(F.col("status_code").isNull() | (F.col("status_code") != 200), "status")
        .when((F.col("source") == "chart") | (F.col("source") != "intraday") | F.col("series").isNull(), "not_series")
    )
    return parsed.select(
        "response_id", F.lit(None).cast("string").alias("bar_time"), "symbol", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def storable_bars(responses: DataFrame) -> DataFrame:
    """Normalized bars with ``reject`` set to the storage reason (or NULL)."""
    bars = normalize_entries(explode_entries(responses))
    return bars.withColumn("reject", storage_reason(bars))


def bar_rejects(responses: DataFrame) -> DataFrame:
    """Every refused response or bar with its reason: one row per rejected
    response (bar_time NULL) or bar."""
    bad_bars = storable_bars(responses).where(F.col("reject").isNotNull()).select(
        "response_id", "bar_time", "symbol", F.col("reject").alias("reason")
    )
    return response_rejects(responses).unionByName(bad_bars)


def valid_bars(responses: DataFrame) -> DataFrame:
    """Bars that may enter the raw table (symbol 1 to 10 characters)."""
    return storable_bars(responses).where(F.col("reject").isNull())


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Per symbol: responses, responses with status 200, and series entries
    (0 for a body without a series, whatever its status or source)."""
    parsed = parse_responses(responses)
    entries = F.when(F.col("series").isNotNull(), F.size("series")).otherwise(F.lit(0))
    return parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(F.col("status_code") == 200, F.lit(1))).alias("ok_responses"),
        F.sum(entries).cast("bigint").alias("entries"),
    )


def landed_bars(responses: DataFrame) -> DataFrame:
    """Every bar of the landed responses and every refusal, in one pass.

    One row per series entry, typed, with ``reject`` set to the reason why the
    raw table can't take it (or NULL). A response that is refused whole, or has
    an empty series, has one row without a bar_time. ``entries`` is the number
    of series entries of the row's response.
    """
    parsed = with_series(distinct_responses(responses)).drop("body")
    whole = F.when(F.coalesce(F.col("status_code") != 200, F.lit(True)), "status").when(
        F.coalesce(F.col("source") != "intraday", F.lit(True)) | F.col("series").isNull(), "not_series"
    )
    size = F.when(F.col("series").isNotNull(), F.size("series")).otherwise(0).alias("entries")
    entries = parsed.select("response_id", "symbol", size, whole.alias("_whole"), F.explode_outer(F.when(whole.isNull(), F.col("series"))).alias("bar_time", "_values"))
    values = [F.col("_values")[key].alias(name) for name, key in VALUE_KEYS.items()]
    bars = normalize_entries(entries.select("response_id", "symbol", "bar_time", *values, "entries", "_whole"), keep=("entries", "_whole"))
    reject = F.when(F.col("bar_time").isNull(), F.col("_whole")).otherwise(storage_reason(bars))
    return bars.select("response_id", "symbol", "entries", "bar_time", "timestamp", *PRICE_FIELDS, "volume", reject.alias("reject"))


def flag_ok_responses(responses: DataFrame) -> DataFrame:
    """Every landed row, repeats kept, with accepted = (status 200)."""
    return responses.select(
        "response_id", "symbol", "status_code", F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("accepted")
    )


def chart_documents(responses: DataFrame) -> DataFrame:
    """Successful chart documents, once per response, body unchanged."""
    charts = distinct_responses(
        responses.where((F.col("source") == "chart") & (F.col("status_code") == 200))
    )
    return charts.select(F.col("body").alias("value"))


def publishable_bars(responses: DataFrame) -> DataFrame:
    """Bars whose five values parse (finite prices, digits-only volume),
    repeats across responses kept, typed for a message: prices as double."""
    return _checked(explode_entries(responses)).where(F.col("reason").isNull()).select(
        "response_id",
        "symbol",
        "timestamp",
        *[F.col(name).try_cast("double").alias(name) for name in PRICE_FIELDS],
        F.col("volume").try_cast("bigint").alias("volume"),
    )
