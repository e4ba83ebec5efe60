"""Keyed tables on Parquet: batches, first-wins inserts, upserts, layouts.

Parquet has no keys or transactions, so a keyed table is a folder of write
batches, each in a partition folder of its own. Writing a batch again, as a
restarted job does, replaces that folder and nothing else (Spark's dynamic
partition overwrite, which moves the new files in when all are written). The
key is resolved when the table is read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.current import first_wins, last_wins, resolve_windows
from barsmith.schemas import RAW_COLUMNS, WINDOW_COLUMNS

RAW_TABLE_SCHEMA = (
    "symbol string, timestamp timestamp_ntz, open decimal(18,4), high decimal(18,4), "
    "low decimal(18,4), close decimal(18,4), volume bigint, ingest_seq bigint"
)
WINDOW_TABLE_SCHEMA = (
    "symbol string, window_start timestamp_ntz, window_end timestamp_ntz, avg_price decimal(18,4), "
    "total_volume bigint, max_price decimal(18,4), min_price decimal(18,4)"
)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


#: Partition columns of keyed tables: the write batch, and the date of dated tables.
BATCH_COLUMN, DATE_COLUMN = "write_batch", "bar_date"


def write_batch(rows: DataFrame, table: str, batch: int, date_from: str | None = None) -> None:
    """Write rows as the table's batch of that number, in place of what it holds of it.

    With ``date_from`` the batch is also partitioned by the date of that time
    column, so readers that know their dates prune the rest of the table.
    """
    rows, partitions = rows.withColumn(BATCH_COLUMN, F.lit(batch).cast("bigint")), [BATCH_COLUMN]
    if date_from:
        # Range-partition on (date, time) so each task writes few, sorted
        # files per date rather than one small file for every date it holds.
        order = [F.col(DATE_COLUMN), F.col(date_from)]
        rows = rows.withColumn(DATE_COLUMN, F.to_date(F.col(date_from))).repartitionByRange(*order).sortWithinPartitions(*order)
        partitions.append(DATE_COLUMN)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(table)


def dates_of(rows: DataFrame, column: str) -> list[dt.date]:
    """The distinct dates of a time column: a short list, as it grows with the calendar only."""
    found = rows.where(F.col(column).isNotNull()).select(F.to_date(column).alias("date")).distinct()
    return sorted(row["date"] for row in found.collect())


def read_batches(spark: SparkSession, table: str, schema: str, dated: bool = False, dates: list[dt.date] | None = None) -> DataFrame:
    """Every row of the table with its ``write_batch``; no rows if nothing was
    written yet. ``dates`` limits the read of a ``dated`` table to those partitions."""
    schema = f"{schema}, {BATCH_COLUMN} bigint"
    if not _exists(spark, table):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {DATE_COLUMN} date" if dated else schema).parquet(table)
    if dates is not None:
        rows = rows.where(F.col(DATE_COLUMN).isin(dates))
    return rows.drop(DATE_COLUMN)


def next_batch(spark: SparkSession, table: str) -> int:
    """The number after the table's newest batch; 0 for a table without any."""
    if not _exists(spark, table):
        return 0
    newest = spark.read.schema(f"{BATCH_COLUMN} bigint").parquet(table).agg(F.max(BATCH_COLUMN)).first()[0]
    return 0 if newest is None else newest + 1


def insert_first_wins(
    incoming: DataFrame, table: str, batch: int, keys: list[str], order: str, date_from: str | None = None
) -> int:
    """Insert rows whose key the table does not hold yet (a first write wins).

    Within the batch the lowest ``order`` wins. The batch is checked against
    every other batch, so replaying it writes the same rows again. With
    ``date_from`` (a time column among the keys) the table is partitioned by
    date and the check reads only the dates the incoming rows cover.
    Returns the number of rows the batch wrote.
    """
    spark = incoming.sparkSession
    columns = [c for c in incoming.columns if c not in keys and c != order]
    schema = _schema_of(incoming.select(*keys, order, *columns))
    fresh = first_wins(incoming, keys, order, columns).persist()
    try:
        dates = dates_of(fresh, date_from) if date_from else None
        stored = read_batches(spark, table, schema, dated=bool(date_from), dates=dates).where(F.col(BATCH_COLUMN) != batch)
        write_batch(fresh.join(stored.select(*keys), keys, "left_anti"), table, batch, date_from)
    finally:
        fresh.unpersist()
    return read_batches(spark, table, schema, dated=bool(date_from)).where(F.col(BATCH_COLUMN) == batch).count()


def read_first_wins(
    spark: SparkSession, table: str, schema: str, keys: list[str], order: str, dated: bool = False
) -> DataFrame:
    rows = read_batches(spark, table, schema, dated=dated)
    columns = [c for c in rows.columns if c not in keys and c not in (order, BATCH_COLUMN)]
    return first_wins(rows, keys, order, columns)


def read_last_wins(spark: SparkSession, table: str, schema: str, keys: list[str], order: str) -> DataFrame:
    rows = read_batches(spark, table, schema)
    columns = [c for c in rows.columns if c not in keys and c not in (order, BATCH_COLUMN)]
    return last_wins(rows, keys, order, columns)


def read_windows(spark: SparkSession, table: str, dated: bool = False, dates: list[dt.date] | None = None) -> DataFrame:
    """A keyed window table with each (symbol, window_start) as its latest batch has it."""
    rows = read_batches(spark, table, WINDOW_TABLE_SCHEMA, dated, dates).withColumnRenamed(BATCH_COLUMN, "batch_id")
    return resolve_windows(rows).select(*WINDOW_COLUMNS)


def upsert_changed_windows(fresh: DataFrame, table: str, changes: str) -> DataFrame:
    """Write to a dated window table only those windows of ``fresh`` whose
    values it doesn't hold yet.

    Returns the written windows, each measure also as it was before (``old_``;
    NULL for a new window). They are kept in ``changes``, a new folder, before
    the table is touched: after a stop the next run finds the same changes again,
    and after a finished run it finds none.
    """
    spark, key = fresh.sparkSession, ["symbol", "window_start"]
    measures = [c for c in WINDOW_COLUMNS if c not in (*key, "window_end")]
    stored = read_windows(spark, table, dated=True).select(*key, *[F.col(c).alias(f"old_{c}") for c in measures])
    same = F.struct(*measures).eqNullSafe(F.struct(*[F.col(f"old_{c}").alias(c) for c in measures]))
    both = fresh.join(stored.withColumn("_held", F.lit(True)), key, "left")
    both.where(F.col("_held").isNull() | ~same).drop("_held").write.parquet(changes)
    changed = spark.read.parquet(changes)
    if not changed.isEmpty():
        write_batch(changed.select(*WINDOW_COLUMNS), table, next_batch(spark, table), "window_start")
    return changed


def _schema_of(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


@dataclass
class DualWriteResult:
    """Outcome of a non-transactional write to two stores, in order."""

    written: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failed


def dual_write_raw(deliveries: DataFrame, first_table: str, last_table: str, batch_id: int) -> DualWriteResult:
    """Write one batch of bar deliveries to two stores in turn.

    The first store keeps the first write per key, the second the last.
    There is no transaction across them: when the second write fails the
    first has already landed, and the result says which store failed. The
    batch is cached so both writes reuse one computation.
    """
    result = DualWriteResult()
    batch = deliveries.select(*RAW_COLUMNS).persist()
    try:
        for name, write in (
            ("first", lambda: insert_first_wins(batch, first_table, batch_id, ["symbol", "timestamp"], "ingest_seq", "timestamp")),
            ("last", lambda: write_batch(batch, last_table, batch_id)),
        ):
            try:
                write()
                result.written.append(name)
            except Exception as exc:
                result.failed[name] = f"{type(exc).__name__}: {exc}"
    finally:
        batch.unpersist()
    return result


def write_processed_layout(current: DataFrame, table: str) -> None:
    """Write windows partitioned by date, each file sorted by symbol and
    newest window first, so range reads prune dates and skip row groups."""
    order = [F.col("date"), F.col("symbol"), F.col("window_start").desc()]
    (
        current.withColumn("date", F.to_date("window_start"))
        # Range partitioning samples the keys, so a busy date or symbol is
        # split across tasks instead of landing in one; each task then
        # writes a few contiguous, sorted files.
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("overwrite")
        .partitionBy("date")
        .parquet(table)
    )


def read_processed_layout(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{WINDOW_TABLE_SCHEMA}, date date").parquet(table)


def write_by_symbol(current: DataFrame, table: str) -> None:
    """Write windows to a new table with one folder per symbol, oldest first, for
    readers that want one symbol. A digest names the folder, as a symbol can be any text."""
    rows = current.select(*WINDOW_COLUMNS, F.sha1("symbol").alias("symbol_sha1"))
    rows.hint("rebalance", "symbol_sha1").sortWithinPartitions("symbol_sha1", "window_start").write.partitionBy("symbol_sha1").parquet(table)


def read_symbol(spark: SparkSession, table: str, symbol: str) -> DataFrame:
    """One symbol's windows from a table that :func:`write_by_symbol` wrote; no other files are read."""
    rows = spark.read.schema(f"{WINDOW_TABLE_SCHEMA}, symbol_sha1 string").parquet(table)
    return rows.where((F.col("symbol_sha1") == F.sha1(F.lit(symbol))) & (F.col("symbol") == symbol)).drop("symbol_sha1")


def write_resolved_state(windows: DataFrame, table: str) -> None:
    """Resolve appended window versions per store and key, and write them."""
    state = resolve_windows(windows, keys=("store", "symbol", "window_start"))
    state.select("store", *WINDOW_COLUMNS, "batch_id").write.mode("overwrite").partitionBy("store").parquet(table)


def write_jdbc(batch: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append a micro-batch to a relational table over JDBC (at least once:
    feed it rows that are safe to repeat, or dedupe on read)."""
    batch.write.jdbc(url, table, mode="append", properties=properties or {})


__all__ = [
    "DualWriteResult",
    "RAW_TABLE_SCHEMA",
    "WINDOW_TABLE_SCHEMA",
    "dates_of",
    "dual_write_raw",
    "insert_first_wins",
    "next_batch",
    "read_batches",
    "read_first_wins",
    "read_last_wins",
    "read_processed_layout",
    "read_symbol",
    "read_windows",
    "upsert_changed_windows",
    "write_batch",
    "write_by_symbol",
    "write_jdbc",
    "write_processed_layout",
    "write_resolved_state",
]
