"""Bring two window stores back to equal contents, and add windows that both lack.

The stream job writes each batch to one store after the other. A stop in
between leaves them different. The newest version of a window that either store
holds is the right one, and each store gets the versions it lacks.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import sinks as S
from barsmith.operators.bars import last_delivery
from barsmith.operators.current import resolve_stores
from barsmith.operators.windows import aggregate_windows
from barsmith.schemas import WINDOW_COLUMNS

#: Stored windows name the micro-batch that they are from.
STORED_WINDOWS = f"{S.WINDOW_TABLE_SCHEMA}, batch_id bigint"


def compare_stores(windows: DataFrame, stores: tuple[str, str]) -> DataFrame:
    """Per (symbol, window_start) in either store (column ``store``): the winner,
    and what each store needs to hold it: 'added', 'replaced' or 'kept'.

    The winner has the greatest batch_id; ties go to the larger total_volume,
    then avg_price, max_price, min_price and window_end, NULL lowest. A store
    whose own newest version differs only in batch_id keeps it.
    """
    values = [c for c in WINDOW_COLUMNS if c not in ("symbol", "window_start")]
    of = lambda version: F.struct(*[version[c].alias(c) for c in values])
    winner = F.greatest(*stores)

    def action(store: str) -> Column:
        own = F.col(store)
        return F.when(own.isNull(), "added").when(~of(own).eqNullSafe(of(winner)), "replaced").otherwise("kept").alias(f"{store}_action")

    told = resolve_stores(windows, stores)
    return told.select("symbol", "window_start", *[winner[c].alias(c) for c in (*values, "batch_id")], *map(action, stores))


def repair_stores(spark: SparkSession, tables: Mapping[str, str], report: str) -> DataFrame:
    """Write to each of two stores (name: keyed table) the windows it lacks.

    What is to be done is written to ``report``, a new folder, first, and returned.
    Each store is then mended in one write. After a stop between the two, the next
    run finds the first one whole and mends the second.
    """
    held = [S.read_batches(spark, table, STORED_WINDOWS).select(*WINDOW_COLUMNS, "batch_id", F.lit(store).alias("store")) for store, table in tables.items()]
    compare_stores(held[0].unionByName(held[1]), tuple(tables)).write.parquet(report)
    told = spark.read.parquet(report)
    for store, table in tables.items():
        lacking = told.where(F.col(f"{store}_action") != "kept").select(*WINDOW_COLUMNS, "batch_id")
        if not lacking.isEmpty():
            S.write_batch(lacking, table, S.next_batch(spark, table))
    return told


def _without(windows: DataFrame, held: DataFrame) -> DataFrame:
    """The windows whose (symbol, window_start) isn't among those of ``held``."""
    keys = held.select(F.col("symbol").alias("_symbol"), F.col("window_start").alias("_start"))
    return windows.join(keys, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("window_start") == F.col("_start")), "left_anti")


def backfill_stores(spark: SparkSession, deliveries: DataFrame, tables: Mapping[str, str], planned: str, report: str) -> DataFrame:
    """Compute the windows that no store (name: keyed table) holds from every bar's
    last delivery, add them to each store, and return what was added.

    The windows go to ``planned`` first, a keyed table that is kept between runs.
    Each store then gets the planned windows that it lacks, so a run after a stop
    finishes the work, and one more adds nothing. Windows that only one store
    holds otherwise are left alone. ``report`` is a new folder for the result.
    """
    held = {store: S.read_batches(spark, table, STORED_WINDOWS) for store, table in tables.items()}
    fresh = aggregate_windows(last_delivery(deliveries), price="close")
    for rows in (*held.values(), S.read_batches(spark, planned, S.WINDOW_TABLE_SCHEMA)):
        fresh = _without(fresh, rows)
    S.write_batch(fresh, planned, S.next_batch(spark, planned))
    plan = S.read_windows(spark, planned)
    lacking = [_without(plan, rows).withColumn("store", F.lit(store)) for store, rows in held.items()]
    reduce(DataFrame.unionByName, lacking).write.parquet(report)
    told = spark.read.parquet(report)
    for store, table in tables.items():
        # a version that the stream writes later has a greater batch_id and wins
        rows = told.where(F.col("store") == store).select(*WINDOW_COLUMNS, F.lit(-1).cast("bigint").alias("batch_id"))
        if not rows.isEmpty():
            S.write_batch(rows, table, S.next_batch(spark, table))
    return told.select(*WINDOW_COLUMNS).distinct()
