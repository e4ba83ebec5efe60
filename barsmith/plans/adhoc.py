"""Caller-supplied SQL over the raw and processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.tables import read_table

# An example question: stored window rows and the latest batch per store
# and symbol since a bound time.
EXAMPLE_QUERY = """
SELECT store, symbol, count(*) AS stored_rows, max(batch_id) AS latest_batch
FROM processed_windows
WHERE window_start >= CAST(:since AS TIMESTAMP_NTZ)
GROUP BY store, symbol
"""
EXAMPLE_PARAMS = {"since": "2025-02-13 00:00:00"}


def _register_tables(spark: SparkSession, data_dir: str) -> None:
    """Expose the raw and processed tables to SQL under their own names."""
    for name in ("raw_bars", "processed_windows"):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = EXAMPLE_QUERY,
    params: dict | None = None,
) -> DataFrame:
    """Run ``query`` (Spark SQL) over the raw and processed tables with its
    named parameters bound, never spliced into the text. A statement
    without rows returns an empty result."""
    _register_tables(spark, data_dir)
    if params is None:
        params = EXAMPLE_PARAMS if query == EXAMPLE_QUERY else {}
    return spark.sql(query, args=params)
