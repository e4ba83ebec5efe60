"""Batch scans of the stored tables, always with their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.schemas import TABLE_SCHEMAS, WINDOW_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (no inference)."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_intraday_responses(responses: DataFrame) -> DataFrame:
    """Landed responses as the ingest envelope: one row per landed row."""
    return responses.select(
        F.col("response_id").alias("ingest_seq"), "symbol", "status_code", "body"
    )


def scan_processed_table(windows: DataFrame, store: str) -> DataFrame:
    """Every stored row of one store's window table, repeats kept."""
    return windows.where(F.col("store") == F.lit(store)).select(*WINDOW_COLUMNS, "batch_id")
