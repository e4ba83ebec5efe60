"""Read and write the window and bar stores through any Spark data source.

Offline the stores are Parquet folders. Deployed, the same jobs can target a
key-value store or a relational database by naming its Spark data source
and options (for example ``format="org.apache.spark.sql.cassandra"`` with
``{"keyspace": ..., "table": ...}``, or ``format="jdbc"`` with ``url`` and
``dbtable``); the connector jars must be on the classpath. Credentials
come in through ``options``, never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.schemas import WINDOW_COLUMNS


def read_store(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    schema: str | None = None,
) -> DataFrame:
    """A stored table as a DataFrame: ``path`` for file formats, ``options``
    for everything a connector needs."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema:
        reader = reader.schema(schema)
    return reader.load(path) if path else reader.load()


def write_store(
    rows: DataFrame,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    mode: str = "append",
) -> None:
    """Write rows to a store (append by default: keyed stores resolve their
    key on read, or upsert by primary key in the database itself)."""
    writer = rows.write.format(fmt).mode(mode).options(**(options or {}))
    if path:
        writer.save(path)
    else:
        writer.save()


def read_window_store(
    spark: SparkSession, path: str | None = None, fmt: str = "parquet", options: dict[str, str] | None = None
) -> DataFrame:
    """A processed window store as its seven named columns."""
    return read_store(spark, path, fmt, options).select(*WINDOW_COLUMNS)
