"""Reading the corpus tables, and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.session import scratch_root


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """The same rows, written once to ``spark.checkpoint.dir``.

    Later reads come from that shared folder, so they survive lost executors
    and repeat no work. Spark removes the files once the rows are unreachable
    if ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(scratch_root(df.sparkSession))
    return df.checkpoint()


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing models: a fixed quarter by id.
    False for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """All rows, or about ``rows`` of them where there are more."""
    total = df.count()
    return df if total <= rows else df.sample(rows / total, seed)
