"""The bar topic: a message log of (key, value) records.

On a cluster the topic is Kafka (``format("kafka")``; the connector jar must
be on the classpath). Offline, and in tests, a topic is a folder of Parquet
files with the same ``key``/``value`` columns, which Spark can read both as
a batch and as a stream. The message table of a capture (``bar_messages``)
is read the same way, with its msg_id and publication time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "key string, value string"
MESSAGE_TABLE_SCHEMA = "msg_id bigint, topic_partition int, published_at timestamp_ntz, value string"


def write_messages(messages: DataFrame, target: str, kafka_options: dict[str, str] | None = None) -> None:
    """Append ``key``/``value`` messages to a topic.

    With ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) the
    messages go to Kafka; otherwise to the topic folder ``target``.
    """
    records = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if kafka_options:
        records.write.format("kafka").options(**kafka_options).save()
    else:
        records.write.mode("append").parquet(target)


def read_messages(spark: SparkSession, target: str) -> DataFrame:
    """Every message of a topic folder, as a batch."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(target)


def stream_messages(spark: SparkSession, source: str, kafka_options: dict[str, str] | None = None, max_files: int | None = None) -> DataFrame:
    """Subscribe to the message log as an unbounded table.

    From Kafka: ``value`` cast to string, with the record offset as
    ``msg_id`` and its timestamp as ``published_at``. From a folder or
    file of the message table: its own columns.
    """
    if kafka_options:
        raw = spark.readStream.format("kafka").options(**kafka_options).load()
        return raw.select(
            F.col("offset").alias("msg_id"),
            F.col("partition").alias("topic_partition"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
            F.col("value").cast("string").alias("value"),
        )
    reader = spark.readStream.schema(MESSAGE_TABLE_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_folder(spark, source):
        return reader.parquet(source)
    # A single table file: stream its folder, filtered to that file.
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _is_folder(spark: SparkSession, source: str) -> bool:
    """Ask the path's own file system; a missing path raises its error."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.getFileStatus(path).isDirectory()
