import os

import pytest
from pyspark.sql import functions as F
from barsmith.plans import streams as P
from barsmith.streaming import topic as T

JOBS = {
    "stream_topic_source": P.stream_topic_source,
    "stream_raw_feed_relay": P.stream_raw_feed_relay,
    "stream_dedup_bars": P.stream_dedup_bars,
    "stream_windows_complete": P.stream_windows_complete,
    "stream_topic_to_windows": P.stream_topic_to_windows,
    "stream_fanout": P.stream_fanout,
}


def _split_topic(spark, data_dir, folder, parts=4):
    """The message table as ``parts`` files in msg_id order, oldest first."""
    messages = spark.read.parquet(f"{data_dir}/bar_messages.parquet")
    bounds = messages.agg(F.min("msg_id"), F.max("msg_id")).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = messages.where((F.col("msg_id") >= lo + i * step) & (F.col("msg_id") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")
        for name in os.listdir(f"{folder}/part{i}"):
            if name.endswith(".parquet"):
                os.replace(f"{folder}/part{i}/{name}", f"{folder}/in/{i:03d}.parquet")
                os.utime(f"{folder}/in/{i:03d}.parquet", (1_000_000 + i, 1_000_000 + i))


def test_watermarked_modes_run(spark, sf_dir):
    update = P.stream_windows_watermarked(spark, sf_dir)
    append = P.stream_windows_append(spark, sf_dir)
    assert update.count() > 0
    # append mode only emits windows the watermark has closed
    assert append.count() <= update.count()
