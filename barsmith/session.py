"""Session helpers: a local session for tools and tests, and the shared
scratch folder where jobs write tables and streaming checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "barsmith") -> SparkSession:
    """A local session with the settings the library is tested under."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def cluster_settings(input_bytes: int, target_partition_bytes: int = 128 * 1024**2) -> dict[str, str]:
    """Settings for a cluster run over ``input_bytes`` of input.

    The initial shuffle width is sized so a partition holds about
    ``target_partition_bytes``; adaptive execution then coalesces small
    partitions and splits skewed ones, so the width is an upper bound that
    keeps every task's share small enough to sort and spill in memory.
    """
    partitions = max(200, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In
    local mode, where every task runs on this machine, a fresh folder under
    the system temp dir is created and registered once when it is unset.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    path = tempfile.mkdtemp(prefix="barsmith-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the scratch root for one run of one
    job. Nothing is created here: Spark's writers create what they write."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
