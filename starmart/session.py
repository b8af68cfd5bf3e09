"""Spark session settings and the shared work folder.

Jobs that write (star tables, replicas, stream sinks) take their output paths
as arguments. When a caller has none, ``work_dir`` derives one under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage), which
is also where ``DataFrame.checkpoint`` cuts lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution with skew-join
# splitting and partition coalescing, UTC session time, Arrow transfers, and
# RocksDB for streaming state (per-order replicas do not fit in heap memory).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}

# Target bytes per task: file splits on read and shuffle partitions after
# adaptive coalescing.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Partition settings for a cluster with ``cores`` task slots reading about
    ``input_bytes`` of staging data.

    Reads split into ``PARTITION_BYTES`` pieces. Shuffles start with enough
    partitions to keep each under that size even when a join multiplies rows
    (twice the input), never fewer than two waves of tasks, and adaptive
    execution coalesces the small ones.
    """
    shuffle = max(2 * cores, -(-2 * input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(shuffle),
    }


def build_session(master: str | None = None, app_name: str = "starmart", **conf: str) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus ``conf`` (dots written as ``__``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    for k, v in conf.items():
        builder = builder.config(k.replace("__", "."), v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the SparkContext's checkpoint dir).
    When neither is set, a local session gets a private folder, registered as
    the checkpoint dir. A cluster has to name one that all its machines share.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("Set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="starmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        # DataFrame.checkpoint writes under the SparkContext's folder.
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/starmart/{name}/{uuid.uuid4().hex}"
