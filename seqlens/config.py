"""Session settings, shared folders and size guards."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Rows above which a side table is never broadcast by hand; AQE may still
# pick a broadcast join at run time from measured sizes.
BROADCAST_ROW_LIMIT = 200_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, Arrow)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("seqlens")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Sample rows are small but costly (array lambdas, keyed draws): let adaptive
        # execution keep one partition per core instead of merging to 1 MB partitions.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64k")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (current value per key) lives in RocksDB on local disk, not on the JVM heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used where a job fixes its own partitioning."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions", "200")), 1)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Jobs write their outputs, pinned intermediates and streaming progress
    below it, so on a cluster it must be shared storage named by
    ``spark.checkpoint.dir``.  Only a local-mode session without that setting
    (a test or a laptop) gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder; jobs write their outputs below it")
        root = tempfile.mkdtemp(prefix="seqlens-ckpt-")
        log.warning("spark.checkpoint.dir is unset; using %s for this local session", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/seqlens/{name}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it under ``max_rows``.

    Larger inputs are returned unchanged so the planner keeps a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
