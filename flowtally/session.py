"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a usage session should run with. Joins broadcast only a side that adaptive execution
# measured small at run time: the planner's file-size estimate undercounts compressed Parquet
# and exploded rows, so static broadcasting is off. Skewed join partitions are split even when
# that costs an extra shuffle, and small shuffle partitions are coalesced. Streaming state lives
# in RocksDB, off the JVM heap, so dedup and join state can grow past executor memory.
RECOMMENDED_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "flowtally", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Hour keys and times are UTC wall-clock values; parse and format them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def join_where_rows_lie(spark: SparkSession) -> None:
    """Let a join use rows that already lie by some of its keys, instead of moving both sides once more."""
    spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job-owned tables.

    Read from `spark.checkpoint.dir` or the context's checkpoint directory. Only a local
    session without one gets a fresh folder of its own; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    root = tempfile.mkdtemp(prefix="flowtally-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/flowtally/{purpose}-{uuid.uuid4().hex}"
