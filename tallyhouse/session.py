"""Session settings and the shared working folder.

`configure` applies the settings every job here relies on (AQE, UTC clock,
ANSI casts guarded by try_* functions).  `work_root` returns the shared folder
where jobs write their tables: the cluster's `spark.checkpoint.dir`.  Only a
single-machine (local master) session without that setting gets a fresh
private folder, which is how tests run.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # AQE turns a shuffle join into a broadcast only after measuring the
    # finished shuffle of the small side, so this bound is checked on real sizes.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.parquet.aggregatePushdown": "true",
    # Feed rows take about 25 times as much memory as on disk, and a task sorts all it reads to find the
    # newest versions. Small files share a task by their size rather than by the cost of opening them.
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.files.openCostInBytes": "1MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs assume; returns the session."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static or locked settings keep the cluster's value
            pass
    return spark


def local_session(app: str = "tallyhouse", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for tests and local runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for this session's tables and lineage cuts.

    On a cluster this is `spark.checkpoint.dir`; a job must not fall back to a
    machine-local folder there, so an unset setting is an error.  A local
    session without the setting (tests) gets a fresh folder of its own.
    """
    root = checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write their tables there")
        root = tempfile.mkdtemp(prefix="tallyhouse-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one job run."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


__all__ = ["configure", "local_session", "checkpoint_dir", "work_root", "fresh_folder", "join_path"]
