"""Spark session defaults and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the library: adaptive execution (runtime
# broadcast decisions based on measured sizes, skew splitting, partition
# coalescing) and a fixed UTC session zone so naive timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Starting points for a large cluster reading the log at full scale: many
# initial shuffle partitions that adaptive execution coalesces to about
# 256 MiB each, 256 MiB scan splits, and skew splitting for join partitions
# five times the median (a live channel or a shared device).  Broadcasts are
# decided from compressed file sizes before a query runs (kept small, since a
# table can grow several times once decoded) and from measured shuffle sizes
# while it runs.
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
}


def build_session(app_name: str = "showpulse", master: str | None = None,
                  shuffle_partitions: int | None = None, cluster: bool = False,
                  **conf: str) -> SparkSession:
    """Create (or get) a session with the library's recommended settings.

    ``cluster`` adds :data:`CLUSTER_CONF`; keyword arguments override both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**RECOMMENDED_CONF, **(CLUSTER_CONF if cluster else {}), **conf}
    for key, value in settings.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write (stores, staging, stream state).

    It is the folder named by ``spark.checkpoint.dir`` (or the context's
    checkpoint folder).  When neither is set and Spark runs in local mode, a
    fresh folder is made the context's checkpoint folder; on a cluster the
    setting is required, since a machine-local folder would not be visible to
    other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="showpulse-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the working folder, named for its use."""
    root = work_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def parquet_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
