"""Spark session settings the jobs rely on.

All jobs compute calendar values (days, hours, months) in UTC, so they pin the
session time zone.  Shared storage for checkpoints, stream state and the
warehouse comes from ``spark.checkpoint.dir`` as the cluster configures it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

DEFAULT_AS_OF = "2024-10-01 00:00:00"
WAREHOUSE_CONF = "spark.gridlayers.warehouse.dir"


def create_session(
    master: str = "local[*]",
    app_name: str = "gridlayers",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build a session with UTC time, AQE and Arrow enabled.

    ``checkpoint_dir`` is applied only when the cluster has not named one.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.parquet.compression.codec", "zstd")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and checkpoint_root(spark) is None:
        set_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which calendar columns assume, and let
    feed objects repeat a field (the last one counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the session, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
        if found:
            return found
    except Exception:
        pass
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def set_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Name a checkpoint folder for a session that has none (tests, local runs)."""
    spark.sparkContext.setCheckpointDir(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints.  Where the session names none, one
    below its SQL warehouse, which executors share as well, is set."""
    if not spark.sparkContext.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        set_checkpoint_dir(spark, named or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse tables.

    ``spark.gridlayers.warehouse.dir`` wins; otherwise the warehouse lives in
    the shared checkpoint folder, so every executor can read what a job wrote;
    without one, in the session's SQL warehouse folder.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    root = checkpoint_root(spark)
    if root:
        return root.rstrip("/") + "/gridlayers-warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/gridlayers-warehouse"


def stream_state_root(spark: SparkSession) -> str:
    """Folder for stream checkpoints: the shared checkpoint folder, else the
    warehouse root."""
    root = checkpoint_root(spark)
    return (root or warehouse_root(spark)).rstrip("/")


def source_tag(source_dir: str) -> str:
    """Short stable tag of a source folder, used to keep the state of jobs
    that run over different sources apart (stream checkpoints, history)."""
    return hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
