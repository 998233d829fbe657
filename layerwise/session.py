"""Spark session helpers and the shared storage folder jobs write into."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Checkpoints cut lineage within a job; Spark removes a run's checkpoint files once nothing
    # refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "layerwise", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if any."""
    jsc_dir = spark.sparkContext.getCheckpointDir()
    if jsc_dir:
        return jsc_dir
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def storage_root(spark: SparkSession) -> str:
    """Root under which jobs keep their tables when no explicit location is given.

    It is a ``layerwise`` folder beside the session's checkpoint folder, so it lives on the shared
    file system a cluster names for checkpoints rather than on one machine's local disk.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) before running jobs that write tables")
    # The checkpoint folder carries a per-application sub folder; keep tables beside it.
    parent = base.rstrip("/").rsplit("/", 1)[0]
    return f"{parent}/layerwise"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` only where none is set."""
    existing = checkpoint_dir(spark)
    if existing:
        return existing
    if "://" not in fallback:
        os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()
