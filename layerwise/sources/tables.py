"""Table I/O on a shared file system.

Replacing a table never deletes the live copy first: each replacement writes a new version folder
and commits it with a marker written last, and readers take the newest committed version. A job
stopped half-way leaves an uncommitted folder that no reader sees, and a rerun commits a fresh
version, so a stop at any point leaves either the old or the new table visible. Appended runs
are written to a staging folder and renamed into their partition in one step.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    A table stored as one unsplittable file is read by one task; CPU-heavy steps (parsing,
    hashing wide rows) then run serially. Inputs already split into enough partitions, as
    large tables are, are returned unchanged, so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def hadoop_fs(spark: SparkSession, path: str):
    """(file system, path) handles of the Hadoop file system that holds ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _new_version() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def stage_version(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> str:
    """Write every frame of ``tables`` into a new, not yet visible version of ``path``.

    Frames are written in the given order (dimensions before facts, for instance). Returns the
    version folder; :func:`commit_version` makes it the current one.
    """
    version_dir = f"{path.rstrip('/')}/{_new_version()}"
    for name, frame in tables.items():
        frame.write.mode("errorifexists").parquet(f"{version_dir}/{name}")
    return version_dir


def commit_version(spark: SparkSession, version_dir: str) -> str:
    """Publish a staged version by writing its commit marker."""
    fs, marker = hadoop_fs(spark, f"{version_dir}/{COMMIT_MARKER}")
    fs.create(marker, False).close()
    return version_dir


def discard_version(spark: SparkSession, version_dir: str) -> None:
    """Remove a version that the same run staged and won't commit."""
    fs, folder = hadoop_fs(spark, version_dir)
    fs.delete(folder, True)


def write_versioned(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> str:
    """Write every frame of ``tables`` into one new version of ``path`` and commit it; the
    marker is written only after all of them succeeded. Returns the version folder."""
    return commit_version(spark, stage_version(spark, path, tables))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """The committed version folders of ``path``, oldest first."""
    fs, root = hadoop_fs(spark, path)
    if not fs.exists(root):
        return []
    names = sorted(s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory())
    folders = [f"{path.rstrip('/')}/{name}" for name in names if name.startswith("v")]
    return [f for f in folders if fs.exists(hadoop_fs(spark, f"{f}/{COMMIT_MARKER}")[1])]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder of ``path``, or None when there is none."""
    return next(reversed(committed_versions(spark, path)), None)


def read_versioned(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from the newest committed version of ``path``."""
    version_dir = latest_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(f"{version_dir}/{name}")


def append_run(spark: SparkSession, frame: DataFrame, path: str, partition_col: str,
               value: str) -> str:
    """Append ``frame`` as the partition ``partition_col=value`` of the Parquet table at ``path``.

    The run is written to a staging folder first and renamed into place, so readers see either
    the whole run or nothing; earlier partitions are never touched.
    """
    root = path.rstrip("/")
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    frame.drop(partition_col).write.mode("errorifexists").parquet(staging)
    fs, src = hadoop_fs(spark, staging)
    _, dst = hadoop_fs(spark, f"{root}/{partition_col}={value}")
    if fs.exists(dst):
        raise FileExistsError(f"run {value} already stored under {root}")
    if not fs.rename(src, dst):
        raise OSError(f"could not move staged run {staging} into {root}")
    return f"{root}/{partition_col}={value}"


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read every committed run of a table written by :func:`append_run`."""
    # Folders starting with '_' (the staging area) are skipped by partition discovery.
    return spark.read.parquet(path)
