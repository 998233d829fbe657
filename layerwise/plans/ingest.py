"""Landing raw CSV export lines into the raw survey table, in full or incrementally.

The exports arrive as line tables (see :mod:`layerwise.sources.csv_lines`). A full landing
replaces the raw table and its schema with typed rows inferred from the headers; an incremental
landing appends only files not landed before, typed like the existing raw table, and records
them so that every file lands exactly once, also when a run is repeated or restarted.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwise.operators.cleaning import ORDER_COL
from layerwise.plans import survey
from layerwise.plans.storage import job_dir
from layerwise.sources import csv_lines
from layerwise.sources.tables import (
    committed_versions, read_table, spread, write_versioned,
)

log = logging.getLogger("layerwise.ingest")

CSV_LINES = "survey_csv_lines"


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, CSV_LINES))


# --- full landing ------------------------------------------------------------------------------

def land_lines(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Parse, type and write the raw table and the quarantine of malformed lines as one new
    version of ``target``; returns the landed raw rows read back."""
    csv_lines.checked_header_names(lines)
    # Every line is split once; typing, the raw rows and the quarantine all read that result.
    classified = csv_lines.classify_lines(lines).checkpoint(eager=True)
    raw = csv_lines.typed_rows(lines, classified=classified)
    quarantine = csv_lines.malformed_lines(lines, classified)
    version = write_versioned(spark, target, {"raw": raw, "quarantine": quarantine})
    landed = spark.read.parquet(f"{version}/raw")
    log.info("raw rows loaded: %s", landed.count())
    return landed


def snake_case_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct header field of the exports with its snake_case name."""
    return csv_lines.checked_header_names(read_lines(spark, base_dir))


def csv_malformed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export lines that cannot be loaded, with the reason, for quarantine."""
    return csv_lines.malformed_lines(read_lines(spark, base_dir))


def land_raw_survey_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the raw survey table with the typed rows of all export lines."""
    return land_lines(spark, read_lines(spark, base_dir),
                      job_dir(spark, "land_raw_survey_csv", base_dir))


# --- incremental landing -------------------------------------------------------------------------

def survey_schema(existing: DataFrame) -> StructType:
    """Field types of the raw survey table that exports are parsed into (all but the landing
    columns)."""
    return StructType([f for f in existing.schema.fields
                       if f.name not in ("source_file", "ingested_at")])


def landed_files(spark: SparkSession, existing: DataFrame, appended_path: str) -> DataFrame:
    """Source files of the raw table and all files that earlier runs recorded."""
    files = existing.select("source_file")
    runs = committed_versions(spark, appended_path)
    if runs:
        recorded = spark.read.parquet(*[f"{run}/files" for run in runs])
        files = files.union(recorded.select("file_name"))
    return files.distinct()


def file_record(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """What landing does with each file, also with one that has no valid line:
    (file_name, data_lines, landed_lines, quarantined_lines, empty_lines)."""
    status = F.col("status")
    counts = classified.groupBy("file_name").agg(
        F.count("*").alias("data_lines"), F.count_if(status == "ok").alias("landed_lines"),
        F.count_if(~status.isin("ok", "empty")).alias("quarantined_lines"),
        F.count_if(status == "empty").alias("empty_lines"))
    return lines.select("file_name").distinct().join(counts, "file_name", "left").fillna(0)


def new_lines(lines: DataFrame, known: DataFrame) -> DataFrame:
    """The lines of every file whose name is not among ``known`` source files."""
    return lines.join(known.select(F.col("source_file").alias("file_name")), "file_name",
                      "left_anti")


def new_file_rows(lines: DataFrame, existing: DataFrame, known: DataFrame, landed_at: dt.datetime,
                  classified: DataFrame | None = None) -> DataFrame:
    """Typed rows of every file whose name is not among ``known`` source files."""
    typed = csv_lines.typed_rows(new_lines(lines, known), survey_schema(existing), classified)
    return typed.withColumn("ingested_at", F.lit(landed_at).cast("timestamp_ntz")).select(
        *existing.columns)


def land_run(spark: SparkSession, lines: DataFrame, existing: DataFrame, appended_path: str,
             landed_at: dt.datetime | None = None) -> str:
    """Land all new files as one run under ``appended_path``; returns the run's folder.

    Rows, quarantined lines and the record of files are committed together. A stopped run leaves
    nothing visible, and its files count as new again on the next run.
    """
    landed_at = landed_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    known = landed_files(spark, existing, appended_path)
    fresh = new_lines(lines, known)
    classified = csv_lines.classify_lines(fresh).checkpoint(eager=True)
    return write_versioned(spark, appended_path, {
        "rows": new_file_rows(lines, existing, known, landed_at, classified),
        "quarantine": csv_lines.malformed_lines(fresh, classified),
        "files": file_record(fresh, classified)})


def land_new_files(spark: SparkSession, lines: DataFrame, existing: DataFrame,
                   appended_path: str, landed_at: dt.datetime | None = None) -> DataFrame:
    """Land all new files (see :func:`land_run`); returns the rows this run appended."""
    return spark.read.parquet(f"{land_run(spark, lines, existing, appended_path, landed_at)}/rows")


def raw_with_appended(spark: SparkSession, existing: DataFrame, appended_path: str) -> DataFrame:
    """The raw survey table as it stands: the base rows plus every appended run."""
    runs = committed_versions(spark, appended_path)
    if not runs:
        return existing
    return existing.unionByName(spark.read.parquet(*[f"{run}/rows" for run in runs]))


def record_landed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """What one landing run records about each new export file, so that none is lost unseen."""
    target = job_dir(spark, "record_landed_files", base_dir, fresh=True)
    run = land_run(spark, read_lines(spark, base_dir), survey.read_survey(spark, base_dir), target)
    return spark.read.parquet(f"{run}/files")


def incremental_land_new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows one run appends to a fresh copy of the raw table: every export file not yet in it."""
    target = job_dir(spark, "incremental_land_new_files", base_dir, fresh=True)
    return land_new_files(spark, read_lines(spark, base_dir), survey.read_survey(spark, base_dir),
                          f"{target}/appended")


def refresh_silver(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Rebuild silver over the whole raw table (medians and date detection over all rows) and
    write it as a new version of ``target``; returns the written silver rows."""
    silver = survey.silver_of(raw).rows
    version = write_versioned(spark, target, {"silver": silver})
    return spark.read.parquet(f"{version}/silver").drop(ORDER_COL)


def incremental_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land new export files, then refresh silver over the raw table including them."""
    target = job_dir(spark, "incremental_silver_refresh", base_dir, fresh=True)
    existing = survey.read_survey(spark, base_dir)
    land_new_files(spark, read_lines(spark, base_dir), existing, f"{target}/appended")
    raw = raw_with_appended(spark, existing, f"{target}/appended")
    return refresh_silver(spark, raw, f"{target}/silver")
