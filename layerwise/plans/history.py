"""Every version of each answer sheet with the period in which it was valid.

A version is a response id and a submission time. Batches may arrive in any order and hold rows that are
known already: each merge places their versions among the stored ones and closes the version before.
The table is replaced as a whole, so a stopped merge leaves the earlier one, and repeating it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.plans import survey
from layerwise.plans.storage import job_dir
from layerwise.plans.upsert import KEY, row_hash
from layerwise.sources.tables import latest_version, read_versioned, write_versioned

PERIOD = ["version", "valid_from", "valid_to", "is_current"]


def versions(rows: DataFrame) -> DataFrame:
    """(response_id, version, valid_from, valid_to, is_current, other columns) of survey rows.

    Versions are numbered by submission time, an unknown one first. Rows of one version are represented
    by the one that was ingested last. All rows of an answer sheet meet in one shuffle.
    """
    others = [c for c in rows.columns if c != KEY]
    timed = (rows.withColumn("valid_from", parse_local_timestamp("submitted_at"))
             .withColumn("_hash", row_hash(rows.columns)).repartition(KEY))
    same = Window.partitionBy(KEY, "valid_from").orderBy(F.desc("ingested_at"), "_hash")
    sheet = Window.partitionBy(KEY).orderBy(F.asc_nulls_first("valid_from"))
    kept = timed.withColumn("_copy", F.row_number().over(same)).where("_copy = 1")
    return kept.select(
        KEY, F.row_number().over(sheet).alias("version"), "valid_from",
        F.lead("valid_from").over(sheet).alias("valid_to"),
        F.lead(F.lit(False), 1, True).over(sheet).alias("is_current"), *others)


def merge_history(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge survey rows into the history table at ``target``; returns the table."""
    if latest_version(spark, target) is not None:
        batch = read_versioned(spark, target, "history").select(*batch.columns).unionByName(batch)
    write_versioned(spark, target, {"history": versions(batch)})
    return read_versioned(spark, target, "history")


def as_of(history: DataFrame, moment) -> DataFrame:
    """The version of each answer sheet that was valid at ``moment``, without the period columns."""
    started = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(moment))
    ended = F.coalesce(F.col("valid_to") <= F.lit(moment), F.lit(False))
    return history.where(started & ~ended).drop(*PERIOD)


def response_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history table after merging all survey rows."""
    return merge_history(spark, survey.read_survey(spark, base_dir),
                         job_dir(spark, "response_history", base_dir, fresh=True))
