"""Add new silver rows to a gold star that is in use.

Keys already given stay as they are: each table continues its own keys. The new rows of all five tables
are one committed version, named after the batch they come from, so that readers see all of them or
none, and a repeated batch is not added again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import star as modelling
from layerwise.plans import gold, survey
from layerwise.plans.storage import job_dir
from layerwise.sources.tables import (
    commit_version, committed_versions, discard_version, stage_version,
)

ROW_DIMENSIONS = {"dim_student": ("student_id", gold.STUDENT_ATTRIBUTES),
                  "dim_lifestyle": ("lifestyle_id", gold.LIFESTYLE_ATTRIBUTES),
                  "dim_academic": ("academic_id", gold.ACADEMIC_ATTRIBUTES)}


def grown_star(spark: SparkSession, base: dict[str, DataFrame], target: str) -> dict[str, DataFrame]:
    """The star with all rows added to it under ``target``."""
    parts = committed_versions(spark, target)
    if not parts:
        return base
    return {name: table.unionByName(spark.read.parquet(*[f"{part}/{name}" for part in parts]))
            for name, table in base.items()}


def added_rows(current: dict[str, DataFrame], silver: DataFrame) -> dict[str, DataFrame]:
    """The rows that silver rows add to each table of the star ``current``, dimensions first."""
    last = lambda table, key: current[table].agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    keyed = survey.numbered(silver)
    known = current["dim_performance"].groupBy("performance_level").agg(
        F.min("performance_id").alias("performance_id"))
    unknown = keyed.join(F.broadcast(known), "performance_level", "left_anti")
    levels = modelling.lookup_dimension(unknown, "performance_level", "performance_id", "student_id")
    levels = levels.select(
        (F.col("performance_id") + last("dim_performance", "performance_id")).alias("performance_id"),
        "performance_level")
    resolved = modelling.resolve_key(keyed, known.unionByName(levels), "performance_level",
                                     "performance_id")
    place = F.col("student_id").cast("long")
    added, keys = {"dim_performance": levels}, []
    for table, (key, attributes) in ROW_DIMENSIONS.items():
        start = last(table, key)
        rows = modelling.split_dimension(keyed, "student_id", key, attributes, survey.INT_ATTRIBUTES)
        added[table] = rows.withColumn(key, F.col(key) + start)
        keys.append((place + start).alias(key))
    added[gold.FACT] = resolved.select(
        (place + last(gold.FACT, "fact_id")).alias("fact_id"), *keys,
        F.col("performance_id").cast("long").alias("performance_id"), *gold.FACT_MEASURES)
    return added


def extend_star(spark: SparkSession, base: dict[str, DataFrame], silver: DataFrame, target: str,
                batch: str) -> DataFrame:
    """Add the silver rows of ``batch`` to the star; returns the fact rows it added.

    The rows are staged, checked (keys, required values, lengths, foreign keys) and only then published.
    A failed check removes them and raises. A batch that was added before stays as it is.
    """
    for part in committed_versions(spark, target):
        if spark.read.parquet(f"{part}/batch").first()["batch"] == batch:
            return spark.read.parquet(f"{part}/{gold.FACT}")
    current = grown_star(spark, base, target)
    added = added_rows(current, silver)
    name = spark.createDataFrame([(batch,)], "batch string")
    version = stage_version(spark, target, {**added, "batch": name})
    staged = {table: spark.read.parquet(f"{version}/{table}") for table in added}
    levels = current["dim_performance"].unionByName(staged["dim_performance"])
    try:
        survey.verify_star(staged, levels)
    except survey.StarCheckFailed:
        discard_version(spark, version)
        raise
    commit_version(spark, version)
    return staged[gold.FACT]


def extend_gold_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows that the cleaned survey rows add to the given gold star."""
    return extend_star(spark, gold.read_star(spark, base_dir), survey.survey_silver(spark, base_dir).rows,
                       job_dir(spark, "extend_gold_star", base_dir, fresh=True), batch="survey")
