"""Streaming monitors over the raw survey table, run until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layerwise.operators import quality
from layerwise.plans import survey
from layerwise.plans.storage import job_dir
from layerwise.sources.tables import read_table
from layerwise.streaming import submissions


def survey_source(base_dir: str) -> str:
    """Glob of the raw survey table: its files whether it is one file or a folder of them (a
    streaming file source needs a folder or a glob, not a single file path)."""
    return f"{base_dir.rstrip('/')}/{survey.SURVEY}.parquet*"


def stream_daily_submissions_by_campus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Submissions and distinct responses per campus and day, late rows set aside."""
    schema = survey.read_survey(spark, base_dir).schema
    target = job_dir(spark, "stream_daily_submissions_by_campus", base_dir, fresh=True)
    return submissions.daily_submissions(spark, survey_source(base_dir), schema, target)


def stream_file_quality_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, rule-breaking rows and missing levels per arriving export file."""
    schema = survey.read_survey(spark, base_dir).schema
    rules = quality.load_rules(read_table(spark, base_dir, survey.RULES), survey.RAW_SUITE)
    target = job_dir(spark, "stream_file_quality_metrics", base_dir, fresh=True)
    return submissions.file_quality(spark, survey_source(base_dir), schema, rules, target)
