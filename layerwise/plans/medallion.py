"""The whole pipeline in one run: CSV exports → raw → validation → silver → profiles → gold.

Each layer is written once per run as a new committed version, so a rerun replaces every layer
and a run stopped at any point leaves the last complete tables visible. Validation never stops
the run; its verdicts are stored under the run id.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import cleaning, profiling, quality
from layerwise.operators.cleaning import ORDER_COL
from layerwise.plans import ingest, survey
from layerwise.plans.storage import job_dir
from layerwise.sources.tables import read_table, write_versioned

log = logging.getLogger("layerwise.medallion")

LINE_ORDER = ["source_file", "_line_no"]


def silver_from_landed(raw: DataFrame) -> cleaning.SilverResult:
    """Silver from CSV-landed rows: row order is (source_file, _line_no), and both columns are
    left out of duplicate comparison and out of silver."""
    keyed = raw.withColumn(ORDER_COL, cleaning.order_key(*[F.col(c) for c in LINE_ORDER])) \
        .drop(*LINE_ORDER)
    return cleaning.clean_rows(keyed, ORDER_COL, survey.FILL_VALUE, survey.DATE_SAMPLE)


def run(spark: SparkSession, lines: DataFrame, rules: DataFrame, target: str) -> DataFrame:
    """Run every layer over ``lines`` into ``target``; returns (layer, table_name, row_count)."""
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    raw = ingest.land_lines(spark, lines, f"{target}/raw")

    results = quality.evaluate(raw, quality.load_rules(rules, survey.RAW_SUITE))
    survey.store_results(spark, results, f"{target}/validation", run_id)
    summary = quality.summarize(results).first()
    log.info("raw suite: %s of %s rules passed", summary["passed"], summary["total"])

    silver = silver_from_landed(raw).rows
    silver_version = write_versioned(spark, f"{target}/silver", {"survey_silver": silver})
    silver = spark.read.parquet(f"{silver_version}/survey_silver")

    plain = silver.drop(ORDER_COL)
    write_versioned(spark, f"{target}/profiles", {
        "column_profile": profiling.column_profile(plain),
        "chart_data": survey.chart_frames(silver)})

    gold = survey.load_star(spark, silver, f"{target}/gold")
    raw_count = raw.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("raw").alias("layer"), F.lit("survey_raw").alias("table_name"), "row_count")
    silver_count = silver.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("silver").alias("layer"), F.lit("survey_silver").alias("table_name"), "row_count")
    gold_counts = gold.select(F.lit("gold").alias("layer"), "table_name", "row_count")
    return raw_count.unionByName(silver_count).unionByName(gold_counts)


def run_medallion(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole pipeline over the export lines and rule suites of ``base_dir``."""
    return run(spark, ingest.read_lines(spark, base_dir), read_table(spark, base_dir, survey.RULES),
               job_dir(spark, "run_medallion", base_dir))
