"""Streaming monitors over arriving survey rows.

Rows arrive as new files of the raw survey table. Each micro-batch is reduced to partial
aggregates that are committed once per batch; results merge the partials when read. Lateness is
a property of each row (ingested more than 72 hours after its submission time), so the results
do not depend on how rows are split into batches or in which order they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwise.functions.numbers import safe_ratio
from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.operators import quality
from layerwise.streaming.batches import BATCH_BYTES, read_batches, run_to_completion

LATE_AFTER_MICROS = 72 * 3_600_000_000  # more than three days after submission


def survey_stream(spark: SparkSession, source_dir: str, schema: StructType,
                  max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_batch_bytes)
            .parquet(source_dir))


def _submission_parts(rows: DataFrame) -> DataFrame:
    submitted = parse_local_timestamp("submitted_at")
    delay = F.timestamp_diff("MICROSECOND", submitted, F.col("ingested_at"))
    return rows.select("*", submitted.alias("_submitted"), delay.alias("_delay"))


def daily_outputs(batch: DataFrame) -> dict[str, DataFrame]:
    parts = _submission_parts(batch).where(F.col("_submitted").isNotNull())
    on_time = parts.where(F.col("_delay") <= LATE_AFTER_MICROS)
    late = parts.where(F.col("_delay") > LATE_AFTER_MICROS).drop("_submitted", "_delay")
    partial = on_time.groupBy(F.col("campus_code"), F.to_date("_submitted").alias("day"),
                              F.col("response_id")).agg(F.count(F.lit(1)).alias("rows"))
    return {"daily_partials": partial, "late_rows": late.select(*batch.columns)}


def daily_submissions(spark: SparkSession, source_dir: str, schema: StructType,
                      target: str) -> DataFrame:
    """(campus_code, day, submissions, responses) over every row that arrived so far."""
    run_to_completion(survey_stream(spark, source_dir, schema), daily_outputs, target,
                      f"{target}/_checkpoint_daily")
    partials = read_batches(spark, f"{target}/daily_partials",
                            "campus_code string, day date, response_id string, rows bigint")
    per_response = partials.groupBy("campus_code", "day", "response_id").agg(
        F.sum("rows").alias("rows"))
    return per_response.groupBy("campus_code", "day").agg(
        F.sum("rows").cast("long").alias("submissions"),
        F.count(F.lit(1)).cast("long").alias("responses"))


def late_rows(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/late_rows")


def quality_outputs(rules: Sequence[quality.Rule]):
    def outputs(batch: DataFrame) -> dict[str, DataFrame]:
        failing = quality.failed_rules(batch, rules)
        partial = batch.groupBy("source_file").agg(
            F.min("ingested_at").alias("ingested_at"),
            F.count(F.lit(1)).cast("long").alias("rows"),
            F.count_if(F.size(failing) > 0).cast("long").alias("failing_rows"),
            F.count_if(F.col("performance_level").isNull()).cast("long").alias("null_levels"))
        return {"file_partials": partial}
    return outputs


def file_quality(spark: SparkSession, source_dir: str, schema: StructType,
                 rules: Sequence[quality.Rule], target: str) -> DataFrame:
    """(source_file, ingested_at, rows, failing_rows, null_levels, fail_rate) per export file."""
    row_rules = [r for r in rules if r.rule_type in quality.ROW_RULES]
    run_to_completion(survey_stream(spark, source_dir, schema), quality_outputs(row_rules),
                      target, f"{target}/_checkpoint_quality")
    partials = read_batches(spark, f"{target}/file_partials",
                            "source_file string, ingested_at timestamp_ntz, rows bigint, "
                            "failing_rows bigint, null_levels bigint")
    merged = partials.groupBy("source_file").agg(
        F.min("ingested_at").alias("ingested_at"), F.sum("rows").cast("long").alias("rows"),
        F.sum("failing_rows").cast("long").alias("failing_rows"),
        F.sum("null_levels").cast("long").alias("null_levels"))
    return merged.withColumn("fail_rate", safe_ratio(F.col("failing_rows"), F.col("rows"), 4))
