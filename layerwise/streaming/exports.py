"""Stream CSV export files from a landing folder into the raw survey table, exactly once.

Every arriving file is read line by line, large ones by several tasks, and parsed with the fixed schema
of the raw table (fields matched by header name, values that do not fit become NULL). Valid data
lines are appended to the raw table and malformed ones to a quarantine, one committed folder per
micro-batch, so a restart resumes where the checkpoint stopped without loss or repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwise.sources import csv_lines
from layerwise.streaming.batches import (
    BATCH_BYTES, grouped_listing, read_batches, run_to_completion,
)


def export_outputs(schema: StructType, file_name: Callable[[Column], Column]
                   ) -> Callable[[DataFrame], dict[str, DataFrame]]:
    def outputs(blocks: DataFrame) -> dict[str, DataFrame]:
        named = blocks.withColumn("file_name", file_name(F.col("file_name")))
        lines = csv_lines.number_lines(named.withColumn("_id", F.monotonically_increasing_id()))
        return {"raw": csv_lines.typed_rows(lines, schema),
                "quarantine": csv_lines.malformed_lines(lines)}
    return outputs


def ingest_exports(spark: SparkSession, landing_dir: str, schema: StructType, target: str,
                   file_name: Callable[[Column], Column] = lambda path: path,
                   max_batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Land every export file now in ``landing_dir``; returns the raw table so far.

    ``file_name`` maps a file's path to the name recorded as ``source_file``.
    """
    with grouped_listing(spark):
        blocks = (spark.readStream.format("text").option("lineSep", "\n")
                  .option("maxBytesPerTrigger", max_batch_bytes).load(landing_dir)
                  .selectExpr(*csv_lines.BLOCK_COLUMNS).toDF("file_name", "block", "line"))
        run_to_completion(blocks, export_outputs(schema, file_name), target,
                          f"{target}/_checkpoint")
    return read_batches(spark, f"{target}/raw")


def landed_rows(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/raw")


def quarantined_lines(spark: SparkSession, target: str) -> DataFrame:
    return read_batches(spark, f"{target}/quarantine",
                        "file_name string, line_no bigint, reason string, fields int")
