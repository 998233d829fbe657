"""Versioned tables, run partitions, the current-responses merge and streaming restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerwise.plans import survey, upsert
from layerwise.sources.tables import (
    append_run, latest_version, read_runs, read_versioned, write_versioned,
)
from layerwise.streaming import exports, submissions
from layerwise.streaming.batches import LISTING_TASKS
from tests.compare import same_rows


def test_versions_commit_atomically(spark, tmp_path):
    target = str(tmp_path / "t")
    assert latest_version(spark, target) is None
    write_versioned(spark, target, {"a": spark.range(3)})
    # A version without its commit marker (a stopped write) is never read.
    os.makedirs(f"{target}/vz-stopped/a")
    write_versioned(spark, target, {"a": spark.range(5)})
    assert read_versioned(spark, target, "a").count() == 5


def test_runs_append_without_touching_earlier_ones(spark, tmp_path):
    target = str(tmp_path / "runs")
    append_run(spark, spark.range(2).withColumn("run_id", F.lit("r1")), target, "run_id", "r1")
    append_run(spark, spark.range(3).withColumn("run_id", F.lit("r2")), target, "run_id", "r2")
    counts = {r["run_id"]: r["count"] for r in read_runs(spark, target).groupBy("run_id").count().collect()}
    assert counts == {"r1": 2, "r2": 3}
    with pytest.raises(FileExistsError):
        append_run(spark, spark.range(1).withColumn("run_id", F.lit("r1")), target, "run_id", "r1")


def test_upsert_laws(spark, data_root, tmp_path):
    rows = survey.read_survey(spark, f"{data_root}/odd")
    whole = upsert.upsert(spark, rows, str(tmp_path / "one"))
    again = upsert.upsert(spark, rows, str(tmp_path / "one"))
    a, b = rows.randomSplit([0.5, 0.5], seed=3)
    upsert.upsert(spark, b, str(tmp_path / "two"))
    split = upsert.upsert(spark, a, str(tmp_path / "two"))
    as_rows = lambda d: [tuple(r) for r in d.collect()]
    assert same_rows(as_rows(whole), as_rows(again)) is None
    assert same_rows(as_rows(whole), as_rows(split)) is None
    assert whole.count() == rows.select("response_id").distinct().count()
    versions = rows.distinct().groupBy("response_id").count()
    check = whole.join(versions, "response_id").where(F.col("versions") != F.col("count"))
    assert check.count() == 0


def test_export_stream_lands_each_line_once(spark, tmp_path):
    # Made-up export files: a header, a good line, a short line, an empty line.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("﻿Response ID,GPA\r\nR1,1.5\r\nR2\r\n\r\n")
    schema = "response_id string, gpa double"
    from pyspark.sql.types import StructType
    struct = StructType.fromDDL(schema)
    target = str(tmp_path / "raw")
    first = exports.ingest_exports(spark, str(landing), struct, target)
    assert [(r["response_id"], r["gpa"]) for r in first.collect()] == [("R1", 1.5)]
    (landing / "b.csv").write_text("GPA,Response ID\nnan,R3\n0.5,R4\n")
    second = exports.ingest_exports(spark, str(landing), struct, target)
    assert sorted((r["response_id"], r["gpa"]) for r in second.collect()) == \
        [("R1", 1.5), ("R3", None), ("R4", 0.5)]
    bad = exports.quarantined_lines(spark, target).collect()
    assert sorted((r["reason"], r["fields"]) for r in bad) == [("empty", 0), ("too_few_fields", 1)]


def test_many_small_exports_take_one_batch(spark, tmp_path):
    # Made-up export files of one line each, every one in a folder of its own.
    for i in range(120):
        (tmp_path / "landing" / f"d{i}").mkdir(parents=True)
        (tmp_path / "landing" / f"d{i}" / "a.csv").write_text(f"Response ID,GPA\nR{i},1.5\n")
    struct = StructType.fromDDL("response_id string, gpa double")
    before = spark.conf.get(LISTING_TASKS)
    landing = str(tmp_path / "landing" / "*")
    whole = exports.ingest_exports(spark, landing, struct, str(tmp_path / "whole"))
    split = exports.ingest_exports(spark, landing, struct, str(tmp_path / "split"),
                                   max_batch_bytes=1500)
    batches = lambda name: len(list((tmp_path / name / "raw").glob("batch_id=*")))
    assert batches("whole") == 1 and batches("split") > 1
    for landed in (whole, split):
        ids = [r["response_id"] for r in landed.collect()]
        assert sorted(ids) == sorted(f"R{i}" for i in range(120))
    assert spark.conf.get(LISTING_TASKS) == before


def test_many_small_survey_files_take_one_batch(spark, tmp_path):
    rows = spark.range(0, 120, 1, 12).selectExpr(
        "concat('R', id) AS response_id", "'ABC-123' AS campus_code",
        "'2025-01-02 08:00:00' AS submitted_at",
        "TIMESTAMP_NTZ '2025-01-02 12:00:00' AS ingested_at")
    rows.write.parquet(str(tmp_path / "src"))
    counted = submissions.daily_submissions(spark, str(tmp_path / "src"), rows.schema,
                                            str(tmp_path / "out"))
    assert [(r["submissions"], r["responses"]) for r in counted.collect()] == [(120, 120)]
    assert len(list((tmp_path / "out" / "daily_partials").glob("batch_id=*"))) == 1


def test_daily_submissions_ignore_batching(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    schema = survey.read_survey(spark, base).schema
    source = str(tmp_path / "src")
    rows = survey.read_survey(spark, base)
    rows.repartition(4).write.parquet(source)
    streamed = submissions.daily_submissions(spark, source, schema, str(tmp_path / "out"))
    from layerwise.functions.timestamps import parse_local_timestamp
    t = parse_local_timestamp("submitted_at")
    delay = F.timestamp_diff("MICROSECOND", t, F.col("ingested_at"))
    batch = (rows.where(t.isNotNull() & (delay <= 72 * 3_600_000_000))
             .groupBy("campus_code", F.to_date(t).alias("day"))
             .agg(F.count(F.lit(1)).alias("s"), F.countDistinct("response_id").alias("r")))
    assert same_rows([tuple(r) for r in streamed.collect()], [tuple(r) for r in batch.collect()]) is None


def test_validation_runs_are_kept_apart(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    results = survey.raw_results(spark, base)
    target = str(tmp_path / "results")
    first = survey.store_results(spark, results, target, "run-1")
    second = survey.store_results(spark, results, target, "run-2")
    assert first.count() == second.count() == results.count()
    stored = read_runs(spark, target).groupBy("run_id").count().collect()
    assert sorted((r["run_id"], r["count"]) for r in stored) == [("run-1", 15), ("run-2", 15)]


def test_failed_star_leaves_the_old_one_and_no_files(spark, data_root, tmp_path):
    silver = survey.survey_silver(spark, f"{data_root}/sf0.001").rows
    target = tmp_path / "gold"
    survey.load_star(spark, silver, str(target))
    before = latest_version(spark, str(target))
    # A made-up level that is longer than the star allows.
    long = silver.withColumn("performance_level", F.lit("x" * 21))
    with pytest.raises(survey.StarCheckFailed):
        survey.load_star(spark, long, str(target))
    assert latest_version(spark, str(target)) == before
    assert [p.name for p in target.iterdir()] == [os.path.basename(before)]
