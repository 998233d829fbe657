"""CSV export landing against Python's csv module, and incremental landing laws."""

from __future__ import annotations

import csv
import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerwise.functions.names import snake_case
from layerwise.plans import ingest, survey
from layerwise.sources import csv_lines
from tests.compare import same_rows

NULLS = set(csv_lines.NULL_TOKENS)


def python_parse(lines: pd.DataFrame):
    """(loaded rows as dicts, malformed (file, line, reason, fields)) with the csv module."""
    loaded, bad = [], []
    for name, group in lines.sort_values(["file_name", "line_no"]).groupby("file_name"):
        header = None
        for line_no, line in zip(group["line_no"], group["line"]):
            text = line[:-1] if line.endswith("\r") else line
            if line_no == 1:
                header = [snake_case(h) for h in next(csv.reader([text.lstrip("﻿")]))]
                continue
            if text == "":
                bad.append((name, line_no, "empty", 0))
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                reason = "too_few_fields" if len(fields) < len(header) else "too_many_fields"
                bad.append((name, line_no, reason, len(fields)))
                continue
            row = {h: (None if f in NULLS else f) for h, f in zip(header, fields)}
            row["source_file"], row["_line_no"] = name, int(line_no)
            loaded.append(row)
    return loaded, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_malformed_lines_and_landing(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    lines = pd.read_parquet(f"{base}/survey_csv_lines.parquet")
    loaded, bad = python_parse(lines)
    got_bad = [tuple(r) for r in ingest.csv_malformed_lines(spark, base).collect()]
    assert same_rows(got_bad, bad) is None
    raw = csv_lines.typed_rows(ingest.read_lines(spark, base))
    assert raw.count() == len(loaded)
    text = raw.select(*[F.col(c).cast("string").alias(c) for c in ("response_id", "notes", "campus_code")],
                      "source_file", "_line_no")
    exp = [(r["response_id"], r["notes"], r["campus_code"], r["source_file"], r["_line_no"])
           for r in loaded]
    assert same_rows([tuple(r) for r in text.collect()], exp) is None
    types = dict(raw.dtypes)
    assert types["backlogs"] == "bigint" and types["gpa"] == "double"
    assert types["submitted_at"] == "string" and types["_line_no"] == "bigint"


def test_headers_map_and_reject_collisions(spark, data_root):
    names = ingest.snake_case_headers(spark, f"{data_root}/sf0.01").collect()
    got = {r["raw_name"]: r["clean_name"] for r in names}
    assert got["previousGPA"] == "previous_gpa" and got["Self-Discipline"] == "self_discipline"
    # Made-up export with two headers that clean to the same name.
    lines = spark.createDataFrame([("f.csv", 1, "Study Hours,study-hours"), ("f.csv", 2, "1,2")],
                                  "file_name string, line_no long, line string")
    with pytest.raises(ValueError, match="Study Hours"):
        csv_lines.checked_header_names(lines)


def test_incremental_landing_is_exactly_once(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    existing = survey.read_survey(spark, base)
    lines = ingest.read_lines(spark, base)
    target = str(tmp_path / "appended")
    when = dt.datetime(2030, 1, 1)
    first = ingest.land_new_files(spark, lines, existing, target, when)
    expected = csv_lines.typed_rows(lines).count()
    assert first.count() == expected
    second = ingest.land_new_files(spark, lines, existing, target, when)
    assert second.count() == 0
    whole = ingest.raw_with_appended(spark, existing, target)
    assert whole.count() == existing.count() + expected
    assert whole.columns == existing.columns


def test_read_csv_export_files(spark, tmp_path):
    # Made-up export files in two column orders, with a quoted comma and a null token.
    (tmp_path / "one.csv").write_text('Response ID,GPA,Notes\nR1,1.25,"a, b"\nR2,NA,\n')
    (tmp_path / "two.csv").write_text("Notes,Response ID,GPA\nx,R3,0.5\n")
    rows = csv_lines.read_csv_exports(spark, str(tmp_path / "*.csv"))
    assert dict(rows.dtypes)["gpa"] == "double"
    got = sorted((r["response_id"], r["gpa"], r["notes"]) for r in rows.collect())
    assert got == [("R1", 1.25, "a, b"), ("R2", None, None), ("R3", 0.5, "x")]


def test_large_file_is_read_by_many_tasks(spark, tmp_path):
    texts = {"a.csv": ["Response ID,GPA", *[f"r{i},{i / 100}" for i in range(900)], "", "short"],
             "b.csv": ["GPA,Response ID\r", "1.5,x\r"], "c.csv": ["only a header"]}
    for name, rows in texts.items():
        (tmp_path / name).write_text("\n".join(rows) + "\n" * (name != "b.csv"), newline="")
    keys = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "10"}
    try:
        for key, value in keys.items():
            spark.conf.set(key, value)
        lines = csv_lines.read_text_files(spark, str(tmp_path))
        tasks = lines.where("file_name LIKE '%a.csv'").select(F.spark_partition_id()).distinct()
        assert tasks.count() > 5
        got = sorted((r.file_name.split("/")[-1], r.line_no, r.line) for r in lines.collect())
        assert csv_lines.read_csv_exports(spark, str(tmp_path / "[ab].csv")).count() == 901
    finally:
        for key in keys:
            spark.conf.unset(key)
    assert got == [(name, i, row) for name, rows in texts.items() for i, row in enumerate(rows, 1)]


def test_incremental_refresh_equals_cleaning_from_scratch(spark, data_root):
    base = f"{data_root}/sf0.001"
    refreshed = ingest.incremental_silver_refresh(spark, base)
    existing = survey.read_survey(spark, base)
    fresh = ingest.new_file_rows(ingest.read_lines(spark, base), existing,
                                 existing.select("source_file").distinct(),
                                 dt.datetime(2100, 1, 1))
    scratch = survey.silver_of(existing.unionByName(fresh)).rows.drop("_row_order")
    keep = [c for c in scratch.columns if c != "ingested_at"]
    rows = lambda d: [tuple(r) for r in d.select(*keep).collect()]
    assert refreshed.columns == scratch.columns
    assert same_rows(rows(refreshed), rows(scratch)) is None


def test_landing_records_every_file(spark, data_root, tmp_path):
    # Made-up exports: one with a good, a short and an empty line, one without any valid line.
    lines = spark.createDataFrame(
        [("a+b.csv", 1, "Response ID,GPA"), ("a+b.csv", 2, "R1,1.5f"), ("a+b.csv", 3, "R2"),
         ("a+b.csv", 4, "\r"), ("bad.csv", 1, "Response ID,GPA"), ("bad.csv", 2, "R3")],
        "file_name string, line_no long, line string")
    existing = survey.read_survey(spark, f"{data_root}/sf0.001")
    target = str(tmp_path / "appended")
    run = ingest.land_run(spark, lines, existing, target)
    read = lambda run, name: sorted(tuple(r) for r in spark.read.parquet(f"{run}/{name}").collect())
    assert read(run, "files") == [("a+b.csv", 3, 1, 1, 1), ("bad.csv", 1, 0, 1, 0)]
    assert [(r[0], r[1]) for r in read(run, "quarantine")] == [
        ("a+b.csv", 3), ("a+b.csv", 4), ("bad.csv", 2)]
    rows = spark.read.parquet(f"{run}/rows").collect()
    assert [(r["response_id"], r["gpa"], r["source_file"]) for r in rows] == [("R1", None, "a+b.csv")]
    again = ingest.land_run(spark, lines, existing, target)
    assert [read(again, name) for name in ("files", "quarantine", "rows")] == [[], [], []]
