"""Month-end and support reports against pandas versions; run figures and catalog tables by their laws."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.operators.labels import label_spellings
from layerwise.plans import gold, students, survey
from layerwise.sources.catalog import publish_tables
from layerwise.sources.tables import read_runs
from tests.compare import same_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def survey_rows(spark, base, column) -> tuple[list, dict]:
    """Survey rows as dictionaries with their submission time, and the labels of ``column``."""
    raw = survey.read_survey(spark, base)
    rows = raw.withColumn("t", parse_local_timestamp("submitted_at")).select(
        "t", "ingested_at", "response_id", "gpa", "previous_gpa", "campus_code", "performance_level")
    labels = {r.raw_text: r.label for r in label_spellings(raw, [column]).collect()}
    return [r.asDict() for r in rows.collect()], labels


def latest(rows, columns) -> list:
    low = lambda v: (v is not None, v if v is not None else 0)
    best = {}
    for r in rows:
        key = [low(r[c]) for c in columns]
        if r["response_id"] not in best or key > best[r["response_id"]][0]:
            best[r["response_id"]] = key, r
    return [r for _, r in best.values()]


def rounded(value: Decimal, places: str) -> float:
    return float(value.quantize(Decimal(places), ROUND_HALF_UP))


@FOLDERS
def test_month_end_report_equals_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows, labels = survey_rows(spark, base, "performance_level")
    rows = [r for r in rows if r["t"] is not None]
    expected = []
    for month in sorted({pd.Timestamp(r["t"]).to_period("M") for r in rows}):
        known = latest([r for r in rows if pd.Timestamp(r["t"]).to_period("M") <= month],
                       ["t", "ingested_at", "gpa", "performance_level"])
        groups = {}
        for r in known:
            groups.setdefault(labels.get(r["performance_level"], "unknown"), []).append(r["gpa"])
        for level, values in groups.items():
            gpas = [Decimal(repr(v)) for v in values if v is not None]
            mean = rounded(sum(gpas) / len(gpas), "0.01") if gpas else None
            expected.append((month.start_time.date(), level, len(values), mean))
    got = students.month_end_level_report(spark, base)
    assert got.columns == ["month", "performance_level", "students", "avg_gpa"]
    assert same_rows([tuple(r) for r in got.collect()], expected) is None


@FOLDERS
def test_support_list_equals_python(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows, labels = survey_rows(spark, base, "campus_code")
    campuses = {}
    for r in latest(rows, ["t", "ingested_at", "gpa", "previous_gpa", "campus_code"]):
        if None not in (r["campus_code"], r["gpa"], r["previous_gpa"]):
            change = rounded(Decimal(repr(r["gpa"])) - Decimal(repr(r["previous_gpa"])), "0.001")
            if change < 0:
                campuses.setdefault(labels[r["campus_code"]], []).append(
                    (change, r["response_id"], r["gpa"], r["previous_gpa"]))
    expected = [(campus, place, student, gpa, before, change) for campus, fallen in campuses.items()
                for place, (change, student, gpa, before) in enumerate(sorted(fallen)[:20], 1)]
    got = students.campus_support_list(spark, base)
    assert same_rows([tuple(r) for r in got.collect()], expected) is None


def test_reports_of_no_rows(spark, data_root):
    none = survey.read_survey(spark, f"{data_root}/odd").where("false")
    assert students.level_report_by_month(none).count() == students.support_list(none).count() == 0


def test_silver_runs_are_recorded(spark, data_root, tmp_path):
    raw = survey.read_survey(spark, f"{data_root}/odd")
    silver, target = str(tmp_path / "silver"), str(tmp_path / "runs")
    first = survey.run_figures(spark, raw, silver, target).collect()
    figures = {r.figure: r.value for r in first}
    assert figures["raw_rows"] == raw.count() == figures["duplicates_removed"] + figures["silver_rows"]
    assert figures["silver_rows"] == raw.distinct().count()
    rows = survey.silver_of(raw).rows.drop("_row_order")
    assert figures["silver_columns"] == len(rows.columns)
    # Only texts that are no dates have no value in silver; all else was filled.
    assert figures["dates_converted"] == 1 and figures["nulls_after_imputation"] == 0
    assert figures["silver_nulls"] == rows.where("submitted_at IS NULL").count() > 0
    second = survey.run_figures(spark, raw.limit(0), silver, target).collect()
    assert {r.figure: r.value for r in second}["raw_rows"] == 0
    stored = {(r.run_id, r.figure, r.value) for r in read_runs(spark, target).select(
        F.col("run_id").cast("string"), "figure", "value").collect()}
    assert stored == {tuple(r) for r in first + second}


def test_catalog_tables_hold_the_star(spark, data_root):
    base = f"{data_root}/odd"
    dictionary = gold.publish_gold_catalog(spark, base).collect()
    assert gold.publish_gold_catalog(spark, base).collect() == dictionary
    names = {t.name for t in spark.catalog.listTables()}
    for name, given in gold.read_star(spark, base).items():
        table = spark.sql(f"SELECT * FROM {name}")
        assert table.dtypes == given.dtypes
        assert same_rows([tuple(r) for r in table.collect()], [tuple(r) for r in given.collect()]) is None
        described = [(r.column_name, r.data_type) for r in dictionary if r.table_name == name]
        assert described == given.dtypes
        assert {n for n in names if n.startswith(name)} == {name}
    nulls = {(r.table_name, r.column_name): r.null_count for r in dictionary}
    assert nulls[gold.FACT, "gpa"] == spark.table(gold.FACT).where("gpa IS NULL OR isnan(gpa)").count()


def test_joins_of_catalog_tables_move_no_rows(spark, data_root):
    gold.publish_gold_catalog(spark, f"{data_root}/odd")
    fact, dimension = spark.table(gold.FACT).hint("merge"), spark.table("dim_student")
    plan = fact.join(dimension, "student_id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_failed_publication_keeps_earlier_tables(spark, tmp_path):
    publish_tables(spark, {"kept_a": spark.range(3), "kept_b": spark.range(4)}, {"kept_a": "id"},
                   str(tmp_path))
    broken = spark.range(9).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_tables(spark, {"kept_a": spark.range(8), "kept_b": broken}, {}, str(tmp_path))
    assert (spark.table("kept_a").count(), spark.table("kept_b").count()) == (3, 4)
    assert {t.name for t in spark.catalog.listTables() if t.name.startswith("kept_")} == {"kept_a", "kept_b"}
