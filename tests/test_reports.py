"""The published report, the chart bundle and ad hoc SQL agree with the jobs they combine."""

from __future__ import annotations

from layerwise.plans import gold, survey
from tests.compare import duck, same_rows


def test_adhoc_sql_runs_as_plain_sql(spark, data_root):
    base = f"{data_root}/sf0.01"
    got = [tuple(r) for r in gold.adhoc_sql_over_star(spark, base).collect()]
    assert same_rows(got, duck(gold.HOSTEL_LEVEL_SQL, base, list(gold.STAR_TABLES))) is None


def test_report_holds_every_answer(spark, data_root):
    base = f"{data_root}/sf0.01"
    report = gold.business_answers(spark, base)
    rows = {(r["question"], r["group_key"], r["metric"]): r["value"] for r in report.collect()}
    for r in gold.avg_gpa_by_performance(spark, base).collect():
        assert rows[("avg_gpa_by_performance", r["performance_level"], "avg_gpa")] == r["avg_gpa"]
        assert rows[("avg_gpa_by_performance", r["performance_level"], "total_students")] == \
            r["total_students"]
    for r in gold.top_vs_bottom_gpa_decile(spark, base).collect():
        assert rows[("top_vs_bottom_gpa_decile", r["grupo"], "alunos")] == r["alunos"]
    questions = {q for q, _, _ in rows}
    assert questions == {"avg_gpa_by_performance", "lifestyle_by_performance",
                         "academic_habits_by_performance", "income_band_vs_gpa",
                         "top_vs_bottom_gpa_decile"}


def test_chart_bundle_holds_every_chart(spark, data_root):
    base = f"{data_root}/sf0.001"
    bundle = survey.chart_data_bundle(spark, base)
    counts = {r["chart"]: r["count"] for r in bundle.groupBy("chart").count().collect()}
    levels = survey.performance_level_counts(spark, base).count()
    sample = min(3000, survey.silver_rows(spark, base).count())
    assert counts == {"gpa_histogram": 40, "performance_level_counts": levels,
                      "scatter_study_hours": sample, "scatter_stress": sample,
                      "correlation_matrix": 100}


def test_medallion_counts_match_the_layers(spark, data_root):
    from layerwise.plans import ingest, medallion
    from layerwise.sources import csv_lines
    base = f"{data_root}/sf0.001"
    got = {r["table_name"]: (r["layer"], r["row_count"])
           for r in medallion.run_medallion(spark, base).collect()}
    lines = ingest.read_lines(spark, base)
    raw = csv_lines.typed_rows(lines)
    silver = medallion.silver_from_landed(raw).rows
    n_raw, n_silver = raw.count(), silver.count()
    levels = silver.select("performance_level").distinct().count()
    assert got["survey_raw"] == ("raw", n_raw)
    assert got["survey_silver"] == ("silver", n_silver)
    for table in ("fact_student_performance", "dim_student", "dim_lifestyle", "dim_academic"):
        assert got[table] == ("gold", n_silver)
    assert got["dim_performance"] == ("gold", levels)
    assert "source_file" not in silver.columns and "_line_no" not in silver.columns
