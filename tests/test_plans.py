"""Physical plans: no Python UDF in the hot path, no whole-table single-partition exchange,
and scans that read only the columns a job needs."""

from __future__ import annotations

import pytest

from layerwise.plans import gold, survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [gold.avg_gpa_by_performance, gold.lifestyle_by_performance, gold.income_band_vs_gpa,
        gold.top_vs_bottom_gpa_decile, gold.gpa_deciles, gold.check_key_constraints,
        gold.check_orphan_facts, survey.validate_raw_survey, survey.quarantine_failing_rows,
        survey.campus_quality_rates, survey.late_submission_report, survey.numeric_summary,
        survey.correlation_matrix, survey.number_rows]


def _whole_rows_in_one_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not already reduced to one row per task (the
    partial result of a global aggregate) or to a bounded top-k."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        child = lines[i + 1] if i + 1 < len(lines) else ""
        reduced = ("keys=[]" in child and "Aggregate" in child) or "TakeOrdered" in child \
            or "LocalLimit" in child
        if not reduced:
            bad.append(line.strip() + " <- " + child.strip())
    return bad


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _whole_rows_in_one_partition(plan) == []


def test_scans_are_pruned(spark, data_root):
    plan = _plan(gold.avg_gpa_by_performance(spark, f"{data_root}/sf0.001"))
    fact_schema = [line for line in plan.splitlines() if "fact_student_performance" in line
                   and "ReadSchema" in line]
    assert fact_schema, plan
    assert all("student_id" not in line and "project_score" not in line for line in fact_schema)


def test_gold_lookup_is_broadcast(spark, data_root):
    plan = _plan(gold.avg_gpa_by_performance(spark, f"{data_root}/sf0.01"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
