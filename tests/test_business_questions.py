"""The five business questions over the star, answered again with pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from layerwise.plans import gold


@pytest.fixture(params=["sf0.01", "odd"])
def star(request, data_root):
    read = lambda name: pd.read_parquet(f"{data_root}/{request.param}/{name}.parquet")
    return f"{data_root}/{request.param}", read


def check(spark_rows: list, frame: pd.DataFrame, keys: list[str], means: dict[str, str],
          count: str | None) -> None:
    """Means are rounded to two decimals, so they lie within half a hundredth of pandas' means."""
    norm = lambda k: tuple(None if pd.isna(x) else x for x in (k if isinstance(k, tuple) else (k,)))
    expected = {norm(k): g for k, g in frame.groupby(keys, dropna=False)}
    got = {tuple(r[k] for k in keys): r for r in spark_rows}
    assert got.keys() == expected.keys()
    for key, group in expected.items():
        if count:
            assert got[key][count] == len(group)
        for name, column in means.items():
            mean = group[column].astype("float64").mean()
            if np.isnan(mean):
                assert got[key][name] is None
            else:
                assert abs(got[key][name] - mean) <= 0.005 + 1e-9


def test_gpa_by_level(spark, star):
    base, read = star
    rows = read("fact_student_performance").merge(read("dim_performance"), on="performance_id")
    check(gold.avg_gpa_by_performance(spark, base).collect(), rows, ["performance_level"],
          {"avg_gpa": "gpa", "avg_final_score": "final_score", "avg_midterm_score": "midterm_score"},
          "total_students")


def test_lifestyle_by_level(spark, star):
    base, read = star
    rows = (read("fact_student_performance").merge(read("dim_performance"), on="performance_id")
            .merge(read("dim_lifestyle"), on="lifestyle_id"))
    names = ["stress", "sleep_hours", "screen_time", "social_media_hours", "motivation"]
    check(gold.lifestyle_by_performance(spark, base).collect(), rows, ["performance_level"],
          {f"avg_{n}": n for n in names}, None)


def test_academic_habits_by_level(spark, star):
    base, read = star
    rows = (read("fact_student_performance").merge(read("dim_performance"), on="performance_id")
            .merge(read("dim_academic"), on="academic_id"))
    check(gold.academic_habits_by_performance(spark, base).collect(), rows, ["performance_level"],
          {"avg_study_hours": "study_hours", "avg_attendance": "attendance",
           "avg_assignment_completion": "assignment_completion",
           "avg_procrastination": "procrastination_score", "avg_backlogs": "backlogs"}, None)


def test_income_band_and_gpa(spark, star):
    base, read = star
    students = read("dim_student")
    low, high = students["family_income"].quantile([0.33, 0.66])
    income = students["family_income"]
    students["faixa_renda"] = np.where(income < low, "Baixa Renda",
                                       np.where(income < high, "Média Renda", "Alta Renda"))
    rows = read("fact_student_performance").merge(students, on="student_id")
    check(gold.income_band_vs_gpa(spark, base).collect(), rows,
          ["faixa_renda", "parental_education_level"],
          {"avg_gpa": "gpa", "avg_final_score": "final_score"}, "total_students")


def test_top_and_bottom_decile(spark, star):
    base, read = star
    rows = (read("fact_student_performance").merge(read("dim_academic"), on="academic_id")
            .merge(read("dim_lifestyle"), on="lifestyle_id")
            .sort_values(["gpa", "student_id", "fact_id"], na_position="last"))
    size, longer = divmod(len(rows), 10)
    bottom, top = rows.head(size + (longer > 0)), rows.tail(size)
    both = pd.concat([bottom.assign(grupo="Bottom 10%"), top.assign(grupo="Top 10%")])
    check(gold.top_vs_bottom_gpa_decile(spark, base).collect(), both, ["grupo"],
          {"avg_gpa": "gpa", "avg_study_hours": "study_hours", "avg_attendance": "attendance",
           "avg_procrastination": "procrastination_score", "avg_stress": "stress",
           "avg_sleep": "sleep_hours", "avg_motivation": "motivation"}, "alunos")
