"""Approximations within their error bounds, models against plain numpy, rule failures against a
row-by-row check."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerwise.operators import models, quality
from layerwise.plans import estimates, survey

RAW_ROW_RULES = [(7, "not_null", "gpa", None, None), (8, "not_null", "study_hours", None, None),
                 (9, "not_null", "performance_level", None, None),
                 (10, "not_null", "attendance", None, None),
                 (11, "values_between", "gpa", 0.0, 4.0), (12, "values_between", "attendance", 0.0, 100.0),
                 (13, "values_between", "sleep_hours", 0.0, 24.0),
                 (14, "values_between", "study_hours", 0.0, None)]


def _row_rules(rules: pd.DataFrame) -> list[tuple]:
    out = []
    for r in rules.sort_values("rule_no").itertuples(index=False):
        if r.suite_name != "survey_raw_suite" or r.rule_type not in ("not_null", "values_between"):
            continue
        bound = lambda v: None if v is None or np.isnan(v) else float(v)
        out.append((int(r.rule_no), r.rule_type, r.column_name, bound(r.min_value), bound(r.max_value)))
    return out


def _row_failures(pdf: pd.DataFrame, row_rules: list[tuple]) -> list[list[int]]:
    out = []
    for _, row in pdf.iterrows():
        failed = []
        for no, kind, col, lo, hi in row_rules:
            if col not in pdf.columns:
                continue
            v = row[col]
            missing = v is None or (isinstance(v, float) and np.isnan(v))
            if kind == "not_null" and missing:
                failed.append(no)
            if kind == "values_between" and not missing and \
                    ((lo is not None and v < lo) or (hi is not None and v > hi)):
                failed.append(no)
        out.append(sorted(set(failed)))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_campus_rates_match_row_by_row(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rules = quality.load_rules(spark.read.parquet(f"{base}/expectation_rules.parquet"), "survey_raw_suite")
    row_rules = _row_rules(pd.read_parquet(f"{base}/expectation_rules.parquet"))
    assert [(r.rule_no, r.rule_type, r.column_name, r.min_value, r.max_value)
            for r in rules if r.rule_type in quality.ROW_RULES] == row_rules
    if folder == "sf0.01":
        assert row_rules == RAW_ROW_RULES
    pdf = pd.read_parquet(f"{base}/survey_responses.parquet")
    failures = _row_failures(pdf, row_rules)
    expected = sorted((r, s, t, tuple(f)) for (r, s, t), f in
                      zip(pdf[["response_id", "source_file", "submitted_at"]].itertuples(index=False, name=None),
                          failures) if f)
    got = sorted((r["response_id"], r["source_file"], r["submitted_at"], tuple(r["failed_rules"]))
                 for r in survey.quarantine_failing_rows(spark, base).collect())
    assert got == expected
    pdf["_fail"] = [bool(f) for f in failures]
    rates = pdf.groupby(pdf["campus_code"].fillna("\0null"), dropna=False)["_fail"].agg(["count", "sum"])
    got_rates = {(r["campus_code"] if r["campus_code"] is not None else "\0null"): (r["rows"], r["failing_rows"])
                 for r in survey.campus_quality_rates(spark, base).collect()}
    assert got_rates == {k: (int(v["count"]), int(v["sum"])) for k, v in rates.iterrows()}


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    y = 1.5 + x @ np.array([0.5, -2.0, 0.25]) + rng.normal(scale=0.1, size=300)
    rows = [tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)] + [(None, 1.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, y double")
    got = {r["term"]: r for r in models.least_squares(df, "y", ["a", "b", "c"]).collect()}
    design = np.column_stack([np.ones(300), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    for term, b in zip(["intercept", "a", "b", "c"], beta):
        assert abs(got[term]["coefficient"] - b) < 1e-8
    resid = y - design @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert abs(got["a"]["r_squared"] - r2) < 1e-9


def test_least_squares_singular_gives_no_rows(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 5.0), (3.0, 6.0, 7.0)],
                               "a double, b double, y double")
    assert models.least_squares(df, "y", ["a", "b"]).count() == 0


def test_classifier_beats_majority_on_held_out_rows(spark, data_root):
    silver = survey.silver_rows(spark, f"{data_root}/sf0.01")
    labelled = silver.withColumn("_level", models.canonical_level("performance_level")) \
        .where(F.col("_level").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=5)
    model = models.train_level_classifier(train, "performance_level", estimates.CLASSIFIER_FEATURES)
    scored = models.score_levels(model, test, estimates.CLASSIFIER_FEATURES, ["_level"])
    accuracy = scored.agg(F.avg((F.col("_level") == F.col("predicted_level")).cast("double"))).first()[0]
    majority = test.groupBy("_level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.1, (accuracy, majority)


def test_clusters_cover_every_row(spark, data_root):
    base = f"{data_root}/sf0.001"
    out = estimates.habit_clusters(spark, base)
    n = survey.silver_rows(spark, base).count()
    assert out.count() == n
    assert out.select("cluster").distinct().count() == estimates.CLUSTERS


def _rank_ok(values: np.ndarray, v: float, p: float, eps: float = 0.001) -> bool:
    n = len(values)
    return (values < v).sum() <= p * n + eps * n and (values <= v).sum() >= p * n - eps * n


def test_approximations_within_bounds(spark, data_root):
    base = f"{data_root}/sf0.1"
    incomes = pd.read_parquet(f"{base}/dim_student.parquet")["family_income"].dropna().to_numpy()
    row = estimates.approx_income_percentiles(spark, base).first()
    assert _rank_ok(incomes, row["p33"], 0.33) and _rank_ok(incomes, row["p66"], 0.66)
    gpas = pd.read_parquet(f"{base}/fact_student_performance.parquet")["gpa"].dropna().to_numpy()
    cuts = estimates.approx_gpa_decile_cuts(spark, base).orderBy("k").collect()
    assert [r["k"] for r in cuts] == list(range(1, 10))
    assert all(_rank_ok(gpas, r["gpa_cut"], r["k"] / 10) for r in cuts)
    raw = pd.read_parquet(f"{base}/survey_responses.parquet")
    exact = raw.groupby(raw["campus_code"].fillna("\0null"))["response_id"].nunique()
    approx = {(r["campus_code"] if r["campus_code"] is not None else "\0null"): r
              for r in estimates.approx_distinct_respondents(spark, base).collect()}
    within = sum(abs(approx[k]["approx_responses"] - v) <= 0.02 * v for k, v in exact.items())
    assert within >= 0.95 * len(exact)
    assert all(r["approx_responses"] <= r["rows"] for r in approx.values())
    heavy = {r["campus_code"] for r in estimates.approx_heavy_campuses(spark, base).collect()}
    counts = raw["campus_code"].value_counts()
    assert set(counts[counts >= 0.05 * len(raw)].index) <= heavy
    assert all(counts[c] >= 0.04 * len(raw) for c in heavy)
