"""Silver profiles and chart data against pandas over the brute-force silver rows."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from layerwise.plans import survey
from tests.test_silver_bruteforce import pandas_silver


def half_away(x: float, places: int) -> float:
    return float(Decimal(repr(float(x))).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def exact_mean(values: pd.Series, places: int) -> float | None:
    vals = [Decimal(repr(float(v))) for v in values.dropna()]
    if not vals:
        return None
    return float((sum(vals) / len(vals)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def silver(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, pandas_silver(f"{base}/survey_responses.parquet")


def test_numeric_summary(spark, silver):
    base, pdf = silver
    got = {r["column_name"]: r for r in survey.numeric_summary(spark, base).collect()}
    numeric = [c for c in pdf.columns if pdf[c].dtype == "float64"]
    assert sorted(got) == sorted(numeric)
    for c in numeric:
        v = pdf[c].dropna()
        assert got[c]["mean"] == exact_mean(v, 4), c
        assert got[c]["min"] == half_away(v.min(), 4) and got[c]["max"] == half_away(v.max(), 4)
        assert abs(got[c]["stddev"] - half_away(v.std(ddof=1), 4)) <= 1e-4, c


def test_null_counts(spark, silver):
    base, pdf = silver
    got = {r["column_name"]: r["null_count"] for r in survey.null_counts(spark, base).collect()}
    expected = {c: int(pdf[c].isna().sum()) for c in pdf.columns if pdf[c].isna().any()}
    assert got == expected


def test_histogram(spark, silver):
    base, pdf = silver
    rows = sorted(survey.gpa_histogram(spark, base).collect(), key=lambda r: r["bin"])
    gpa = pdf["gpa"].dropna().to_numpy()
    lo, hi = gpa.min(), gpa.max()
    width = (hi - lo) / 40
    starts = [lo + i * width for i in range(40)]
    expected = [0] * 40
    for v in gpa:
        b = max(i for i in range(40) if starts[i] <= v)
        expected[b] += 1
    assert [r["count"] for r in rows] == expected
    assert sum(expected) == len(gpa)
    assert abs(rows[0]["mean_gpa"] - gpa.mean()) < 1e-12


def test_correlations(spark, silver):
    base, pdf = silver
    got = {(r["col_a"], r["col_b"]): r["r"] for r in survey.correlation_matrix(spark, base).collect()}
    expected = pdf[survey.CORRELATION_FEATURES].astype("float64").corr(min_periods=2)
    for a in survey.CORRELATION_FEATURES:
        for b in survey.CORRELATION_FEATURES:
            e = expected.loc[a, b]
            if np.isnan(e):
                assert got[(a, b)] is None
            else:
                assert abs(got[(a, b)] - e) < 1e-9, (a, b)


def test_campus_mix(spark, silver):
    base, pdf = silver
    got = {(r["campus_code"], r["performance_level"]): r
           for r in survey.campus_performance_mix(spark, base).collect()}
    per_campus = pdf.groupby("campus_code").size()
    for (campus, level), group in pdf.groupby(["campus_code", "performance_level"]):
        r = got[(campus, level)]
        assert r["students"] == len(group)
        assert r["avg_gpa"] == exact_mean(group["gpa"], 2)
        assert r["share"] == float((Decimal(len(group)) / Decimal(int(per_campus[campus])))
                                   .quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
    assert len(got) == pdf.groupby(["campus_code", "performance_level"]).ngroups


def test_sample_and_scatter(spark, silver):
    base, pdf = silver
    sample = survey.sample_students(spark, base)
    n = min(3000, len(pdf))
    rows = sample.collect()
    assert len(rows) == n
    ids = pd.Series([r["response_id"] for r in rows]).value_counts()
    available = pdf["response_id"].value_counts()
    assert all(ids[k] <= available[k] for k in ids.index)
    again = {tuple(r) for r in survey.sample_students(spark, base).collect()}
    assert again == {tuple(r) for r in rows}
    points = survey.scatter_series(spark, base).collect()
    assert len(points) == 2 * n
    colors = {"Low": "#C44E52", "Medium": "#DD8452", "High": "#55A868"}
    assert all(p["color"] == colors.get(p["series"], "gray") for p in points)
