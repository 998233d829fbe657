"""The silver build and the star keys against a plain pandas version of the same cleaning."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerwise.plans import survey
from tests.compare import same_rows

DATE = re.compile(r"^\d{4}-\d{2}-\d{2}")


def pandas_silver(path: str) -> pd.DataFrame:
    raw = pd.read_parquet(path)
    raw = raw.sort_values(["ingested_at", "source_file", "response_id", "submitted_at"],
                          na_position="last", kind="stable")
    rows = raw.drop_duplicates()
    numeric = [c for c in rows.columns if pd.api.types.is_numeric_dtype(rows[c])
               and not pd.api.types.is_datetime64_any_dtype(rows[c])]
    text = [c for c in rows.columns if rows[c].dtype == object]
    for c in numeric:
        rows[c] = rows[c].astype("float64").fillna(rows[c].astype("float64").median())
    for c in text:
        rows[c] = rows[c].fillna("unknown")
    for c in text:
        head = rows[c].dropna().head(20)
        if len(head) and head.map(lambda v: bool(DATE.match(str(v)))).all():
            rows[c] = rows[c].map(_parse)
    return rows


def _plain(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return None
    return v.to_pydatetime() if isinstance(v, pd.Timestamp) else v


def _parse(text):
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
                     r"(?:Z|[+-]\d{2}(?::?\d{2})?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return pd.Timestamp(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                            int((frac or "0")[:6].ljust(6, "0"))).to_pydatetime()
    except ValueError:
        return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_equals_pandas(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = pandas_silver(f"{base}/survey_responses.parquet")
    actual = survey.silver_rows(spark, base)
    assert actual.columns == list(expected.columns)
    exp_rows = [tuple(_plain(v) for v in r) for r in expected.itertuples(index=False)]
    assert same_rows([tuple(r) for r in actual.collect()], exp_rows) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_star_keys_follow_silver_order(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected = pandas_silver(f"{base}/survey_responses.parquet").reset_index(drop=True)
    numbered = survey.number_rows(spark, base)
    got = [tuple(r) for r in numbered.collect()]
    exp = [(i + 1, r.response_id, r.source_file, _plain(r.submitted_at))
           for i, r in enumerate(expected.itertuples(index=False))]
    assert same_rows(got, exp) is None
    n = len(exp)
    assert numbered.agg(F.min("student_id"), F.max("student_id"),
                        F.countDistinct("student_id")).first() == (1, n, n)
    levels = survey.performance_lookup(spark, base).orderBy("performance_id").collect()
    first_seen = list(dict.fromkeys(expected["performance_level"]))
    assert [r["performance_level"] for r in levels] == first_seen
    # Rows tied on all four order keys may take their numbers in any order, so the fact is
    # compared through the row numbers it shares with number_rows.
    fact = survey.build_fact_table(spark, base)
    back = (fact.join(numbered, fact.fact_id == numbered.student_id)
            .join(survey.performance_lookup(spark, base), "performance_id")
            .select("response_id", "source_file", "submitted_at", "performance_level", "gpa"))
    exp_fact = [(r.response_id, r.source_file, _plain(r.submitted_at), r.performance_level, r.gpa)
                for r in expected.itertuples(index=False)]
    assert same_rows([tuple(r) for r in back.collect()], exp_fact) is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_silver_report(spark, data_root, folder, tmp_path):
    base = f"{data_root}/{folder}"
    raw = pd.read_parquet(f"{base}/survey_responses.parquet")
    expected = pandas_silver(f"{base}/survey_responses.parquet")
    written, report = survey.write_silver(spark, survey.read_survey(spark, base), str(tmp_path))
    assert report["duplicates_removed"] == len(raw) - len(expected)
    assert report["nulls_left"] == int(expected.isna().sum().sum())
    assert written.count() == len(expected)
