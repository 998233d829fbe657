"""Drift, labels, anonymous publication, history and star growth against pandas versions and laws."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.operators.anonymity import suppress_small_groups
from layerwise.operators.drift import period_drift
from layerwise.operators.labels import label_spellings, with_labels
from layerwise.plans import gold, history, medallion, star_growth, survey
from layerwise.sources.tables import committed_versions
from tests.compare import same_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def timed(spark, base) -> pd.DataFrame:
    raw = survey.read_survey(spark, base)
    return raw.withColumn("t", parse_local_timestamp("submitted_at")).toPandas()


@FOLDERS
def test_monthly_drift_equals_pandas(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    rows = timed(spark, base)
    rows = rows[rows["t"].notna()]
    rows["month"] = rows["t"].dt.to_period("M").dt.start_time.dt.date
    expected = []
    for column in survey.SURVEY_NUMERIC:
        months = {m: g[column].astype(float) for m, g in rows.groupby("month")}
        first = np.sort(next(v.dropna() for _, v in sorted(months.items()) if v.notna().any()))
        for month, values in months.items():
            known = np.sort(values.dropna())
            at = np.concatenate([first, known])
            share = lambda x: np.searchsorted(x, at, side="right") / len(x)
            drift = float(np.abs(share(known) - share(first)).max()) if len(known) else None
            expected.append((column, month, len(known), float(values.isna().mean()), drift))
    got = survey.monthly_answer_drift(spark, base)
    assert got.columns == ["column_name", "month", "answers", "missing_share", "drift"]
    assert same_rows([tuple(r) for r in got.collect()], expected) is None


def test_drift_of_ties_and_missing_periods(spark):
    rows = [(1, None), (2, 5.0), (2, 5.0), (2, 7.0), (3, 5.0), (4, float("nan")), (5, 9.0), (5, 1.0)]
    got = {r.p: (r.answers, r.drift) for r in period_drift(
        spark.createDataFrame(rows, "p int, x double"), ["x"], "p").collect()}
    assert got[1] == got[4] == (0, None) and got[2] == (3, 0.0)
    assert got[3][1] == pytest.approx(1 / 3) and got[5][1] == 0.5


@FOLDERS
def test_labels_equal_pandas(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    raw = survey.read_survey(spark, base)
    rows, expected = raw.toPandas(), []
    for column in survey.LABELS:
        texts = rows[column].dropna()
        uses = texts.str.strip().value_counts()
        for text, n in texts.value_counts().items():
            same = [(-uses[s], s) for s in uses.index if s.lower() == text.strip().lower()]
            expected.append((column, text, n, min(same)[1]))
    spellings = label_spellings(raw, survey.LABELS)
    assert sorted(map(tuple, spellings.collect())) == sorted(expected)
    corrected = with_labels(raw, spellings, survey.LABELS)
    assert corrected.columns == raw.columns and corrected.count() == raw.count()
    again = label_spellings(corrected, survey.LABELS)
    assert again.where("raw_text <> label").count() == 0
    assert corrected.where("campus_code IS NULL").count() == rows["campus_code"].isna().sum()


def test_small_groups_are_masked_or_held_back(spark):
    rows = [("A", 1, f"p{i}") for i in range(5)] + [("B", 1, "q1"), ("B", 1, "q1"), ("C", 1, "q2")]
    rows += [("C", None, f"r{i}") for i in range(4)] + [("D", None, "r9"), (None, 2, "s"), (None, 2, "s")]
    df = spark.createDataFrame(rows, "campus string, level int, person string")
    got = suppress_small_groups(df, "campus", ["level"], "person", k=5).collect()
    assert sorted((r.campus, r.level, r.person) for r in got if r.level) == rows[:5]
    assert sorted((r.campus, r.person) for r in got if r.level is None) == [
        ("*", "r0"), ("*", "r1"), ("*", "r2"), ("*", "r3"), ("*", "r9")]


@FOLDERS
def test_published_groups_are_large_enough(spark, data_root, folder):
    raw = survey.read_survey(spark, f"{data_root}/{folder}")
    spellings = label_spellings(raw, survey.LABELS)
    rows = with_labels(raw.distinct(), spellings, survey.LABELS).toPandas()
    columns = ["campus_code", *survey.BACKGROUND]
    people = lambda df, by: df.groupby(by, dropna=False)["response_id"].transform("nunique")
    small = people(rows, columns) < 5
    masked = rows[small].assign(campus_code="*")
    expected = pd.concat([rows[~small], masked[people(masked, survey.BACKGROUND) >= 5]])
    got = survey.anonymous(raw)
    assert got.columns == [c for c in raw.columns if c not in survey.UNPUBLISHED]
    clean = lambda values: tuple(None if pd.isna(v) else v for v in values)
    assert same_rows([clean(r) for r in got.select(*columns, "gpa").collect()],
                     [clean(r) for r in expected[[*columns, "gpa"]].itertuples(index=False)]) is None


@FOLDERS
def test_history_in_any_order(spark, data_root, folder, tmp_path):
    raw = survey.read_survey(spark, f"{data_root}/{folder}").where("pmod(xxhash64(response_id), 3) = 0")
    whole = history.versions(raw)
    rows = timed(spark, f"{data_root}/{folder}")
    rows = rows[rows["response_id"].isin([r[0] for r in raw.select("response_id").distinct().collect()])]
    kept = rows.sort_values("ingested_at").drop_duplicates(["response_id", "t"], keep="last")
    kept = kept.sort_values(["response_id", "t"], na_position="first")
    kept["version"] = kept.groupby("response_id").cumcount() + 1
    kept["to"] = kept.groupby("response_id")["t"].shift(-1)
    time = lambda t: None if pd.isna(t) else t.to_pydatetime()
    expected = [(r.response_id, r.version, time(r.t), time(r.to)) for r in kept.itertuples()]
    periods = whole.select("response_id", "version", "valid_from", "valid_to")
    assert same_rows([tuple(r) for r in periods.collect()], expected) is None
    assert whole.where("is_current").count() == kept["response_id"].nunique()

    part = F.pmod(F.xxhash64(*raw.columns), F.lit(3))
    for i in (2, 0, 1, 0):  # batches in any order, one of them twice
        merged = history.merge_history(spark, raw.where(part == i), str(tmp_path / "history"))
    assert merged.columns == whole.columns
    assert merged.exceptAll(whole).count() == whole.exceptAll(merged).count() == 0
    then = history.as_of(merged, dt.datetime(2025, 4, 1))
    assert then.count() == then.select("response_id").distinct().count()


def test_star_grows_without_changing_rows(spark, data_root, tmp_path):
    base = gold.read_star(spark, f"{data_root}/sf0.001")
    silver = survey.survey_silver(spark, f"{data_root}/odd").rows
    silver = silver.withColumn("performance_level", F.when(F.col("gpa") > 1.5, "New")
                               .otherwise(F.col("performance_level")))
    target = str(tmp_path / "star")
    added = star_growth.extend_star(spark, base, silver, target, "first")
    n = silver.count()
    assert added.count() == n
    for key, table in (("fact_id", gold.FACT), ("student_id", "dim_student"),
                       ("lifestyle_id", "dim_lifestyle"), ("academic_id", "dim_academic")):
        last = base[table].agg(F.max(key)).first()[0]
        assert sorted(r[0] for r in added.select(key).collect()) == list(range(last + 1, last + n + 1))
    # A repeated batch adds nothing; the next one continues.
    assert star_growth.extend_star(spark, base, silver, target, "first").count() == n
    assert len(committed_versions(spark, target)) == 1
    star_growth.extend_star(spark, base, silver.limit(7), target, "second")
    grown = star_growth.grown_star(spark, base, target)
    assert grown[gold.FACT].count() == base[gold.FACT].count() + n + 7
    for name, table in base.items():
        assert table.exceptAll(grown[name]).count() == 0
    levels = [r.performance_level for r in grown["dim_performance"].collect()]
    assert len(levels) == len(set(levels)) and "New" in levels
    assert gold.orphan_facts(grown).count() == 0
    joined = added.join(grown["dim_performance"], "performance_id").groupBy("performance_level").count()
    assert sorted(map(tuple, joined.collect())) == sorted(
        map(tuple, silver.groupBy("performance_level").count().collect()))

    too_long = silver.limit(3).withColumn("performance_level", F.lit("x" * 21))
    with pytest.raises(survey.StarCheckFailed):
        star_growth.extend_star(spark, base, too_long, target, "third")
    assert len(committed_versions(spark, target)) == 2


def test_medallion_with_very_large_numbers(spark, data_root, tmp_path):
    # Made-up export lines: one number is far larger than any real answer.
    header = ["Response ID", "GPA", "Backlogs", "Submitted At", "Performance Level", *[
        c for c in survey.SURVEY_NUMERIC if c not in ("gpa", "backlogs")]]
    rest = ",".join("1.5" for _ in header[5:])
    rows = [f"r{i},{'1e30' if i == 3 else i / 10},{'1e30' if i == 4 else 1},2025-01-0{i + 1},Low,{rest}"
            for i in range(6)]
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate(
        [",".join(header), *rows], 1)], "file_name string, line_no bigint, line string")
    rules = spark.read.parquet(f"{data_root}/sf0.001/expectation_rules.parquet")
    counts = {r.table_name: r.row_count for r in medallion.run(
        spark, lines, rules, str(tmp_path / "run")).collect()}
    assert counts["survey_silver"] == counts["fact_student_performance"] == 6
    assert math.isfinite(counts["survey_raw"])
