"""The star made from survey rows: what numbering moves, odd rows, and the check of its keys."""

from __future__ import annotations

import datetime as dt

import pytest

from layerwise.operators import ordering, star
from layerwise.operators.cleaning import ORDER_COL
from layerwise.plans import gold, survey

NUMBERS = survey.STAR_COLUMNS
SCHEMA = ("response_id string, campus_code string, submitted_at string, performance_level string, "
          "notes string, source_file string, ingested_at timestamp, "
          + ", ".join(f"{c} double" for c in NUMBERS))


def answers(spark, rows):
    """Made-up survey rows from (response_id, submitted_at, performance_level, gpa)."""
    at = dt.datetime(2024, 5, 1)
    return spark.createDataFrame(
        [(key, "C1", sent, level, None, "a.csv", at,
          *[gpa if c == "gpa" else None if c == "stress" else 2.5 for c in NUMBERS])
         for key, sent, level, gpa in rows], SCHEMA)


@pytest.fixture
def numbered_columns(monkeypatch):
    """The columns of every frame of silver rows that gets numbered."""
    seen, number = [], ordering.number_rows
    monkeypatch.setattr(ordering, "number_rows",
                        lambda df, *args: seen.append(df.columns) or number(df, *args))
    return seen


ODD = [("r2", "2024-04-02", "Low", 1.0), ("r1", None, None, 3.0), ("r1", "2024-04-01", "High", None),
       ("r2", "2024-04-02", "Low", 1.0), (None, "2024-04-03", "", 2.0)]


def test_star_of_odd_rows(spark):
    tables = survey.model_star(survey.silver_of(answers(spark, ODD)).rows)
    levels = {r["performance_id"]: r["performance_level"] for r in tables["dim_performance"].collect()}
    assert levels == {1: "", 2: "High", 3: "unknown", 4: "Low"}
    fact = tables[gold.FACT].orderBy("fact_id").collect()
    assert [(*r[:5], r["gpa"], r["financial_stress"]) for r in fact] == [
        (1, 1, 1, 1, 1, 2.0, 2.5), (2, 2, 2, 2, 2, 2.0, 2.5), (3, 3, 3, 3, 3, 3.0, 2.5),
        (4, 4, 4, 4, 4, 1.0, 2.5)]
    lifestyle = tables["dim_lifestyle"].orderBy("lifestyle_id").collect()
    assert [(r["lifestyle_id"], r["stress"], r["anxiety"]) for r in lifestyle] == [
        (n, None, 2.5) for n in (1, 2, 3, 4)]


def test_star_of_no_rows(spark):
    tables = survey.model_star(survey.silver_of(answers(spark, [])).rows)
    assert [table.count() for table in tables.values()] == [0] * 5


def test_numbering_moves_only_columns_of_the_star(spark, numbered_columns):
    survey.model_star(survey.silver_of(answers(spark, ODD)).rows)
    assert numbered_columns == [[ORDER_COL, "performance_level", *survey.STAR_COLUMNS]]


def test_performance_keys_number_only_levels(spark, tmp_path, numbered_columns):
    answers(spark, ODD).write.parquet(f"{tmp_path}/survey_responses.parquet")
    keys = survey.resolve_performance_key(spark, str(tmp_path))
    assert sorted(map(tuple, keys.collect())) == [(1, 1), (2, 2), (3, 3), (4, 4)]
    assert numbered_columns == [[ORDER_COL, "performance_level"]]


def test_fact_table_numbers_only_measures(spark, tmp_path, numbered_columns):
    answers(spark, ODD).write.parquet(f"{tmp_path}/survey_responses.parquet")
    fact = survey.build_fact_table(spark, str(tmp_path))
    assert fact.columns == [*gold.FACT_KEYS, *gold.FACT_MEASURES]
    assert sorted((r["fact_id"], r["performance_id"], r["gpa"]) for r in fact.collect()) == [
        (1, 1, 2.0), (2, 2, 2.0), (3, 3, 3.0), (4, 4, 1.0)]
    assert [sorted(c) for c in numbered_columns] == [
        sorted([ORDER_COL, "performance_level", *gold.FACT_MEASURES])]


def orphans(fact, dimension, *unique):
    return star.orphan_rows(fact, "fact_id", [("student_id", dimension, "student_id")], unique)


@pytest.mark.parametrize("keys, missing", [
    ([3, 4, 5], [1, 2, 5]), ([3, 5], [1, 2, 4, 5]), ([5, 3, None, 4], [1, 2, 5]),
    ([], [1, 2, 3, 4, 5]), ([None], [1, 2, 3, 4, 5])])
def test_orphans_are_the_same_where_keys_are_known_to_be_unique(spark, keys, missing):
    fact = spark.createDataFrame([(1, None), (2, 2), (3, 3), (4, 4), (5, 6)],
                                 "fact_id long, student_id long")
    dimension = spark.createDataFrame([(k,) for k in keys], "student_id long")
    for found in (orphans(fact, dimension), orphans(fact, dimension, "student_id")):
        assert sorted(map(tuple, found.collect())) == [(n, ["student_id"]) for n in missing]


def test_fractional_keys_are_looked_up(spark):
    fact = spark.createDataFrame([(1, 1.5), (2, 2.0)], "fact_id long, student_id double")
    whole = spark.createDataFrame([(1,), (2,), (3,)], "student_id long")
    broken = spark.createDataFrame([(1.0,), (1.5,), (3.0,)], "student_id double")
    assert [r["fact_id"] for r in orphans(fact, whole, "student_id").collect()] == [1]
    assert [r["fact_id"] for r in orphans(fact, broken, "student_id").collect()] == [2]


def test_unbroken_unique_keys_need_no_join(spark):
    fact = spark.range(5).selectExpr("id AS fact_id", "id AS student_id")
    found = orphans(fact, spark.range(5).toDF("student_id"), "student_id")
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() == 0


def test_loading_checks_row_keys_without_joins(spark, tmp_path, monkeypatch):
    plans, check = [], survey.orphan_facts

    def planned(*args):
        found = check(*args)
        plans.append(found._jdf.queryExecution().optimizedPlan().toString())
        return found

    monkeypatch.setattr(survey, "orphan_facts", planned)
    survey.load_star(spark, survey.silver_of(answers(spark, ODD)).rows, str(tmp_path / "gold"))
    assert [plan.count("Join LeftAnti") for plan in plans] == [1]  # the performance levels
