"""Column helpers: names, timestamps, rounding, CSV field splitting."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerwise.functions.names import snake_case, snake_case_column, snake_case_names
from layerwise.functions.numbers import rounded_mean, safe_ratio
from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.sources.csv_lines import split_fields

HEADERS = {
    "Study Hours": "study_hours", "previousGPA": "previous_gpa", "GPAScore": "gpa_score",
    "a - b": "a_b", "a_ b": "a__b", "Caffeine (mg)": "caffeine_(mg)", "GPA": "gpa",
    "lateNightFrequency": "late_night_frequency", "Self-Discipline": "self_discipline",
    "  Padded  Name ": "padded_name", "Part-Time Hours": "part_time_hours",
}


def test_snake_case_examples():
    for raw, clean in HEADERS.items():
        assert snake_case(raw) == clean


def test_snake_case_column_agrees_with_python(spark):
    df = spark.createDataFrame([(k,) for k in HEADERS], "raw string")
    got = {r["raw"]: r["clean"] for r in df.select("raw", snake_case_column("raw").alias("clean")).collect()}
    assert got == HEADERS


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="aAbBzZ09 -_.()", max_size=20))
def test_snake_case_is_idempotent(name):
    once = snake_case(name)
    assert snake_case(once) == once


def test_colliding_headers_fail():
    try:
        snake_case_names(["Study Hours", "study-hours"])
    except ValueError as e:
        assert "Study Hours" in str(e) and "study-hours" in str(e)
    else:
        raise AssertionError("collision not detected")


TIMES = [
    ("2025-01-07T05:08:28Z", dt.datetime(2025, 1, 7, 5, 8, 28)),
    ("2025-01-07 05:08:28", dt.datetime(2025, 1, 7, 5, 8, 28)),
    ("2025-01-07 05:08", dt.datetime(2025, 1, 7, 5, 8)),
    ("2025-01-07", dt.datetime(2025, 1, 7)),
    ("2025-01-07 05:08:28.5+02:00", dt.datetime(2025, 1, 7, 5, 8, 28, 500000)),
    ("2025-13-01 00:00:00", None), ("2025-02-30", None), ("2025-01-01 24:00:00", None),
    ("2025-01-01 10:00:60", None), ("unknown", None), ("2024", None), ("", None),
    ("2025-01-07 05:08:28 ", None), ("2025-01-07\n", None),
]


def test_parse_local_timestamp(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_local_timestamp("t").alias("ts")).collect()}
    assert got == dict(TIMES)


def test_rounded_mean_is_exact_half_away(spark):
    df = spark.createDataFrame([("a", 1.005), ("b", 0.285), ("c", -0.125), ("d", None),
                                ("e", 2.675)], "k string, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounded_mean(F.col("v"), 2).alias("m")).collect()}
    assert got == {"a": 1.01, "b": 0.29, "c": -0.13, "d": None, "e": 2.68}


def test_rounded_mean_of_several_values(spark):
    # 0.1 + 0.2 + 0.3 + 0.405 = 1.005 over 4 → 0.25125 → 0.25; 1.015 / 1 → 1.02
    df = spark.createDataFrame([(1, 0.1), (1, 0.2), (1, 0.3), (1, 0.405), (2, 1.015)],
                               "k int, v double")
    got = {r["k"]: r["m"] for r in df.groupBy("k").agg(rounded_mean("v", 2).alias("m")).collect()}
    assert got == {1: 0.25, 2: 1.02}


def test_safe_ratio(spark):
    df = spark.createDataFrame([(1, 8), (0, 5), (3, 0), (1, 3)], "a long, b long")
    got = [r["r"] for r in df.select(safe_ratio(F.col("a"), F.col("b"), 4).alias("r")).collect()]
    assert got == [0.125, 0.0, None, 0.3333]


def test_split_fields(spark):
    # Made-up CSV lines for the splitter, with quoting edge cases.
    cases = {
        'a,,b': ["a", "", "b"], 'a,': ["a", ""], ',a': ["", "a"],
        'x,"q,""w""",z': ["x", 'q,"w"', "z"], '1,"",3': ["1", "", "3"],
        '"héllo 🙂",2': ["héllo 🙂", "2"],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["f"] for r in df.select("line", split_fields(F.col("line")).alias("f")).collect()}
    assert got == cases
