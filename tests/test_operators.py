"""Operators on small frames built here, including odd rows: NULL, NaN, ties and repeats."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from layerwise.operators import cleaning, profiling, quality, star
from layerwise.operators.analytics import band, grouped_means
from layerwise.operators import quantiles
from layerwise.operators.ordering import number_and_tile, number_rows


def test_drop_duplicates_treats_nulls_and_nan_as_equal(spark):
    df = spark.createDataFrame([(1, None, float("nan")), (1, None, float("nan")), (2, "x", 1.0)],
                               "a int, b string, c double")
    report = cleaning.duplicate_report(df, None).first()
    assert (report["input_rows"], report["output_rows"], report["removed"]) == (3, 2, 1)
    assert cleaning.drop_duplicate_rows(df, None).count() == 2


def test_drop_duplicates_keeps_first_order(spark):
    df = spark.createDataFrame([(1, "a", 5), (1, "a", 2), (2, "b", 9)], "a int, b string, _row_order int")
    rows = sorted(tuple(r) for r in cleaning.drop_duplicate_rows(df, "_row_order").collect())
    assert rows == [(1, "a", 2), (2, "b", 9)]


def test_medians_of_integers_and_nan(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (None, float("nan"))], "i long, d double")
    got = {r["column_name"]: (r["median"], r["filled"])
           for r in cleaning.median_table(df, None, None).collect()}
    assert got == {"i": (1.5, 1), "d": (1.5, 1)}


def test_all_null_column_median_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    got = cleaning.median_table(df, None, None).collect()
    assert [(r["column_name"], r["median"], r["filled"]) for r in got] == [("x", None, 2)]


@pytest.mark.parametrize("sort_rows", [quantiles.SORT_ROWS, 3])
def test_quantiles_equal_numpy(spark, monkeypatch, sort_rows):
    monkeypatch.setattr(quantiles, "SORT_ROWS", sort_rows)
    rnd = random.Random(3)
    rows = [(rnd.choice([None, float("nan")] + [rnd.randint(0, 40) / 4 for _ in range(8)]),
             float(rnd.randint(-5, 5))) for _ in range(500)]
    df = spark.createDataFrame(rows, "a double, b double").repartition(7)
    probs = [0.0, 0.1, 0.33, 0.5, 0.66, 1.0]
    got = {(r["column_name"], r["p"]): r for r in
           quantiles.exact_quantiles(df, ["a", "b"], probs).collect()}
    for i, name in enumerate("ab"):
        values = np.array([r[i] for r in rows if r[i] is not None and not math.isnan(r[i])])
        for p in probs:
            r = got[name, p]
            assert math.isclose(r["value"], np.quantile(values, p), rel_tol=1e-12), (name, p)
            assert (r["n"], r["rows"]) == (len(values), 500)


def test_quantiles_of_many_values(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SORT_ROWS", 20)
    values = np.random.default_rng(1).lognormal(sigma=4, size=60_000)
    values[:25_000] = 1.0  # a tie that holds much of the table
    values[:3] = math.inf
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(5)
    probs = [0.001, 0.33, 0.5, 0.66, 0.98765]
    for r in quantiles.exact_quantiles(df, ["x"], probs).collect():
        assert math.isclose(r["value"], np.quantile(values, r["p"]), rel_tol=1e-12)


def test_quantiles_of_incomplete_columns_only(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, None, None)], "a long, b double, c double")
    got = quantiles.exact_quantiles(df, ["a", "b", "c"], [0.5], incomplete_only=True).collect()
    assert [tuple(r) for r in got] == [("b", 0.5, 1.0, 1, 2), ("c", 0.5, None, 0, 2)]
    assert quantiles.exact_quantiles(df.where("false"), ["a"], [0.5]).first()["value"] is None


def test_means_and_profiles_of_very_large_numbers(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 3e30), ("b", math.inf), ("b", 1.0), ("c", 1.005),
                                ("c", None)], "k string, x double")
    means = {r["k"]: r["m"] for r in grouped_means(df, ["k"], {"m": "x"}).collect()}
    assert means == {"a": 2e30, "b": math.inf, "c": 1.01}
    big = profiling.numeric_summary(df.where("k = 'a'")).first()
    assert (big["mean"], big["min"], big["max"]) == (2e30, 1e30, 3e30)
    assert math.isclose(big["stddev"], 2 ** 0.5 * 1e30)
    endless = profiling.numeric_summary(df.where("k = 'b'")).first()
    assert (endless["mean"], endless["stddev"], endless["max"]) == (math.inf, None, math.inf)


def test_clean_rows_keeps_rows_made_equal_by_filling(spark):
    df = spark.createDataFrame([(1, None, 1), (1, "unknown", 2)], "a long, s string, _row_order int")
    result = cleaning.clean_rows(df)
    rows = [tuple(r) for r in result.rows.drop("_row_order").collect()]
    assert rows == [(1.0, "unknown"), (1.0, "unknown")]


def test_dates_detected_and_invalid_becomes_null(spark):
    df = spark.createDataFrame([("2024-01-05", 1), ("2024-13-45", 2)], "d string, _row_order int")
    result = cleaning.clean_rows(df)
    assert result.date_columns == ["d"]
    got = [r["d"] for r in result.rows.orderBy("_row_order").collect()]
    assert got[0].year == 2024 and got[1] is None


def test_null_among_first_values_blocks_dates(spark):
    rows = [(None if i == 3 else "2024-01-0%d" % (i % 9 + 1), i) for i in range(30)]
    df = spark.createDataFrame(rows, "d string, _row_order int")
    result = cleaning.clean_rows(df)
    assert result.date_columns == []
    flags = cleaning.date_column_flags(df, ["d"], sample=20).collect()
    assert (flags[0]["is_date"], flags[0]["checked"]) == (True, 20)


def _rule(no, kind, col=None, lo=None, hi=None):
    return quality.Rule("s", no, kind, col, lo, hi, "critical")


def test_values_between_counts_and_missing_column(spark):
    df = spark.createDataFrame([(0.0,), (4.0,), (4.01,), (None,)], "x double")
    rules = [_rule(1, "values_between", "x", 0, 4), _rule(2, "values_between", "nope", 0, 1),
             _rule(3, "not_null", "x"), _rule(4, "row_count_between", None, 1, None),
             _rule(5, "column_exists", "x"), _rule(6, "column_count_between", None, 2, 5)]
    got = {r["rule_no"]: r for r in quality.evaluate(df, rules).collect()}
    assert (got[1]["success"], got[1]["unexpected_count"], got[1]["nonnull_count"]) == (False, 1, 3)
    assert math.isclose(got[1]["unexpected_percent"], 100 / 3)
    assert (got[2]["success"], got[2]["unexpected_count"]) == (False, None)
    assert (got[3]["success"], got[3]["unexpected_count"], got[3]["element_count"]) == (False, 1, 4)
    assert got[4]["success"] and got[5]["success"] and not got[6]["success"]


def test_empty_table_passes_column_rules(spark):
    df = spark.createDataFrame([], "x double")
    rules = [_rule(1, "not_null", "x"), _rule(2, "values_between", "x", 0, 1),
             _rule(3, "row_count_between", None, 1, None)]
    got = {r["rule_no"]: r["success"] for r in quality.evaluate(df, rules).collect()}
    assert got == {1: True, 2: True, 3: False}


def test_numeric_summary_single_row(spark):
    df = spark.createDataFrame([(2.5,)], "x double")
    row = profiling.numeric_summary(df).first()
    assert (row["mean"], row["stddev"], row["min"], row["max"]) == (2.5, None, 2.5, 2.5)


def test_histogram_edges_and_empty_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (4.0,)], "x double")
    got = [r["count"] for r in profiling.histogram(df, "x", 4).orderBy("bin").collect()]
    assert got == [1, 1, 0, 1]
    constant = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = profiling.histogram(constant, "x", 4).orderBy("bin").collect()
    assert rows[0]["bin_start"] == 2.5 and rows[-1]["bin_end"] == 3.5
    assert sum(r["count"] for r in rows) == 2
    assert profiling.histogram(spark.createDataFrame([(None,)], "x double"), "x", 4).count() == 0


def test_sample_takes_all_rows_when_few(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(10)], "id int, v double")
    assert profiling.sample_rows(df, 3000, 42, ["id"]).count() == 10
    a = {r["id"] for r in profiling.sample_rows(df.repartition(3), 4, 42, ["id"]).collect()}
    b = {r["id"] for r in profiling.sample_rows(df.coalesce(1), 4, 42, ["id"]).collect()}
    assert a == b and len(a) == 4


def test_correlation_pairs_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, None, 7.0), (4.0, 3.0, 7.0),
                                (None, 9.0, 7.0), (5.0, 8.0, 7.0)], "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["r"]
           for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert round(got[("a", "b")], 3) == 0.866 and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert len(got) == 9


def test_lookup_dimension_first_appearance(spark):
    df = spark.createDataFrame([("Low", 1), ("unknown", 2), ("Low", 3), ("High", 4)],
                               "level string, _row_order int")
    got = {r["level"]: r["id"] for r in star.lookup_dimension(df, "level", "id", "_row_order").collect()}
    assert got == {"Low": 1, "unknown": 2, "High": 3}


def test_bands_cut_upwards_and_null_last(spark):
    df = spark.createDataFrame([(32.0,), (33.0,), (66.0,), (None,)], "x double")
    labels = ["low", "mid", "high"]
    got = [r["b"] for r in df.select(band(F.col("x"), [F.lit(33.0), F.lit(66.0)], labels)
                                     .alias("b")).collect()]
    assert got == ["low", "mid", "high", "high"]


def test_tiles_match_ntile(spark):
    for n in (1, 9, 10, 23, 61):
        df = spark.createDataFrame([(i, float(i % 7)) for i in range(n)], "id int, v double")
        ours = number_and_tile(df.repartition(4), [F.col("v"), F.col("id")], 10, "r", "t")
        ref = df.select("id", F.ntile(10).over(Window.orderBy("v", "id")).alias("t"))
        assert sorted((r["id"], r["t"]) for r in ours.collect()) == \
            sorted((r["id"], r["t"]) for r in ref.collect())
    sizes = number_and_tile(spark.range(23), [F.col("id")], 10, "r", "t").groupBy("t").count()
    assert [r["count"] for r in sizes.orderBy("t").collect()] == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_number_rows_is_gap_free_and_partition_independent(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), rnd.random()) for _ in range(400)]
    df = spark.createDataFrame(rows, "k int, v double")
    order = [F.col("k"), F.col("v")]
    a = number_rows(df.repartition(9), order, "n", num_partitions=6)
    b = number_rows(df.coalesce(1), order, "n", num_partitions=3)
    ref = df.select("k", "v", F.row_number().over(Window.orderBy("k", "v")).alias("n"))
    as_set = lambda d: sorted((r["k"], r["v"], r["n"]) for r in d.collect())
    assert as_set(a) == as_set(ref) == as_set(b)


def test_number_rows_with_broadcast_offsets(spark):
    df = spark.range(3000).select((F.col("id") * 7 % 3000).alias("v"))
    got = number_rows(df, [F.col("v")], "n", num_partitions=5)
    assert got.agg(F.min("n"), F.max("n"), F.countDistinct("n")).first() == (1, 3000, 3000)
    assert got.where(F.col("n") != F.col("v") + 1).count() == 0


def test_tile_sizes_law(spark):
    from layerwise.operators.ordering import tile_of_rank
    totals = list(range(1, 64)) + [99, 100, 101, 1234]
    pairs = spark.createDataFrame([(n,) for n in totals], "n long").select(
        "n", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("rank"))
    sizes = (pairs.select("n", tile_of_rank(F.col("rank"), F.col("n"), 10).alias("t"))
             .groupBy("n", "t").count().collect())
    by_total: dict[int, dict[int, int]] = {}
    for r in sizes:
        by_total.setdefault(r["n"], {})[r["t"]] = r["count"]
    for n in totals:
        tiles = by_total[n]
        counts = [tiles[t] for t in sorted(tiles)]
        assert sorted(tiles) == list(range(1, min(n, 10) + 1))
        assert sum(counts) == n and max(counts) - min(counts) <= 1
        assert all(a >= b for a, b in zip(counts, counts[1:]))
