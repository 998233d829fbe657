"""Values that are null, NaN or not numbers where jobs count and average them."""

from __future__ import annotations

from pyspark.sql import functions as F

from layerwise.functions.numbers import rounded_mean
from layerwise.plans.upsert import row_hash


def test_nan_is_missing_in_a_mean(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "x double")
    assert df.agg(rounded_mean("x")).first()[0] == 1.0


def test_a_value_that_moves_between_columns_is_another_version(spark):
    df = spark.createDataFrame([(5.0, None), (None, 5.0)], "a double, b double")
    assert df.select(row_hash(["a", "b"]).alias("h")).agg(F.countDistinct("h")).first()[0] == 2
