"""Approximate answers with bounded memory for very large inputs.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) whose size depends on the
accuracy, not on the data: accuracy 10 000 bounds the rank error by 0.01 % and returns data
values. Distinct counts use HyperLogLog++ sketches merged per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.functions.numbers import nan_to_null

QUANTILE_ACCURACY = 10_000  # rank error at most 1 / 10 000 of the values
DISTINCT_RSD = 0.01         # HyperLogLog++ relative standard deviation


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """One row with an array ``q`` of estimates (NULL when the column has no values)."""
    v = nan_to_null(F.col(column).cast("double"))
    return df.agg(F.percentile_approx(v, F.array(*[F.lit(float(p)) for p in probabilities]),
                                      accuracy).alias("q"))


def approx_medians(df: DataFrame, columns: Sequence[str],
                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(column_name, median_estimate, filled) per column, from one aggregate pass."""
    aggs = []
    for i, c in enumerate(columns):
        v = nan_to_null(F.col(c).cast("double"))
        aggs += [F.percentile_approx(v, 0.5, accuracy).alias(f"m{i}"),
                 F.count_if(v.isNull()).cast("long").alias(f"f{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("median_estimate"),
                 F.col(f"f{i}").alias("filled")) for i, c in enumerate(columns)])))


def approx_distinct_per_group(df: DataFrame, key: str, value: str, name: str,
                              rsd: float = DISTINCT_RSD) -> DataFrame:
    """(key, rows, approx distinct values) per group; the estimate never exceeds rows."""
    grouped = df.groupBy(key).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                  F.approx_count_distinct(value, rsd).alias("_d"))
    return grouped.select(key, "rows", F.least(F.col("_d"), F.col("rows")).cast("double").alias(name))


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """(key, approx_rows) for every non-null key holding at least ``share`` of all rows.

    The per-key counts come from a partially aggregated ``groupBy``; their total, a one-row
    aggregate, is attached by a one-row broadcast.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .where(F.col("_n") >= F.lit(share) * F.col("_total"))
            .select(key, F.col("_n").cast("double").alias("approx_rows")))
