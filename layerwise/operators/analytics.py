"""Cohort analytics: grouped rounded means, continuous percentiles, bands and tiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.functions.numbers import rounded_mean
from layerwise.operators.ordering import number_and_tile
from layerwise.operators.quantiles import exact_quantiles


def grouped_means(df: DataFrame, keys: Sequence[str | Column], measures: dict[str, str],
                  count_name: str | None = None, scale: int = 2,
                  count_first: bool = True) -> DataFrame:
    """COUNT(*) and rounded means per group. ``measures`` maps output name → input column.

    Aggregation is partial per task, then final per key, so a hot group costs one row per task.
    """
    aggs = [rounded_mean(F.col(src), scale).alias(out) for out, src in measures.items()]
    if count_name:
        counted = F.count(F.lit(1)).cast("long").alias(count_name)
        aggs = [counted] + aggs if count_first else aggs + [counted]
    return df.groupBy(*keys).agg(*aggs)


def continuous_percentiles(df: DataFrame, column: str, probabilities: Sequence[float],
                           names: Sequence[str]) -> DataFrame:
    """One row with the exact continuous percentiles of ``column`` (NULL when no values)."""
    q = exact_quantiles(df, [column], probabilities)
    return q.groupBy().agg(*[F.max(F.when(F.col("p") == float(p), F.col("value"))).alias(n)
                             for p, n in zip(probabilities, names)])


def band(value: Column, cuts: Sequence[Column], labels: Sequence[str]) -> Column:
    """Label by strict ``<`` against ascending cuts; a value on a cut goes up and NULL falls
    into the last band."""
    expr = None
    for cut, label in zip(cuts, labels[:-1]):
        expr = (F.when(value < cut, F.lit(label)) if expr is None
                else expr.when(value < cut, F.lit(label)))
    return expr.otherwise(F.lit(labels[-1]))


def with_bands(df: DataFrame, column: str, cuts_row: DataFrame, cut_names: Sequence[str],
               labels: Sequence[str], name: str) -> DataFrame:
    """Attach a one-row frame of cut points to every row (a one-row broadcast) and label."""
    joined = df.crossJoin(F.broadcast(cuts_row))
    return joined.withColumn(name, band(F.col(column), [F.col(c) for c in cut_names], labels)) \
        .drop(*cut_names)


def tiles(df: DataFrame, order_by: Sequence[Column], count: int, rank_name: str,
          tile_name: str) -> DataFrame:
    """Global rank 1..N and NTILE(count) over the whole frame, distributed."""
    return number_and_tile(df, order_by, count, rank_name, tile_name)
