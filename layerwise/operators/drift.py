"""How far the values of a period have moved from those of an earlier one.

The measure is the largest distance between the two cumulative distributions (Kolmogorov-Smirnov): it
needs no bins, lies between 0 and 1 and doesn't depend on a column's unit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.functions.sqlexpr import as_double, lit, q

# Each column's values are cut into about this many slices of similar size, each counted by a task.
SLICES = 64
SKETCH_ACCURACY = 1_000


def _sliced(counts: DataFrame) -> DataFrame:
    """Add ``slice``: larger values never lie in a lower slice, equal ones always in the same."""
    shares = ", ".join(lit(i / SLICES) for i in range(1, SLICES))
    cuts = counts.groupBy("column_name").agg(
        F.expr(f"percentile_approx(value, array({shares}), {SKETCH_ACCURACY})").alias("cuts"))
    slice_ = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    return counts.join(F.broadcast(cuts), "column_name").withColumn("slice", slice_).drop("cuts")


def period_drift(df: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """(column_name, ``period``, answers, missing_share, drift) per column and period with rows.

    ``drift`` compares a period's values with those of the first period in which the column has any;
    it is NULL for a period without values. NaN counts as missing.
    """
    cells = ", ".join(f"named_struct('column_name', {lit(c)}, 'value', {as_double(q(c))})"
                      for c in columns)
    counts = (df.select(F.col(period).alias("period"), F.expr(f"inline(array({cells}))"))
              .groupBy("column_name", "period", "value").agg(F.count("*").alias("n"))
              .checkpoint(eager=True))
    present = F.col("value").isNotNull()
    totals = counts.groupBy("column_name", "period").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("answers"))
    first = totals.where("answers > 0").groupBy("column_name").agg(
        F.min_by("answers", "period").alias("base_answers"), F.min("period").alias("base"))

    known = _sliced(counts.where(present)).join(F.broadcast(first), "column_name")
    known = known.withColumn("base_n", F.when(F.col("period") == F.col("base"), F.col("n")).otherwise(0))
    # Values up to and including each value: those in lower slices, and those before it in its own.
    slices = known.groupBy("column_name", "slice", "period").agg(
        F.sum("n").alias("slice_n"), F.sum("base_n").alias("slice_base"))
    lower = (Window.partitionBy("column_name", "period").orderBy("slice")
             .rowsBetween(Window.unboundedPreceding, -1))
    lower_base = (Window.partitionBy("column_name").orderBy("slice")
                  .rangeBetween(Window.unboundedPreceding, -1))
    slices = slices.select("column_name", "slice", "period",
                           F.coalesce(F.sum("slice_n").over(lower), F.lit(0)).alias("lower_n"),
                           F.coalesce(F.sum("slice_base").over(lower_base), F.lit(0)).alias("lower_base"))
    own = Window.partitionBy("column_name", "slice", "period").orderBy("value")
    both = Window.partitionBy("column_name", "slice").orderBy("value")
    placed = (known.withColumn("upto", F.sum("n").over(own))
              .withColumn("base_upto", F.sum("base_n").over(both))
              .withColumn("base_here", F.sum("base_n").over(
                  Window.partitionBy("column_name", "slice", "value")))
              .join(slices, ["column_name", "slice", "period"])
              .join(totals.select("column_name", "period", "answers"), ["column_name", "period"]))
    # Between two values of a period only the other distribution rises, so the largest distance lies
    # at one of its values or just below one.
    apart = lambda n, base: F.abs(
        (F.col("lower_n") + n) / F.col("answers") - (F.col("lower_base") + base) / F.col("base_answers"))
    at = apart(F.col("upto"), F.col("base_upto"))
    below = apart(F.col("upto") - F.col("n"), F.col("base_upto") - F.col("base_here"))
    drift = placed.groupBy("column_name", "period").agg(F.max(F.greatest(at, below)).alias("drift"))
    return totals.join(drift, ["column_name", "period"], "left").select(
        "column_name", F.col("period").alias(period), "answers",
        ((F.col("rows") - F.col("answers")) / F.col("rows")).alias("missing_share"), "drift")
