"""Exact quantiles of columns of any length, without sorting them.

A sketch of sampled rows gives two values close to a quantile, one on each side. One pass over all rows
then counts the values below the lower and those between them, which tells exactly where the quantile
lies between the two. That repeats until few values are left in between, and only those are sorted. If
the sample was off and the quantile is not between the two values, the counts show it and the next
pair is taken further apart.

A pass takes all columns together. It returns a few numbers per column to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.functions.sqlexpr import as_double, lit, q

# About so many values of a column are sampled. A rank in such a sample is off by 0.35 % of the values
# (standard deviation), and by 0.1 % at most through the sketch.
SAMPLE_ROWS = 20_000
SKETCH_ACCURACY = 1_000
# How far the two values are from the quantile at first, as a share of all values.
SPREAD = 0.015
# Values of one column that a task may sort.
SORT_ROWS = 1_000_000

SCHEMA = "column_name string, p double, value double, n bigint, rows bigint"


@dataclass
class _Target:
    """One quantile of one column and the span of values that holds it."""

    column: str
    p: float
    n: int = 0
    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    inside: int = 0
    spread: float = SPREAD
    found: bool = False
    value: float | None = None

    @property
    def ranks(self) -> tuple[int, int]:
        """The places (from 0) of the one or two values that the quantile is made of."""
        place = self.p * (self.n - 1)
        return math.floor(place), math.ceil(place)

    def cell(self) -> str:
        return as_double(q(self.column))

    def within(self, low: float, high: float) -> str:
        return f"{self.cell()} BETWEEN {lit(float(low))} AND {lit(float(high))}"

    def shares(self) -> tuple[float, float]:
        """Where the sketch should look, as shares of the values in the span."""
        first, last = self.p, self.p
        if self.inside:
            first, last = ((r - self.below) / self.inside for r in (self.ranks[0], self.ranks[1] + 1))
        return max(0.0, first - self.spread), min(1.0, last + self.spread)

    def interpolate(self, low: float, high: float) -> float:
        if low == high:
            return low
        if self.p == 0.5:
            return (low + high) / 2
        return low + (high - low) * (self.p * (self.n - 1) - self.ranks[0])


def _cells(df: DataFrame, targets: list[_Target]) -> DataFrame:
    """(t, v): the values in the span of each target."""
    cells = ", ".join(f"CASE WHEN {t.within(t.low, t.high)} THEN "
                      f"named_struct('t', {i}, 'v', {t.cell()}) END" for i, t in enumerate(targets))
    return df.selectExpr(f"inline(array_compact(array({cells})))")


def _sketch(df: DataFrame, rows: int, targets: list[_Target]) -> list[tuple[float, float]]:
    """A closer span for each target."""
    part = SAMPLE_ROWS / max(1, min(t.inside or rows for t in targets))
    shares = sorted({share for t in targets for share in t.shares()})
    sketch = f"percentile_approx(v, array({', '.join(map(lit, shares))}), {SKETCH_ACCURACY})"
    found = dict(_cells(df.sample(part, seed=1) if part < 1 else df, targets)
                 .groupBy("t").agg(F.expr(sketch)).collect())
    whole = lambda i, t: i not in found or t.shares() == (0.0, 1.0)
    return [(t.low, t.high) if whole(i, t) else
            tuple(found[i][shares.index(share)] for share in t.shares())
            for i, t in enumerate(targets)]


def _narrow(df: DataFrame, targets: list[_Target], spans: list[tuple[float, float]]) -> None:
    """Count around the spans and take those that hold their quantile."""
    parts = []
    for i, (t, (low, high)) in enumerate(zip(targets, spans)):
        parts += [f"count_if({t.cell()} < {lit(float(low))}) AS b{i}",
                  f"count_if({t.within(low, high)}) AS i{i}", f"count({t.cell()}) AS n{i}"]
    row = df.selectExpr(*parts).first()
    for i, (t, (low, high)) in enumerate(zip(targets, spans)):
        below, inside, t.n = row[f"b{i}"], row[f"i{i}"], row[f"n{i}"]
        if not t.n:
            t.found = True
            continue
        if not (below <= t.ranks[0] and t.ranks[1] < below + inside):
            t.spread *= 30
            continue
        same = inside == t.inside or (low, high) == (t.low, t.high)
        t.low, t.high, t.below, t.inside, t.spread = low, high, below, inside, SPREAD
        t.found = low == high or inside <= SORT_ROWS or same


def _pick(df: DataFrame, targets: list[_Target]) -> None:
    """Sort the values left in each span and pick the quantile."""
    counts = _cells(df, targets).groupBy("t", "v").agg(F.count("*").alias("n"))
    until = F.sum("n").over(Window.partitionBy("t").orderBy("v"))
    wanted = df.sparkSession.createDataFrame(
        [(i, r - t.below) for i, t in enumerate(targets) for r in set(t.ranks)], "t int, r bigint")
    hits = (counts.withColumn("until", until).join(F.broadcast(wanted), "t")
            .where("r < until AND r >= until - n"))
    values = {(row["t"], row["r"]): row["v"] for row in hits.select("t", "r", "v").collect()}
    for i, t in enumerate(targets):
        t.value = t.interpolate(*(values[i, r - t.below] for r in t.ranks))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    incomplete_only: bool = False) -> DataFrame:
    """Continuous quantiles per column, interpolated at position p·(n−1) of the sorted values.

    Returns (column_name, p, value, n, rows) with one row per column and probability: n values
    counted (NaN counts as missing), rows in the input; value is NULL for a column without values.
    ``incomplete_only`` leaves out columns in which no value is missing. ``df`` is read several times.
    """
    targets = [_Target(c, float(p)) for c in columns for p in probabilities]
    rows = df.count()
    while unknown := [t for t in targets if not t.found]:
        _narrow(df, unknown, _sketch(df, rows, unknown))
        if incomplete_only:
            targets = [t for t in targets if t.n < rows]
    for t in targets:
        t.value = t.low if t.n and t.low == t.high else None
    unsorted = [t for t in targets if t.n and t.low < t.high]
    if unsorted:
        _pick(df, unsorted)
    return df.sparkSession.createDataFrame([(t.column, t.p, t.value, t.n, rows) for t in targets], SCHEMA)
