"""Numeric helpers: NaN as missing, and rounding half away from zero on exact decimals.

Spark rounds a double through its shortest decimal text, other engines through its binary value,
so 1.005 rounds differently between them. Casting to ``decimal(38,10)`` first makes the rounding
act on the decimal the value was written as. Means are rounded from the exact decimal sum with
integer arithmetic, so a mean that lies exactly on a half rounds away from zero and a mean just
below one never rounds up. Values from ``EXACT_BELOW`` on, infinite ones included, have no fraction
worth rounding and don't fit such decimals; where they occur, means are those of doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

_UNITS = 10 ** 10  # decimal(38,10) holds ten fractional digits
EXACT_BELOW = 1e15


def _int_div(a: Column, b: Column) -> Column:
    """Exact integer division of two integral decimals (SQL ``div``), as bigint."""
    return F.call_function("div", a.cast("decimal(38,0)"), b.cast("decimal(38,0)"))


def nan_to_null(col: Column | str, data_type: DataType | None = None) -> Column:
    """NaN becomes NULL; other values pass through. Non-floating columns are returned as is."""
    c = F.col(col) if isinstance(col, str) else col
    if data_type is not None and not isinstance(data_type, (DoubleType, FloatType)):
        return c
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_away(col: Column | str, scale: int) -> Column:
    """Round a double half away from zero at ``scale`` decimals; returns a double."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.when(F.abs(c) < EXACT_BELOW, F.round(c.cast("decimal(38,10)"), scale).cast("double"))
            .otherwise(nan_to_null(c)))


def _decimal_units(col: Column) -> Column:
    # value * 10^10 as an exact integer decimal; the product is integral so no digit is lost.
    return (col.cast("decimal(38,10)") * F.lit(_UNITS)).cast("decimal(38,0)")


def rounded_mean(col: Column | str, scale: int = 2) -> Column:
    """Aggregate: mean of the values that are neither null nor NaN, rounded half away from zero; NULL when none.

    floor(|S| / n * 10^s + 1/2) is computed as (2|S|·10^s + n·10^10) div (2n·10^10) on the
    integer decimal sum S of the values scaled by 10^10, which is exact.
    """
    c = nan_to_null((F.col(col) if isinstance(col, str) else col).cast("double"))
    exact = F.abs(c) < EXACT_BELOW
    total = F.sum(F.when(exact, _decimal_units(c)))
    n = F.count(c).cast("decimal(38,0)")
    numerator = F.abs(total) * F.lit(2 * 10 ** scale) + n * F.lit(_UNITS)
    denominator = n * F.lit(2 * _UNITS)
    magnitude = _int_div(numerator, denominator)
    value = F.signum(total) * magnitude.cast("double") / F.lit(float(10 ** scale))
    return (F.when(F.count_if(~exact) > 0, F.avg(c))
            .when(F.count(c) > 0, value + F.lit(0.0)))


def safe_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """numerator / denominator of two integers, rounded half away from zero at ``scale``
    decimals with exact integer arithmetic; NULL when the denominator is 0."""
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    sign = F.signum(num) * F.signum(den)
    magnitude = _int_div(F.abs(num) * F.lit(2 * 10 ** scale) + F.abs(den), F.abs(den) * F.lit(2))
    return F.when(den != 0, sign * magnitude.cast("double") / F.lit(float(10 ** scale)) + F.lit(0.0))
