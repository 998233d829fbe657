"""Spark SQL expression text for wide selects and aggregates.

A select over dozens of columns built with the Column API costs several Python-to-JVM calls
per column; the same select written as expression text crosses once per expression and is
parsed on the JVM. Wide operators (profiles, rule suites, fills) therefore build text with
these helpers; the resulting plans are identical.
"""

from __future__ import annotations

import math

from layerwise.functions.numbers import EXACT_BELOW

_UNITS = 10 ** 10


def q(name: str) -> str:
    """Quote an identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value) -> str:
    """A SQL literal for None, bool, int, float or str."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, int):
        return f"CAST({value} AS BIGINT)"
    if isinstance(value, float):
        if math.isnan(value):
            return "CAST('NaN' AS DOUBLE)"
        if math.isinf(value):
            return f"CAST('{'Infinity' if value > 0 else '-Infinity'}' AS DOUBLE)"
        return f"CAST({value!r} AS DOUBLE)"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def as_double(expr: str) -> str:
    """The value as a double with NaN turned into NULL."""
    return f"nanvl(CAST({expr} AS DOUBLE), CAST(NULL AS DOUBLE))"


def round_half_away(expr: str, scale: int) -> str:
    """See ``numbers.round_half_away``; undefined results (NaN) become NULL."""
    return (f"CASE WHEN abs({expr}) < {EXACT_BELOW!r}D "
            f"THEN CAST(round(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DOUBLE) "
            f"ELSE {as_double(expr)} END")


def rounded_mean(expr: str, scale: int = 2) -> str:
    """Aggregate text: the exact mean rounded half away from zero (see ``numbers.rounded_mean``)."""
    expr = as_double(expr)
    units = f"CAST(CAST({expr} AS DECIMAL(38,10)) * {_UNITS} AS DECIMAL(38,0))"
    exact = f"abs({expr}) < {EXACT_BELOW!r}D"
    total = f"sum(CASE WHEN {exact} THEN {units} END)"
    n = f"CAST(count({expr}) AS DECIMAL(38,0))"
    numerator = f"CAST(abs({total}) * {2 * 10 ** scale} + {n} * {_UNITS} AS DECIMAL(38,0))"
    denominator = f"CAST({n} * {2 * _UNITS} AS DECIMAL(38,0))"
    return (f"(CASE WHEN count_if(NOT {exact}) > 0 THEN avg({expr}) "
            f"WHEN count({expr}) > 0 THEN signum({total}) * "
            f"CAST({numerator} div {denominator} AS DOUBLE) / {float(10 ** scale)} + 0.0 END)")


def inline_rows(fields: list[list[tuple[str, str]]]) -> str:
    """``inline(array(struct(...), ...))`` text: one output row per inner list of
    (expression, name) pairs."""
    structs = ", ".join("named_struct(" + ", ".join(f"'{name}', {expr}" for expr, name in row) + ")"
                        for row in fields)
    return f"inline(array({structs}))"
