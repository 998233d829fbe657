"""Declarative data-quality rules evaluated in one aggregate pass.

A suite is a list of rules (row_count_between, column_count_between, column_exists, not_null,
values_between). All rules of a suite become aggregate expressions of a single ``agg`` over the
data, so a suite costs one scan whatever its length. A rule on a missing column fails with NULL
counts instead of raising, and a failing rule never stops the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.functions.numbers import nan_to_null, safe_ratio
from layerwise.functions.sqlexpr import as_double, inline_rows, lit, q
from layerwise.functions.types import column_kind
from pyspark.sql.types import DoubleType, FloatType

TABLE_RULES = ("row_count_between", "column_count_between")
ROW_RULES = ("not_null", "values_between")

RESULT_SCHEMA = (
    "suite_name string, rule_no int, rule_type string, column_name string, severity string, "
    "min_value double, max_value double, success boolean, element_count bigint, "
    "nonnull_count bigint, unexpected_count bigint, unexpected_percent double, "
    "observed_value bigint")


@dataclass(frozen=True)
class Rule:
    suite_name: str
    rule_no: int
    rule_type: str
    column_name: str | None
    min_value: float | None
    max_value: float | None
    severity: str


def _bound(value) -> float | None:
    if value is None or value != value:  # NaN bounds are open, like NULL
        return None
    return float(value)


def load_rules(rules: DataFrame, suite_name: str) -> list[Rule]:
    """The rules of one suite, in rule order. A suite is configuration: a few rows."""
    rows = (rules.where(F.col("suite_name") == suite_name).orderBy("rule_no").collect())
    return [Rule(r["suite_name"], int(r["rule_no"]), r["rule_type"], r["column_name"],
                 _bound(r["min_value"]), _bound(r["max_value"]), r["severity"]) for r in rows]


def _within(value: Column, lo: float | None, hi: float | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (value >= F.lit(lo))
    if hi is not None:
        cond = cond & (value <= F.lit(hi))
    return cond


def _value(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if column_kind(dtype) == "numeric":
        return nan_to_null(F.col(name).cast("double"))
    return F.col(name).try_cast("double")


def _missing(df: DataFrame, name: str) -> Column:
    return nan_to_null(F.col(name), df.schema[name].dataType).isNull()


def row_failure(df: DataFrame, rule: Rule) -> Column | None:
    """Per-row failure test of a row rule, or None when it cannot be evaluated per row."""
    if rule.rule_type not in ROW_RULES or rule.column_name not in df.columns:
        return None
    if rule.rule_type == "not_null":
        return _missing(df, rule.column_name)
    v = _value(df, rule.column_name)
    return v.isNotNull() & ~_within(v, rule.min_value, rule.max_value)


def _value_text(df: DataFrame, name: str) -> str:
    if column_kind(df.schema[name].dataType) == "numeric":
        return as_double(q(name))
    return f"try_cast({q(name)} AS DOUBLE)"


def _missing_text(df: DataFrame, name: str) -> str:
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"isnull(nanvl({q(name)}, CAST(NULL AS DOUBLE)))"
    return f"isnull({q(name)})"


def _within_text(value: str, lo: float | None, hi: float | None) -> str:
    parts = ["true"]
    if lo is not None:
        parts.append(f"{value} >= {lit(lo)}")
    if hi is not None:
        parts.append(f"{value} <= {lit(hi)}")
    return "(" + " AND ".join(parts) + ")"


def evaluate(df: DataFrame, rules: Sequence[Rule], exclude: Sequence[str] = ()) -> DataFrame:
    """One result row per rule (schema ``RESULT_SCHEMA``), from a single aggregate."""
    spark = df.sparkSession
    if not rules:
        return spark.createDataFrame([], RESULT_SCHEMA)
    columns = [c for c in df.columns if c not in exclude]
    width = len(columns)
    aggs = ["CAST(count(1) AS BIGINT) AS _rows"]
    for i, rule in enumerate(rules):
        present = rule.column_name in columns
        if rule.rule_type == "not_null" and present:
            aggs.append(f"CAST(count_if({_missing_text(df, rule.column_name)}) AS BIGINT) AS u{i}")
        elif rule.rule_type == "values_between" and present:
            v = _value_text(df, rule.column_name)
            aggs.append(f"CAST(count({v}) AS BIGINT) AS nn{i}")
            aggs.append(f"CAST(count_if({v} IS NOT NULL AND NOT "
                        f"{_within_text(v, rule.min_value, rule.max_value)}) AS BIGINT) AS u{i}")
    null_long, null_double = "CAST(NULL AS BIGINT)", "CAST(NULL AS DOUBLE)"
    rows = []
    for i, rule in enumerate(rules):
        present = rule.column_name in columns
        element = nonnull = unexpected = observed = null_long
        percent = null_double
        if rule.rule_type == "row_count_between":
            observed = "_rows"
            success = _within_text("_rows", rule.min_value, rule.max_value)
        elif rule.rule_type == "column_count_between":
            observed = f"CAST({width} AS BIGINT)"
            success = _within_text(str(width), rule.min_value, rule.max_value)
        elif rule.rule_type == "column_exists":
            # A column rule: it reports the rows it covers when its column is there.
            element = "_rows" if present else null_long
            success = lit(present)
        elif rule.rule_type == "not_null" and present:
            element, unexpected = "_rows", f"u{i}"
            percent = f"CASE WHEN _rows > 0 THEN 100.0D * u{i} / _rows END"
            success = f"(u{i} = 0)"
        elif rule.rule_type == "values_between" and present:
            element, nonnull, unexpected = "_rows", f"nn{i}", f"u{i}"
            percent = f"CASE WHEN nn{i} > 0 THEN 100.0D * u{i} / nn{i} END"
            success = f"(u{i} = 0)"
        else:
            success = "false"
        rows.append([
            (lit(rule.suite_name), "suite_name"), (f"CAST({rule.rule_no} AS INT)", "rule_no"),
            (lit(rule.rule_type), "rule_type"),
            (f"CAST({lit(rule.column_name)} AS STRING)", "column_name"),
            (lit(rule.severity), "severity"),
            (f"CAST({lit(rule.min_value)} AS DOUBLE)", "min_value"),
            (f"CAST({lit(rule.max_value)} AS DOUBLE)", "max_value"),
            (success, "success"), (element, "element_count"), (nonnull, "nonnull_count"),
            (unexpected, "unexpected_count"), (f"CAST({percent} AS DOUBLE)", "unexpected_percent"),
            (f"CAST({observed} AS BIGINT)", "observed_value")])
    return df.selectExpr(*aggs).selectExpr(inline_rows(rows))


def summarize(results: DataFrame) -> DataFrame:
    """(suite_name, passed, total, critical_failed, success) per suite."""
    return results.groupBy("suite_name").agg(
        F.count_if("success").cast("long").alias("passed"),
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(~F.col("success") & (F.col("severity") == "critical")).cast("long")
        .alias("critical_failed"),
        F.bool_and("success").alias("success"))


def failed_rules(df: DataFrame, rules: Sequence[Rule]) -> Column:
    """Array of the row rules a row breaks: rule numbers ascending, without repeats."""
    tests = [F.when(row_failure(df, r), F.lit(r.rule_no).cast("int"))
             for r in rules if row_failure(df, r) is not None]
    if not tests:
        return F.array().cast("array<int>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*tests))))


def split_failing(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with ``failed_rules``)."""
    tagged = df.withColumn("failed_rules", failed_rules(df, rules))
    failing = tagged.where(F.size("failed_rules") > 0)
    passing = tagged.where(F.size("failed_rules") == 0).drop("failed_rules")
    return passing, failing


def failure_rates(df: DataFrame, rules: Sequence[Rule], keys: Sequence[str],
                  scale: int = 4) -> DataFrame:
    """(keys..., rows, failing_rows, fail_rate) per group: the share of rows breaking a rule."""
    fails = [row_failure(df, r) for r in rules]
    fails = [f for f in fails if f is not None]
    any_fail = F.lit(False)
    for f in fails:
        any_fail = any_fail | F.coalesce(f, F.lit(False))
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                    F.count_if(any_fail).cast("long").alias("failing_rows"))
    return grouped.withColumn("fail_rate", safe_ratio(F.col("failing_rows"), F.col("rows"), scale))
