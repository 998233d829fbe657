"""Cleaning operators: rename, exact-repeat removal, median and constant filling, date columns.

All operators are schema-generic. Row order, where it matters, comes from an explicit order
column (``_row_order`` by convention) that is computed from the raw rows before cleaning changes
them, and that is left out of every comparison and profile.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from layerwise.functions.names import snake_case_names
from layerwise.functions.sqlexpr import as_double, inline_rows, lit, q
from layerwise.functions.timestamps import DATE_PREFIX_PATTERN, parse_local_timestamp
from layerwise.functions.types import column_kind, columns_of_kind
from layerwise.operators.quantiles import exact_quantiles

ORDER_COL = "_row_order"


def data_columns(df: DataFrame, order_col: str | None = ORDER_COL) -> list[str]:
    """Columns that carry data, i.e. all but the order column."""
    return [c for c in df.columns if c != order_col]


def order_key(*keys: Column | tuple[Column, bool]) -> Column:
    """A struct that sorts ascending like the given keys.

    Each key is a Column (nulls first) or ``(column, nulls_last)``. Null flags are spelled out so
    the order does not depend on how structs compare nulls.
    """
    fields = []
    for i, key in enumerate(keys):
        col, nulls_last = key if isinstance(key, tuple) else (key, False)
        flag = col.isNull() if nulls_last else col.isNotNull()
        fields += [flag.alias(f"n{i}"), col.alias(f"k{i}")]
    return F.struct(*fields)


def rename_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case; fails when two headers map to one name."""
    return df.toDF(*snake_case_names(df.columns))


def drop_duplicate_rows(df: DataFrame, order_col: str | None = ORDER_COL) -> DataFrame:
    """Keep one row per group of rows equal in every data column (NULL = NULL, NaN = NaN).

    With an order column the kept row takes the smallest order value of its group, i.e. the
    place of its first copy. The grouping is combined on the map side, so a group of copies
    holding a third of the table leaves each task as one row.
    """
    if order_col is None or order_col not in df.columns:
        return df.dropDuplicates()
    cols = data_columns(df, order_col)
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def duplicate_report(df: DataFrame, order_col: str | None = ORDER_COL) -> DataFrame:
    """One row: input_rows, output_rows and removed, from one grouped pass."""
    cols = data_columns(df, order_col)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(F.sum("_copies").cast("long").alias("input_rows"),
                      F.count(F.lit(1)).cast("long").alias("output_rows")).select(
        F.coalesce("input_rows", F.lit(0)).alias("input_rows"),
        "output_rows",
        (F.coalesce("input_rows", F.lit(0)) - F.col("output_rows")).alias("removed"))


def numeric_columns(df: DataFrame, order_col: str | None = ORDER_COL) -> list[str]:
    return columns_of_kind(df.schema, "numeric", exclude=(order_col,) if order_col else ())


def text_columns(df: DataFrame, order_col: str | None = ORDER_COL) -> list[str]:
    return columns_of_kind(df.schema, "text", exclude=(order_col,) if order_col else ())


def missing_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, filled): NULL or NaN cells per column, from one aggregate."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, filled bigint")
    counts = df.selectExpr(*[f"count_if({_missing_text(df, c)}) AS c{i}"
                             for i, c in enumerate(columns)])
    return counts.selectExpr(inline_rows([[(lit(c), "column_name"), (f"CAST(c{i} AS BIGINT)", "filled")]
                                          for i, c in enumerate(columns)]))


def _missing_text(df: DataFrame, name: str) -> str:
    if is_floating(df, name):
        return f"isnull(nanvl({q(name)}, CAST(NULL AS DOUBLE)))"
    return f"isnull({q(name)})"


def median_table(df: DataFrame, columns: Sequence[str] | None = None,
                 order_col: str | None = ORDER_COL) -> DataFrame:
    """(column_name, median, filled) for every numeric column: the exact median of its non-null,
    non-NaN values (NULL when none) and how many NULL/NaN cells it would fill, both from the
    quantile pass (filled = rows − values counted)."""
    cols = list(columns) if columns is not None else numeric_columns(df, order_col)
    medians = exact_quantiles(df, cols, [0.5])
    return medians.select("column_name", F.col("value").alias("median"),
                          (F.col("rows") - F.col("n")).cast("long").alias("filled"))


def impute_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill NULL and NaN with each column's median; those columns become double."""
    exprs = []
    for name in df.columns:
        if name in medians:
            value = medians[name]
            filled = as_double(q(name)) if value is None else \
                f"coalesce({as_double(q(name))}, {lit(float(value))})"
            exprs.append(f"CAST({filled} AS DOUBLE) AS {q(name)}")
        else:
            exprs.append(q(name))
    return df.selectExpr(*exprs)


def fill_text(df: DataFrame, columns: Sequence[str], value: str = "unknown") -> DataFrame:
    """Replace NULL in the given text columns by ``value``; empty strings are values."""
    cols = set(columns)
    return df.selectExpr(*[f"coalesce({q(c)}, {lit(value)}) AS {q(c)}" if c in cols else q(c)
                           for c in df.columns])


def null_text_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, filled): NULL cells per text column."""
    return missing_counts(df, columns)


def date_column_flags(df: DataFrame, columns: Sequence[str], order_col: str = ORDER_COL,
                      sample: int = 20, filled: bool = False) -> DataFrame:
    """(column_name, is_date, checked) from the first ``sample`` non-null values in row order.

    Each column's first values come from a top-k (``TakeOrderedAndProject``), which keeps at
    most ``sample`` rows per task. A column is a date column when at least one value was
    checked and every checked value starts like ``yyyy-MM-dd``. With ``filled`` (no column
    holds NULL) one top-k serves all columns.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, is_date boolean, checked int")
    firsts = None
    if filled:
        head = df.orderBy(order_col).limit(sample)
        firsts = head.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_v")).select("_v.*").where(F.col("value").isNotNull())
        columns_left: Sequence[str] = []
    else:
        columns_left = columns
    for c in columns_left:
        head = (df.where(F.col(c).isNotNull()).orderBy(order_col).limit(sample)
                .select(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
        firsts = head if firsts is None else firsts.unionByName(head)
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                  "column_name string, _i int")
    stats = firsts.groupBy("column_name").agg(
        F.count(F.lit(1)).cast("int").alias("checked"),
        F.bool_and(F.col("value").rlike(DATE_PREFIX_PATTERN)).alias("_all"))
    return (names.join(stats, "column_name", "left").orderBy("_i")
            .select("column_name",
                    (F.coalesce("checked", F.lit(0)) > 0) & F.coalesce("_all", F.lit(False)),
                    F.coalesce("checked", F.lit(0)).cast("int").alias("checked"))
            .toDF("column_name", "is_date", "checked"))


def parse_date_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert the given text columns to ``timestamp_ntz``; unparseable values become NULL."""
    cols = set(columns)
    return df.select(*[parse_local_timestamp(c).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


@dataclass
class SilverResult:
    """The cleaned rows (with the order column kept) and the facts the cleaning decided."""

    rows: DataFrame
    medians: dict[str, float | None]  # of the columns with missing cells
    date_columns: list[str]
    deduplicated: DataFrame


def clean_rows(raw: DataFrame, order_col: str = ORDER_COL, fill_value: str = "unknown",
               sample: int = 20, distinct: bool = False, columns: Sequence[str] | None = None,
               fill_numbers: bool = True) -> SilverResult:
    """Rename → drop exact repeats → fill medians and text → detect and parse date columns.

    Medians are taken over the kept rows; rows made equal by filling all stay. The two small
    decisions (medians and date columns) are collected to the driver: one number or flag per
    column. The deduplicated rows are checkpointed so the later passes do not repeat the shuffle.
    ``distinct`` says that ``raw`` holds no repeats any more. ``columns`` names the columns that the
    caller needs (all by default): repeats are still found over all, but only these are cleaned.
    Without ``fill_numbers`` numbers are typed but not filled, which spares the medians.
    """
    renamed = raw.toDF(*[c if c == order_col else n for c, n in
                         zip(raw.columns, snake_case_names(raw.columns))])
    kept = renamed if distinct else drop_duplicate_rows(renamed, order_col)
    if columns is not None:
        kept = kept.select(*[c for c in kept.columns if c in columns or c == order_col])
    deduplicated = kept.checkpoint(eager=True)
    numeric = numeric_columns(deduplicated, order_col)
    text = text_columns(deduplicated, order_col)
    medians = {r["column_name"]: r["value"] for r in exact_quantiles(
        deduplicated, numeric if fill_numbers else [], [0.5], incomplete_only=True).collect()}
    filled = fill_text(impute_medians(deduplicated, {c: medians.get(c) for c in numeric}),
                       text, fill_value)
    flags = date_column_flags(filled, text, order_col, sample, filled=True).collect()
    dates = [r["column_name"] for r in flags if r["is_date"]]
    return SilverResult(parse_date_columns(filled, dates), medians, dates, deduplicated)


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def kinds(df: DataFrame, order_col: str | None = ORDER_COL) -> DataFrame:
    """(column_name, kind) for every data column: numeric, text or other."""
    rows = [(f.name, column_kind(f.dataType)) for f in df.schema.fields if f.name != order_col]
    return df.sparkSession.createDataFrame(rows, "column_name string, kind string")
