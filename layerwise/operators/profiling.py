"""Profiles and chart data: schema, missing values, numeric summaries, histograms, samples,
scatter series and correlations. Each profile is one aggregate pass over its input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, TimestampNTZType, TimestampType

from layerwise.functions.numbers import nan_to_null
from layerwise.functions.sqlexpr import as_double, inline_rows, lit, q
from layerwise.functions.sqlexpr import round_half_away as sql_round
from layerwise.functions.sqlexpr import rounded_mean as sql_rounded_mean
from layerwise.functions.types import column_kind


def sql_type_name(data_type) -> str:
    """Lower-case SQL type name; local and zoned timestamps are both 'timestamp'."""
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return "timestamp"
    return data_type.simpleString().lower()


def _fields(df: DataFrame, exclude: Sequence[str]):
    return [f for f in df.schema.fields if f.name not in exclude]


def _missing(f) -> str:
    if isinstance(f.dataType, (DoubleType, FloatType)):
        return f"isnull(nanvl({q(f.name)}, CAST(NULL AS DOUBLE)))"
    return f"isnull({q(f.name)})"


def schema_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """(position, column_name, data_type, row_count, column_count), one row per column."""
    fields = _fields(df, exclude)
    counted = df.selectExpr("CAST(count(1) AS BIGINT) AS row_count")
    return counted.selectExpr(
        inline_rows([[(f"CAST({i + 1} AS INT)", "position"), (lit(f.name), "column_name"),
                      (lit(sql_type_name(f.dataType)), "data_type")]
                     for i, f in enumerate(fields)]),
        "row_count", f"CAST({len(fields)} AS INT) AS column_count")


def null_counts(df: DataFrame, exclude: Sequence[str] = (), only_nonzero: bool = True) -> DataFrame:
    """(column_name, null_count) for columns with at least one NULL or NaN."""
    fields = _fields(df, exclude)
    counts = df.selectExpr(*[f"CAST(count_if({_missing(f)}) AS BIGINT) AS c{i}"
                             for i, f in enumerate(fields)])
    long = counts.selectExpr(inline_rows([[(lit(f.name), "column_name"), (f"c{i}", "null_count")]
                                          for i, f in enumerate(fields)]))
    return long.where(F.col("null_count") > 0) if only_nonzero else long


def _numeric_stats(df: DataFrame, names: Sequence[str], scale: int) -> DataFrame:
    """(column_name, mean, stddev, min, max) per numeric column, in long form.

    Rows are unpivoted to (column, value) and grouped by column: a few aggregates per group
    stay inside whole-stage code generation, where one aggregate with hundreds of buffer fields
    would not, and the grouping is combined per task before the shuffle (one row per column).
    """
    structs = ", ".join(f"named_struct('column_name', {lit(n)}, 'v', {as_double(q(n))})"
                        for n in names)
    long = df.selectExpr(f"inline(array({structs}))")
    return long.groupBy("column_name").agg(
        F.expr(f"{sql_rounded_mean('v', scale)} AS mean"),
        F.expr(f"{sql_round('stddev_samp(v)', scale)} AS stddev"),
        F.expr(f"{sql_round('min(v)', scale)} AS min"),
        F.expr(f"{sql_round('max(v)', scale)} AS max"))


def numeric_summary(df: DataFrame, exclude: Sequence[str] = (), scale: int = 4) -> DataFrame:
    """(column_name, mean, stddev, min, max) per numeric column, NaN as missing, rounded."""
    names = [f.name for f in _fields(df, exclude) if column_kind(f.dataType) == "numeric"]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, mean double, stddev double, min double, max double")
    return _numeric_stats(df, names, scale)


def column_profile(df: DataFrame, exclude: Sequence[str] = (), scale: int = 4) -> DataFrame:
    """(column_name, position, data_type, null_count, mean, stddev, min, max) for every column;
    the statistics are NULL for non-numeric columns."""
    spark = df.sparkSession
    fields = _fields(df, exclude)
    meta = spark.createDataFrame(
        [(f.name, i + 1, sql_type_name(f.dataType)) for i, f in enumerate(fields)],
        "column_name string, position int, data_type string")
    nulls = null_counts(df, exclude, only_nonzero=False)
    names = [f.name for f in fields if column_kind(f.dataType) == "numeric"]
    out = meta.join(nulls, "column_name")
    if names:
        out = out.join(_numeric_stats(df, names, scale), "column_name", "left")
    else:
        out = out.selectExpr("*", *[f"CAST(NULL AS DOUBLE) AS {c}"
                                    for c in ("mean", "stddev", "min", "max")])
    return out.select("column_name", "position", "data_type", "null_count", "mean", "stddev",
                      "min", "max")


def histogram(df: DataFrame, column: str, bins: int = 40) -> DataFrame:
    """(bin, bin_start, bin_end, count, mean_<column>) over equal-width bins from min to max.

    Bins are half-open except the last, which holds the maximum; a constant column gets the
    range ±0.5. The bin of a value is first estimated by division and then corrected against
    the edges ``lo + i·width`` themselves, so edge values land exactly as the edges say.
    Empty bins are kept; no rows when the column has no values.
    """
    spark = df.sparkSession
    v = nan_to_null(F.col(column).cast("double"))
    stats = df.agg(F.min(v).alias("_min"), F.max(v).alias("_max"), F.avg(v).alias("_mean"),
                   F.count(v).alias("_n")).where(F.col("_n") > 0)
    stats = stats.select(
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"),
        "_mean").withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)

    def edge(i: Column) -> Column:
        return F.col("_lo") + i * F.col("_w")

    values = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).crossJoin(F.broadcast(stats))
    guess = F.least(F.greatest(F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")), F.lit(0)),
                    F.lit(bins - 1)).cast("int")
    values = values.withColumn("_b", guess)
    corrected = (F.when(F.col("_v") < edge(F.col("_b")), F.col("_b") - 1)
                 .when((F.col("_b") < bins - 1) & (F.col("_v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
                 .otherwise(F.col("_b")))
    counts = values.select(F.greatest(F.least(corrected, F.lit(bins - 1)), F.lit(0)).alias("bin")) \
        .groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(stats))
    return (grid.join(counts, "bin", "left")
            .select("bin", edge(F.col("bin")).alias("bin_start"),
                    F.when(F.col("bin") == bins - 1, F.col("_hi"))
                    .otherwise(edge(F.col("bin") + 1)).alias("bin_end"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                    F.col("_mean").alias(f"mean_{column}")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """(column, count) for each non-null value, largest first, then by value."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).cast("long").alias("count"))
            .orderBy(F.desc("count"), F.asc(column)))


def sample_rows(df: DataFrame, n: int, seed: int, identity: Sequence[str]) -> DataFrame:
    """Exactly min(n, rows) rows, chosen by a seeded hash of ``identity``.

    Every row has the same chance, the choice does not depend on partitioning, and a row is
    taken at most as often as it occurs. Planned as a top-k, so each task keeps at most n rows.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    return df.withColumn("_sample_key", key).orderBy("_sample_key", *identity).limit(n) \
        .drop("_sample_key")


def stack_series(sample: DataFrame, xs: Sequence[str], y: str, group: str,
                 colors: dict[str, str], default_color: str) -> DataFrame:
    """(x_name, x, y, series, color): one point per sample row and x column."""
    points = sample.select(F.explode(F.array(*[
        F.struct(F.lit(x).alias("x_name"), F.col(x).cast("double").alias("x")) for x in xs]))
        .alias("_p"), F.col(y).cast("double").alias("y"), F.col(group).alias("series"))
    palette = F.create_map(*[F.lit(t) for kv in colors.items() for t in kv])
    color = F.coalesce(F.try_element_at(palette, F.col("series")), F.lit(default_color))
    return points.select("_p.x_name", "_p.x", "y", "series", color.alias("color"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(col_a, col_b, r) for every ordered pair, each pair over rows where both are present.

    Each row is unpivoted into its upper-triangle pairs with both values present and grouped by
    pair (combined per task, one row per pair); r comes from the pairwise regression sums. NULL
    when fewer than two pairs or either side is constant; the diagonal is exactly 1.
    """
    vals = [as_double(q(c)) for c in columns]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    structs = ", ".join(f"named_struct('i', {i}, 'j', {j}, 'a', {vals[i]}, 'b', {vals[j]})"
                        for i, j in pairs)
    long = df.selectExpr(f"inline(array({structs}))").where("a IS NOT NULL AND b IS NOT NULL")
    sums = long.groupBy("i", "j").agg(F.expr("regr_sxy(a, b) AS sxy"),
                                      F.expr("regr_sxx(a, b) AS sxx"),
                                      F.expr("regr_syy(a, b) AS syy"),
                                      F.expr("count(1) AS n"))
    names = F.array(*[F.lit(c) for c in columns])
    grid = df.sparkSession.createDataFrame(pairs, "i int, j int")
    ok = "(n >= 2 AND sxx > 0 AND syy > 0)"
    r = (f"CASE WHEN NOT coalesce({ok}, false) THEN CAST(NULL AS DOUBLE) "
         f"WHEN i = j THEN CAST(1.0 AS DOUBLE) "
         f"ELSE greatest(CAST(-1.0 AS DOUBLE), least(CAST(1.0 AS DOUBLE), sxy / sqrt(sxx * syy))) END")
    cells = grid.join(sums, ["i", "j"], "left").selectExpr("i", "j", f"{r} AS r")
    both = cells.unionByName(cells.where("i <> j").selectExpr("j AS i", "i AS j", "r"))
    return both.select(names[F.col("i")].alias("col_a"), names[F.col("j")].alias("col_b"), "r")
