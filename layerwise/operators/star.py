"""Dimensional modelling: surrogate keys, lookup dimensions, fact rows and key checks.

Key checks are the database constraints of a star, expressed as aggregates and anti-joins that
run before any table is written, so a violation fails the load instead of corrupting it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from layerwise.operators.ordering import number_rows


def lookup_dimension(df: DataFrame, value_col: str, key_name: str, order_col: str) -> DataFrame:
    """Distinct values of ``value_col`` numbered 1..k in order of first appearance.

    The first appearance is the smallest ``order_col`` per value (a map-side combined
    aggregate); the numbering itself is distributed.
    """
    firsts = df.groupBy(value_col).agg(F.min(order_col).alias("_first"))
    numbered = number_rows(firsts, [F.col("_first")], key_name)
    return numbered.select(F.col(key_name).cast("long").alias(key_name), value_col)


# Largest lookup dimension, by the bytes of its values and keys, that is sent to every task.
BROADCAST_LOOKUP_BYTES = 32_000_000


def resolve_key(df: DataFrame, dim: DataFrame, value_col: str, key_name: str,
                broadcast_bytes: int = BROADCAST_LOOKUP_BYTES) -> DataFrame:
    """Replace ``value_col`` by its dimension key (NULL matches NULL); the value is dropped.

    Lookup values are typically few and very unevenly used (one level can hold most rows), so
    a shuffle join would put a hot value's rows in one task. The dimension is measured first and
    broadcast up to ``broadcast_bytes``; a larger one is joined by shuffle, where adaptive
    execution splits skewed partitions.
    """
    d = dim.select(F.col(value_col).alias("_dim_value"), F.col(key_name).alias("_dim_key"))
    value_bytes = F.coalesce(F.octet_length(F.col("_dim_value").cast("string")), F.lit(0))
    if (d.agg(F.sum(value_bytes + 16)).first()[0] or 0) <= broadcast_bytes:
        d = F.broadcast(d)
    joined = df.join(d, df[value_col].eqNullSafe(d["_dim_value"]), "left")
    return joined.drop(value_col, "_dim_value").withColumnRenamed("_dim_key", key_name)


def split_dimension(df: DataFrame, row_key: str, key_name: str, columns: Sequence[str],
                    int_columns: Sequence[str] = ()) -> DataFrame:
    """Project one column group with the row key, without deduplicating.

    ``int_columns`` are rounded half up to whole numbers and typed int; NULL and numbers that no int
    can hold give NULL.
    """
    ints = set(int_columns)
    out = [F.col(row_key).cast("long").alias(key_name)]
    for c in columns:
        out.append(F.round(F.col(c).try_cast("decimal(38,10)"), 0).try_cast("int").alias(c) if c in ints
                   else F.col(c))
    return df.select(*out)


@dataclass
class TableSpec:
    """Constraints of one star table."""

    name: str
    key: str
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    max_length: dict[str, int] = field(default_factory=dict)


def key_constraint_violations(tables: dict[str, DataFrame],
                              specs: Sequence[TableSpec]) -> DataFrame:
    """(table_name, column_name, check_name, violations) for every declared check.

    Per table: key_null and key_duplicate on its key, then not_null, unique and max_length on
    the declared columns. Duplicates count every row whose value occurs more than once; the
    counting is a grouped aggregate, so it needs no single task to hold a key's rows.
    """
    parts = []
    for spec in specs:
        df = tables[spec.name]

        def dup_rows(col: str) -> DataFrame:
            return (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
                    .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                         .cast("long").alias("violations")))

        def labelled(col: str, check: str, violations: str) -> str:
            return f"named_struct('table_name', '{spec.name}', 'column_name', '{col}', " \
                   f"'check_name', '{check}', 'violations', CAST({violations} AS BIGINT))"

        nulls = [(spec.key, "key_null")] + [(c, "not_null") for c in spec.not_null]
        aggs = [f"count_if(`{c}` IS NULL) AS `n_{i}`" for i, (c, _) in enumerate(nulls)]
        aggs += [f"count_if(length(`{c}`) > {n}) AS `l_{i}`"
                 for i, (c, n) in enumerate(spec.max_length.items())]
        rows = [labelled(c, k, f"`n_{i}`") for i, (c, k) in enumerate(nulls)]
        rows += [labelled(c, "max_length", f"`l_{i}`") for i, c in enumerate(spec.max_length)]
        parts.append(df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))"))
        for col, check in [(spec.key, "key_duplicate")] + [(c, "unique") for c in spec.unique]:
            parts.append(dup_rows(col).select(
                F.lit(spec.name).alias("table_name"), F.lit(col).alias("column_name"),
                F.lit(check).alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unbroken_span(df: DataFrame, key: str) -> tuple[int, int] | None:
    """The first and last of the unique whole numbers in ``key`` if none between them is missing."""
    if not isinstance(df.schema[key].dataType, IntegralType):
        return None
    n, first, last = df.agg(F.count(key), F.min(key), F.max(key)).first()
    return (first, last) if n and last - first + 1 == n else None


def orphan_rows(fact: DataFrame, fact_key: str,
                references: Sequence[tuple[str, DataFrame, str]],
                unique_dimension_keys: Collection[str] = ()) -> DataFrame:
    """(fact_key, missing): fact rows whose foreign keys are NULL or absent from their dimension.

    ``references`` lists (foreign key column, dimension, dimension key). Each check is an
    anti-join on the key columns only; the (usually few) failures are then grouped per fact row
    and ``missing`` lists the failing columns in the given order.

    ``unique_dimension_keys`` names the foreign keys whose dimension is known to hold no key twice.
    Serial keys without gaps are then all numbers from the first to the last, so comparing with
    these two replaces the join of two long tables.
    """
    misses = None
    for i, (fk, dim, dim_key) in enumerate(references):
        rows = fact.select(fact_key, fk)
        serial = fk in unique_dimension_keys and isinstance(fact.schema[fk].dataType, IntegralType)
        if serial and (span := unbroken_span(dim, dim_key)):
            orphans = rows.where(F.col(fk).isNull() | ~F.col(fk).between(*span))
        else:
            keys = dim.select(F.col(dim_key).alias("_k")).where(F.col("_k").isNotNull())
            orphans = rows.join(keys, F.col(fk) == F.col("_k"), "left_anti")
        miss = orphans.select(
            fact_key, F.struct(F.lit(i).alias("i"), F.lit(fk).alias("name")).alias("_m"))
        misses = miss if misses is None else misses.unionByName(miss)
    grouped = misses.groupBy(fact_key).agg(F.sort_array(F.collect_list("_m")).alias("_ms"))
    return grouped.select(fact_key, F.transform("_ms", lambda m: m["name"]).alias("missing"))


def unreferenced_rows(fact: DataFrame,
                      references: Sequence[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """(table_name, key_value): dimension rows no fact row points at. NULL keys are skipped.

    ``references`` lists (dimension name, dimension key, dimension, fact column).
    """
    out = None
    for name, dim_key, dim, fk in references:
        used = fact.select(F.col(fk).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        rows = (dim.select(F.col(dim_key).alias("key_value")).where(F.col("key_value").isNotNull())
                .join(used, F.col("key_value") == F.col("_k"), "left_anti")
                .select(F.lit(name).alias("table_name"), F.col("key_value").cast("long")))
        out = rows if out is None else out.unionByName(rows)
    return out


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table, in the given order."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def violations(checks: DataFrame) -> list[dict]:
    """The failing checks (violations > 0), collected; at most one row per declared check."""
    return [r.asDict() for r in checks.where(F.col("violations") > 0).collect()]
