"""Hold back rows whose combination of background values would single a person out.

Rows with equal background values form a group, sized by the people in it. Groups that are too small
first lose their finest column; what is then still too small is held back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _small_groups(df: DataFrame, columns: Sequence[str], person: str, k: int) -> DataFrame:
    people = df.select(*columns, person).distinct().groupBy(*columns).agg(F.count(person).alias("_n"))
    return people.where(F.col("_n") < k).select(*[F.col(c).alias(f"_{c}") for c in columns])


def _same(df: DataFrame, groups: DataFrame, columns: Sequence[str]):
    return reduce(lambda a, b: a & b, [df[c].eqNullSafe(groups[f"_{c}"]) for c in columns])


def suppress_small_groups(df: DataFrame, finest: str, others: Sequence[str], person: str,
                          k: int = 5, mask: str = "*") -> DataFrame:
    """``df`` so that each combination of ``finest`` and ``others`` stands for ``k`` people or more.

    Rows of smaller groups get ``mask`` in ``finest``; those alone are grouped again by ``others``, and
    rows of groups still smaller than ``k`` are left out. NULL equals NULL; ``person`` is never NULL.
    """
    columns = [finest, *others]
    small = _small_groups(df, columns, person, k)
    large = df.join(small, _same(df, small, columns), "left_anti")
    masked = df.join(small, _same(df, small, columns), "left_semi").withColumn(finest, F.lit(mask))
    alone = _small_groups(masked, others, person, k)
    return large.unionByName(masked.join(alone, _same(masked, alone, others), "left_anti"))
