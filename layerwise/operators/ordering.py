"""Global ordering without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead rows are range
partitioned on the full sort key (Spark samples the key tuple, so a hot leading value is split
by the later keys), sorted inside each partition and given their position there. That frame is
checkpointed to the shared checkpoint folder so the positions stay fixed if a task reruns, the
row count per partition is summed into offsets (one number per partition: inlined as a literal
array for up to a thousand partitions, broadcast as a table beyond), and the global number is
offset + position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerwise.functions.sqlexpr import q

_PART = "_part"
_POS = "_pos"

def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _as_sort(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc() if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_by: Sequence[Column | str], name: str = "row_number",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N following ``order_by``, with no gaps.

    ``order_by`` should be a total order (add tie-breakers); otherwise tied rows are numbered in
    an arbitrary but fixed order. The result is checkpointed, so it is computed once.
    """
    order = _as_sort(order_by)
    n = _partitions(df, num_partitions)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    # One row per partition: the offsets are as many numbers as there are partitions.
    sizes = dict(ranged.groupBy(_PART).count().collect())
    offsets, total = [], 0
    for part in range(n):
        offsets.append(total)
        total += sizes.get(part, 0)
    table = df.sparkSession.createDataFrame(list(enumerate(offsets)), f"{_PART} int, _offset bigint")
    numbered = ranged.join(F.broadcast(table), _PART)
    return numbered.selectExpr(*[q(c) for c in df.columns], f"_offset + {_POS} + 1 AS {q(name)}")


def tile_of_rank(rank: Column, total: Column, tiles: int) -> Column:
    """NTILE(tiles) from a 1-based rank over ``total`` rows: the first total % tiles tiles hold
    one row more than the others."""
    q = F.floor(total / tiles).cast("long")
    m = (total % tiles).cast("long")
    big = m * (q + 1)
    small_tile = m + F.floor((rank - 1 - big) / F.when(q > 0, q).otherwise(F.lit(1))).cast("long") + 1
    return (F.when(rank <= big, F.floor((rank - 1) / (q + 1)).cast("long") + 1)
            .otherwise(small_tile)).cast("int")


def number_and_tile(df: DataFrame, order_by: Sequence[Column | str], tiles: int,
                    rank_name: str = "rank", tile_name: str = "tile",
                    num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..N and add their NTILE(tiles) bucket, both over the whole frame."""
    numbered = number_rows(df, order_by, rank_name, num_partitions)
    total = numbered.agg(F.count(F.lit(1)).alias("_total"))
    return (numbered.crossJoin(F.broadcast(total))
            .withColumn(tile_name, tile_of_rank(F.col(rank_name), F.col("_total"), tiles))
            .drop("_total"))
