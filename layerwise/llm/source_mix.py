"""Mix documents so that each source contributes its target number of words.

Every source's documents are dealt by hash into blocks, a random but repeatable permutation. A
source below its target is drawn as whole rounds of all its blocks plus some more; one above it
gives only some blocks. How many drawn blocks of each source go to which output shard is settled
by a splitting tree: at each node the block quotas are divided between both halves of the shards by
a multivariate hypergeometric draw, so that every shard is an unbiased sample of the mix while the
totals stay exact. Each shard then takes its own disjoint blocks and is shuffled by itself.

Only block totals (at most ``N_BLOCKS`` numbers per source) reach the driver. Blocks are hash
buckets, not tasks: a source with most of the rows is read and joined like any other.

Defined results: documents without text have size 0 and are taken as often as their block. A null
source is a source of its own, last in order. Repeated rows fall into one block and are taken
alike. An empty table gives an empty result. Extra columns are kept by :func:`mixed_documents`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import read_documents, stored, words

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
N_BLOCKS = 512
N_SHARDS = 16
SEED = 17


def targets(sizes: Sequence[float], weights: Sequence[float],
            max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets more than ``max_repeats`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    total, capped = float(sum(sizes)), set()
    while True:
        free = [i for i in range(len(sizes)) if i not in capped]
        rest = total - sum(max_repeats * sizes[i] for i in capped)
        weight = sum(weights[i] for i in free)
        share = {i: rest * weights[i] / weight for i in free}
        above = {i for i in free if share[i] > max_repeats * sizes[i]}
        if not above:
            return [share.get(i, float(max_repeats * sizes[i])) for i in range(len(sizes))]
        capped |= above


def draws(block_words: np.ndarray, target: float) -> np.ndarray:
    """How often to take each block, in order, so that the words taken come near ``target``."""
    total = int(block_words.sum())
    if not total:
        return np.ones(len(block_words), np.int64)
    rounds = int(target // total)
    times, gap = np.full(len(block_words), rounds, np.int64), target - rounds * total
    for i, size in enumerate(block_words):
        if size <= gap:
            times[i] += 1
            gap -= size
    left = np.flatnonzero((times == rounds) & (block_words < 2 * gap))
    if len(left):  # one more block, if that ends nearer to the target
        times[left[np.argmin(np.abs(block_words[left] - gap))]] += 1
    return times


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (columns) for each shard (rows); columns add up to ``quotas``."""
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    size = int(quotas.sum()) * left // n_shards
    part = rng.multivariate_hypergeometric(quotas, size, method="marginals")
    return np.vstack([split_quotas(part, left, rng),
                      split_quotas(quotas - part, n_shards - left, rng)])


def _block(key: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(SEED), F.col(key)), F.lit(N_BLOCKS)).cast("int")


def plan_mix(sized: DataFrame, weights: Sequence[float] = WEIGHTS,
             n_shards: int = N_SHARDS) -> DataFrame:
    """(source, block, source_size, target, shards) from rows of (source, block, size).

    ``shards`` lists the output shard of each time that the block is taken.
    """
    spark = sized.sparkSession
    rows = sized.groupBy("source", "block").agg(F.sum("size").alias("words")).collect()
    by_source: dict[str | None, dict[int, int]] = {}
    for r in rows:
        by_source.setdefault(r["source"], {})[r["block"]] = r["words"]
    names = sorted(by_source, key=lambda s: (s is None, s or ""))
    sizes = [sum(by_source[s].values()) for s in names]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(names))]) if names else []
    plan, times = [], []
    for name, target in zip(names, wanted):
        blocks = sorted(by_source[name])
        times.append((blocks, draws(np.array([by_source[name][b] for b in blocks]), target)))
    rng = np.random.default_rng(SEED)
    quotas = np.array([t.sum() for _, t in times], np.int64)
    shards = split_quotas(quotas, n_shards, rng) if names else np.zeros((1, 0), np.int64)
    for i, (name, (blocks, taken)) in enumerate(zip(names, times)):
        order = rng.permutation(np.repeat(np.arange(n_shards), shards[:, i]))
        ends = np.cumsum(taken)
        for block, end, n in zip(blocks, ends, taken):
            plan.append((name, block, sizes[i], float(wanted[i]), order[end - n:end].tolist()))
    return spark.createDataFrame(
        plan, "source string, block int, source_size long, target double, shards array<int>")


def _join_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnsRenamed({"source": "_source", "block": "_plan_block"})
    return rows.join(plan, rows["source"].eqNullSafe(plan["_source"])
                     & (rows["block"] == plan["_plan_block"])).drop("_source", "_plan_block")


def taken_words(docs: DataFrame, key: str = "doc_id", text: str = "text",
                source: str = "source", n_shards: int = N_SHARDS) -> DataFrame:
    """Per document: size, its source's size and target, the words that the mix takes, and the output
    shard of each time that it takes the document."""
    sized = stored(docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"),
        _block(key).alias("block"), F.size(words(F.col(text))).cast("long").alias("size")), "sizes")
    return _join_plan(sized, plan_mix(sized, n_shards=n_shards)).select(
        F.col("key").alias(key), "size", "source_size", "target",
        (F.col("size") * F.size("shards")).alias("taken"), "shards")


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    source: str = "source", n_shards: int = N_SHARDS) -> DataFrame:
    """The documents that the mix takes, repeated as often, shard by shard in random order."""
    sized = docs.select(F.col(source).cast("string").alias("source"), _block(key).alias("block"),
                        F.size(words(F.col(text))).cast("long").alias("size"))
    plan = plan_mix(sized, n_shards=n_shards)
    rows = docs.select(F.struct("*").alias("row"), F.col(source).cast("string").alias("source"),
                       _block(key).alias("block"))
    drawn = _join_plan(rows, plan).select(
        "row", F.posexplode("shards").alias("draw", "shard"))
    # A shard may span several partitions: rows are spread within it by their random position.
    place = F.xxhash64(F.lit(SEED + 1), F.col(f"row.{key}"), F.col("draw"))
    return (drawn.withColumn("place", place).repartitionByRange("shard", "place")
            .sortWithinPartitions("shard", "place").select("row.*"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix the whole corpus by source."""
    return taken_words(read_documents(spark, base_dir))
