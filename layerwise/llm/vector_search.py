"""Approximate nearest neighbours by inner product, with shifted space-filling curves.

Vectors are projected to a few dimensions, shifted, and ordered along a Hilbert curve; near vectors
tend to be near on the curve. Each of several curves has its own projection and shift, so that what
one tears apart another keeps together. Along each curve the keys are cut into ranges; a query looks
into its own range and the neighbouring ones, and the finds of all curves are merged. Scores are
inner products of the original vectors in double precision.

For inner products, each vector gets one more component that lifts all to equal length; the largest
inner product is then the nearest vector.

A bounded sample (``SAMPLE_VECTORS``) fixes the cuts and how many neighbouring ranges to visit: as
few as find ``TARGET_RECALL`` of the true neighbours in the sample. Vectors without structure need
wide windows, clustered ones narrow windows. All vectors are indexed.

Defined results: vectors that are null, zero, or hold null or non-finite components take no part.
Ties go to the smaller id. Equal vectors are searched once, and only as many of them as can be
among the nearest are kept, however many copies there are. With fewer candidates than ``k``, all
are returned. An empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.llm.common import share_package, stored

K = 20
N_CURVES = 12
CURVE_DIMENSIONS = 8
CURVE_BITS = 4
MAX_RANGES = 64
RANGE_VECTORS = 512
SAMPLE_VECTORS = 8_000
SAMPLE_QUERIES = 300
TARGET_RECALL = 0.95
COPY_SLICES = 64


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit coordinates (one per row)."""
    x, n = cells.astype(np.int64).T.copy(), cells.shape[1]
    level = 1 << (bits - 1)
    while level > 1:  # undo the turns of the curve from the coarsest level on
        low = level - 1
        for i in range(n):
            turned = (x[i] & level) > 0
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip, level = np.zeros(x.shape[1], np.int64), 1 << (bits - 1)
    while level > 1:
        flip ^= np.where((x[n - 1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> bit) & 1)
    return key


@dataclass
class Index:
    """Projections, grids and range cuts of all curves, and the ranges to visit on each side."""

    size: int
    length: float
    projections: list[np.ndarray]
    grids: list[tuple[np.ndarray, np.ndarray]]
    cuts: list[np.ndarray]
    reach: int

    def keys(self, vectors: np.ndarray, curve: int, as_query: bool) -> np.ndarray:
        square = (vectors ** 2).sum(axis=1)
        if as_query:
            vectors = vectors * (self.length / np.sqrt(np.maximum(square, 1e-300)))[:, None]
            last = np.zeros(len(vectors))
        else:
            last = np.sqrt(np.maximum(self.length ** 2 - square, 0))
        flat = np.column_stack([vectors, last]) @ self.projections[curve]
        low, step = self.grids[curve]
        cells = np.clip((flat - low) / step, 0, (1 << CURVE_BITS) - 1).astype(np.int64)
        return hilbert_keys(cells, CURVE_BITS)

    def ranges(self, vectors: np.ndarray, curve: int, as_query: bool) -> np.ndarray:
        return np.searchsorted(self.cuts[curve], self.keys(vectors, curve, as_query), side="right")


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    """Rows as doubles; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return out


def fit_index(sample: np.ndarray, length: float, total: int, k: int = K) -> Index:
    """Fit the curves on a sample of distinct vectors; ``total`` is the number of all of them."""
    rng = np.random.default_rng(11)
    n_ranges = int(np.clip(total // RANGE_VECTORS, 1, MAX_RANGES))
    index = Index(sample.shape[1], length, [], [], [], 0)
    queries = sample[:SAMPLE_QUERIES]
    apart = np.full((len(queries), len(sample)), n_ranges, np.int32)
    for curve in range(N_CURVES):
        turned = np.linalg.qr(rng.normal(size=(sample.shape[1] + 1,) * 2))[0]
        index.projections.append(turned[:, :CURVE_DIMENSIONS])
        index.grids.append((np.zeros(1), np.ones(1)))
        lifted = np.column_stack([sample, np.sqrt(np.maximum(
            length ** 2 - (sample ** 2).sum(axis=1), 0))]) @ index.projections[curve]
        low, high = np.quantile(lifted, [0.02, 0.98], axis=0)
        step = np.maximum((high - low) / (1 << CURVE_BITS), 1e-12)
        index.grids[curve] = (low - rng.random(len(low)) * step, step)
        keys = index.keys(sample, curve, False)
        index.cuts.append(np.quantile(keys, np.arange(1, n_ranges) / n_ranges, method="lower"))
        steps = np.abs(index.ranges(queries, curve, True)[:, None]
                       - index.ranges(sample, curve, False)[None, :])
        apart = np.minimum(apart, steps)
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :min(k, max(1, len(sample) - 1))]
    nearest = np.take_along_axis(apart, best, axis=1)
    while (nearest <= index.reach).mean() < TARGET_RECALL and index.reach < n_ranges:
        index.reach += 1
    return index


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, v) of the vectors that take part."""
    finite = lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    v = F.col("v")
    return (vectors.select(F.col(key).cast("long").alias("id"),
                           F.col(vector).cast("array<double>").alias("v"))
            .where(v.isNotNull() & F.forall(v, finite) & F.exists(v, lambda x: x != 0)))


def _distinct(rows: DataFrame, k: int) -> DataFrame:
    """(v, ids): each distinct vector with its ``k`` + 1 smallest ids.

    A query can't have more of its copies among its ``k`` nearest. Copies are first thinned out in
    slices, so that no task sorts all copies of one vector.
    """
    slice_ = F.pmod(F.xxhash64("id"), F.lit(COPY_SLICES))
    thin = rows.withColumn("slice", slice_)
    for part in (["v", "slice"], ["v"]):
        order = Window.partitionBy(*part).orderBy("id")
        thin = thin.withColumn("at", F.row_number().over(order)).where(F.col("at") <= k + 1)
    return thin.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids"))


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id",
            vector: str = "embedding", k: int = K) -> DataFrame:
    """(query_id, rank, ``key``, score): the ``k`` nearest of ``vectors`` for each of ``queries``.

    Both have the columns ``key`` and ``vector``; a row of the same id is not its own neighbour.
    """
    spark = vectors.sparkSession
    known = stored(_distinct(_usable(share_package(vectors), key, vector), k), "vectors")
    asked = _usable(queries, key, vector)
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)
    stats = known.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("size"),
                      F.sqrt(F.max(square)).alias("length")).first()
    schema = f"query_id long, rank int, {key} long, score double"
    if not stats["n"]:
        return spark.createDataFrame([], schema)
    size = stats["size"]
    sample = [r["v"] for r in known.orderBy(F.xxhash64("v")).select("v")
              .limit(SAMPLE_VECTORS).collect()]
    index = fit_index(_matrix(sample, size), stats["length"], stats["n"], k)

    def place(as_query: bool):
        reach = index.reach if as_query else 0

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                flat = _matrix(batch["v"], size)
                for curve in range(N_CURVES):
                    own = index.ranges(flat, curve, as_query)
                    for step in range(-reach, reach + 1):
                        at = own + step
                        inside = (at >= 0) & (at <= len(index.cuts[curve]))
                        yield batch[inside].assign(curve=curve, part=at[inside])

        return rows

    def search(group: tuple, asked: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or found.empty:
            return pd.DataFrame({"v": [], "near": []})
        q, x = _matrix(asked["v"], size), _matrix(found["v"], size)
        ids, near = found["ids"].tolist(), []
        for start in range(0, len(q), 256):
            part = q[start:start + 256]
            scores = part @ x.T
            most = min(k + 1, len(x))
            least = np.partition(scores, len(x) - most, axis=1)[:, len(x) - most]
            for one, row, low in zip(part, scores, least):
                best = np.flatnonzero(row >= low - 1e-9 * abs(low) - 1e-12)
                exact = (x[best] * one).sum(axis=1)
                pairs = [(-s, i) for s, b in zip(exact.tolist(), best) for i in ids[b]]
                near.append(sorted(pairs)[:k + 1])
        return pd.DataFrame({"v": asked["v"], "near": near})

    once = asked.select("v").distinct()
    placed = once.mapInPandas(place(True), "v array<double>, curve int, part int")
    stored_rows = known.mapInPandas(place(False),
                                    "v array<double>, ids array<long>, curve int, part int")
    finds = (placed.groupBy("curve", "part").cogroup(stored_rows.groupBy("curve", "part"))
             .applyInPandas(search, "v array<double>, near array<struct<low:double,id:long>>"))
    # A vector is found at most once on each curve, so the nearest are among the first of the sorted finds.
    first = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, N_CURVES * (k + 1))
    merged = finds.groupBy("v").agg(F.slice(F.array_distinct(first), 1, k + 1).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)
    return (asked.join(merged, "v").select("id", F.posexplode(others).alias("at", "hit"))
            .select(F.col("id").alias("query_id"), (F.col("at") + 1).alias("rank"),
                    F.col("hit.id").alias(key), (-F.col("hit.low")).alias("score")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest embeddings of every twentieth one."""
    table = spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet")
    return nearest(table, table.where("vec_id % 20 = 0"))
