"""Whiten embeddings: centred, uncorrelated components of variance one, from exact statistics.

Vectors become integers (256 steps to a unit). Their cross-products are counted, not multiplied: the
numbers of one dimension are shifted to start at zero and split into bit planes, which are packed
across rows, 64 to a word. The ones two planes share, weighted by their places, add up to the exact
cross-product. Tasks return one matrix each; the sums are centred as integers, so no rounding enters
before the covariance matrix is solved for its components.

Each distinct vector counts once, so copies don't pull the components towards themselves.

Defined results: vectors that are null or hold null or non-finite entries are left out; shorter ones
are filled up with zeros. Repeated rows stay. Components without variance have no whitened value
(null), as with a single vector. A deviation beyond 64 bits is null. An empty table gives an empty
result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import share_package, stored

STEPS = 256
COMPONENTS = 4
BLOCK_ROWS = 8_192


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """The exact sums over rows of ``x_i * x_j`` for unsigned 64-bit numbers (rows × dimensions)."""
    rows, size = numbers.shape
    bits = max(1, int(numbers.max()).bit_length())
    planes = np.zeros((size, bits, -(-rows // 64) * 8), np.uint8)
    for bit in range(bits):
        ones = (numbers.T >> np.uint64(bit)) & np.uint64(1)
        planes[:, bit, :-(-rows // 8)] = np.packbits(ones.astype(np.uint8), axis=1)
    words = planes.view(np.uint64)
    # Weighted counts stay below rows * 2^bits; Python's integers take over where 64 bits end.
    kind = np.int64 if bits + rows.bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], kind)
    out = np.zeros((size, size), object)
    for i in range(size):
        for bit in range(bits):
            shared = np.bitwise_count(words[i, bit] & words[i:]).sum(axis=2, dtype=np.int64)
            out[i, i:] += (shared.astype(kind) @ weights).astype(object) << bit
        out[i:, i] = out[i, i:]
    return out


def scatter(numbers: np.ndarray) -> np.ndarray:
    """Exact cross-products of signed numbers; row and column 0 hold the row count and the sums."""
    low = numbers.min(axis=0)
    shifted = np.column_stack([np.ones(len(numbers), np.uint64),
                               numbers.view(np.uint64) - low.view(np.uint64)])
    found = cross_products(shifted)
    # x = y + low, so x_i x_j = y_i y_j + low_i y_j + y_i low_j + low_i low_j.
    shift = np.r_[0, low.astype(object)]
    sums = found[0]
    return (found + np.outer(shift, sums) + np.outer(sums, shift)
            + np.outer(shift, shift) * int(found[0, 0]))


@dataclass
class Whitening:
    """Exact count and sums of the distinct vectors, and the leading components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: list[float | None]

    def whiten(self, numbers: np.ndarray) -> np.ndarray:
        """Whitened values (rows × components); NaN for components without variance."""
        centred = numbers - self.sums.astype(float) / self.n
        return centred @ self.components / np.sqrt(self.variances)

    def deviation(self, numbers: np.ndarray) -> list[int | None]:
        """The exact squared distance from the mean, times n², of each row."""
        reach = self.n * max(abs(int(numbers.max())), abs(int(numbers.min()))) + max(abs(self.sums))
        kind = np.int64 if numbers.shape[1] * reach ** 2 < 2**63 else object
        gaps = numbers.astype(kind) * self.n - self.sums.astype(kind)
        return [d if d < 2**63 else None for d in (gaps * gaps).sum(axis=1).tolist()]


def solve(products: np.ndarray, components: int) -> Whitening:
    """The components of the exact cross-products that :func:`scatter` returns."""
    n, sums = int(products[0, 0]), products[0, 1:]
    centred = products[1:, 1:] * n - np.outer(sums, sums)  # n² times the covariance
    covariance = np.array([[value / n**2 for value in row] for row in centred.tolist()])
    variances, vectors = np.linalg.eigh(covariance)
    trace = sum(centred.diagonal().tolist()) / n**2
    variances, vectors = variances[::-1][:components], vectors[:, ::-1][:, :components]
    none = variances <= trace * len(sums) * np.finfo(float).eps
    explained = [float(v) / trace if trace else None for v in np.where(none, 0.0, variances)]
    return Whitening(n, sums, vectors, np.where(none, np.nan, variances), explained)


def fixed_point(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, x): the usable vectors as whole numbers of 1/256."""
    finite = lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))
    usable = (vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("v"))
              .where(F.col("v").isNotNull() & F.forall("v", finite)))
    return usable.select("key", F.transform("v", lambda c: F.floor(c * STEPS)).alias("x"))


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for row, x in zip(out, vectors):
        row[:len(x)] = x
    return out


def _blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield _matrix(batch["x"].iloc[start:start + BLOCK_ROWS], size)


def _summed(rows: DataFrame, size: int, measure) -> dict[tuple[int, int], object]:
    """The sum of the matrices ``measure(block)`` over all blocks of ``rows``, entry by entry.

    What comes back to the driver has the size of one matrix, whatever the number of rows.
    """
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(measure(block) for block in _blocks(batches, size))
        if isinstance(total, np.ndarray):
            i, j = np.triu_indices(len(total))
            yield pd.DataFrame({"i": i, "j": j, "value": [str(v) for v in total[i, j].tolist()]})

    # Exact integers travel as text, since Arrow has no type for them.
    kind = "decimal(38,0)" if measure is scatter else "double"
    sums = (rows.mapInPandas(parts, "i int, j int, value string")
            .groupBy("i", "j").agg(F.sum(F.col("value").cast(kind)).alias("value")))
    return {(r["i"], r["j"]): r["value"] for r in sums.collect()}


def fit(distinct: DataFrame, size: int, components: int = COMPONENTS) -> Whitening:
    """Fit on a table of distinct vectors ``x`` with up to ``size`` entries."""
    products = np.zeros((size + 1, size + 1), object)
    for (i, j), value in _summed(distinct, size, scatter).items():
        products[i, j] = products[j, i] = int(value)
    return solve(products, components)


def identity_error(distinct: DataFrame, size: int, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    real = np.flatnonzero(~np.isnan(model.variances))
    if not len(real):
        return None

    def measure(block: np.ndarray) -> np.ndarray:
        white = model.whiten(block)[:, real]
        return white.T @ white

    found = _summed(distinct, size, measure)
    return max(abs(value / model.n - (i == j)) for (i, j), value in found.items())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """(``key``, component, n, deviation, whitened, explained, identity_error) for every usable vector
    and component, the one with the largest variance first."""
    spark = vectors.sparkSession
    rows = fixed_point(share_package(vectors), key, vector)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    size = distinct.agg(F.max(F.size("x"))).first()[0]
    if not size:
        kind = vectors.schema[key].dataType.simpleString()
        return spark.createDataFrame([], f"`{key}` {kind}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    model = fit(distinct, size, components)
    error = identity_error(distinct, size, model)

    @F.pandas_udf("deviation long, whitened array<double>")
    def measure(x: pd.Series) -> pd.DataFrame:
        numbers = _matrix(x, size)
        return pd.DataFrame({"deviation": pd.array(model.deviation(numbers), "Int64"),
                             "whitened": list(model.whiten(numbers))})

    explained = F.array(*[F.lit(e).cast("double") for e in model.explained])
    return (rows.select("key", measure("x").alias("m"))
            .select("key", "m.deviation", F.posexplode("m.whitened").alias("at", "whitened"))
            .select(F.col("key").alias(key), (F.col("at") + 1).alias("component"),
                    F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
                    F.get(explained, F.col("at")).alias("explained"),
                    F.lit(error).cast("double").alias("identity_error")))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of all embeddings."""
    return whiten(spark.read.parquet(f"{base_dir.rstrip('/')}/embeddings.parquet"))
