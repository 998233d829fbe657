"""Models over the silver rows: least squares, a level classifier and habit clusters.

The least-squares fit is one distributed aggregate of the Gram matrix (sums of products of the
features) followed by a solve of a (k+1)×(k+1) system on the driver; the classifier and the
clusters use Spark ML estimators, which also train by distributed aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise.functions.numbers import nan_to_null


def complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every given column is present (NaN counts as missing), as doubles."""
    vals = [nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]
    out = df.select(*vals, *[c for c in df.columns if c not in columns])
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return out.where(cond)


def least_squares(df: DataFrame, target: str, features: Sequence[str]) -> DataFrame:
    """(term, coefficient, r_squared): ordinary least squares of ``target`` on ``features``.

    Rows with a missing target or feature are left out. No rows when the system is singular.
    """
    spark = df.sparkSession
    cols = list(features)
    rows = complete_rows(df, [target, *cols])
    xs = [F.lit(1.0)] + [F.col(c) for c in cols]
    k = len(xs)
    aggs = [F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(xs[i] * F.col(target)).alias(f"xy_{i}") for i in range(k)]
    aggs += [F.sum(F.col(target) * F.col(target)).alias("yy"), F.count(F.lit(1)).alias("n")]
    sums = rows.agg(*aggs).first()
    schema = "term string, coefficient double, r_squared double"
    n = sums["n"]
    if not n:
        return spark.createDataFrame([], schema)
    xtx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = sums[f"xx_{i}_{j}"]
    xty = np.array([sums[f"xy_{i}"] for i in range(k)])
    if np.linalg.matrix_rank(xtx) < k:
        return spark.createDataFrame([], schema)
    beta = np.linalg.solve(xtx, xty)
    mean_y = xty[0] / n
    ss_tot = sums["yy"] - n * mean_y * mean_y
    ss_res = sums["yy"] - 2 * beta @ xty + beta @ xtx @ beta
    r2 = float(1 - ss_res / ss_tot) if ss_tot > 0 else None
    terms = ["intercept", *cols]
    return spark.createDataFrame([(t, float(b), r2) for t, b in zip(terms, beta)], schema)


def canonical_level(col: str) -> F.Column:
    """'Low', 'Medium' or 'High' from any case and spacing; NULL for other labels."""
    text = F.initcap(F.lower(F.trim(F.col(col))))
    return F.when(text.isin("Low", "Medium", "High"), text)


def train_level_classifier(df: DataFrame, label: str, features: Sequence[str], seed: int = 7):
    """Fit a multinomial logistic regression of the canonical level on standardized features.

    Rows whose level is not one of the three canonical levels (after trimming and case
    folding), or that miss a feature, are not used for training.
    """
    train = complete_rows(df, features).withColumn("_label", canonical_level(label)) \
        .where(F.col("_label").isNotNull())
    indexer = StringIndexer(inputCol="_label", outputCol="_y", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    model = LogisticRegression(featuresCol="_x", labelCol="_y", family="multinomial",
                               maxIter=100, regParam=0.001)
    return Pipeline(stages=[indexer, assembler, scaler, model]).fit(train)


def score_levels(model, df: DataFrame, features: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Predicted level and its probability for every row that has all features."""
    scored = model.transform(complete_rows(df, features))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_level",
                             labels=model.stages[0].labels)
    return to_label.transform(scored).select(
        *keep, "predicted_level", F.array_max(vector_to_array("probability")).alias("confidence"))


def cluster_habits(df: DataFrame, features: Sequence[str], k: int, keep: Sequence[str],
                   seed: int = 11) -> DataFrame:
    """k-means clusters (Lloyd iterations, k-means|| start) over standardized habits."""
    rows = complete_rows(df, features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(rows)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(rows)
    centers_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    x = vector_to_array("_x")
    center = F.element_at(centers_arr, F.col("cluster") + 1)
    sq = F.aggregate(F.zip_with(x, center, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                     lambda acc, v: acc + v)
    return out.select(*keep, F.col("cluster").cast("int"), F.sqrt(sq).alias("distance"))
