"""One spelling for labels that differ only in case or outer white space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layerwise.operators.star import resolve_key


def label_spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, raw_text, rows, label) for every distinct text of the given columns.

    The label is the most frequent spelling of its class without outer white space; on a tie, the
    first by code point. NULL has no label.
    """
    texts = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns]))
        .alias("t")).select("t.*").where("raw_text IS NOT NULL")
    counted = (texts.groupBy("column_name", "raw_text").agg(F.count("*").alias("rows"))
               .withColumn("_spelling", F.regexp_replace("raw_text", r"(?U)^\s+|\s+\z", ""))
               .withColumn("_class", F.lower("_spelling")))
    # A class has few spellings, however many rows use them.
    spelled = Window.partitionBy("column_name", "_class", "_spelling")
    one_class = (Window.partitionBy("column_name", "_class")
                 .orderBy(F.desc("_uses"), "_spelling")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (counted.withColumn("_uses", F.sum("rows").over(spelled))
            .withColumn("label", F.first("_spelling").over(one_class))
            .select("column_name", "raw_text", "rows", "label"))


def with_labels(df: DataFrame, spellings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``df`` with every text of ``columns`` replaced by its label; all else stays as it is."""
    names = df.columns
    for c in columns:
        labels = spellings.where(F.col("column_name") == c).select(F.col("raw_text").alias(c), "label")
        df = resolve_key(df, labels, c, "label").withColumnRenamed("label", c)
    return df.select(*names)
