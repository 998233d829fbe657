"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.session import storage_root

# The characters that separate words: space, tab, line feed, vertical tab, form feed and
# carriage return. Any other run of characters is a word.
SEPARATORS = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda, an expression written out is computed again for every element; a lambda
    variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spaced(text: Column) -> Column:
    """``text`` with every separator replaced by a space; null gives an empty text."""
    out = F.coalesce(text, F.lit(""))
    for c in SEPARATORS[1:]:
        out = F.replace(out, F.lit(c), F.lit(" "))
    return out


def words(text: Column) -> Column:
    """The words of ``text`` in order; null and blank texts give an empty array."""
    return F.array_remove(F.split(spaced(text), " "), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    no more than the tasks it was running.
    """
    path = f"{storage_root(df.sparkSession)}/work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only_keys(rows: DataFrame, keys: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """The rows whose ``key`` is in the stored table ``keys``.

    Up to ``most`` keys (8 bytes each) are sent to every executor, which spares moving the rows;
    beyond that both sides are shuffled.
    """
    return rows.join(F.broadcast(keys) if keys.count() <= most else keys, key, "left_semi")


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def share_package(df: DataFrame) -> DataFrame:
    """Let Python workers on this machine import the package that holds this module.

    It matters where the package is used from a source folder; on a cluster it is installed or
    sent along with the job. Returns ``df``.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = df.sparkSession.sparkContext.environment
    known = environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))
    return df
