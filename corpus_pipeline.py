"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder of the tables) and returns a frame that is written as Parquet
and read again as the next stage's ``docs``. All but the last return the columns of ``documents``.

An empty table gives an empty result. Documents without a text fail the quality rules. Repeated rows
count as near duplicates. A missing language or source counts as one of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from layerwise.llm.common import read_documents, stored
from layerwise.llm.near_duplicates import keep_one_of_each
from layerwise.llm.quality_rules import keep_good
from layerwise.llm.sequence_packing import pack_documents
from layerwise.llm.source_mix import mixed_documents
from layerwise.llm.toxicity import keep_civil


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not predicted to be toxic; the labels belong to the original table."""
    return keep_civil(docs, read_documents(spark, sf_dir), read_documents(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that each source has its share of the words; some repeat."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k")


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
