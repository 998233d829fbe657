"""Current responses: per response id only the latest submitted version, merged batch by batch.

The table keeps two parts, written together as one committed version: the current row per
response id, and the distinct row hashes seen per response id (which count its versions). A
merge combines the stored parts with a batch using aggregates that are combined per task before
the shuffle (``max_by`` of the ranking key, distinct hashes), so a response id with very many
versions costs one partial row per task. Merging the same rows again, or the same rows split
into batches in any order, gives the same table; a stopped merge leaves the previous version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.plans import survey
from layerwise.plans.storage import job_dir
from layerwise.sources.tables import latest_version, write_versioned

KEY = "response_id"


def row_hash(columns: list[str]) -> Column:
    """Hash of all values and of which of them are null; a hash of the values alone skips nulls."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def version_rank(df: DataFrame) -> Column:
    """Latest submission time first (a missing time lowest), then latest ingested_at; a row hash
    makes the choice among remaining ties fixed."""
    submitted = parse_local_timestamp("submitted_at")
    return F.struct(submitted.isNotNull().alias("has_time"), submitted.alias("submitted"),
                    F.col("ingested_at").alias("ingested"), row_hash(df.columns).alias("h"))


def merge(current: DataFrame | None, hashes: DataFrame | None, batch: DataFrame
          ) -> tuple[DataFrame, DataFrame]:
    """New (current rows, version hashes) after merging ``batch``."""
    columns = batch.columns
    incoming = batch.select(F.col(KEY), F.struct(*columns).alias("_row"),
                            version_rank(batch).alias("_rank"))
    new_hashes = batch.select(F.col(KEY), row_hash(columns).alias("row_hash"))
    if current is not None:
        stored = current.select(F.col(KEY), F.struct(*columns).alias("_row"), F.col("_rank"))
        incoming = stored.unionByName(incoming)
        new_hashes = hashes.unionByName(new_hashes)
    latest = incoming.groupBy(KEY).agg(F.max_by("_row", "_rank").alias("_row"),
                                       F.max("_rank").alias("_rank"))
    rows = latest.select("_row.*", "_rank")
    return rows, new_hashes.distinct()


def upsert(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge ``batch`` into the table at ``target``; returns the table with ``versions``."""
    version = latest_version(spark, target)
    current = hashes = None
    if version is not None:
        current = spark.read.parquet(f"{version}/current")
        hashes = spark.read.parquet(f"{version}/hashes")
    rows, new_hashes = merge(current, hashes, batch)
    written = write_versioned(spark, target, {"current": rows, "hashes": new_hashes})
    return read_current(spark, written, batch.columns)


def read_current(spark: SparkSession, version_dir: str, columns: list[str]) -> DataFrame:
    rows = spark.read.parquet(f"{version_dir}/current")
    counts = spark.read.parquet(f"{version_dir}/hashes").groupBy(KEY).agg(
        F.count(F.lit(1)).cast("long").alias("versions"))
    return rows.join(counts, KEY, "left").select(*columns, "versions")


def upsert_latest_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all survey rows into a fresh current-responses table."""
    target = job_dir(spark, "upsert_latest_responses", base_dir, fresh=True)
    return upsert(spark, survey.read_survey(spark, base_dir), target)
