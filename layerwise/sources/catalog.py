"""Publish frames as catalog tables, so that queries need only their names.

New files and a new catalog entry are written for every table before any name changes hands: a run that
fails until then leaves the earlier tables as they were. Earlier files are never touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _rename(spark: SparkSession, database: str, old: str, new: str) -> None:
    kind = "VIEW" if spark.catalog.getTable(f"`{database}`.`{old}`").tableType == "VIEW" else "TABLE"
    spark.sql(f"ALTER {kind} `{database}`.`{old}` RENAME TO `{database}`.`{new}`")


def _replace(spark: SparkSession, database: str, name: str, staged: str) -> None:
    """Give the table ``staged`` the name ``name``.

    An earlier external table loses its catalog entry only. The files of a managed table would go with
    its entry, so it and a view stay in the catalog, as ``<name>_before_<run>``."""
    earlier = f"{name}_before_{staged.rsplit('_', 1)[1]}"
    known = spark.catalog.tableExists(f"`{database}`.`{name}`")
    if known:
        _rename(spark, database, name, earlier)
    try:
        _rename(spark, database, staged, name)
    except Exception:
        if known:
            _rename(spark, database, earlier, name)
        raise
    if known and spark.catalog.getTable(f"`{database}`.`{earlier}`").tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE `{database}`.`{earlier}`")


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], keys: dict[str, str], path: str,
                   buckets: int | None = None) -> dict[str, DataFrame]:
    """Replace the catalog tables named in ``tables``; their files go to a new folder under ``path``.

    Tables in ``keys`` are stored in ``buckets`` by that column (by default as many as shuffles have
    partitions), so joins on it don't move them. Session views that hide a published name are dropped.
    """
    database, run = spark.catalog.currentDatabase(), uuid.uuid4().hex
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for name, table in tables.items():
            if name in keys:  # one file for each bucket
                writer = (table.repartition(buckets, keys[name]).write
                          .bucketBy(buckets, keys[name]).sortBy(keys[name]))
            else:
                writer = table.write
            writer.format("parquet").option("path", f"{path.rstrip('/')}/{run}/{name}").saveAsTable(
                f"`{database}`.`{name}_{run}`")
    except Exception:
        for name in tables:
            spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}_{run}`")
        raise
    for name in tables:
        spark.catalog.dropTempView(name)
        _replace(spark, database, name, f"{name}_{run}")
    return {name: spark.table(f"`{database}`.`{name}`") for name in tables}
