"""Exactly-once micro-batch output for Structured Streaming jobs.

Each micro-batch writes its outputs into ``<table>/batch_id=<n>`` through a staging folder that
is renamed into place. The stream's checkpoint records which batches ran; a batch replayed after
a crash finds its folder already committed and skips it, so a restart at any point neither loses
nor repeats rows. Aggregating jobs write per-batch partial aggregates and merge them when read,
which keeps no unbounded state in the stream and does not depend on batch sizes or order.

Every batch costs some seconds, however little it holds. Streams of files therefore fill their
batches by size, not by a number of files: many small files then take few batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from layerwise.sources.tables import hadoop_fs, append_run

# Bytes of files that one micro-batch takes; a larger file makes a batch of its own.
BATCH_BYTES = 1 << 30

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """List many files or folders with a few tasks per core; by default each gets its own task."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    fs, path = hadoop_fs(spark, f"{table.rstrip('/')}/batch_id={batch_id}")
    return fs.exists(path)


def write_batch(spark: SparkSession, frame: DataFrame, table: str, batch_id: int) -> None:
    """Commit ``frame`` as batch ``batch_id`` of ``table`` unless that batch is already there."""
    if committed(spark, table, batch_id):
        return
    append_run(spark, frame, table, "batch_id", str(batch_id))


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All committed batches of a table (empty with ``schema`` when none ran yet)."""
    fs, path = hadoop_fs(spark, table)
    has_batches = fs.exists(path) and any(
        s.getPath().getName().startswith("batch_id=") for s in fs.listStatus(path))
    if not has_batches:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {table}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).drop("batch_id")


def run_to_completion(stream: DataFrame, outputs: Callable[[DataFrame], dict[str, DataFrame]],
                      target: str, checkpoint: str) -> StreamingQuery:
    """Process everything available now, writing each batch's outputs exactly once.

    ``outputs`` maps a micro-batch to named frames; each lands in ``<target>/<name>``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            for name, frame in outputs(batch).items():
                write_batch(spark, frame, f"{target}/{name}", batch_id)
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
