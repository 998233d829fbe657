"""Find passages of benchmark items in training documents, by winnowing.

An item is cut into windows of ``window`` words; a shorter item is one window. A document word is hit
if it lies in an occurrence of a window.

To find them without comparing all windows, both sides are winnowed: of the k-gram hashes in each
window, only the smallest is kept as its fingerprint. Equal windows keep equal fingerprints, so every
shared window is found. Documents' fingerprints carry the stretch of words they stand for and are
joined with those of the benchmark. The few that meet are extended: their stretches are cut into
windows again and compared word by word, so a chance meeting of hashes is no hit.

Defined results: a word is a run of ASCII letters (A-Z count as a-z), digits and characters beyond
ASCII. Null and empty texts have no words and no hits; items without words or without an id count for
nothing. Equal texts have equal results, repeated rows stay. An empty table gives an empty result,
and an empty benchmark no hits. Only the named columns are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from layerwise.llm.common import read_documents, share_package, stored
from layerwise.llm.word_arrays import WordReader, Words, mix

WINDOW = 10
# Up to so many rows of the benchmark (one hash or one window each), or of texts with hits (some 100
# bytes each), are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 1_000_000
BROADCAST_TEXTS = 200_000

SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def winnow(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Fingerprints of all windows of ``size`` words that lie in one text.

    Returns (fingerprint, first, last) for each run of windows that share one: the windows starting
    at the words ``first`` to ``last``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    k = (size + 1) // 2
    grams = np.full(len(hashes) - k + 1, size, np.uint64)
    for i in range(k):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
    grams = mix(grams)
    least, at = grams[:n], np.arange(n)
    for i in range(1, size - k + 1):
        other = grams[i:i + n]
        better = other <= least
        least, at = np.where(better, other, least), np.where(better, np.arange(i, i + n), at)
    text = np.r_[0, np.cumsum(words.broken)]
    whole = text[size - 1:size - 1 + n] == text[:n]
    starts = np.flatnonzero(whole)
    if not len(starts):
        return (np.zeros(0, np.int64),) * 3
    apart = (at[starts[1:]] != at[starts[:-1]]) | (np.diff(starts) != 1)
    new = np.r_[0, np.flatnonzero(apart) + 1]
    first, last = starts[new], starts[np.r_[new[1:], len(starts)] - 1]
    return least[first].view(np.int64), first, last


def fingerprints(texts: DataFrame, key: str, text: str, sizes: list[int]) -> DataFrame:
    """(``key``, size, mark, start, words): the winnowed fingerprints of all texts.

    ``key`` is a binary column. ``words`` is the stretch covered by the windows of ``size`` words that
    have the fingerprint ``mark``; its first word has the number ``start`` in the text.
    """
    reader = WordReader(SEPARATORS, overlap=max(sizes) - 1)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                keys = batch.column(0)
                for words in reader.read(batch.column(1)):
                    hashes = words.hashes()
                    for size in sizes:
                        marks, first, last = winnow(words, hashes, size)
                        yield pa.RecordBatch.from_arrays([
                            keys.take(pa.array(words.row[first])),
                            pa.array(np.full(len(marks), size, np.int32)), pa.array(marks),
                            pa.array(words.index[first]),
                            words.stretches(first, last + size - 1)],
                            [key, "size", "mark", "start", "words"])

    return share_package(texts).select(key, text).mapInArrow(
        find, f"{key} binary, size int, mark long, start long, words string")


def _windows(prints: DataFrame, *keep: str) -> DataFrame:
    """Cut the stretches of fingerprints into their windows: (*keep, start, size, window)."""
    words = F.split("words", " ")
    cut = lambda w: F.transform(
        F.sequence(F.lit(1), F.size(w) - F.col("size") + 1),
        lambda i: F.struct((F.col("start") + i - 1).alias("start"),
                           F.array_join(F.slice(w, i, F.col("size")), " ").alias("window")))
    return (prints.withColumn("words", words)
            .select(*keep, "size", F.explode(cut(F.col("words"))).alias("cut"))
            .select(*keep, "size", "cut.start", "cut.window"))


def _small(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(table) if table.count() <= most else table


@F.arrow_udf(LongType())
def count_words(texts: pa.Array) -> pa.Array:
    """The number of words of each text; null has none."""
    counts = np.zeros(len(texts), np.int64)
    for words in WordReader(SEPARATORS).read(texts):
        counts += np.bincount(words.row, minlength=len(texts))
    return pa.array(counts)


def benchmark_windows(benchmark: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """(mark, size, window, items): every distinct window with the sorted ids of its items."""
    n = F.least(count_words(F.col(text)), F.lit(window)).cast("int")
    items = (share_package(benchmark)
             .select(F.col(item).cast("string").cast("binary").alias("item"),
                     F.col(text).alias("text"), n.alias("n"))
             .where("item IS NOT NULL AND n > 0"))
    sizes = [r["n"] for r in items.select("n").distinct().collect()]  # at most ``window`` numbers
    if not sizes:
        return benchmark.sparkSession.createDataFrame(
            [], "mark long, size int, window string, items array<string>")
    prints = None
    for size in sizes:
        some = fingerprints(items.where(F.col("n") == size), "item", "text", [size])
        prints = some if prints is None else prints.union(some)
    return (_windows(prints, "item", "mark").groupBy("mark", "size", "window")
            .agg(F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items")))


def _covered(hits: DataFrame) -> DataFrame:
    """(digest, n_hit): how many words the windows found in each text cover together."""
    # Windows overlap, so their words are listed once before they are counted.
    spread = hits.select("digest", F.explode(F.sequence(
        F.col("start"), F.col("start") + F.col("size") - 1)).alias("word")).distinct()
    return spread.groupBy("digest").agg(F.count("*").alias("n_hit"))


def _items(hits: DataFrame, windows: DataFrame) -> DataFrame:
    """(digest, n_items, items_sha256): the items found in each text.

    Windows with the same items form one set, and the ids are put together once for each
    combination of sets, however many texts share it.
    """
    sets = windows.select("items_id", "items").dropDuplicates(["items_id"])
    found = hits.groupBy("digest").agg(F.sort_array(F.collect_set("items_id")).alias("sets"))
    ids = (found.select("sets").distinct().select("sets", F.explode("sets").alias("items_id"))
           .join(sets, "items_id").select("sets", F.explode("items").alias("item"))
           .groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("ids"))
           .select("sets", F.size("ids").cast("long").alias("n_items"),
                   F.sha2(F.array_join("ids", ","), 256).alias("items_sha256")))
    return found.join(ids, "sets").drop("sets")


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = WINDOW) -> DataFrame:
    """(``key``, n_words, n_hit, n_items, items_sha256, contaminated) for every document.

    ``n_hit`` counts the words that occur in windows of the benchmark, ``n_items`` the items these
    come from, and ``items_sha256`` is the hash of their sorted, comma-joined ids.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text), F.lit(""))))
    rows = share_package(docs).select(F.col(key).alias("key"), digest.alias("digest"),
                                      count_words(F.col(text)).alias("n_words"))
    windows = stored(benchmark_windows(benchmark, item, item_text, window)
                     .withColumn("items_id", F.md5(F.to_json("items"))), "benchmark-windows")
    sizes = [r["size"] for r in windows.select("size").distinct().collect()]
    no_items = hashlib.sha256(b"").hexdigest()
    if sizes:
        prints = fingerprints(docs.select(digest.alias("digest"), F.col(text).alias("text")),
                              "digest", "text", sizes)
        met = prints.join(_small(windows.select("mark", "size").distinct()), ["mark", "size"],
                          "left_semi")
        hits = stored(_windows(met, "digest").join(_small(windows.select("window", "size", "items_id")),
                                                   ["window", "size"])
                      .select("digest", "start", "size", "items_id").distinct(), "benchmark-hits")
        found = stored(_covered(hits).join(_items(hits, windows), "digest"), "benchmark-texts")
        rows = rows.join(_small(found, BROADCAST_TEXTS), "digest", "left")
    else:
        rows = rows.selectExpr("*", "0L AS n_hit", "0L AS n_items", "'' AS items_sha256")
    hit: Column = F.coalesce("n_hit", F.lit(0))
    return rows.select(F.col("key").alias(key), "n_words", hit.alias("n_hit"),
                       F.coalesce("n_items", F.lit(0)).alias("n_items"),
                       F.when(hit > 0, F.col("items_sha256")).otherwise(no_items).alias("items_sha256"),
                       (hit > 0).alias("contaminated"))


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    return contamination(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))
