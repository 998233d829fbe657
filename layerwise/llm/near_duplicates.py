"""Near-duplicate texts by exact n-gram Jaccard similarity: a grouped prefix join.

Two texts link when the sets of their word n-grams overlap by at least a given percentage. If they
do, each must hold most of the other's n-grams, so they share one among the first few ("prefix")
under any common order of n-grams. The join uses that in stages, each of which loses no link:

1. Texts with equal sets are collapsed into one.
2. Texts stay only if enough of their smallest hashes occur in another text as well.
3. Of those, n-grams are ordered by frequency, rarest first; texts of the same size with the same
   prefix form a group, and only groups that share a prefix n-gram meet. A list of groups is
   dropped when an earlier n-gram brings all of them together anyway.
4. Groups that meet are expanded, and the similarity of their members is counted exactly, block by
   block. Each block returns a spanning forest of its links, not all pairs.

Linked texts are then joined into components. The stages work on hashes of 64 bits.

Defined results: null, empty and blank texts have no n-grams, link with nothing and are their own
component. Texts with fewer words than an n-gram count as one n-gram. Repeated rows are equal texts
and share a component. An empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.llm.common import only_keys, read_documents, share_package, stored

CHUNK_BYTES = 500_000
BLOCK_TEXTS = 1_500
# Bytes of each hash that travel to a comparison; enough to tell the n-grams of one block apart.
GRAM_BYTES = 6

_rng = np.random.default_rng(20_240_229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, 9, 10, 11, 12, 13]] = True
_BYTE[_SEPARATOR] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text."""
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    ends = np.cumsum([len(p) + 1 for p in parts])
    apart = _SEPARATOR[data]
    starts = np.flatnonzero(apart[:-1] & ~apart[1:]) + 1
    if not len(starts):
        return [np.zeros(0, np.int64) for _ in texts]
    # A word's hash sums its bytes' numbers, each times a number for its place in the word.
    place = np.arange(len(data)) - np.repeat(np.r_[0, starts], np.diff(np.r_[0, starts, len(data)]))
    factor = _mix(np.arange(1, int(place.max()) + 2, dtype=np.uint64) * _STEP) | np.uint64(1)
    words = _mix(np.add.reduceat(_BYTE[data] * factor[place], starts))
    last = np.searchsorted(starts, ends)
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        grams = grams * _STEP + words[k:k + len(grams)]
    grams, sets, begin = _mix(grams).view(np.int64), [], 0
    for end in last.tolist():
        if end - begin >= width:
            sets.append(np.unique(grams[begin:end - width + 1]))
        elif end > begin:
            whole = np.uint64(end - begin)
            for w in words[begin:end]:
                whole = np.array([whole * _STEP + w])[0]
            sets.append(_mix(np.array([whole])).view(np.int64))
        else:
            sets.append(np.zeros(0, np.int64))
        begin = end
    return sets


def _chunks(batches: Iterator[pd.DataFrame], width: int) -> Iterator[tuple[pd.DataFrame, list]]:
    """Batches cut so that the arrays for one chunk of text stay small, with their sets."""
    with np.errstate(over="ignore"):
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum().to_numpy()
            for _, part in batch.groupby((size // CHUNK_BYTES).astype(int), sort=False):
                yield part, ngram_sets(part["text"].tolist(), width)


def _prefix(n: Column, percent: int) -> Column:
    """How many n-grams a text of ``n`` may hold beyond those of a linked text, plus one."""
    return (n - F.ceil(n * percent / 100) + 1).cast("int")


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, set fingerprint and smallest hashes of every text."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _chunks(batches, width):
            rows = []
            for s in sets:
                n = len(s)
                extra = n - -(-n * percent // 100) + 1
                marks = _mix(s.view(np.uint64) + _STEP)
                rows.append((n, int(s.sum()), int(marks.sum(dtype=np.uint64).view(np.int64)),
                             s[:extra + extra // 2 + 1]))
            yield pd.DataFrame({"key": part["key"].to_numpy(), **dict(zip(
                ("n", "sum1", "sum2", "smallest"), map(list, zip(*rows))))})

    return share_package(docs).mapInPandas(
        sketch, "key long, n long, sum1 long, sum2 long, smallest array<long>")


def _shared(rows: DataFrame) -> DataFrame:
    """Rows (key, n, gram) whose n-gram occurs in at least two texts, with its frequency."""
    counted = rows.withColumn("texts", F.count("*").over(Window.partitionBy("gram")))
    return counted.where("texts > 1")


def _candidates(docs: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """(key, n, grams): texts that may have a link, with the n-grams that others hold too,
    rarest first."""
    few = sketches.select("key", "n", F.explode("smallest").alias("gram"),
                          F.size("smallest").alias("looked_at"))
    some = (_shared(few).groupBy("key", "n", "looked_at").agg(F.count("*").alias("found"))
            .where(F.col("found") >= F.col("looked_at") - _prefix(F.col("n"), percent))
            .select("key"))

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, sets in _chunks(batches, width):
            yield pd.DataFrame({"key": part["key"].to_numpy(), "n": [len(s) for s in sets],
                                "grams": sets})

    sets = only_keys(docs, stored(some, "some"), "key").mapInPandas(
        whole, "key long, n long, grams array<long>")
    return (_shared(sets.select("key", "n", F.explode("grams").alias("gram")))
            .groupBy("key", "n")
            .agg(F.sort_array(F.collect_list(F.struct("texts", "gram"))).alias("grams"))
            .where(F.size("grams") >= F.ceil(F.col("n") * percent / 100))
            .withColumn("grams", F.transform("grams", lambda g: g["gram"])))


def _meetings(texts: DataFrame, percent: int) -> DataFrame:
    """(meeting, key): which texts to compare with each other."""
    # N-grams that no other text holds come first in the order; they fill part of the prefix.
    own = (F.col("n") - F.size("grams")).cast("int")
    prefixed = texts.select("key", "n", F.slice("grams", 1, F.greatest(
        _prefix(F.col("n"), percent) - own, F.lit(0))).alias("prefix")).where(F.size("prefix") > 0)
    member = prefixed.select("key", F.xxhash64("n", "prefix").alias("group"), "n", "prefix")
    groups = member.groupBy("group").agg(
        F.first("prefix").alias("prefix"), F.count("*").alias("members"))
    places = groups.select("group", F.posexplode("prefix").alias("at", "gram"), "prefix").select(
        "group", "gram", F.get("prefix", F.col("at") - 1).alias("before"))
    lists = places.groupBy("gram").agg(
        F.count("*").alias("groups"), F.count("before").alias("later"),
        F.min("before").alias("low"), F.max("before").alias("high"))
    together = (F.col("later") == F.col("groups")) & (F.col("low") == F.col("high"))
    lists = lists.where((F.col("groups") > 1) & ~F.coalesce(together, F.lit(False)))
    met = places.join(lists.select("gram"), "gram").select(F.col("gram").alias("meeting"), "group")
    alone = groups.where("members > 1").select(F.col("group").alias("meeting"), "group")
    return met.union(alone).join(member.select("group", "key"), "group").select("meeting", "key")


def _links(texts: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) that connect all linked texts."""
    meetings = stored(_meetings(texts, percent), "meetings")
    # Near copies share many n-grams, so many meetings have the same texts; one of them is enough.
    sizes = (meetings.groupBy("meeting").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("sum1"),
        F.bit_xor(F.xxhash64("key", F.lit(1))).alias("sum2"))
        .groupBy("n", "sum1", "sum2").agg(F.min("meeting").alias("meeting"))
        .select("meeting", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    # Every pair of blocks is compared once; a text goes to each pair that its block is in.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (meetings.join(sizes, "meeting")
              .select("meeting", "key", block.alias("block"), other)
              .select("meeting", "key", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j")))

    @F.pandas_udf("binary")
    def packed(grams: pd.Series) -> pd.Series:
        return grams.map(lambda g: np.ascontiguousarray(
            np.asarray(g, "<i8").view(np.uint8).reshape(-1, 8)[:, :GRAM_BYTES]).tobytes())

    def unpacked(grams: bytes) -> np.ndarray:
        wide = np.zeros((len(grams) // GRAM_BYTES, 8), np.uint8)
        wide[:, :GRAM_BYTES] = np.frombuffer(grams, np.uint8).reshape(-1, GRAM_BYTES)
        return wide.view("<i8").ravel()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        keys, n = rows["key"].to_numpy(), rows["n"].to_numpy()
        order = np.argsort(keys, kind="stable")
        grams = [unpacked(g) for g in rows["grams"]]
        _, column = np.unique(np.concatenate(grams), return_inverse=True)
        row = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
        common = np.zeros((len(rows), len(rows)), np.float32)
        for start in range(0, int(column.max()) + 1, 4096):
            here = (column >= start) & (column < start + 4096)
            part = np.zeros((len(rows), 4096), np.float32)
            part[row[here], column[here] - start] = 1
            common += part @ part.T
        linked = 100 * common >= percent * (n[:, None] + n[None, :] - common)
        # Walk from the smallest key of each component; keep the edges to it.
        root, edges = np.full(len(rows), -1), []
        for first in order:
            if root[first] >= 0:
                continue
            root[first], front = first, linked[first] & (root < 0)
            while front.any():
                root[front] = first
                front = linked[front].any(axis=0) & (root < 0)
            edges += [(keys[first], keys[i]) for i in np.flatnonzero(root == first) if i != first]
        return pd.DataFrame(edges, columns=["a", "b"], dtype="int64")

    return (placed.join(texts.select("key", "n", packed("grams").alias("grams")), "key")
            .groupBy("meeting", "i", "j").applyInPandas(compare, "a long, b long").distinct())


def components(edges: DataFrame) -> DataFrame:
    """(key, component): the smallest key that each node of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest of them.
    """
    def step(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("low"))
        low = F.least("a", "low")
        return pairs.join(least, "a").select(F.col("b"), low.alias("low"), F.col("a"))

    pairs = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "edges")
    state = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = step(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        small = step(large)
        pairs = stored(small.select(F.explode(F.array("b", "a")).alias("a"), F.col("low")
                                    .alias("b")).where("a <> b").distinct(), "edges")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "key")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id) of every document; see the module for the method."""
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    sketches = stored(_sketches(rows, width, percent), "sketches")
    same = ["n", "sum1", "sum2"]
    first = sketches.where("n > 0").groupBy(same).agg(F.min("key").alias("first"))
    distinct = first.select(F.col("first").alias("key"))
    texts = stored(_candidates(rows, sketches.join(distinct, "key", "left_semi")
                               .dropDuplicates(["key"]), width, percent)
                   .dropDuplicates(["key"]), "candidates")
    linked = components(_links(texts, percent))
    return (sketches.select("key", *same).join(first, same, "left")
            .join(linked.withColumnRenamed("key", "first"), "first", "left")
            .select(F.col("key").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "key").alias("component_id")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: of each component the smallest key stays, once.

    Rows without a key can't be told apart by it, so of these only repeats of a text go. Different texts
    that share a key stay or go together.
    """
    found = near_duplicates(docs, key, text, width, percent)
    kept = found.where(F.col(key) == F.col("component_id")).select(key)
    staying = docs.join(kept, key, "left_semi").unionByName(docs.where(F.col(key).isNull()))
    return staying.dropDuplicates([key, text]).select(docs.columns)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose 4-word shingles overlap by 85 percent or more."""
    return near_duplicates(read_documents(spark, base_dir), width=4, percent=85)
