"""Mine phrases whose words belong together, from a weighted graph of overlapping word runs.

The texts are seen as a graph: its nodes are runs of ``longest`` - 1 words, and each phrase of
``longest`` words is an edge from its first run to its last, weighted by how often it occurs. Only
edges are counted in the texts. What flows through a node is its edges' weight plus the pieces of
text that end there, and that is how often the shorter phrase occurs; the same step leads to still
shorter ones. A piece ends at a punctuation mark or a line break.

Where (nearly) all that flows through a phrase goes on to, or comes from, one longer phrase, both lie
on one unary path. Such paths are compacted: the longer phrase stays. A phrase's score compares its
count with those of its two parts, at the cut where they are least tied to each other.

Defined results: null texts count as empty, a null language as ``und``. Repeated rows count each time.
An empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.llm.common import read_documents, share_package, stored
from layerwise.llm.word_arrays import WordReader

LONGEST = 4
LEAST = 30
PATH_PERCENT = 80
TOP = 2000
SCORE_SCALE = 2_000_000

BREAKS = b".,;:!?\n\x0b\x0c\r"
SEPARATORS = b" \t" + BREAKS
# Bytes of text a worker looks at together, which keeps its memory small.
UNIT_BYTES = 200_000
# Edges that a task gathers before it adds up equal ones and passes them on.
HELD_EDGES = 400_000
# Words and word pairs with more than this share of the edges of a sample of texts are split.
BUSY_SHARE = 0.001
SAMPLE_TEXTS = 2_000


def edges(docs: DataFrame, text: str, lang: str, longest: int) -> DataFrame:
    """(lang, phrase, n): one edge for each word of the texts, equal ones partly added up.

    ``phrase`` holds the word and those after it, ``longest`` in all. Near the end of a piece it is
    shorter.
    """
    reader = WordReader(SEPARATORS, BREAKS, overlap=longest - 1, unit=UNIT_BYTES)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for words in reader.read(batch.column(1)):
                first = np.flatnonzero(~words.again)
                ends = np.flatnonzero(words.broken)
                last = np.minimum(first + longest - 1, ends[np.searchsorted(ends, first)])
                yield pa.table({"lang": batch.column(0).take(pa.array(words.row[first])),
                                "phrase": words.stretches(first, last)})

    def added(tables: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(["lang", "phrase"], use_threads=False)
        counts = grouped.aggregate([([], "count_all")]).rename_columns({"count_all": "n"})
        yield from counts.select(["lang", "phrase", "n"]).to_batches(max_chunksize=50_000)
        pa.default_memory_pool().release_unused()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            held: list[pa.Table] = []
            for table in found(batches):
                held.append(table)
                if sum(map(len, held)) >= HELD_EDGES:
                    full, held = held, []
                    yield from added(full)
            if held:
                yield from added(held)

    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text"))
    return share_package(rows).mapInArrow(count, "lang string, phrase string, n long")


def _start(size: int) -> Column:
    return F.substring_index("phrase", " ", size)


def busy_starts(docs: DataFrame, text: str, lang: str) -> list[str]:
    """The words and word pairs that start more than ``BUSY_SHARE`` of the edges of a sample of texts.

    They only decide how the edges are spread over tasks, not what is counted.
    """
    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    starts = (edges(docs.sample(share, seed=1), text, lang, 2)
              .select("n", F.explode(F.array(F.lit(""), _start(1), "phrase")).alias("start"))
              .groupBy("start").agg(F.sum("n").alias("n")))
    total = starts.where("start = ''").agg(F.sum("n")).first()[0] or 0
    return [r["start"] for r in starts.where(F.col("n") > BUSY_SHARE * total).collect()]


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                  least: int = LEAST) -> DataFrame:
    """(lang, size, phrase, n): how often each phrase of up to ``longest`` words occurs.

    Phrases with a count below ``least`` are left out. The row of size 0 counts all words.
    """
    # Edges meet by their first word, those of busy words by two and of busy pairs by three. Edges and the
    # flow of their nodes are added up where they are; only what is left of it moves again.
    starts = busy_starts(docs, text, lang)
    busy = _start(2).isin(starts)
    place = F.when(busy, _start(3)).when(_start(1).isin(starts), _start(2)).otherwise(_start(1))
    met = edges(docs, text, lang, longest).repartition("lang", place)
    # Counted phrases go along unchanged. What still flows (size 0) adds to the count of its node and
    # goes on to the next shorter one.
    rows = met.select("lang", place.alias("place"), F.lit(0).alias("size"), "phrase", "n")
    entry = lambda n, phrase: F.array(F.struct(F.lit(n).alias("size"), phrase.alias("phrase")))
    phrase, n = F.col("phrase"), F.col("n")
    for size in range(longest, 1, -1):
        rows = rows.groupBy("lang", "place", "size", "phrase").agg(F.sum("n").alias("n"))
        whole = F.size(F.split("phrase", " ")) == size
        counted = ((n >= least) | busy if size == 2 else n >= least) & whole
        onward = entry(0, _start(size - 1)) if size > 2 else F.concat(
            entry(1, _start(1)), entry(0, F.lit("")))
        entries = (F.when(F.col("size") > 0, entry(F.col("size"), phrase))
                   .when(counted, F.concat(onward, entry(size, phrase))).otherwise(onward))
        rows = (rows.select("lang", "place", "n", F.explode(entries).alias("e"))
                .select("lang", "place", "e.size", "e.phrase", "n"))
    return (rows.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
            .where((n >= least) | (F.col("size") == 0)))


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def off_path(counts: DataFrame, percent: int = PATH_PERCENT) -> DataFrame:
    """The phrases of two words and more that no longer phrase takes along on a unary path.

    It is enough to look one word ahead and back: a phrase two words longer occurs no more often than
    the one between.
    """
    words = counts.where("size > 2").withColumn("words", F.split("phrase", " "))
    size = F.col("size")
    through = (words.select("lang", "n", F.explode(F.array(_part(1, size - 1), _part(2, size - 1)))
                            .alias("phrase"))
               .groupBy("lang", "phrase").agg(F.max("n").alias("through")))
    big = lambda c: F.col(c).cast("decimal(20,0)")
    return (counts.where("size > 1").join(through, ["lang", "phrase"], "left")
            .where(F.col("through").isNull() | (big("through") * 100 < big("n") * percent))
            .drop("through"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST,
                 least: int = LEAST, percent: int = PATH_PERCENT, top: int = TOP) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts and ``n`` all words of the language.
    """
    counts = stored(phrase_counts(docs, text, lang, longest, least), "phrase-counts")
    cuts = (off_path(counts, percent).withColumn("words", F.split("phrase", " "))
            .select("lang", "phrase", F.col("n").alias("a"), "words",
                    F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("first"),
                    _part(F.col("cut") + 1, F.size("words")).alias("rest")))
    known = counts.where("size > 0")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)),
                         ["lang", part])
    score = F.expr(f"CAST(CAST(a AS DECIMAL(20,0)) * {SCORE_SCALE} AS DECIMAL(38,0)) "
                   "div (CAST(l AS DECIMAL(20,0)) + r)")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
              .select("lang", "phrase", "a", "weakest.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return (ranked.join(totals, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language in all documents."""
    return collocations(read_documents(spark, base_dir))
