"""Quality rules: reject texts whose make-up is unlike that of any reference language.

A text is described by two histograms: its characters by class, and its words by the commonest
words of a language. Each is compared with the histogram of all texts in that language by the
Jensen-Shannon distance (0 equal, 1 disjoint). Short texts have noisy histograms, so each
comparison applies only from a minimum length on. Two plain rules come first: a minimum number of
words and a limit on repeated passages.

Defined results: a null, empty or blank text has no words and is rejected. Repeated rows are
judged row by row, each on its own text. An empty table gives an empty result. Columns other than
the named ones are ignored by :func:`quality_report` and returned unchanged by :func:`keep_good`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import bind, read_documents, spaced

SYMBOLS = r"[#*$%&|<>]"
PUNCTUATION = r"[!-/:-@\[-`{-~]"

# Reference histograms. The commonest words of each language with their share of all words, in
# percent, rounded from word frequency lists of running prose.
COMMON_WORDS = {
    "de": {"der": 4.0, "die": 3.7, "und": 3.0, "in": 2.0, "den": 1.3, "von": 1.2, "zu": 1.2,
           "das": 1.1, "mit": 0.9, "sich": 0.8},
    "en": {"the": 6.5, "of": 3.4, "and": 2.9, "to": 2.6, "a": 2.2, "in": 2.1, "is": 1.0,
           "that": 1.1, "it": 0.9, "for": 0.9},
    "es": {"de": 6.0, "la": 3.8, "que": 3.0, "el": 2.8, "en": 2.6, "y": 2.5, "los": 1.7,
           "se": 1.2, "del": 1.1, "las": 1.1},
    "fr": {"de": 5.0, "la": 3.0, "le": 2.5, "et": 2.2, "les": 2.0, "des": 1.7, "en": 1.4,
           "un": 1.2, "du": 1.2, "une": 1.1},
}
# Share of letters and digits, separators, symbols and other punctuation in the characters of
# running prose, in percent; much the same in all these languages.
CHARACTER_CLASSES = [81.5, 16.0, 0.0, 2.5]

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# From this many characters or words on, a histogram is compared with the references.
MIN_CHARS_COMPARED = 80
MIN_WORDS_COMPARED = 100
MAX_CLASS_DISTANCE = 0.14
MAX_WORD_DISTANCE = 0.29


def _repeated_words(words: Column, window: int) -> Column:
    """How many of ``words`` lie in a window of ``window`` words that occurs twice or more."""
    def windows(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - window)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k)
                                                          for k in range(window)]))

    def covered(hashes: Column) -> Column:
        # Equal windows are neighbours once sorted by hash.
        ordered = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

        def positions(ordered: Column) -> Column:
            twin = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
            repeated = F.filter(ordered, lambda x, i: twin(x, i - 1) | twin(x, i + 1))
            return F.sort_array(F.transform(repeated, lambda x: x["at"]))

        # Overlapping windows share words: each adds what lies beyond the one before.
        return F.aggregate(
            bind(ordered, positions),
            F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
            lambda acc, at: F.struct(
                at.alias("last"), (acc["n"] + F.least(F.lit(window), at - acc["last"])).alias("n")),
            lambda acc: acc["n"])

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    hashes = bind(F.transform(words, lambda w: F.xxhash64(w)), windows)
    return F.when(F.size(words) > window, bind(hashes, some)).otherwise(0)


def _duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(spaced(x)) != "")
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _common_words(words: Column) -> Column:
    """For each language, the number of each of its common words and of all other words."""
    every = sorted({w for listed in COMMON_WORDS.values() for w in listed})
    forms = every + [w.capitalize() for w in every]

    def counts(found: Column, listed: list[str]) -> Column:
        known = F.array(*[F.size(found) - F.size(F.array_remove(found, w)) for w in listed])
        return bind(known, lambda known: F.concat(known, F.array(
            F.size(words) - F.aggregate(known, F.lit(0), lambda a, b: a + b))))

    found = F.transform(F.filter(words, lambda w: w.isin(forms)), F.lower)
    return bind(found, lambda found: F.struct(*[
        counts(found, listed).alias(lang) for lang, listed in COMMON_WORDS.items()]))


def _measures(text: Column) -> Column:
    text = F.coalesce(text, F.lit(""))

    def of(pieces: Column) -> Column:
        # Splitting at every separator leaves one piece more than there are separators.
        n_chars = F.char_length(text)
        spaces = F.size(pieces) - 1
        return bind(F.array_remove(pieces, ""), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            n_chars.cast("long").alias("n_chars"),
            (n_chars - spaces).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(text, F.lit(PUNCTUATION)).cast("long").alias("n_punctuation"),
            _common_words(words).alias("common"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(words, REPEAT_WINDOW).cast("long").alias("n_repeat_words")))

    return bind(F.split(spaced(text), " "), of)


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the measures of each text in the struct column ``_measures``.

    They pass through a one-element explode, past which the optimizer moves no condition: each
    text is measured once, however many later expressions use the result.
    """
    return docs.select("*", F.explode(F.array(_measures(F.col(text)))).alias("_measures"))


def _class_counts(m: Column) -> Column:
    """Letters and digits, separators, symbols, other punctuation."""
    return F.array(m["word_chars"] - m["n_punctuation"], m["n_chars"] - m["word_chars"],
                   m["n_symbols"], m["n_punctuation"] - m["n_symbols"])


def _distance(counts: Column, total: Column, percent: Iterable[float]) -> Column:
    """Jensen-Shannon distance (base 2) between ``counts`` / ``total`` and fixed shares."""
    part = lambda p, q: F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)
    terms = F.zip_with(counts, F.array(*[F.lit(x / 100) for x in percent]),
                       lambda c, q: part(c / total, q) + part(q, c / total))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def judged(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures and the verdict of each text in the struct ``_quality``."""
    m = F.col("_measures")
    failed = ((m["n_words"] < MIN_WORDS)
              | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"]))
    to_language = [_distance(m["common"][name], m["n_words"],
                             [*shares.values(), 100 - sum(shares.values())])
                   for name, shares in COMMON_WORDS.items()]
    distances = F.struct(
        F.when(m["n_chars"] >= MIN_CHARS_COMPARED,
               _distance(_class_counts(m), m["n_chars"], CHARACTER_CLASSES)).alias("by_class"),
        F.when(m["n_words"] >= MIN_WORDS_COMPARED,
               F.array_min(F.array(*to_language))).alias("by_word"))
    d = F.col("_distances")
    strange = (F.coalesce(d["by_class"] > MAX_CLASS_DISTANCE, F.lit(False))
               | F.coalesce(d["by_word"] > MAX_WORD_DISTANCE, F.lit(False)))
    return (_measured(docs, text)
            .select("*", F.explode(F.array(distances)).alias("_distances"))
            .withColumn("_quality", F.struct(
                *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words")],
                failed.alias("base_failed"),
                F.when(failed, False).otherwise(~strange).alias("kept"),
                d["by_class"].alias("class_distance"), d["by_word"].alias("word_distance")))
            .drop("_measures", "_distances"))


def quality_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its measures, the plain rules' result and the final verdict."""
    rows = docs.select(F.col(key), F.col(text).alias("text"))
    return judged(rows).select(key, "_quality.*")


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns."""
    return judged(docs, text).where("_quality.kept").drop("_quality")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document of the corpus."""
    return quality_report(read_documents(spark, base_dir))
