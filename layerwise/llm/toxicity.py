"""Toxicity by compression distance.

Text compresses better with a dictionary of text like itself. Two zstandard dictionaries are
trained, one on toxic and one on ordinary wording; each word of a text is compressed with both,
and a word that gets shorter with the toxic dictionary by more than a calibrated threshold speaks
for toxicity. Such words are counted in windows of ``WINDOW_WORDS`` words, and each count is turned
into odds by how often windows of labelled texts with as many are toxic. A text has the mean odds of
its windows: chance hits of a long clean text don't add up, while one clearly toxic passage outweighs
many clean windows around it.

Single words are short for a compressor, so each character is widened to three bytes: a dictionary
match then costs clearly less than its letters. Lengths are computed once per distinct word and
worker.

What is learned from: at most ``MAX_TOXIC`` toxic and ``MAX_ORDINARY`` ordinary labelled texts, in
hash order of their key. Everything else covers every text as a whole.

Defined results: null, empty and blank texts get the score of a text without toxic words. Repeated
rows get the same score. An empty table gives an empty result; without labels of both kinds every
text scores the share of toxic labels (0 without any). Extra columns are kept by :func:`keep_civil`.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import read_documents, share_package

MAX_TOXIC = 1_500
MAX_ORDINARY = 6_000
TOXIC_DICTIONARY = 4_096
ORDINARY_DICTIONARY = 16_384
CACHE_WORDS = 200_000
HELD_OUT_FOLDS = 5
# About the length of a typical text; windows begin every half window.
WINDOW_WORDS = 250
# Windows with more toxic words than this count as having this many.
MOST_HITS = 16

EDGES = b".,;:!?\"'()[]"
# Three bytes for each byte value; any fixed spread of values does.
WIDE = [bytes([(i * 37 + 11) % 251 + 1, (i * 101 + 7) % 241 + 3, (i * 59 + 29) % 239 + 5])
        for i in range(256)]
# Both dictionaries end in this text and every window begins with it, so that the fixed cost of a
# compressed frame is the same for all.
LEAD = bytes(range(200, 232))


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words without outer punctuation, as bytes."""
    return [w for x in (text or "").lower().encode("utf-8", "replace").split()
            if (w := x.strip(EDGES))]


def _widen(word: bytes) -> bytes:
    return b"".join([WIDE[c] for c in b" " + word + b" "])


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        window_log=15, hash_log=12, chain_log=13, search_log=4, min_match=4, target_length=16,
        strategy=zstandard.STRATEGY_BTOPT, write_content_size=0, write_checksum=0,
        write_dict_id=0)
    dictionary = zstandard.ZstdCompressionDict(content + LEAD,
                                               dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def window_hits(hits: Iterable[int], words: int) -> list[int]:
    """Toxic words in each window of a text of ``words`` words, given their places."""
    half = WINDOW_WORDS // 2
    counts = [0] * max(1, -(-words // half) - 1)
    for place in hits:
        at = place // half
        if at < len(counts):
            counts[at] += 1
        if at:
            counts[at - 1] += 1
    return counts


@dataclass
class Model:
    """Both dictionaries, the word threshold, and the odds by number of toxic words in a window."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    odds: list[float]

    def prepare(self) -> None:
        self._toxic, self._ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        self._gains: dict[bytes, int] = {}

    def gain(self, word: bytes) -> int:
        """Bytes that the toxic dictionary saves over the ordinary one."""
        known = self._gains.get(word)
        if known is None:
            if len(self._gains) >= CACHE_WORDS:
                self._gains.clear()
            window = LEAD + _widen(word)
            known = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
            self._gains[word] = known
        return known

    def toxic_words(self, text: str | None) -> list[int]:
        """Number of toxic words in each window of ``text``."""
        words = split_words(text) if self.toxic else []
        return window_hits([i for i, w in enumerate(words) if self.gain(w) >= self.threshold],
                           len(words))

    def score(self, text: str | None) -> float:
        counts = self.toxic_words(text)
        odds = sum(self.odds[min(n, len(self.odds) - 1)] for n in counts) / len(counts)
        return 1 - 1 / (1 + odds)


def _contexts(texts: list[str]) -> dict[bytes, int]:
    """In how many different contexts (words before it) each word stands; copies add nothing."""
    before = defaultdict(set)
    for text in texts:
        words = split_words(text)
        for previous, word in zip([b"", *words], words):
            before[word].add(previous)
    return {w: len(found) for w, found in before.items()}


def _dictionary(words: list[bytes], size: int) -> bytes:
    windows = [_widen(w) for w in words]
    samples = [b"".join(windows[i:i + 8]) for i in range(0, len(windows), 8)]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: take it as it is
        return b"".join(dict.fromkeys(windows))[-size:]


def _odds(positive: np.ndarray, negative: np.ndarray, share: float) -> list[float]:
    """Odds of toxicity by number of toxic words, from how many windows of each kind have as many.

    Where no clean window was seen, the odds grow from count to count as they do on average.
    """
    odds = np.maximum.accumulate((positive + share) / (negative + 1 - share)).tolist()
    growth = (odds[-1] / odds[0]) ** (1 / (len(odds) - 1))
    for n in range(1, MOST_HITS + 1):
        if n >= len(odds):
            odds.append(odds[-1] * growth)
        elif negative[n] < 1:
            odds[n] = max(odds[n], odds[n - 1] * growth)
    return odds


def train(toxic: list[str], ordinary: list[str]) -> Model:
    """Train the dictionaries on two thirds of the texts and calibrate on the rest."""
    share = len(toxic) / max(1, len(toxic) + len(ordinary))
    unknown = Model(b"", b"", 0, [share / (1 - share) if share < 1 else float("inf")])
    if len(toxic) < 3 or len(ordinary) < 3:
        return unknown
    fit = lambda texts: texts[:2 * len(texts) // 3]
    rest = lambda texts: texts[2 * len(texts) // 3:]
    in_toxic, in_ordinary = _contexts(fit(toxic)), _contexts(fit(ordinary))
    ratio = len(fit(ordinary)) / len(fit(toxic))
    least = min(5, max(2, len(fit(toxic)) // 40))
    # Wording typical of toxic texts, by the number of contexts it stands in.
    typical = {w for w, n in in_toxic.items()
               if n >= least and n * ratio >= 10 * (in_ordinary.get(w, 0) + 0.5)}
    if not typical:
        return unknown
    toxic_words = [w for t in fit(toxic) for w in split_words(t) if w in typical]
    ordinary_words = [w for t in fit(ordinary)[:800] for w in split_words(t) if w not in typical]
    model = Model(_dictionary(toxic_words, TOXIC_DICTIONARY),
                  _dictionary(ordinary_words, ORDINARY_DICTIONARY), 0, [])
    model.prepare()
    gains = lambda texts: [np.array([model.gain(w) for w in split_words(t)] or [-99])
                           for t in texts]
    known_toxic, known_ordinary = gains(rest(toxic)), gains(rest(ordinary))

    def errors(threshold: int) -> float:
        missed = np.mean([(g >= threshold).sum() == 0 for g in known_toxic])
        return missed + 2 * np.mean([(g >= threshold).any() for g in known_ordinary])

    model.threshold = min(range(3, 16), key=errors)

    def windows(texts: list[np.ndarray]) -> np.ndarray:
        """Windows by number of toxic words, 4 standing for more; each text counts once."""
        total = np.zeros(5)
        for g in texts:
            counts = window_hits(np.flatnonzero(g >= model.threshold).tolist(), len(g))
            total += np.bincount(np.minimum(counts, 4), minlength=5) / len(counts)
        return total

    model.odds = _odds(windows(known_toxic), windows(known_ordinary), share)
    return Model(model.toxic, model.ordinary, model.threshold, model.odds)


def train_on(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
             label: str = "toxic") -> Model:
    """Train on a bounded sample of the labelled rows, in hash order of ``key``.

    The sample is drawn from the labels alone. Its keys, at most ``MAX_TOXIC`` + ``MAX_ORDINARY``,
    are sent to the documents, so no other text leaves the task that reads it.
    """
    def sample(value: int, most: int) -> DataFrame:
        return (labels.where((F.col(label) == value) & ~held_out(F.col(key)))
                .select(F.col(key).alias("key"), F.col(label).alias("label"),
                        F.xxhash64(F.col(key)).alias("place")).orderBy("place").limit(most))

    chosen = sample(1, MAX_TOXIC).union(sample(0, MAX_ORDINARY))
    rows = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .where(F.col("text").isNotNull()).join(F.broadcast(chosen), "key")
            .orderBy("place").limit(MAX_TOXIC + MAX_ORDINARY).select("label", "text").collect())
    texts = {value: [r["text"] for r in rows if r["label"] == value] for value in (1, 0)}
    for found in texts.values():
        random.Random(5).shuffle(found)
    return train(texts[1], texts[0])


_READY: dict[str, Model] = {}


def _in_this_worker(model: Model) -> Model:
    """``model`` ready to score; one worker keeps its word lengths from task to task."""
    name = repr(model)
    if name not in _READY:
        _READY.clear()
        if model.toxic:
            model.prepare()
        _READY[name] = model
    return _READY[name]


def score_column(text: Column, model: Model) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ready = _in_this_worker(model)
        for texts in batches:
            yield pd.Series([ready.score(t) for t in texts], dtype="float64")

    return score(text)


def held_out(key: Column) -> Column:
    """Every fifth row by checksum of its key is never learned from."""
    return F.crc32(key.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Score and predicted label of every document."""
    model = train_on(docs, labels, key)
    return (share_package(docs).select(key, held_out(F.col(key)).alias("held_out"),
                        score_column(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def keep_civil(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame,
               key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that aren't predicted to be toxic, with all their columns."""
    model = train_on(labelled_docs, labels, key)
    return share_package(docs).where(score_column(F.col("text"), model) < 0.5)


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document of the corpus."""
    return toxicity_scores(read_documents(spark, base_dir),
                           read_documents(spark, base_dir, "labels"))
