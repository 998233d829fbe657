"""Count the tokens of texts under a unigram vocabulary, sharing work between words.

The best split of a word into vocabulary pieces follows from the best splits of its beginnings.
Distinct words are inserted into a trie, and each node keeps the best score and token count of the
text from the root to it: words with a common beginning compute it once, and a word's count is read
off the node where it ends. Each Python worker keeps its trie from task to task and starts a new
one when it grows beyond ``MAX_NODES``; nothing is shuffled.

Piece scores are log probabilities by Zipf's law from the order of the vocabulary, which lists
frequent pieces first. Characters that no piece covers count one token per byte.

Defined results: null, empty and blank texts have 0 tokens. Repeated rows get equal counts. An
empty table gives an empty result. Only the named columns are read.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.llm.common import read_documents, share_package

MAX_NODES = 1_000_000
WORD_START = "▁"
BYTE_SCORE = -20.0


def zipf_scores(pieces: list[str]) -> dict[str, float]:
    """Log probability of each piece by its place in the vocabulary."""
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    scores: dict[str, float] = {}
    for i, piece in enumerate(pieces):
        scores.setdefault(piece, -math.log(i + 1) - total)
    return scores


class CountingTrie:
    """Token counts of words; see the module for the method."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=1)
        self.clear()

    def clear(self) -> None:
        self.next: dict[tuple[int, str], int] = {}
        # Per node: best score so far and, among equals, the fewest tokens.
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.words: dict[str, int] = {}

    def count(self, word: str) -> int:
        known = self.words.get(word)
        if known is None:
            known = self.words[word] = self._insert(WORD_START + word)
        return known

    def _insert(self, text: str) -> int:
        node, path = 0, [0]
        for end, char in enumerate(text, 1):
            following = self.next.get((node, char))
            if following is None:
                following = self.next[node, char] = len(self.best)
                self.best.append(self._forward(text, end, path))
            node = following
            path.append(node)
        return -self.best[node][1]

    def _forward(self, text: str, end: int, path: list[int]) -> tuple[float, int]:
        """Best (score, minus tokens) of ``text[:end]`` from the nodes on its path."""
        n_bytes = len(text[end - 1].encode("utf-8", "replace"))
        score, tokens = self.best[path[end - 1]]
        best = (score + BYTE_SCORE * n_bytes, tokens - n_bytes)
        for start in range(max(0, end - self.longest), end):
            piece = self.scores.get(text[start:end])
            if piece is not None:
                score, tokens = self.best[path[start]]
                best = max(best, (score + piece, tokens - 1))
        return best


_TRIES: dict[str, CountingTrie] = {}


def _trie(model_path: str) -> CountingTrie:
    if model_path not in _TRIES:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
                  if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        _TRIES[model_path] = CountingTrie(zipf_scores(pieces))
    return _TRIES[model_path]


def count_tokens(docs: DataFrame, model_path: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and the number of tokens of every text."""
    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = _trie(model_path)
        for texts in batches:
            counts = []
            for one in texts:
                if len(trie.best) > MAX_NODES:
                    trie.clear()
                counts.append(sum(map(trie.count, (one or "").split())))
            yield pd.Series(counts, dtype="int64")

    return share_package(docs).select(key, tokens(F.col(text)).alias("n_tokens"))


def document_token_counts(spark: SparkSession, base_dir: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_documents(spark, base_dir), f"{folder}/piece_bpe_32k.model")
