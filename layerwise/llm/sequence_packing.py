"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how well pieces can be packed, and it has at most as
many rows as a sequence has tokens. How often to use each combination of lengths that fits a sequence
is a linear program over that histogram. It is solved by multiplicative weights: a knapsack dynamic
program finds the combinations of greatest price, and the price of a length falls as its pieces are
covered. The solution is rounded down and the program solved again for what is left, until few pieces
remain, which are placed best-fit. The result is a plan in terms of ranks within each length; Spark
numbers the pieces and looks each one up, so no task or group holds more than a slice.

Defined results: a null text counts as empty and still gives one piece, its end token. Documents
longer than a sequence are cut so that all pieces but the first are full. Repeated rows are packed
separately. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layerwise.llm.common import read_documents, share_package, stored

SEQUENCE_TOKENS = 1024
END_TOKEN = 2
CACHE_WORDS = 100_000
# Multiplicative weights: the most rounds, the part of each length that a round may cover, and how fast
# prices fall with the part covered.
ROUNDS = 200
STEP = 0.1
RATE = 0.3
# Combinations that fall short of the greatest price by at most this part are used as well.
NEAR_BEST = 0.05
# How much more a token of the longest pieces is worth at first; otherwise short ones run out early.
LONG_FIRST = 0.05
# The program is solved again while more pieces than this are left.
LAST_PIECES = 10_000
# Pieces are numbered within (length, slice); a slice holds about this many.
SLICE_PIECES = 200_000

# A space that ends or lies within a longer run of white space is tokenized with that run.
SPACE_RUN = re.compile(r"\s (?!\S)")


# How byte-level BPE splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class _Encoder:
    """Token ids of texts as little-endian bytes, computed once per distinct word.

    In byte-level BPE a word and the space before it are tokenized by themselves, so the ids of a
    text are those of its words in a row. New words are encoded from the rank file, which is
    faster; texts with runs of spaces or special tokens are encoded whole by the full tokenizer.
    """

    _cached: dict[str, "_Encoder"] = {}

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path + ".json")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.plain = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.ids: dict[str, bytes] = {}

    @classmethod
    def of(cls, path: str) -> "_Encoder":
        if path not in cls._cached:
            cls._cached[path] = cls(path)
        return cls._cached[path]

    def _word(self, word: str) -> bytes:
        return array("I", self.plain(word)).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.ids) > CACHE_WORDS:
            self.ids.clear()
        found, ids = [], self.ids
        for text in texts:
            if SPACE_RUN.search(text) or any(s in text for s in self.special):
                whole = self.tokenizer.encode(text, add_special_tokens=False).ids
                found.append(array("I", whole).tobytes())
                continue
            first, *words = text.split(" ")
            for word in set(words).difference(ids):
                ids[word] = self._word(" " + word)
            found.append(self._word(first) + b"".join(map(ids.__getitem__, words)))
        return found


PIECES = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType())])


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of each document: its place in the document, length and checksum.

    ``tokenizer`` is the path of a byte-level BPE vocabulary without its ending; both its
    ``.json`` and its ``.tiktoken`` file are used.
    """
    end = np.array([END_TOKEN], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        encoder = _Encoder.of(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                rows = []
                for name, ids in zip(part["key"], encoder.encode(part["text"].tolist())):
                    ids += end
                    n = len(ids) // 4
                    begin, stop = 0, n % size or size
                    for piece in range(-(-n // size)):
                        rows.append((name, piece, begin, stop - begin,
                                     zlib.crc32(ids[4 * begin:4 * stop])))
                        begin, stop = stop, stop + size
                yield pd.DataFrame(rows, columns=PIECES.names)

    rows = docs.select(F.col(key).cast("long").alias("key"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    return share_package(rows).mapInPandas(pieces, PIECES)


def _best_combinations(price: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """For each of ``lengths``, the combination of greatest price that holds it and fits ``size``.

    One unbounded knapsack serves all of them. Each row counts the pieces of every length; rows are
    sorted by price, greatest first, and those far below the greatest are left out.
    """
    best, choice = np.zeros(size + 1), np.zeros(size + 1, int)
    for room in range(1, size + 1):
        totals = price[1:room + 1] + best[room - 1::-1]
        pick = int(totals.argmax())
        best[room], choice[room] = totals[pick], pick + 1
    total = price[lengths] + best[size - lengths]
    order = np.argsort(-total, kind="stable")
    held = lengths[order[total[order] >= (1 - NEAR_BEST) * total.max()]]
    counts = np.zeros((len(held), size + 1), np.int32)
    rows, room = np.arange(len(held)), size - held
    counts[rows, held] = 1
    while len(rows := rows[room > 0]):
        room = room[room > 0]
        piece = choice[room]
        counts[rows, piece] += price[piece] > 0  # otherwise that room stays empty
        room = room - piece
    return counts


def _fractional_plan(left: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations and how often to use each, in fractions, to cover the counts in ``left`` once."""
    lengths = np.arange(size + 1)
    tokens, wanted = left * lengths, np.flatnonzero(left)
    worth = np.where(left > 0, lengths * (1 + LONG_FIRST * lengths / size), 0.0)
    covered, uses = np.zeros(size + 1), {}
    for _ in range(ROUNDS):
        free = STEP * left
        for counts in _best_combinations(worth * np.exp(-RATE * covered), wanted, size):
            some = np.flatnonzero(counts)
            times = (free[some] / counts[some]).min()
            if times > 1e-9 * STEP:
                free[some] -= times * counts[some]
                uses[counts.tobytes()] = uses.get(counts.tobytes(), 0.0) + times
        covered += (STEP * left - free) / np.maximum(left, 1)
        if covered @ tokens >= tokens.sum():
            break
    combinations = np.array([np.frombuffer(c, np.int32) for c in uses])
    return combinations, np.array(list(uses.values())) * tokens.sum() / (covered @ tokens)


def _solve(left: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Whole uses of combinations; what they place is taken from ``left``.

    The fuller combinations get their pieces first. A rest in which no combination is used a whole
    time has few pieces of each length, whatever the size of the table.
    """
    lengths, plan, placed = np.arange(size + 1), [], True
    while placed and left.any():
        placed = False
        combinations, times = _fractional_plan(left, size)
        for i in np.argsort(-(combinations @ lengths), kind="stable"):
            counts = combinations[i]
            some = counts > 0
            n = min(int(times[i] + 1e-9), int((left[some] // counts[some]).min()))
            if n:
                left -= n * counts
                plan.append((np.repeat(lengths, counts)[::-1], n))
                placed = True
        if left.sum() <= LAST_PIECES:
            break
    return plan


def _best_fit(left: np.ndarray, size: int) -> list[tuple[np.ndarray, int]]:
    """Place the remaining pieces one by one, longest first, where least room is left."""
    open_by_room: list[list[list[int]]] = [[] for _ in range(size + 1)]
    for length in range(size, 0, -1):
        for _ in range(int(left[length])):
            room = next((r for r in range(length, size) if open_by_room[r]), size)
            pieces = open_by_room[room].pop() if room < size else []
            pieces.append(length)
            open_by_room[room - length].append(pieces)
    return [(np.array(p, int), 1) for row in open_by_room for p in row]


def packing_plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Where the pieces of each length go: ranks from ``rank`` on fill ``n`` sequences from
    ``sequence`` on, at ``offset`` in each. Sorted by length and rank."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    plan = [(np.array([size]), int(left[size]))] if left[size] else []
    left[size] = 0
    plan += _solve(left, size)
    plan += _best_fit(left, size)
    rank, sequence, rows = np.zeros(size + 1, np.int64), 0, []
    for lengths, n in plan:
        offset = 0
        for length in lengths:
            rows.append((int(length), int(rank[length]), sequence, offset))
            rank[length] += n
            offset += int(length)
        sequence += n
    return (pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"])
            .sort_values(["length", "rank"], ignore_index=True))


def _numbered(pieces: DataFrame, total: int) -> DataFrame:
    """Number the pieces of each length from 0, by slices of bounded size."""
    n_slices = max(8, -(-total // SLICE_PIECES))
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("key", "piece"), F.lit(n_slices)))
    before = (Window.partitionBy("length").orderBy("slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (sliced.groupBy("length", "slice").agg(F.count("*").alias("n"))
               .withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = Window.partitionBy("length", "slice").orderBy("key", "piece")
    return (sliced.withColumn("rank", F.row_number().over(within) - 1)
            .join(offsets, ["length", "slice"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("slice", "before"))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every row of ``pieces`` (key, piece, length, ...) its sequence and offset there."""
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = packing_plan(histogram, size)
    code = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()
    sequence, offset = plan["sequence"].to_numpy(), plan["offset"].to_numpy()
    rank = plan["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, at: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(code, (length.to_numpy() << 48) + at.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[row] + at.to_numpy() - rank[row],
                             "offset": offset[row]})

    placed = _numbered(share_package(pieces), sum(histogram.values()))
    return (placed.withColumn("_place", place("length", "rank")).drop("rank")
            .select("*", "_place.*").drop("_place"))


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize, cut and pack ``docs``: one row per piece with its sequence and offset."""
    pieces = stored(token_pieces(docs, tokenizer, key, text, size), "pieces")
    return pack(pieces, size).select(
        F.col("key").alias(key), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_corpus(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the whole corpus with the byte-level BPE vocabulary in ``tokenizer_dir``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, base_dir), f"{folder}/byte_bpe_50k")
