"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

Texts arrive as Arrow columns, so no Python object is made for a text or a word. Long texts are cut
into units of bounded size that overlap by a few words; short ones are put together. The arrays for
one unit therefore stay small, whatever the length of a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

UNIT_BYTES = 1_000_000

_rng = np.random.default_rng(20_240_813)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a unit: ``data`` holds them, lower-cased (A-Z) and separated by one space.

    Word ``i`` is ``data[starts[i]:ends[i]]``, belongs to row ``row[i]`` of the batch and is word
    number ``index[i]`` of its text. ``broken[i]`` tells that a break lies between it and the next,
    ``again[i]`` that the word comes again in the next unit.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    index: np.ndarray
    broken: np.ndarray
    again: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        # Sums of byte * step^place over the whole unit; a word's share, divided by the power at
        # its start, depends on the word alone.
        power = np.cumprod(np.full(len(self.data) + 1, _STEP, np.uint64))
        back = np.cumprod(np.full(len(self.data) + 1, pow(_STEP, -1, 2**64), np.uint64))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE[self.data] * power[:-1], out=sums[1:])
        return mix((sums[self.ends] - sums[self.starts]) * back[self.starts])

    def stretches(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The texts from word ``first[i]`` to word ``last[i]``, both included."""
        begin, size = self.starts[first], self.ends[last] - self.starts[first]
        offsets = np.zeros(len(size) + 1, np.int64)
        np.cumsum(size, out=offsets[1:])
        at = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], size)
        return pa.Array.from_buffers(pa.string(), len(size), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at])])


class WordReader:
    """Finds words in text columns.

    ``separators`` are the bytes between words and ``breaks`` those of them that n-grams must not
    cross. Texts longer than ``unit`` bytes are cut so that ``overlap`` words come again in the next unit.
    """

    def __init__(self, separators: bytes, breaks: bytes = b"", overlap: int = 0,
                 unit: int = UNIT_BYTES):
        self.overlap, self.unit = overlap, unit
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.breaks = np.zeros(256, bool)
        self.breaks[list(breaks)] = True
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        apart = b"[" + b"".join(b"\\x%02x" % b for b in separators) + b"]"
        self.word = re.compile(apart.replace(b"[", b"[^", 1) + b"+")
        self.separator = re.compile(apart)

    def _pieces(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Overlapping parts of a text, each with the number of its first word and how many of its
        words the next part repeats."""
        start = first = end = 0
        while True:
            cut = self.separator.search(text, max(start + self.unit, end + 1))
            end = cut.start() if cut else len(text)
            if not cut:
                yield first, 0, text[start:]
                return
            words = [m.start() for m in self.word.finditer(text, start, end)]
            again = min(self.overlap, len(words))
            yield first, again, text[start:end]
            first += len(words) - again
            start = words[-again] if again else end

    def read(self, texts: pa.Array) -> Iterator[Words]:
        """The words of all texts, unit by unit. Null counts as empty."""
        texts = texts.cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
        size = np.diff(offsets)
        if texts.null_count:
            size = np.where(np.asarray(texts.is_null()), 0, size)
        content = texts.buffers()[2]
        group: list[tuple[int, int, int, bytes]] = []
        held = 0
        for row in np.flatnonzero(size).tolist():
            text = content[offsets[row]:offsets[row] + size[row]].to_pybytes()
            short = len(text) <= self.unit
            for first, again, piece in [(0, 0, text)] if short else self._pieces(text):
                if group and held + len(piece) > self.unit:
                    yield self._words(group)
                    group, held = [], 0
                group.append((row, first, again, piece))
                held += len(piece) + 1
        if group:
            yield self._words(group)

    def _words(self, group: list[tuple[int, int, int, bytes]]) -> Words:
        rows, firsts, repeated, pieces = zip(*group)
        data = np.frombuffer(b"\n" + b"\n".join(pieces) + b"\n", np.uint8)
        inside = self.inside[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        piece = np.searchsorted(np.cumsum([len(p) + 1 for p in pieces]), starts, side="right")
        broken = np.ones(len(starts), bool)
        if len(starts):
            marks = np.r_[0, np.cumsum(self.breaks[data])]
            broken[:-1] = (marks[starts[1:]] > marks[ends[:-1]]) | (piece[1:] != piece[:-1])
        # Keep the words and the byte after each, which becomes a space.
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        text = np.where(inside, self.lower[data], 32).astype(np.uint8)[kept]
        length = ends - starts
        new = np.cumsum(length + 1) - length - 1
        at = np.arange(len(starts))
        until = np.searchsorted(piece, np.arange(len(pieces)), side="right")
        index = at - np.r_[0, until[:-1]][piece] + np.asarray(firsts)[piece]
        again = until[piece] - at <= np.asarray(repeated)[piece]
        return Words(text, new, new + length, np.asarray(rows)[piece], index, broken, again)
