"""Words of texts that are cut into units. The texts are made up."""

from __future__ import annotations

import random

import pyarrow as pa

from layerwise.llm.word_arrays import WordReader

TEXTS = ["One two, three", None, "", " . ", "héllo\tWORLD", "x" * 90, "a b c. " * 30 + "end"]


def read(unit: int, texts=TEXTS) -> dict:
    """Each word with its place, its hash and whether a break follows."""
    out = {}
    for words in WordReader(b" \t,.\n", b",.\n", overlap=3, unit=unit).read(pa.array(texts)):
        for i, value in enumerate(words.hashes().tolist()):
            text = words.data[words.starts[i]:words.ends[i]].tobytes().decode()
            if not words.again[i]:
                place = (int(words.row[i]), int(words.index[i]))
                assert place not in out
                out[place] = (text, value, bool(words.broken[i]))
    return out


def test_units_hold_every_word_once():
    whole = read(1_000_000)
    assert [w for w, _, _ in whole.values()][:6] == ["one", "two", "three", "héllo", "world", "x" * 90]
    assert [b for _, _, b in whole.values()][:4] == [False, True, True, False]
    assert len({w for w, _, _ in whole.values()}) == len({h for _, h, _ in whole.values()})
    for unit in (1, 10, 50, 100):
        assert read(unit) == whole


def test_slices_and_random_texts():
    rng = random.Random(1)
    texts = ["".join(rng.choice("ab ,\né") for _ in range(rng.randrange(80))) for _ in range(60)]
    whole = read(10_000, texts)
    assert read(7, texts) == whole
    part = pa.array([None, "first", *texts]).slice(2)
    assert read(20, part) == whole
