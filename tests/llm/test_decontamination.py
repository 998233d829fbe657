"""Benchmark passages against a plain search of all windows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

from layerwise.llm import decontamination

DOCS = "doc_id long, text string, n_words string"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain(docs, items, window=10):
    out = []
    cut = {}
    for item, text in items:
        w = words(text)
        for i in range(max(0, len(w) - window) + 1 if w and item is not None else 0):
            cut.setdefault(tuple(w[i:i + window]), set()).add(str(item))
    for doc, text, _ in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(c) for c in cut}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in cut:
                    hit.update(range(i, i + size))
                    found |= cut[tuple(w[i:i + size])]
        ids = ",".join(sorted(found))
        out.append((doc, len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(),
                    bool(hit)))
    return sorted(out, key=str)


def test_hits_equal_a_plain_search(spark):
    rng = random.Random(7)
    vocabulary = "ab cd ef gh ij kl mn op É1 ñu xy zz".split()
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", ".\n", "-"])
                             for _ in range(n))
    items = [(i, text(rng.randrange(9, 30))) for i in range(12)]
    items += [(20, items[0][1]), (20, items[0][1]), (21, "Only four words here"), (22, "single"),
              (23, None), (24, "?!"), (None, text(20)), (25, items[1][1] + " one more")]
    docs = [(i, text(rng.randrange(40)), "x") for i in range(20)]
    for i in range(40):
        item = words(rng.choice(items)[1])
        start = rng.randrange(max(1, len(item) - 9))
        part = " ".join(item[start:start + rng.choice([9, 10, 15])]).upper()
        docs.append((100 + i % 30, f"{text(rng.randrange(20))} {part}; {text(rng.randrange(20))}", None))
    docs += [docs[-1]] * 3 + [(None, docs[-2][1], "x"), (1, None, "x"), (2, "", "x"),
                              (3, "A single, only four words here", "x"), (4, "w" * 500, "x")]
    got = decontamination.contamination(
        spark.createDataFrame(docs, DOCS).repartition(3),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == plain(docs, items)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "one two", "x")], DOCS)
    items = spark.createDataFrame([(1, "three")], "item_id long, text string")
    empty = hashlib.sha256(b"").hexdigest()
    for benchmark in (items, items.where("false")):
        got = decontamination.contamination(docs, benchmark).collect()
        assert [tuple(r) for r in got] == [(1, 2, 0, 0, empty, False)]
    assert decontamination.contamination(docs.where("false"), items).count() == 0
