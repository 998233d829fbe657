"""Phrases against plain counts of all word runs. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from layerwise.llm import collocations

DOCS = "doc_id long, text string, lang string, n string"


def plain(docs, least, top, longest=4):
    counts, totals = {}, Counter()
    for _, text, lang, _ in docs:
        lang = lang or "und"
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + size])] += 1
    out = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in known.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in known.items()):
                continue
            score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                 for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(8)
    runs = ["the Old bridge", "in order to be", "as well as", "red", "ñandú é", "of the", "to", "x", "y"]
    text = lambda: "".join(rng.choice(runs) + rng.choice([" ", "  ", "\t", " ", ", ", ".\n"])
                           for _ in range(rng.randrange(60)))
    docs = [(i, text(), rng.choice(["en", "de", None, "und"]), "x") for i in range(120)]
    docs += [(1, None, "en", None), (2, "", None, None), (3, " .\n", "fr", None)] + docs[:5] * 3
    table = spark.createDataFrame(docs, DOCS).repartition(4)
    for least, top in ((5, 1000), (30, 7)):
        got = collocations.collocations(table, least=least, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain(docs, least, top)
    assert collocations.collocations(table.where("false")).count() == 0
