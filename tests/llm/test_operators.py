"""Training-data operators on small tables against plain versions of what they compute.

All texts, addresses and conversations here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from layerwise.llm import (html_text, near_duplicates, preference_format, quality_rules,
                           sequence_packing, source_mix, token_counts, toxicity, url_filter,
                           vector_search)

DOCS = "doc_id long, text string, lang string, source string, kept string"
BPE = f"{os.environ.get('TOKENIZER_DIR')}/byte_bpe_50k"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and river stone walks under bright morning to a in old "
                               "bridge while people carry bread from market".split())
                    + str(rng.randrange(40) or "") for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    base = prose(rng, 120)
    texts = [base, base, base.upper(), base + " end", base.replace("river", "lake", 1), None, "",
             " \n\t ", "one two", "one  two", "héllo\nwörld <|endoftext|> x   y", prose(rng, 3000)]
    texts += [prose(rng, rng.randrange(5, 300)) for _ in range(30)]
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b", "c"][i % 4], "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def shingles(text, width):
    words = (text or "").lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_near_duplicates_equal_all_pairs(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for width, percent in ((4, 85), (5, 80), (1, 50)):
        sets = {k: shingles(t, width) for k, t in texts.items()}
        component = {k: k for k in texts}
        for a, b in itertools.combinations(sorted(texts), 2):
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                old, new = component[b], component[a]
                low = min(old, new)
                component = {k: low if c in (old, new) else c for k, c in component.items()}
        got = near_duplicates.near_duplicates(docs, width=width, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in got} == component
        assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}


def test_short_texts_that_hold_another_link(spark):
    words = "a b c d e f g h i j".split()
    for width, percent, size in ((4, 85, 10), (4, 80, 8)):
        # Which hashes are the smallest depends on the words, so many pairs are tried.
        rows = [(2 * i + k, " ".join(f"{w}{i}" for w in words[:size - k]))
                for i in range(60) for k in (0, 1)]
        table = spark.createDataFrame(rows, "doc_id long, text string")
        got = near_duplicates.near_duplicates(table, width=width, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k, _ in rows}


def test_one_of_each_group_stays_once(docs):
    kept = near_duplicates.keep_one_of_each(docs.union(docs))
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and 0 in ids and 1 not in ids


def test_rows_that_share_or_lack_a_key(spark):
    rng = random.Random(2)
    a, b, c = (prose(rng, 50) for _ in range(3))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, a), (None, c), (None, c)]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted(map(tuple, kept.collect()), key=str)
    assert got in (sorted([(1, a), (1, b), (None, a), (None, c)], key=str),
                   sorted([(1, a), (1, b), (2, a), (None, a), (None, c)], key=str))


def test_packing_is_gapless_and_tokens_are_right(docs):
    from tokenizers import Tokenizer
    import zlib
    tokenizer = Tokenizer.from_file(BPE + ".json")
    rows = sequence_packing.pack_documents(docs, BPE).orderBy("sequence_id", "offset").collect()
    for _, pieces in itertools.groupby(rows, key=lambda r: r.sequence_id):
        end = 0
        for piece in pieces:
            assert piece.offset == end
            end += piece.length
        assert end <= sequence_packing.SEQUENCE_TOKENS
    texts = {r.doc_id: r.text for r in docs.collect()}
    for doc, pieces in itertools.groupby(sorted(rows, key=lambda r: (r.doc_id, r.piece)),
                                         key=lambda r: r.doc_id):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [2]
        for p in pieces:
            part = np.array(ids[p.start:p.start + p.length], "<u4")
            assert p.length == len(part) and p.ids_crc32 == zlib.crc32(part.tobytes())


def test_packing_plan_is_near_the_bound():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 1025, 60_000)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    plan = sequence_packing.packing_plan(histogram)
    assert plan["sequence"].max() < 1.002 * lengths.sum() / 1024


def sequences(plan):
    return sum(n for _, n in plan)


@pytest.mark.parametrize("least, most, n", [(300, 400, 30_000), (1, 1024, 400), (513, 520, 50), (7, 8, 1)])
def test_linear_program_needs_no_more_sequences_than_best_fit(least, most, n):
    counts = np.bincount(np.random.default_rng(2).integers(least, most, n), minlength=1025)
    left = counts.copy()
    plan = sequence_packing._solve(left, 1024)
    plan += sequence_packing._best_fit(left, 1024)
    placed = np.zeros(1025, int)
    for lengths, times in plan:
        assert lengths.sum() <= 1024
        np.add.at(placed, lengths, times)
    assert (placed == counts).all()
    assert sequences(plan) <= sequences(sequence_packing._best_fit(counts, 1024))
    if n == 30_000:  # three such pieces seldom fill a sequence; the right threes have to be found
        assert sequences(plan) < 0.96 * sequences(sequence_packing._best_fit(counts, 1024))


def test_quality_measures(spark):
    line = "one two three four five six seven eight nine"
    rows = [(1, f"{line}\n{line}\n \n \n"), (2, None), (3, ""), (4, "a # b\x0bc|"),
            (5, " ".join("word" for _ in range(12)))]
    got = {r.doc_id: r for r in quality_rules.quality_report(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    measures = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert measures(got[1]) == (18, 72, 0, 1, 18)
    assert measures(got[2]) == measures(got[3]) == (0, 0, 0, 0, 0)
    assert measures(got[4]) == (4, 5, 2, 0, 0)
    assert measures(got[5]) == (12, 48, 0, 0, 12)
    assert not any(r.kept for r in got.values())


def test_quality_keeps_prose_and_rejects_symbols(spark):
    prose_text = ("The old bridge was closed for most of the winter, and people had to walk along "
                  "the river to the next town in order to buy bread. It is open again this week.")
    rows = [(1, prose_text, "x"), (2, prose_text.replace(" ", " ### "), "y")]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, n_words string"))
    assert [tuple(r) for r in kept.collect()] == [rows[0]]


def test_toxicity_learns_wording():
    rng = random.Random(9)
    bad = ["grumpkin", "snoddle", "vexwort"]

    def text(toxic: bool) -> str:
        words = prose(rng, 60).split()
        for _ in range(4 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    model = toxicity.train([text(True) for _ in range(150)], [text(False) for _ in range(300)])
    model.prepare()
    right = [(model.score(text(t)) >= 0.5) == t for t in [True, False] * 100]
    assert np.mean(right) > 0.95
    assert model.score(None) == model.score("") < 0.5


def test_toxicity_of_long_texts():
    rng = random.Random(9)
    bad = ["grumpkin", "snoddle", "vexwort"]  # made-up words stand for toxic ones

    def text(n: int, hits: int) -> str:
        words = prose(rng, n).split()
        for _ in range(hits):
            words.insert(rng.randrange(len(words)), rng.choice(bad))
        return " ".join(words)

    # One ordinary text in 20 holds one of the words by chance.
    model = toxicity.train([text(200, 4) for _ in range(150)],
                           [text(200, i % 20 == 0) for i in range(600)])
    model.prepare()
    parts = [text(200, i % 20 == 0) for i in range(100)]
    assert model.score(" ".join(parts)) < 0.5
    parts[50] = text(200, 8)
    assert model.score(" ".join(parts)) >= 0.5


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000 + i, vectors[0].tolist()) for i in range(40)]  # copies of one vector
    odd = [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16), (3060, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = vector_search.nearest(table, table.where("vec_id % 20 = 0")).toPandas()
    ids = np.array([i for i, _ in rows])
    matrix = np.array([v for _, v in rows])
    found = total = 0
    for query, group in got.groupby("query_id"):
        scores = matrix @ matrix[ids == query][0]
        scores[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -scores.round(9)))[:20]]
        found, total = found + len(set(best) & set(group["vec_id"])), total + 20
        assert group["rank"].sort_values().tolist() == list(range(1, len(group) + 1))
    assert set(got["query_id"]) == {i for i in ids.tolist() if i % 20 == 0}
    assert found / total >= 0.9


def test_mix_meets_targets(docs):
    rows = source_mix.taken_words(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    assert rows.drop_duplicates("target")["target"].sum() == pytest.approx(rows["size"].sum())
    for _, group in rows.groupby("source", dropna=False):
        assert abs(group["taken"].sum() - group["target"].iloc[0]) <= group["size"].max()
    assert source_mix.mixed_documents(docs).columns == docs.columns


def test_shards_divide_the_blocks_exactly(docs):
    quotas = np.array([70, 0, 33, 512])
    for n in (1, 2, 5, 16):
        shards = source_mix.split_quotas(quotas, n, np.random.default_rng(n))
        assert shards.shape == (n, 4) and (shards.sum(axis=0) == quotas).all() and (shards >= 0).all()
        assert np.ptp(shards.sum(axis=1)) <= 2 * np.log2(n) + 1
    rows = source_mix.taken_words(docs, n_shards=4).collect()
    assert {s for r in rows for s in r.shards} == {0, 1, 2, 3}
    assert all(r.taken == r.size * len(r.shards) for r in rows)
    assert source_mix.mixed_documents(docs).count() == sum(len(r.shards) for r in rows)


def test_capped_targets_are_shared_again():
    assert source_mix.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])


def test_token_counts_equal_all_splits():
    scores = token_counts.zipf_scores(["▁", "a", "b", "ab", "▁a", "ba", "▁ab", "aba"])
    trie = token_counts.CountingTrie(scores)

    def best(text):
        if not text:
            return (0.0, 0)
        options = [(s + scores[text[-n:]], k - 1) for n in range(1, len(text) + 1)
                   if text[-n:] in scores for s, k in [best(text[:-n])]]
        return max(options, key=lambda o: (round(o[0], 9), o[1]))

    for n in range(1, 7):
        for word in map("".join, itertools.product("ab", repeat=n)):
            assert trie.count(word) == -best("▁" + word)[1]
    assert trie.count("é") == 3


def test_url_parts_and_rules(spark):
    urls = ["http://WWW.Example.com/en/1?x#y", "https://example.com/en/", "http://a.com", None,
            "no address", "x://b.net/es/?://", "http://notexample.com/en/"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.filter_urls(
        table, url_filter.labelled_urls(spark)).collect()}
    assert got == {0: ("www.example.com", "/en/1", "www.example.com/en/"),
                   1: ("example.com", "/en/", "example.com/en/"), 2: ("a.com", "", None),
                   3: ("", "", None), 4: ("", "", None), 5: ("b.net", "/es/", "net/es/"),
                   6: ("notexample.com", "/en/", "com/")}


def test_preferences_share_the_prompt(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "why?")]
    rows = [(1, [*turns, ("assistant", "because")], [*turns, ("assistant", "no")]),
            (2, turns, turns), (3, None, [(None, None)])]
    kind = preference_format.TURNS
    table = spark.createDataFrame(rows, f"pair_id long, chosen {kind}, rejected {kind}")
    got = {r.pair_id: r for r in preference_format.format_preferences(table).collect()}
    assert got[1].prompt.count("<|end|>") == 3 and got[1].prompt_turns == 3
    start, end = got[1].chosen_spans[0]
    assert got[1].chosen[start:end] == "because<|end|>"
    assert (got[2].chosen, got[2].rejected) == ("", "")
    assert (got[3].prompt, got[3].rejected) == ("", "<|user|>\n<|end|>\n")


def test_page_layout():
    page = ("<head><title>no</title></head><body><h1>Big  title</h1><p>One<br>two<p>Three "
            "<b>bold</b><ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>name<th>n<tr><td>x<td>10"
            "</table><div hidden>no</div><p style='display: none'>no</p><script>no</script>")
    assert html_text.visible_text(page) == (
        "Big title\n\nOne\ntwo\n\nThree bold\n\n- a\n- b\n  1. c\n\nname  n\nx     10")
    assert html_text.visible_text(None) == html_text.visible_text("") == ""


def test_page_without_optional_tags():
    text = html_text.visible_text
    assert text("<head><meta charset=utf-8><title>no</title>\n<p>One<p>Two") == "One\n\nTwo"
    assert text("<head><title>no</title> One <b>two</b>") == "One two"
    assert text("<!doctype html><title>no</title><h1>One</h1>") == "One"
    assert text("<html><head><style>no</style></head><body>One") == "One"


def test_text_in_a_table_outside_cells():
    text = html_text.visible_text
    assert text("<p>One</p><table>two <b>three</b> four<tr>five<td>x<td>y</table>six") == (
        "One\n\ntwo three fourfive\n\nx  y\n\nsix")
    assert text("<table><tr><td>x</td></tr> One <p>Two</p>") == "One\n\nTwo\n\nx"
    assert text("<table><form><tr><td>x<td>y</form></table>") == "x  y"
    assert text("<table><tr><td><table><tr>a<td>b</table><td>c</table>") == "a b  c"


def test_deeply_nested_pages(spark):
    deep = 100_000
    pages = {"<div>" * deep + "in" + "</div>" * deep + "out": "in\nout", "<b>" * deep + "text": "text",
             "<b>" * deep + "</i>" * deep + "end": "end", "<pre>" + "<i>" * deep + "a\n b": "a\n b",
             "<table><tr><td>" * 2000 + "cell": "cell"}
    for page, text in pages.items():
        assert html_text.visible_text(page) == text
    rows = [*enumerate(pages), (None, "<p>a<p>b"), (7, None), (7, "")]
    table = spark.createDataFrame(rows, "page_id long, html string")
    got = sorted(map(tuple, html_text.extract_text(table).collect()), key=str)
    assert got == sorted([*enumerate(pages.values()), (None, "a\n\nb"), (7, ""), (7, "")], key=str)
    assert html_text.extract_text(table.where("false")).count() == 0


def test_visibility_and_list_numbers():
    page = ("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>"
            "<ol start=5><li>five<li>six</ol><ol start=x><li>one</ol>")
    assert html_text.visible_text(page) == "yes\n\n5. five\n6. six\n\n1. one"


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    assert near_duplicates.near_duplicates(none).count() == 0
    assert sequence_packing.pack_documents(none, BPE).count() == 0
    assert quality_rules.quality_report(none).count() == 0
    assert source_mix.taken_words(none).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(none, labels).count() == 0
    assert toxicity.toxicity_scores(docs, labels).count() == docs.count()
