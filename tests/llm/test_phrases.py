"""Phrase scores against a count of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidewatch.llm import phrases


def plain_collocations(rows, least, top):
    """``rows`` are pairs of language and text."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for k in range(1, 6):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= f[p[i:j]]}
        n, found = sizes[lang], []
        for p in common.keys() - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


# Made-up texts: odd ones, repeated passages, and words that often stand together.
ODD = [None, "", " \n", "New York, New York! new\tyork", "a.b;c a b c a b c a b", "É é É é", "x\x0by\x1cz x\x0by\x1cz"]


def made_up_rows(seed):
    rng = random.Random(seed)
    phrases_ = ["New York City", "of the", "in spite of all that", "über alle Maßen", "a a a a"]
    text = lambda: " ".join(rng.choice([rng.choice(phrases_), *"abcde", "of", "all", "x,", "end.\n"]) for _ in range(rng.randint(0, 80)))
    return [(rng.choice(["en", "de", None, "und"]), text()) for _ in range(120)] + [(lang, t) for t in ODD for lang in ("en", None)]


@pytest.mark.parametrize("least,top", [(3, 2000), (20, 7)])
def test_phrases_match_a_plain_count(spark, least, top):
    rows = made_up_rows(least)
    documents = spark.createDataFrame([(1, *r, "kept out") for r in rows], "doc_id bigint, lang string, text string, word string")
    got = sorted(tuple(r) for r in phrases.collocations(documents, least, top).collect())
    assert got == plain_collocations(rows, least, top) and got


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_quicksort_counts_every_frequent_beginning():
    rng = np.random.default_rng(2)
    words = rng.integers(1, 4, (5, 500)) * (np.arange(5)[:, None] < rng.integers(1, 6, 500))
    weight = rng.integers(1, 5, 500)
    expected = Counter()
    for w, n in zip(words.T.tolist(), weight.tolist()):
        for k in range(1, 6):
            if w[k - 1]:
                expected[tuple(w[:k])] += n
    one, depth, total = phrases.frequent_prefixes(words, weight, 40)
    found = {tuple(words[:d, i].tolist()): t for i, d, t in zip(one, depth, total.tolist())}
    assert len(found) == len(one) and found == {k: n for k, n in expected.items() if n >= 40}


def test_pointers_are_sorted_in_parts_that_begin_alike(spark, monkeypatch):
    rows = made_up_rows(1)
    documents = spark.createDataFrame(rows, "lang string, text string")
    monkeypatch.setattr(phrases, "SORTED_POINTERS", 5)
    assert sorted(tuple(r) for r in phrases.collocations(documents, 4, 50).collect()) == plain_collocations(rows, 4, 50)


def test_scores_beyond_64_bits_are_exact(spark):
    # Made-up counts of a very large corpus.
    a, n, l, r = 3 * 10**12 + 1, 7 * 10**15 + 3, 5 * 10**12 + 7, 10**13 + 9
    words = spark.createDataFrame([("en", 1, "x", l), ("en", 2, "y", r), ("en", 0, None, n)], "lang string, id bigint, word string, n bigint")
    found = phrases.scored(spark.createDataFrame([([1, 2], a)], "words array<bigint>, a bigint"), words).first()
    assert found["score"] == 1000 * a * n // (l * r)


def test_keys_are_counted_by_range_over_all_texts(spark):
    # Made-up texts: the word "b" is frequent only over all of them.
    documents = spark.createDataFrame([("en", "a b. a b"), ("en", ""), (None, "b"), ("en", "b, a")] * 5, "lang string, text string").fillna("und", "lang")
    stored = phrases.word_ids(documents)
    words = {(r["lang"], r["word"]): r["n"] for r in phrases.spell_words(
        documents, phrases.count_keys(stored, lambda ids, _: ids, 15)).collect()}
    assert words == {("en", "a"): 15, ("en", "b"): 15, ("en", None): 30, ("und", None): 5}
    pairs = phrases.count_keys(stored, lambda ids, follows: phrases._runs(ids, follows, 2)[0][phrases._runs(ids, follows, 2)[1]], 1)
    assert [r["n"] for r in pairs.collect()] == [10]


def test_pointers_travel_in_a_packet_per_range(spark):
    # Made-up texts without any repeated place of three words.
    documents = spark.createDataFrame([("en", " ".join(f"w{i * j % 101}" for j in range(400))) for i in range(1, 30)], "lang string, text string")
    stored = phrases.word_ids(documents.coalesce(1))
    every = np.full(1 << phrases.BITMAP_BITS - 3, 255, np.uint8)
    packets = phrases.pointers(stored, every, every, part_bits=2)
    assert packets.count() == 4
    assert packets.selectExpr("sum(length(n)) / 4").first()[0] > 2000
    # Cutting the ranges finer leaves the phrases as they are.
    stored = phrases.word_ids(spark.createDataFrame(made_up_rows(1), "lang string, text string").fillna("und", "lang"))
    found = [sorted((r["words"], r["a"]) for r in phrases.frequent_phrases(phrases.pointers(stored, every, every, part_bits=b), 20).collect()) for b in (2, 11)]
    assert found[0] == found[1] and found[0]
