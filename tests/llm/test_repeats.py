"""The grammar-based search for periodic runs against a search with every period."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tidewatch.llm import repeats


def runs_by_period(words) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(len(words) // repeats.MIN_COPIES, 0, -1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(repeats.MIN_WORDS, repeats.MIN_COPIES * q):
                found[i, j + q] = q
            i = max(j, i + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng) -> list[int]:
    """Random words of a small vocabulary, with repeated stretches between them."""
    out = list(rng.integers(0, 4, rng.integers(0, 40)))
    for _ in range(rng.integers(0, 4)):
        out += (list(rng.integers(0, 6, rng.integers(1, 9))) * 9)[:rng.integers(1, 70)]
        out += list(rng.integers(0, 3, rng.integers(0, 9)))
    return [int(x) for x in out]


@pytest.mark.parametrize("seed", range(5))
def test_runs_of_random_texts(seed):
    rng = np.random.default_rng(seed)
    for _ in range(40):
        texts = [made_up_text(rng) for _ in range(rng.integers(1, 7))]
        texts += texts[:2]
        first = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        runs = repeats.find_runs(np.array([w for t in texts for w in t], np.int64), first)
        for i, text in enumerate(texts):
            mine = (runs.start >= first[i]) & (runs.start < first[i + 1])
            found = list(zip(*(x[mine].tolist() for x in (runs.start - first[i], runs.end - runs.start, runs.period))))
            assert found == runs_by_period(text)


def test_a_rule_stands_for_equal_words_wherever_it_is_put():
    rng = np.random.default_rng(9)
    ids = np.array(made_up_text(rng) * 3 + made_up_text(rng), np.int64)
    rules, left = repeats.compress(ids, np.zeros(len(ids), int))
    assert len(rules.length) and len(left) < len(ids)
    for r, n in enumerate(rules.length):
        places = rules.places[rules.first[r]:rules.first[r + 1]]
        assert len(places) > 1 and len({ids[p:p + n].tobytes() for p in places}) == 1


def test_long_runs_take_few_rules():
    for period in (1, 1000):
        ids = np.tile(np.arange(period), 200_000 // period)
        assert [x.tolist() for x in repeats.find_runs(ids, np.array([0, len(ids)]))] == [[0], [len(ids)], [period]]


def test_digests_of_odd_texts(spark):
    texts = [None, "", " \n", "one", "a b " * 4, "x\x0by\fz " * 5 + "é é", "a b a b a b a c", "ä " * 6 + "o", "stop " * 5, "a b " * 4]
    rows = [(i if i else None, t, "kept out", i) for i, t in enumerate(texts)] + [(1, "", None, 0)]
    found = repeats.collapse_repeats(spark.createDataFrame(rows, "doc_id bigint, text string, runs string, period int"))
    got = sorted(repeats.repeat_digests(found).collect(), key=lambda r: -1 if r["doc_id"] is None else r["doc_id"])
    assert len(got) == len(rows)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for r in got[:2] + got[3:]:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"] or 0] or "")
        runs = runs_by_period(words)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert r["n_runs"] == len(runs)
        assert r["runs_sha256"] == sha("".join(f"{s},{n},{q}\n" for s, n, q in runs))
        assert r["collapsed_sha256"] == sha(" ".join(w for i, w in enumerate(words) if i not in dropped))
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert (r["start"], r["length"], r["period"]) == best
        assert r["exponent_milli"] == (best[1] * 1000 // best[2] if runs else None)


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert repeats.repeat_digests(repeats.collapse_repeats(empty)).collect() == []
