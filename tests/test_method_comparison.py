"""Comparison of warning methods against a count over all pairs of made-up scores."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

from tests.compare import assert_same
from tidewatch.operators import evaluation


def made_up_scores(rng, rows=60):
    label = np.r_[1, 1, 0, 0, rng.integers(0, 2, rows - 4)]
    frames = []
    for method, noise in (("a", 0.5), ("b", 1.5), ("c", 1.0)):
        score = np.round(label * (-1 if method == "c" else 1) + noise * rng.normal(size=rows), 1)
        frames.append(pd.DataFrame({"split": "s", "method": method, "row": range(rows), "label": label, "score": score}))
    return pd.concat(frames)


def shares(s, y):
    if np.median(s[y == 0]) > np.median(s[y == 1]):
        s = -s
    wins = (s[y == 1][:, None] > s[y == 0]) + 0.5 * (s[y == 1][:, None] == s[y == 0])
    return wins.mean(1), wins.mean(0)


def test_auc_differences_match_a_count_over_all_pairs(spark):
    scores = made_up_scores(np.random.default_rng(5))
    got = evaluation.auc_differences(spark.createDataFrame(scores), ["split"], "method", ["row"]).toPandas()
    expected = []
    for a, b in itertools.combinations("abc", 2):
        (va, wa), (vb, wb) = [shares(g.score.to_numpy(), g.label.to_numpy()) for g in (scores[scores.method == m] for m in (a, b))]
        d, se = (va - vb).mean(), math.sqrt((va - vb).var(ddof=1) / len(va) + (wa - wb).var(ddof=1) / len(wa))
        expected.append(("s", a, b, d, se, math.erfc(abs(d / se) / math.sqrt(2))))
    assert_same(got, pd.DataFrame(expected, columns=got.columns), ["method_a", "method_b"])
    grown = scores.assign(score=np.exp(scores.score))
    again = evaluation.auc_differences(spark.createDataFrame(grown), ["split"], "method", ["row"]).toPandas()
    assert_same(again, got, ["method_a", "method_b"])


def test_differences_without_spread_have_no_p_value(spark):
    rows = [("s", m, i, y, x) for m in "ab" for i, (y, x) in enumerate([(1, 2.0), (0, 1.0)])]
    got = evaluation.auc_differences(spark.createDataFrame(rows, "split string, method string, row int, label int, score double"),
                                     ["split"], "method", ["row"]).collect()
    assert [tuple(r) for r in got] == [("s", "a", "b", 0.0, None, None)]


def test_best_threshold_is_the_highest_of_the_best(spark):
    rng = np.random.default_rng(6)
    scores = pd.concat([made_up_scores(rng).assign(split=i) for i in range(4)])
    scores["method"] += scores.split.astype(str)
    got = evaluation.best_threshold(spark.createDataFrame(scores), ["method"]).toPandas().set_index("method").threshold
    for method, g in scores.groupby("method"):
        y, s = g.label.to_numpy(), g.score.to_numpy()
        gains = {t: (s[y == 1] >= t).sum() * (y == 0).sum() + (s[y == 0] < t).sum() * (y == 1).sum() for t in s}
        assert got[method] == max(gains, key=lambda t: (gains[t], t))
    one_class = spark.createDataFrame(scores[scores.label == 1])
    assert evaluation.best_threshold(one_class, ["method"]).count() == 0
