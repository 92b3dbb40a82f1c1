"""Prediction study: scores against a brute-force recomputation, and AUCs
against pair counting."""

from __future__ import annotations

import numpy as np

from tests.compare import duckdb_frame
from tidewatch.operators.master import PREDICTION_DROPS, spec_predictors
from tidewatch.plans import study as S


def _pair_auc(score, label):
    pos, neg = score[label == 1], score[label == 0]
    if np.median(neg) > np.median(pos):
        pos, neg = -pos, -neg
    wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return wins / (len(pos) * len(neg))


def test_static_aucs_match_pair_counting(spark, sf001):
    scores = S.score_static(spark, sf001).toPandas()
    auc = S.auc_table(spark, sf001).toPandas().set_index("method")
    for method in ("logit", "lasso"):
        for split, col in (("train", "in_sample"), ("test", "out_of_sample")):
            part = scores[scores.split == split]
            expected = _pair_auc(part[method].to_numpy(), part.crisis.to_numpy())
            assert abs(auc.loc[method, col] - expected) < 1e-12


def test_latest_scores_use_last_training_medians(spark, sf001):
    design, preds = S.prediction_design(spark, sf001)
    assert preds == spec_predictors(True, PREDICTION_DROPS)
    got = S.score_latest(spark, sf001).toPandas()
    med = duckdb_frame("""
        WITH last AS (SELECT run_id, max(time_id) AS t FROM beta_draws GROUP BY run_id)
        SELECT b.run_id, b.varname, median(b.value) AS m
        FROM beta_draws b JOIN last l ON b.run_id = l.run_id AND b.time_id = l.t
        JOIN model_runs r ON r.run_id = b.run_id WHERE r.sample = 'train1990'
        GROUP BY ALL""", sf001)
    test = design.where("split = 'test'").toPandas()
    for run_id, coefs in med.groupby("run_id"):
        c = dict(zip(coefs.varname, coefs.m))
        eta = c["intercept"] + sum(c[p] * test[p] for p in preds)
        expected = dict(zip(zip(test.iso, test.year), 1 / (1 + np.exp(-eta))))
        mine = got[got.run_id == run_id]
        assert len(mine) == len(test)
        for r in mine.itertuples():
            assert abs(r.probability - expected[(r.iso, r.year)]) < 1e-9
