"""Static baselines checked against optimality conditions computed with NumPy
on the same design rows (taken from the design's reference SQL)."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import duckdb_frame
from tidewatch.plans import baselines as B
from tidewatch.plans.design import CREDIT_SLOPE_DESIGN_SQL


@pytest.fixture(scope="module")
def design(sf001):
    d = duckdb_frame(CREDIT_SLOPE_DESIGN_SQL, sf001)
    train = d[d.split == "train"]
    X = np.column_stack([np.ones(len(train)), train.z_credit, train.z_slope])
    return d, X, train.label.to_numpy(dtype=float)


def _coefs(df):
    got = df.toPandas().set_index("term")["coefficient"]
    return np.array([got[t] for t in B.TERMS])


def test_fit_logit_has_zero_gradient(spark, sf001, design):
    _, X, y = design
    b = _coefs(B.fit_logit(spark, sf001))
    p = 1 / (1 + np.exp(-X @ b))
    assert np.max(np.abs(X.T @ (y - p))) < 1e-6


def test_fit_lasso_meets_kkt_conditions(spark, sf001, design):
    _, X, y = design
    lam = 0.01
    b = _coefs(B.fit_lasso(spark, sf001, lam))
    n = len(y)
    s = X[:, 1:].std(axis=0)
    p = 1 / (1 + np.exp(-X @ b))
    g = X.T @ (y - p) / n                       # gradient of loglik/n on the z scale
    assert abs(g[0]) < 1e-7                     # free intercept
    for j in (1, 2):
        # On the standardised scale the subgradient condition reads |g_j / s_j| <= lam,
        # with equality and the opposite sign for non-zero coefficients.
        gj = g[j] / s[j - 1]
        if abs(b[j]) > 1e-10:
            assert abs(gj - lam * np.sign(b[j])) < 1e-7
        else:
            assert abs(gj) <= lam + 1e-9


def test_lasso_penalty_path(spark, sf001, design):
    _, X, y = design
    u = (X[:, 1:] - X[:, 1:].mean(axis=0)) / X[:, 1:].std(axis=0)
    lam_max = np.max(np.abs(u.T @ (y - y.mean()))) / len(y)
    got = B.lasso_penalty_path(spark, sf001).toPandas().sort_values("step")
    expected = lam_max * (1e-4) ** ((np.arange(1, 101) - 1) / 99)
    assert got.step.tolist() == list(range(1, 101))
    np.testing.assert_allclose(got["lambda"].to_numpy(), expected, rtol=1e-10)


def test_cv_lasso_picks_lowest_deviance(spark, sf001):
    cv = B.cv_lasso(spark, sf001).toPandas().sort_values("step")
    assert len(cv) == 100 and cv.selected.sum() == 1
    best = cv[cv.selected].iloc[0]
    assert best.cv_deviance == cv.cv_deviance.min()
    assert (cv.cv_deviance > 0).all()


def test_credit_logit_scores_use_the_fitted_logit(spark, sf001, design):
    d, _, _ = design
    b = _coefs(B.fit_logit(spark, sf001))
    got = B.credit_logit_scores(spark, sf001).toPandas().merge(d, on=["iso", "year"])
    expected = 1 / (1 + np.exp(-(b[0] + b[1] * got.z_credit + b[2] * got.z_slope)))
    assert len(got) == len(d)
    np.testing.assert_allclose(got.probability.to_numpy(), expected.to_numpy(), rtol=1e-9)
    assert (got.split_x == got.split_y).all() and (got.label_x == got.label_y).all()
