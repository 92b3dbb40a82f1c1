"""Time-varying models: block algebra against dense linear algebra, per-period statistics
against a brute-force sum, the sampler against numerical integration, and recovery of
coefficient paths planted in data made up for the test."""

from __future__ import annotations

import logging

import numpy as np
import pytest

from tidewatch.operators import tvp
from tidewatch.operators.path_sampler import Prior, sample_posterior


def test_block_solve_matches_dense_algebra():
    rng = np.random.default_rng(0)
    T, p = 7, 3
    info = np.stack([(lambda a: a @ a.T)(rng.normal(size=(p, p))) for _ in range(T)])
    D, E = tvp.precision_blocks(info, np.array([0.3, 0.5, 0.2]), np.array([1.0, 2.0, 0.5]))
    dense = np.zeros((T * p, T * p))
    for t in range(T):
        here = slice(t * p, (t + 1) * p)
        dense[here, here] = D[t]
        if t:
            before = slice((t - 1) * p, t * p)
            dense[here, before], dense[before, here] = E, E.T
    r = rng.normal(size=(T, p))
    np.testing.assert_allclose(tvp.solve_blocks(D, E, r).ravel(), np.linalg.solve(dense, r.ravel()),
                               rtol=1e-9, atol=1e-10)


def _made_up_design(spark, T=25, n=120, seed=1, linear=False):
    """Made-up observations with one constant and one drifting coefficient."""
    rng = np.random.default_rng(seed)
    rows, truth = [], np.zeros((T, 3))
    for t in range(T):
        truth[t] = [-0.5, 1.0, -1.5 + 3.0 * t / (T - 1)]
        x = rng.normal(size=(n, 2))
        eta = truth[t, 0] + x @ truth[t, 1:]
        y = eta + 0.1 * rng.normal(size=n) if linear else (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
        rows += [(0, t + 1, float(y[i]), [1.0, float(x[i, 0]), float(x[i, 1])]) for i in range(n)]
    df = spark.createDataFrame(rows, "variant int, time_id int, label double, features array<double>")
    return df, truth


def _spec(T, run_id=1, prior=Prior()):
    return tvp.RunSpec(run_id, 0, T, ["intercept", "x1", "x2"], prior, seed=7)


def test_period_statistics_match_brute_force(spark):
    df, _ = _made_up_design(spark, T=4, n=30)
    beta = np.array([[0.1, -0.2, 0.3]] * 4) + np.arange(4)[:, None] * 0.05
    coefs = tvp.coefficient_paths(spark, {1: _spec(4)}, {1: beta})
    got = {r["time_id"]: r for r in tvp.period_statistics(df, coefs, 3).collect()}
    pdf = df.toPandas()
    for t in range(1, 5):
        part = pdf[pdf.time_id == t]
        X = np.stack(part.features.to_numpy())
        y = part.label.to_numpy()
        eta = X @ beta[t - 1]
        q = 1 / (1 + np.exp(-eta))
        assert got[t]["n"] == len(part)
        assert abs(got[t]["loglik"] - np.sum(y * eta - np.log1p(np.exp(eta)))) < 1e-9
        g = X.T @ (y - q)
        H = (X * (q * (1 - q))[:, None]).T @ X
        for a in range(3):
            assert abs(got[t][f"g_{a}"] - g[a]) < 1e-9
            for c in range(a, 3):
                assert abs(got[t][f"h_{a}_{c}"] - H[a, c]) < 1e-9


def test_stored_matrices_give_the_statistics_of_their_rows(spark):
    df, _ = _made_up_design(spark, T=4, n=30)
    blocks = tvp.design_blocks(df.coalesce(1))
    assert blocks.count() == 4
    coefs = tvp.coefficient_paths(spark, {1: _spec(4)}, {1: np.full((4, 3), 0.2)})
    rows, stored = (np.array(tvp.period_statistics(d, coefs, 3).orderBy("time_id").collect()) for d in (df, blocks))
    np.testing.assert_allclose(stored, rows, rtol=1e-12, atol=1e-12)


def _integrated(info, rhs, tau0):
    """Posterior means of both coefficients and of the step size of a model with one variable and
    two periods, by summing over a grid."""
    scales = np.exp(np.linspace(-12, 12, 401))
    weights = np.outer(scales / (1 + (scales / tau0) ** 2), scales / (1 + scales ** 2)).ravel()

    def density(x, weights=weights, sd=np.outer(scales, scales).ravel()):
        return np.array([np.sum(weights / sd * np.exp(-0.5 * (v / sd) ** 2)) for v in x])

    theta = np.exp(np.linspace(-14, np.log(5), 150))
    half = np.exp(np.linspace(-10, 3, 150))
    b = np.concatenate([-half[::-1], half])
    start_weights = np.outer(scales / (1 + scales ** 2), scales / (1 + scales ** 2)).ravel()
    q = theta ** -2.0
    pull = rhs[1] + np.outer(b, q)
    log_lik = ((rhs[0] * b - 0.5 * info[0] * b * b)[:, None] + 0.5 * pull ** 2 / (info[1] + q)
               - 0.5 * np.outer(b * b, q) + 0.5 * np.log(q / (info[1] + q)))
    w = (np.exp(log_lik - log_lik.max()) * (density(np.abs(b), start_weights) * np.abs(b))[:, None]
         * density(theta) * theta)
    w /= w.sum()
    return (w * b[:, None]).sum(), (w * pull / (info[1] + q)).sum(), (w * theta).sum()


@pytest.mark.parametrize("tau0", [1.0, 0.1])
def test_sampler_agrees_with_numerical_integration(tau0):
    info, rhs = np.array([4.0, 4.0]), np.array([4.0, -8.0])
    out = sample_posterior(info[:, None, None], rhs[:, None], Prior("reghorse", tau0=tau0),
                           np.random.default_rng(1), chains=50, warmup=500, draws=2000)
    got = [out["path"][..., 0, 0].mean(), out["path"][..., 1, 0].mean(), out["step"].mean()]
    np.testing.assert_allclose(got, _integrated(info, rhs, tau0), atol=0.1)


@pytest.mark.parametrize("kind", ["horseshoe", "NGG"])
def test_bands_cover_planted_paths(kind):
    """Ninety-percent bands hold the true path about nine times in ten."""
    inside = []
    for seed in range(12):
        rng = np.random.default_rng(seed)
        truth = np.cumsum(rng.normal(size=(40, 2)) * [0.3, 0.0], axis=0) + [0.5, 1.0]
        x = rng.normal(size=(40, 15, 2))
        info = 0.25 * np.einsum("tna,tnb->tab", x, x)
        rhs = np.einsum("tab,tb->ta", info, truth) + np.einsum("tna,tn->ta", x, 0.5 * rng.normal(size=(40, 15)))
        out = sample_posterior(info, rhs, Prior(kind), rng, chains=4, warmup=300, draws=300)
        low, high = np.quantile(out["path"], [0.05, 0.95], axis=(0, 1))
        inside.append(((low < truth) & (truth < high)).mean())
    assert 0.8 < np.mean(inside) < 0.98


def test_linear_model_recovers_a_drifting_coefficient(spark):
    df, truth = _made_up_design(spark, linear=True)
    specs, zero = {1: _spec(len(truth))}, {1: np.zeros_like(truth)}
    stats = tvp.period_statistics(df, tvp.coefficient_paths(spark, specs, zero), 3, linear=True)
    got = tvp.posterior_summaries(stats, specs, zero, draws=200, linear=True).toPandas().set_index("varname")
    median = np.array([[b["median"] for b in got.bands[v]] for v in specs[1].names]).T
    assert np.max(np.abs(median - truth)) < 0.1
    assert np.median(np.stack(got.steps["x2"])) > 2 * np.median(np.stack(got.steps["x1"]))


def test_logit_recovers_a_planted_drift_from_few_rows_a_period(spark):
    df, truth = _made_up_design(spark, T=60, n=15, seed=3)
    specs = {1: _spec(60), 2: _spec(60, 2, Prior("reghorse", tau0=0.01))}
    paths, stats = tvp.fit_paths(df, specs)
    draws = tvp.posterior_paths(stats, specs, paths, draws=250).toPandas()
    assert len(draws) == 2 * 3 * tvp.CHAINS * 250
    assert draws.step.between(0, 5).all()
    of = {k: g for k, g in draws.groupby(["run_id", "varname"])}
    drift = np.median(np.stack(of[1, "x2"].path), axis=0)
    assert np.corrcoef(drift, truth[:, 2])[0, 1] > 0.9 and drift[-1] - drift[0] > 1.5
    assert of[2, "x1"].step.median() < of[1, "x1"].step.median()


def test_unfinished_search_is_reported(spark, caplog):
    df, truth = _made_up_design(spark, T=3, n=20)
    with caplog.at_level(logging.WARNING):
        tvp.posterior_modes(df, {5: _spec(3, 5)}, {5: (np.ones(3), np.ones(3))}, {5: np.zeros((3, 3))}, max_passes=1)
    assert "[5]" in caplog.text
