"""Weights of draws against the exact posterior, and the lines that compare coefficients."""

from __future__ import annotations

import numpy as np
from pyspark.sql import GroupedData

from tidewatch.operators import draw_likelihood as L
from tidewatch.plans.study import compared_lines


def test_weighted_draws_follow_the_exact_posterior(spark, monkeypatch):
    """One coefficient in two periods with few rows, where the expansion is far off."""
    monkeypatch.setattr(L, "PATHS", 700)
    monkeypatch.setattr(L, "ROWS", 3)
    rng = np.random.default_rng(4)
    x = {1: np.array([1.0, 2.0, -1.0, 0.5]), 2: np.array([1.5, -0.5])}
    y = {1: np.array([1, 1, 0, 1]), 2: np.array([1, 0])}
    grid = np.linspace(-12, 25, 20_001)
    draws, exact, modes = [], {}, {}
    for t in x:
        eta = np.outer(grid, x[t])
        log_posterior = (y[t] * eta - np.logaddexp(0, eta)).sum(1) - grid ** 2 / 8      # prior: standard deviation 2
        density = np.exp(log_posterior - log_posterior.max())
        exact[t] = np.interp([0.05, 0.5, 0.95], np.cumsum(density) / density.sum(), grid)
        b = modes[t] = grid[density.argmax()]
        p = 1 / (1 + np.exp(-x[t] * b))
        draws.append(b + rng.normal(size=4000) / np.sqrt((p * (1 - p) * x[t] ** 2).sum() + 1 / 4))
    draws = spark.createDataFrame(
        [(1, "a", i % 4 + 1, i // 4 + 1, 1, [float(d) for d in pair]) for i, pair in enumerate(zip(*draws))],
        "run_id bigint, varname string, chain int, draw int, place int, path array<double>")
    rows = spark.createDataFrame(
        [(1, f"e{i}", t, int(y[t][i]), [float(v)], float(v * modes[t])) for t in x for i, v in enumerate(x[t])],
        "run_id bigint, iso string, time_id int, label int, features array<double>, centre double")
    weights = L.draw_weights(rows, draws)
    n = L.effective_draws(weights).first()
    assert n["draws"] == 4000 and 1000 < n["effective_draws"] < 4000
    assert np.isclose(weights.toPandas().weight.sum(), 1)
    for r in L.weighted_bands(draws, weights).collect():
        assert np.allclose([r["p05"], r["median"], r["p95"]], exact[r["time_id"]], atol=0.25)


def test_weighted_quantiles_part_the_weight():
    values = np.random.default_rng(1).normal(size=(200, 3))
    weight = np.random.default_rng(2).integers(0, 40, 200) / 4000
    levels = [0.05, 0.5, 0.95]
    found = L._weighted_quantiles(values, weight / weight.sum(), levels)
    for t in range(3):
        for level, q in zip(levels, found[t]):
            share = weight[values[:, t] <= q].sum() / weight.sum()
            assert abs(share - level) <= weight.max() / weight.sum()
    even = L._weighted_quantiles(values, np.full(200, 1 / 200), levels)
    assert np.allclose(even, np.quantile(values, levels, axis=0, method="hazen").T)


def test_compared_lines_break_in_years_without_a_model(spark):
    # Made-up quantiles of all periods of a run trained before 1990.
    quantiles = spark.range(1, 99).selectExpr(
        "1L AS run_id", "'x' AS varname", "int(id) AS time_id", *[f"id + {k}D AS {q}" for k, q in enumerate(("p05", "p16", "median", "p84", "p95"))])
    runs = spark.createDataFrame([(1, "k", "train1990")], "run_id bigint, run_key string, sample string")
    static = spark.createDataFrame([("x", 0.5, 0.25)], "varname string, logit double, lasso double")
    lines = compared_lines(quantiles, runs, static).toPandas().set_index(["method", "year"]).sort_index()
    assert len(lines) == 3 * (2020 - 1874 + 1) and lines.index.is_unique
    for year, modelled, shaded, extended in ((1874, True, False, False), (1913, True, True, False), (1916, False, True, False),
                                             (1940, False, True, False), (1989, True, False, False), (2020, True, False, True)):
        bayes = lines.loc[("bayes", year)]
        assert (bayes.shaded, bayes.extended) == (shaded, extended)
        for method, value in (("logit", 0.5), ("lasso", 0.25)):
            estimate = lines.loc[(method, year)].estimate
            assert estimate == value if modelled else np.isnan(estimate)
        assert bayes.p95 - bayes.estimate == 2 if modelled else np.isnan(bayes.estimate)
    assert lines.loc[("bayes", 1874)].estimate == 3 and lines.loc[("bayes", 2020)].estimate == lines.loc[("bayes", 1989)].estimate


def test_rows_are_sent_once_to_all_draws(spark, monkeypatch):
    draws = spark.range(3000).selectExpr("1L AS run_id", "'a' AS varname", "int(id % 4) + 1 AS chain", "int(id / 4) + 1 AS draw", "1 AS place",
                                         "transform(sequence(1, 20), t -> sin(id + t)) AS path")
    rows = spark.range(200).selectExpr("1L AS run_id", "string(id) AS iso", "int(id % 20) + 1 AS time_id", "int(id % 2) AS label",
                                       "array(cos(id)) AS features", "cos(id) / 2 AS centre")
    sent, cogroup = [], GroupedData.cogroup
    monkeypatch.setattr(GroupedData, "cogroup", lambda left, right: sent.append(left._df.count()) or cogroup(left, right))
    weights = L.draw_weights(rows, draws)
    assert sent == [200]
    x, t, y = np.arange(3000)[:, None], np.arange(200) % 20 + 1, np.cos(np.arange(200))
    eta, p = np.sin(x + t) * y, 1 / (1 + np.exp(-y / 2))
    gap = (np.logaddexp(0, y / 2) + p * (eta - y / 2) + p * (1 - p) / 2 * (eta - y / 2) ** 2 - np.logaddexp(0, eta)).sum(1)
    expected = np.exp(gap - gap.max())
    found = weights.toPandas().sort_values(["draw", "chain"]).weight
    assert np.allclose(found, expected / expected.sum(), rtol=1e-9)
    both = L.weighted_bands(draws, weights, drawn=True).toPandas().sort_values("time_id")
    paths = np.sin(x + np.arange(1, 21))
    assert np.allclose(both.drawn_p16, np.quantile(paths, 0.16, axis=0, method="hazen"))
