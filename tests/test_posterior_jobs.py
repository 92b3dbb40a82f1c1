"""Posterior-summary jobs against their reference SQL, plus checks of the
approximate quantiles, kernel densities and the partitioned model store."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same, duckdb_frame
from tidewatch.operators.posterior import density_by_chain
from tidewatch.plans import posterior as Q
from tidewatch.session import work_root
from tidewatch.sources import models as store

CASES = [
    (Q.coefficient_quantiles, Q.COEFFICIENT_QUANTILES_SQL, ["run_id", "varname", "time_id"]),
    (Q.coefficient_table_by_year, Q.COEFFICIENT_TABLE_BY_YEAR_SQL, ["run_id", "varname", "year"]),
    (Q.latest_coefficients, Q.LATEST_COEFFICIENTS_SQL, ["run_id", "varname"]),
    (Q.significant_terms, Q.SIGNIFICANT_TERMS_SQL, ["run_id", "varname"]),
    (Q.coefficient_heat, Q.COEFFICIENT_HEAT_SQL, ["run_id", "varname", "year"]),
    (Q.credible_bands, Q.CREDIBLE_BANDS_SQL, ["run_id", "varname", "year"]),
    (Q.extend_horizon, Q.EXTEND_HORIZON_SQL, ["run_id", "varname", "year"]),
    (Q.step_size_quantiles, Q.STEP_SIZE_QUANTILES_SQL, ["run_id", "varname"]),
    (Q.assign_chains, Q.ASSIGN_CHAINS_SQL, ["run_id", "varname", "chain", "draw"]),
    (Q.save_model_summary, Q.SAVE_MODEL_SUMMARY_SQL, ["run_key", "varname", "year"]),
    (Q.convergence_diagnostics, Q.CONVERGENCE_DIAGNOSTICS_SQL, ["run_id", "varname"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql, key):
    root = request.getfixturevalue(tables)
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same(actual, expected, key, rel=1e-8, abs_=1e-9)


def test_approx_quantiles_are_group_values_within_rank_error(spark, sf001):
    approx = Q.approx_coefficient_quantiles(spark, sf001).toPandas()
    draws = duckdb_frame("SELECT run_id, varname, time_id, value FROM beta_draws", sf001)
    groups = {k: np.sort(g["value"].to_numpy()) for k, g in draws.groupby(["run_id", "varname", "time_id"])}
    assert len(approx) == len(groups)
    for row in approx.itertuples(index=False):
        vals = groups[(row.run_id, row.varname, row.time_id)]
        n = len(vals)
        for name, q in [("p05", 0.05), ("p16", 0.16), ("median", 0.5), ("p84", 0.84), ("p95", 0.95)]:
            v = getattr(row, name)
            assert v in vals
            lo = np.searchsorted(vals, v, side="left") + 1
            hi = np.searchsorted(vals, v, side="right")
            assert min(abs(r - q * n) for r in range(lo, hi + 1)) <= 0.01 * n + 1


def _direct_density(values: np.ndarray, points: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Brute-force Gaussian kernel density with Silverman's bandwidth."""
    n = len(values)
    sd = values.std(ddof=1)
    iqr = np.quantile(values, 0.75) - np.quantile(values, 0.25)
    lo = min(sd, iqr / 1.34)
    if not lo > 0:
        lo = sd if sd > 0 else (abs(values[0]) if values[0] != 0 else 1.0)
    bw = 0.9 * lo * n ** -0.2
    x = np.linspace(values.min() - 3 * bw, values.max() + 3 * bw, points)
    z = (x[:, None] - values[None, :]) / bw
    return x, np.exp(-0.5 * z * z).sum(axis=1) / (n * bw * np.sqrt(2 * np.pi))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_density_by_chain_matches_direct_sum(spark, request, tables):
    root = request.getfixturevalue(tables)
    dens = Q.density_by_chain(spark, root).toPandas()
    draws = duckdb_frame("SELECT * FROM theta_draws ORDER BY run_id, varname, chain, draw", root)
    checked = 0
    for (run, var, chain), g in draws.groupby(["run_id", "varname", "chain"]):
        got = dens[(dens.run_id == run) & (dens.varname == var) & (dens.chain == chain)].sort_values("point")
        if len(g) < 2:
            assert got.empty
            continue
        x, d = _direct_density(g["value"].to_numpy())
        assert len(got) == 512
        np.testing.assert_allclose(got["x"].to_numpy(), x, rtol=1e-9, atol=1e-12)
        assert np.max(np.abs(got["density"].to_numpy() - d)) <= 0.02 * d.max()
        checked += 1
    assert checked > 0


def test_model_store_replaces_only_the_rewritten_run(spark):
    root = work_root(spark, "model_store_test")
    rows = [("fullsample", "fullsample/a", "x", 1900, 1.0), ("train1990", "train1990/b", "x", 1900, 2.0)]
    schema = "sample string, run_key string, varname string, year int, median double"
    steps = spark.createDataFrame([("fullsample", "fullsample/a", "x", 1, 1, 0.1)],
                                  "sample string, run_key string, varname string, chain int, draw int, value double")
    store.write_model(spark.createDataFrame(rows, schema), steps, root)
    store.write_model(spark.createDataFrame([("fullsample", "fullsample/a", "x", 1900, 5.0)], schema), None, root)
    got = store.read_coefficients(spark, root).toPandas().sort_values("run_key")
    assert got["median"].tolist() == [5.0, 2.0]
    coefs, theta = store.read_model(spark, root, "train1990", "train1990/b")
    assert coefs.count() == 1 and theta.count() == 0


def test_density_holds_on_heavy_tails(spark):
    # Half-Cauchy values, the shape that a shrunken step size has.
    values = 0.002 * np.abs(np.random.default_rng(4).standard_cauchy(4000))
    values = values[values <= 5]
    rows = [(1, "x", 1, i, float(v)) for i, v in enumerate(values)]
    theta = spark.createDataFrame(rows, "run_id long, varname string, chain int, draw int, value double")
    got = density_by_chain(theta).orderBy("point").toPandas()["density"].to_numpy()
    _, direct = _direct_density(values)
    assert np.max(np.abs(got - direct)) <= 0.02 * direct.max()
