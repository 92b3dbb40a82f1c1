"""Panel jobs against their reference SQL, on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same, duckdb_frame
from tidewatch.plans import panel as P

CASES = [
    (P.latest_vintage_panel, P.LATEST_VINTAGE_PANEL_SQL, ["iso", "year"]),
    (P.derive_levels, P.LEVELS_SQL, ["iso", "year"]),
    (P.two_year_differences, P.TWO_YEAR_DIFFERENCES_SQL, ["iso", "year"]),
    (P.two_year_growth, P.TWO_YEAR_GROWTH_SQL, ["iso", "year"]),
    (P.real_equity_growth, P.REAL_EQUITY_GROWTH_SQL, ["iso", "year"]),
    (P.peer_mean_features, P.PEER_MEAN_FEATURES_SQL, ["iso", "year"]),
    (P.forward_equity_return, P.FORWARD_EQUITY_RETURN_SQL, ["iso", "year"]),
    (P.crisis_chronology, P.CRISIS_CHRONOLOGY_SQL, ["iso", "year"]),
    (P.chronology_agreement, P.CHRONOLOGY_AGREEMENT_SQL, ["jst", "jc"]),
    (P.pre_crisis_label, P.PRE_CRISIS_LABEL_SQL, ["iso", "year"]),
    (P.post_crisis_exclusion, P.POST_CRISIS_EXCLUSION_SQL, ["iso", "year"]),
    (P.missing_profile, P.MISSING_PROFILE_SQL, ["column_name"]),
    (P.panel_long, P.PANEL_LONG_SQL, ["iso", "year", "measure"]),
    (P.complete_periods, P.COMPLETE_PERIODS_SQL, ["iso", "year"]),
    (P.measure_correlation, P.MEASURE_CORRELATION_SQL, ["var_a", "var_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql, key):
    root = request.getfixturevalue(tables)
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same(actual, expected, key, rel=1e-8, abs_=1e-9)


def _t_two_sided_by_quadrature(t: float, dof: int) -> float:
    """Two-sided Student-t tail by direct quadrature of the density, an
    independent check of the library's incomplete-beta evaluation."""
    theta = np.linspace(0.0, np.pi / 2, 400001)[:-1]
    x = abs(t) + np.tan(theta)
    log_c = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(dof * math.pi)
    f = np.exp(log_c - (dof + 1) / 2 * np.log1p(x * x / dof)) / np.cos(theta) ** 2
    return float(2 * np.trapezoid(f, theta))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_correlation_significance_matches_brute_force(spark, request, tables):
    root = request.getfixturevalue(tables)
    actual = P.correlation_significance(spark, root).toPandas()
    expected = duckdb_frame(P.MEASURE_CORRELATION_SQL, root)
    p_values, flags = [], []
    for a, b, n, r in expected[["var_a", "var_b", "n", "r"]].itertuples(index=False):
        if r is None or pd.isna(r) or n < 3:
            p = None
        elif a == b or abs(r) >= 1:
            p = 0.0
        else:
            p = _t_two_sided_by_quadrature(r * math.sqrt((n - 2) / (1 - r * r)), int(n) - 2)
        p_values.append(p)
        flags.append(None if p is None else p < 0.01)
    expected["p_value"] = pd.Series(p_values, dtype=object)
    expected["significant"] = pd.Series(flags, dtype=object)
    assert_same(actual, expected, ["var_a", "var_b"], rel=1e-6, abs_=1e-12)
