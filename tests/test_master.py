"""The master panel agrees with the single-feature jobs' reference SQL, and
the design follows its rules (labels, scaling, complete rows)."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import assert_same, duckdb_frame
from tidewatch.operators import master as M
from tidewatch.plans import master as J
from tidewatch.plans import panel as P


@pytest.fixture(scope="module")
def master_pdf(spark, odd):
    return J.build_master(spark, odd).toPandas()


def test_master_has_53_columns(master_pdf):
    assert master_pdf.shape[1] == 53
    assert master_pdf.duplicated(["iso", "year"]).sum() == 0


@pytest.mark.parametrize("sql,mapping", [
    (P.TWO_YEAR_DIFFERENCES_SQL, {"diff_credit": "diff_credit_dom", "diff_xrusd": "diff_xrusd_dom",
                                  "diff_lev": "diff_lev_dom", "diff_pdebt": "diff_pdebt_dom"}),
    (P.TWO_YEAR_GROWTH_SQL, {"growth_cpi": "growth_cpi_dom", "growth_hpreal": "growth_hpreal_dom"}),
    (P.REAL_EQUITY_GROWTH_SQL, {"growth_equity": "growth_equity_dom"}),
    (P.PEER_MEAN_FEATURES_SQL, {"slope_glo": "level_slope_glo", "diff_credit_glo": "diff_credit_glo"}),
    (P.CRISIS_CHRONOLOGY_SQL, {"jst": "jst", "joint": "joint", "bvx": "bvx"}),
])
def test_master_matches_feature_sql(master_pdf, odd, sql, mapping):
    exp = duckdb_frame(sql, odd)[["iso", "year", *mapping]]
    got = master_pdf[["iso", "year", *mapping.values()]].rename(columns={v: k for k, v in mapping.items()})
    assert_same(got, exp, ["iso", "year"], rel=1e-8)


def test_design_is_scaled_complete_and_labelled(spark, odd):
    design, preds = M.build_design(J.core_panel(spark, odd), "joint", True)
    pdf = design.toPandas()
    assert len(preds) == 14 and "diff_credit_hh_dom" not in preds
    assert not pdf[preds].isna().any().any()
    assert set(pdf.crisis.unique()) <= {0, 1}
    assert not pdf.year.between(1914, 1918).any() and not pdf.year.between(1933, 1945).any()
    # Pooled scaling happens before incomplete rows go, so means are near, not at, 0.
    assert np.all(np.abs(pdf[preds].mean()) < 0.5)
    split, split_preds = M.build_design(J.core_panel(spark, odd), "JST", False)
    assert len(split_preds) == 15 and "diff_credit_dom" not in split_preds
