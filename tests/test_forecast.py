"""Forecasts against fits and scores worked out anew from tables that DuckDB builds."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same, duckdb_frame
from tidewatch.functions.ranks import QUANTILE_BANDS
from tidewatch.plans import events, panel, posterior, reports
from tidewatch.plans.design import DESIGN_ROWS_SQL
from tidewatch.sources.tables import read_parquet, read_table

PREDICTORS = ["slope", "slope_glo", "diff_credit", "diff_credit_glo", "diff_ca", "diff_iy", "diff_lev", "diff_noncore",
              "growth_cpi", "growth_equity", "growth_rcon", "growth_hpreal"]


def predictors_frame(root) -> pd.DataFrame:
    """The predictors of every panel row."""
    key = ["iso", "year"]
    out = duckdb_frame(panel.LEVELS_SQL, root)[[*key, "slope"]]
    out = out.merge(duckdb_frame(panel.LATEST_VINTAGE_PANEL_SQL, root)[[*key, "debtgdp"]], on=key)
    for sql in (panel.PEER_MEAN_FEATURES_SQL, panel.TWO_YEAR_DIFFERENCES_SQL, panel.TWO_YEAR_GROWTH_SQL, panel.REAL_EQUITY_GROWTH_SQL):
        out = out.merge(duckdb_frame(sql, root), on=key)
    return out


def logit(x, y):
    b = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ b))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    return b


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_event_study_matches_reference_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    got = events.crisis_event_study(spark, root).toPandas()
    assert len(got) == 17 * 11
    assert_same(got, duckdb_frame(events.CRISIS_EVENT_STUDY_SQL, root), ["indicator", "offset"], rel=1e-8)


def test_years_near_two_crises_count_for_both(spark):
    flags = {1900: 1, 1901: 1, 1902: 0, 1903: 1}
    rows = spark.createDataFrame([("A", y, flags.get(y, 0), float(y)) for y in range(1890, 1915) if y != 1905],
                                 "iso string, year int, joint int, x double")
    got = events.event_study(rows, "joint", {"x": "x"}).toPandas().set_index("offset")
    # Crises begin in 1900 and 1903; 1905 is missing.
    assert got.loc[0, ["n", "mean"]].tolist() == [2, 1901.5] and got.loc[2, ["n", "mean"]].tolist() == [1, 1902.0]
    assert np.isnan(got.loc[2, "std_error"]) and abs(got.loc[0, "std_error"] - 1.5) < 1e-12
    assert got.normal_mean.tolist() == [np.mean([*range(1890, 1895), *range(1909, 1915)])] * 11


def test_a_second_export_leaves_nothing_of_the_first(spark, sf001, tmp_path):
    out = str(tmp_path / "reports")
    listed = reports.export_reports(spark, sf001, out).toPandas()
    assert (listed.heat_rows > 0).all() and listed.label.notna().all()
    bands = duckdb_frame(posterior.CREDIBLE_BANDS_SQL, sf001).groupby(["run_id", "varname"]).size()
    assert {(r.run_id, r.varname): r.band_rows for r in listed.itertuples() if r.band_rows} == bands.to_dict()
    # A made-up posterior of a single run with one variable that has no label.
    q = spark.createDataFrame([(4101, "own_index_glo", 1, *[1.0] * 5)], f"run_id bigint, varname string, time_id int, {', '.join(f'{b} double' for b in QUANTILE_BANDS)}")
    reports.write_reports(q, read_table(spark, sf001, "model_runs").where("run_id = 4101"), out)
    for name in ("heat", "bands"):
        left = read_parquet(spark, os.path.join(out, name)).select("run_id", "varname", "label").distinct().collect()
        assert [tuple(r) for r in left] == [(4101, "own_index_glo", None)]
