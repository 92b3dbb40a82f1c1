"""Design and signal-evaluation jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duckdb_frame
from tidewatch.plans import design as D

CASES = [
    (D.design_rows, D.DESIGN_ROWS_SQL, ["iso", "year"]),
    (D.design_summary, D.DESIGN_SUMMARY_SQL, ["split"]),
    (D.time_index, D.TIME_INDEX_SQL, ["year"]),
    (D.drop_constant_predictors, D.DROP_CONSTANT_PREDICTORS_SQL, ["predictor"]),
    (D.credit_slope_design, D.CREDIT_SLOPE_DESIGN_SQL, ["iso", "year"]),
    (D.credit_signal_auc, D.CREDIT_SIGNAL_AUC_SQL, ["split"]),
    (D.credit_signal_roc, D.CREDIT_SIGNAL_ROC_SQL, ["split", "threshold"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, job, sql, key):
    root = request.getfixturevalue(tables)
    actual = job(spark, root).toPandas()
    expected = duckdb_frame(sql, root)
    assert_same(actual, expected, key, rel=1e-8, abs_=1e-9)
