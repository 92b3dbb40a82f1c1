"""Small exact cases for single operators: nulls, boundaries and ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewatch.functions.columns import clamp
from tidewatch.functions.ranks import exact_quantiles
from tidewatch.operators import chronology, design, evaluation, features, labels, posterior, stats


def _col(df, name, order="year"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_combine_flags_ignores_missing(spark):
    df = spark.createDataFrame([(1, 0, 1), (2, 1, None), (3, 0, None), (4, None, None)],
                               "k int, a int, b int")
    got = _col(df.select("k", chronology.combine_flags("a", "b").alias("f")), "f", "k")
    assert got == [1, 1, 0, None]


def test_clamp_keeps_null(spark):
    df = spark.createDataFrame([(1, -250.0), (2, 5.0), (3, None), (4, 130.0)], "k int, x double")
    assert _col(df.select("k", clamp("x", -100, 100).alias("c")), "c", "k") == [-100.0, 5.0, None, 100.0]


def test_lag_difference_and_growth(spark):
    df = spark.createDataFrame([("A", 1900 + i, x, g) for i, (x, g) in
                                enumerate(zip([0.5, 0.6, 0.75, 0.5], [100.0, 105.0, 110.0, 126.0]))],
                               "iso string, year int, x double, g double")
    out = df.select("year", features.lag_diff(F.col("x"), 2, 100.0).alias("d"),
                    features.lag_growth(F.col("g"), 2).alias("gr"))
    d = _col(out, "d")
    assert d[:2] == [None, None] and d[2] == pytest.approx(25) and d[3] == pytest.approx(-10)
    gr = _col(out, "gr")
    assert gr[:2] == [None, None] and gr[2] == pytest.approx(10) and gr[3] == pytest.approx(20)


def test_real_compound_return(spark):
    df = spark.createDataFrame([("A", 1900, 0.0, 100.0), ("A", 1901, 0.1, 105.0), ("A", 1902, 0.2, 110.0)],
                               "iso string, year int, r double, cpi double")
    got = _col(df.select("year", features.real_compound_return(F.col("r"), F.col("cpi")).alias("v")), "v")
    assert got[:2] == [None, None] and got[2] == pytest.approx(22)


def test_winsorize_within_economy(spark):
    vals = [1.0, 2.0, 3.0, 4.0, 100.0, None]
    df = spark.createDataFrame([("A", 1900 + i, v) for i, v in enumerate(vals)], "iso string, year int, x double")
    got = _col(features.winsorize_within(df, ["x"]), "x")
    assert got[:5] == pytest.approx([1.2, 2, 3, 4, 80.8]) and got[5] is None


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in [1.0, 2.0, 3.0, 4.0, 100.0]], "v double")
    row = exact_quantiles(df, [], "v", {"a": 0.05, "b": 0.16, "c": 0.5, "d": 0.84, "e": 0.95}).first()
    assert [row[k] for k in "abcde"] == pytest.approx([1.2, 1.64, 3, 38.56, 80.8])


def test_labels_and_exclusions(spark):
    rows = [("A", y, 1 if y == 1958 else 0) for y in range(1950, 1968)]
    df = spark.createDataFrame(rows, "iso string, year int, joint int")
    kept = {r["year"]: r["label"] for r in design.design_rows(df).collect()}
    assert kept == {1954: 0, 1955: 0, 1956: 1, 1957: 1, 1963: 0, 1964: 0, 1965: 0}


def test_time_index_skips_gaps(spark):
    df = spark.createDataFrame([(y,) for y in [1946, 1913, 1932, 1919]], "year int")
    assert [(r["year"], r["time_id"]) for r in design.time_index(df).orderBy("year").collect()] == \
        [(1913, 1), (1919, 2), (1932, 3), (1946, 4)]


def test_assign_chains_by_position(spark):
    df = spark.createDataFrame([(1, "x", 1, d) for d in range(1, 7)],
                               "run_id long, varname string, chain int, draw int")
    assert _col(posterior.assign_chains(df), "position_chain", "draw") == [1, 2, 2, 3, 4, 4]


@pytest.mark.parametrize("vals,expected", [([1.0, 3.0, None, 8.0], [5.5, 4.5, 4.0, 2.0]),
                                           ([7.0, None], [None, 7.0])])
def test_peer_mean_leaves_own_value_out(spark, vals, expected):
    df = spark.createDataFrame([(f"E{i}", 1900, v) for i, v in enumerate(vals)], "iso string, year int, x double")
    got = _col(features.peer_mean(df, ["x"]), "x_glo", "iso")
    assert got == expected


def test_pooled_zscores(spark):
    df = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("B", 3.0)], "iso string, x double")
    got = sorted(r["z"] for r in design.pooled_zscores(df, {"x": "z"}).collect())
    assert got == pytest.approx([-1.0, 0.0, 1.0])


def test_pairwise_correlation_and_test(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, None), (None, 9.0)], "a double, b double")
    r = {(x["var_a"], x["var_b"]): x for x in stats.pairwise_corr(df, ["a", "b"]).collect()}
    assert r[("a", "b")]["n"] == 3 and r[("a", "b")]["r"] == pytest.approx(0.5)
    corr = spark.createDataFrame([("a", "b", 4, 0.5)], "var_a string, var_b string, n long, r double")
    p = stats.corr_significance(corr).first()["p_value"]
    assert p == pytest.approx(0.5)


def test_extend_horizon(spark):
    runs = spark.createDataFrame([(1, "fullsample")], "run_id long, sample string")
    years = {r["time_id"]: r["year"] for r in posterior.period_years(runs).collect()}
    last = max(years)
    q = spark.createDataFrame([(1, "x", last, 0.0, 0.0, 1.0, 0.0, 0.0)],
                              "run_id long, varname string, time_id int, p05 double, p16 double, "
                              "median double, p84 double, p95 double")
    got = posterior.extend_horizon(q, runs, 2020).orderBy("year").collect()
    assert [r["year"] for r in got] == list(range(2016, 2021))
    assert [r["extended"] for r in got] == [False, True, True, True, True]
    assert len(posterior.extend_horizon(q, runs, 2016).collect()) == 1


def test_roc_auc_direction(spark):
    rows = [(0.1, 0), (0.4, 0), (0.6, 0), (0.4, 1), (0.8, 1)]
    df = spark.createDataFrame([("g", s, l) for s, l in rows], "g string, score double, label int")
    assert evaluation.roc_auc(df, ["g"]).first()["auc"] == pytest.approx(0.75)
    neg = df.withColumn("score", -F.col("score"))
    assert evaluation.roc_auc(neg, ["g"]).first()["auc"] == pytest.approx(0.75)
    assert evaluation.roc_auc(neg, ["g"], direction="higher").first()["auc"] == pytest.approx(0.25)
    curve = evaluation.roc_curve(df, ["g"]).orderBy("threshold").collect()
    assert curve[0]["threshold"] == -math.inf and curve[-1]["threshold"] == math.inf
    assert len(curve) == 2 + 3


def test_pre_event_label_offsets_count_rows(spark):
    df = spark.createDataFrame([("A", 1900, 0), ("A", 1905, 1), ("A", 1906, None)], "iso string, year int, t int")
    got = _col(df.select("year", labels.pre_event_label("t").alias("l")), "l")
    assert got == [1, None, None]


def test_matrix_basis_uses_the_number_of_variables(spark):
    corr = spark.createDataFrame([("a", "b", 100, 0.5), ("b", "a", 100, 0.5), ("a", "a", 100, 1.0),
                                  ("b", "b", 100, 1.0)], "var_a string, var_b string, n long, r double")
    rows = {(r["var_a"], r["var_b"]): r for r in stats.corr_significance(corr, basis="matrix").collect()}
    assert rows[("a", "b")]["n"] == 2 and rows[("a", "b")]["p_value"] is None
    rows = {(r["var_a"], r["var_b"]): r for r in stats.corr_significance(corr).collect()}
    assert rows[("a", "b")]["p_value"] < 1e-6 and rows[("a", "b")]["significant"]


def test_rename_family_and_scope(spark):
    df = spark.createDataFrame([("A", 1900, 1.0, 2.0)], "iso string, year int, diff_x double, level_y double")
    assert stats.select_family(df, prefix="diff_").columns == ["iso", "year", "diff_x"]
    tagged = stats.tag_scope(df, ["diff_x", "level_y"])
    assert tagged.columns == ["iso", "year", "diff_x_dom", "level_y_dom"]
    assert stats.tag_scope(tagged, ["diff_x_dom"], "_glo", "_dom").columns[2] == "diff_x_glo"
    assert stats.select_rename(df, {"iso": "country", "diff_x": "x"}).columns == ["country", "x"]


def test_complete_periods_fills_gaps_only_inside_each_span(spark):
    df = spark.createDataFrame([("A", 2000, 1.0), ("A", 2003, None), ("A", 2004, 4.0), ("B", 1990, 9.0)],
                               "iso string, year int, gdp double")
    got = sorted(tuple(r) for r in stats.complete_periods(df, carry=["gdp"]).collect())
    assert got == [("A", 2000, True, 1.0), ("A", 2001, False, None), ("A", 2002, False, None),
                   ("A", 2003, True, None), ("A", 2004, True, 4.0), ("B", 1990, True, 9.0)]


def test_design_summary_keeps_an_empty_split(spark):
    rows = spark.createDataFrame([("A", 1950, 1, "train"), ("B", 1950, 0, "train"), ("A", 1960, None, "train")],
                                 "iso string, year int, label int, split string")
    got = {r["split"]: (r["rows"], r["positives"], r["periods"]) for r in design.design_summary(rows).collect()}
    assert got == {"all": (3, 1, 2), "train": (3, 1, 2), "test": (0, 0, 0)}


def test_design_summary_of_no_rows(spark):
    rows = spark.createDataFrame([], "iso string, year int, label int, split string")
    got = {r["split"]: (r["rows"], r["positives"], r["periods"]) for r in design.design_summary(rows).collect()}
    assert got == {"all": (0, 0, 0), "train": (0, 0, 0), "test": (0, 0, 0)}


def test_complete_periods_with_a_repeated_key(spark):
    df = spark.createDataFrame([("A", 2000, 1.0), ("A", 2000, 1.0), ("A", 2002, 2.0)],
                               "iso string, year int, gdp double")
    got = sorted(tuple(r) for r in stats.complete_periods(df, carry=["gdp"]).collect())
    assert got == [("A", 2000, True, 1.0), ("A", 2000, True, 1.0), ("A", 2001, False, None),
                   ("A", 2002, True, 2.0)]
