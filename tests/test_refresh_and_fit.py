"""The refreshed master panel against full builds, and the likelihood of draws against plain sums."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.conftest import data_dir
from tidewatch.operators import draw_likelihood
from tidewatch.operators.chronology import clean_bank_crises, crisis_flags
from tidewatch.operators.master import build_master
from tidewatch.operators.panel import build_panel
from tidewatch.plans import tvp
from tidewatch.session import materialise
from tidewatch.sources.schemas import BANK_CRISES, BETA_DRAWS, MACRO_RELEASES
from tidewatch.sources.tables import read_table
from tidewatch.streaming.master_store import MasterTable


def test_refreshed_master_equals_a_full_build_after_every_batch(spark, tmp_path):
    root = os.path.join(data_dir(), "sf0.001")
    releases = read_table(spark, root, "macro_releases")
    # A made-up revision of one economy, in a year that others report too, and an outdated release.
    last = releases.where("year = 1990 AND iso <> 'ZZA' AND ltrate IS NOT NULL").orderBy("iso").limit(1)
    revised = last.withColumns({"release_id": F.lit(10**9).cast("bigint"), "vintage": F.lit("2030-01-01").cast("timestamp"),
                                "ltrate": F.col("ltrate") + 5, "cpi": F.col("cpi") * 2})
    outdated = revised.withColumns({"release_id": F.lit(10**9 + 1).cast("bigint"), "vintage": F.lit("1999-01-01").cast("timestamp")})
    early, late = (releases.where(f"received_at {x} '2024-06-01'") for x in ("<", ">="))
    bank = materialise(clean_bank_crises(read_table(spark, root, "bank_crises")))
    table = MasterTable(spark, str(tmp_path / "master"), bank, buckets=4)
    table.create(early)
    known = early
    for batch, changes in ((late, None), (materialise(revised), 1), (materialise(outdated), 0)):
        changed = table.apply(batch)
        assert changed > 0 if changes is None else changed == changes
        known = known.unionByName(batch)
        panel = build_panel(known)
        expected = build_master(crisis_flags(panel, bank, keep=panel.columns)).toPandas()
        assert_same(table.read().toPandas(), expected, ["iso", "year"], rel=1e-7, abs_=1e-7)
        assert table.apply(batch) == 0


def test_a_batch_writes_only_the_economies_it_changes(spark, tmp_path):
    releases = read_table(spark, os.path.join(data_dir(), "sf0.001"), "macro_releases")
    bank = materialise(clean_bank_crises(read_table(spark, os.path.join(data_dir(), "sf0.001"), "bank_crises")))
    table = MasterTable(spark, str(tmp_path / "master"), bank, buckets=1)
    table.create(releases)
    before = set(tmp_path.rglob("*.parquet"))
    # A made-up revision of one economy.
    revised = releases.where("year = 1990 AND iso <> 'ZZA'").orderBy("iso").limit(1).withColumns(
        {"release_id": F.lit(10**9).cast("bigint"), "vintage": F.lit("2030-01-01").cast("timestamp")})
    assert table.apply(materialise(revised)) == 1
    written = set(tmp_path.rglob("*.parquet"))
    assert before < written
    assert spark.read.parquet(*[str(f) for f in written - before]).select("iso").distinct().count() == 1


def test_a_batch_reads_the_stored_table_once(spark, tmp_path, monkeypatch):
    # Made-up releases: a late copy, an outdated one, one with the same vintage and a larger id, a new year and a missing year.
    columns = ["release_id", "iso", "year", "vintage", "gdp"]
    released = lambda *rows: spark.createDataFrame([*rows], columns).select(
        *[(F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in MACRO_RELEASES])
    bank = materialise(spark.createDataFrame([("AA", 1951, 1, 0)], BANK_CRISES))
    table = MasterTable(spark, str(tmp_path / "master"), bank, buckets=2)
    table.create(released(*[(i, iso, 1950 + i % 3, "2020-01-01", 1.0) for i, iso in enumerate(["AA"] * 3 + ["BB"] * 3)]))
    reads, current = [], MasterTable._current
    monkeypatch.setattr(MasterTable, "_current", lambda self, stored: reads.append(1) or current(self, stored))
    batch = released((0, "aa ", 1950, "2020-01-01", 1.0), (0, "AA", 1950, "2020-01-01", 1.0), (7, "BB", 1950, "2019-01-01", 9.0),
                     (8, "AA", 1951, "2020-01-01", 5.0), (9, "AA", 1960, "2020-01-01", 6.0), (10, "BB", None, "2021-01-01", 7.0))
    assert table.apply(batch) == 1 and len(reads) == 1
    assert table.apply(batch) == 0 and table.apply(batch.where("false")) == 0
    stored = current(table, spark.read.parquet(table.path)).select("iso", "year", "release_id", "gdp", "joint", "batch").collect()
    assert {tuple(r) for r in stored} == {("AA", 1950, 0, 1.0, None, 1), ("AA", 1951, 8, 5.0, 1, 1), ("AA", 1952, 2, 1.0, None, 1),
                                          ("AA", 1960, 9, 6.0, None, 1), ("BB", 1950, 3, 1.0, None, 0), ("BB", 1951, 4, 1.0, None, 0),
                                          ("BB", 1952, 5, 1.0, None, 0)}


def test_fit_and_penalty_of_each_row(spark, monkeypatch):
    monkeypatch.setattr(draw_likelihood, "BLOCK", 3)
    rng = np.random.default_rng(8)
    rows = [(1, f"e{i}", year, int(rng.integers(2)), [1.0, float(rng.normal())]) for year in (1990, 1991) for i in range(7)]
    rows.append((1, "far", 1990, 0, [1.0, 2000.0]))         # a probability far below the smallest number
    draws = [(1, year, c, d, [float(x) for x in rng.normal(size=2) + [0, 1]]) for year in (1990, 1991) for c in (1, 2) for d in range(5)]
    fits = draw_likelihood.pointwise_fit(
        spark.createDataFrame(rows, "run_id bigint, iso string, year int, label int, features array<double>"),
        spark.createDataFrame(draws, "run_id bigint, year int, chain int, draw int, beta array<double>"))
    expected = []
    for run, iso, year, y, x in rows:
        eta = np.array([np.dot(x, b) for _, t, _, _, b in draws if t == year])
        loglik = y * eta - np.logaddexp(0, eta)
        expected.append((run, iso, year, np.logaddexp.reduce(loglik) - math.log(len(loglik)), loglik.var(ddof=1)))
    expected = pd.DataFrame(expected, columns=["run_id", "iso", "year", "fit", "penalty"])
    assert_same(fits.toPandas(), expected, ["iso", "year"])
    gain = expected.fit - expected.penalty
    total = draw_likelihood.predictive_accuracy(fits).first()
    assert total["rows"] == 15 and np.isclose(total["elpd"], gain.sum()) and np.isclose(total["effective_parameters"], expected.penalty.sum())
    assert np.isclose(total["std_error"], math.sqrt(15 * gain.var(ddof=1)))


def test_saved_draws_are_read_once_and_all_count(spark, monkeypatch):
    root = os.path.join(data_dir(), "sf0.001")
    runs = read_table(spark, root, "model_runs").orderBy("run_id").limit(1)
    run = runs.first()["run_id"]
    saved = read_table(spark, root, "beta_draws").where(F.col("run_id") == run)
    # Made-up draws without a period (one comes twice) and of a period that the run does not have.
    odd = spark.createDataFrame([(run, "intercept", t, 99, d, 1.0) for t, d in ((None, 1), (None, 1), (9999, 2))], BETA_DRAWS)
    beta = materialise(saved.unionByName(odd))
    monkeypatch.setattr(tvp, "_runs", lambda *_: runs)
    monkeypatch.setattr(tvp, "read_table", lambda spark, root, name: beta)
    result = tvp.compare_run_fit(spark, root)
    found = result.collect()
    assert [r["draws"] for r in found] == [saved.select("chain", "draw").distinct().count() + 2]
    assert math.isfinite(found[0]["elpd"])
    assert not set(result.inputFiles()) & set(beta.inputFiles())        # all else comes from what is stored per draw
