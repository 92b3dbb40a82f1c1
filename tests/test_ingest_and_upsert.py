"""Ingest, quarantine and the incrementally maintained panel table."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from tidewatch.operators.panel import build_panel
from tidewatch.plans.panel import LATEST_VINTAGE_PANEL_SQL
from tidewatch.session import work_root
from tidewatch.sources.schemas import MACRO_RELEASES, MEASURES
from tidewatch.streaming.panel_store import PANEL_COLUMNS, PanelTable, start_panel_stream


def _release(rid, iso, year, vintage_day, received_day, gdp):
    # Made-up releases for the test: only ids, codes, dates and one measure matter.
    base = dt.datetime(2020, 1, 1)
    row = {f.name: None for f in MACRO_RELEASES.fields}
    row.update(release_id=rid, iso=iso, year=year, source="test",
               vintage=base + dt.timedelta(days=vintage_day),
               received_at=base + dt.timedelta(days=received_day), gdp=gdp)
    return tuple(row[f.name] for f in MACRO_RELEASES.fields)


def test_late_older_vintage_never_overwrites_and_replay_is_harmless(spark):
    table = PanelTable(spark, f"{work_root(spark, 'upsert_test')}/panel")
    newer = spark.createDataFrame([_release(1, "aa ", 1950, 10, 11, 2.0),
                                   _release(2, "BB", 1950, 3, 4, 5.0)], MACRO_RELEASES)
    late_old = spark.createDataFrame([_release(3, "AA", 1950, 5, 90, 1.0),
                                      _release(4, "AA", None, 5, 90, 1.0),
                                      _release(5, " ", 1960, 5, 90, 1.0)], MACRO_RELEASES)
    table.merge(newer)
    table.merge(late_old)
    table.merge(late_old)
    got = {r["iso"]: (r["release_id"], r["gdp"]) for r in table.read().collect()}
    assert got == {"AA": (1, 2.0), "BB": (2, 5.0)}
    reasons = {r["release_id"]: r["reason"] for r in table.read_quarantine().collect()}
    assert reasons == {4: "year_missing", 5: "iso_blank"}


def test_a_merge_stores_only_its_batch_beside_the_table(spark):
    aside = lambda: set(Path(work_root(spark, "intermediate")).parent.glob("*"))
    table = PanelTable(spark, f"{work_root(spark, 'upsert_test')}/panel")
    table.merge_panel_rows(build_panel(spark.createDataFrame(
        [_release(i, f"E{i}", 1950 + i % 2, 10, 11, 2.0) for i in range(20)], MACRO_RELEASES)))
    before = aside()
    table.merge_panel_rows(build_panel(spark.createDataFrame(
        [_release(i, f"E{i}", 1950 + i % 2, 12, 13, 3.0) for i in (4, 5)], MACRO_RELEASES)))
    assert sum(spark.read.parquet(str(folder)).count() for folder in aside() - before) == 2
    assert {r["release_id"]: r["gdp"] for r in table.read().collect()} == {i: 3.0 if i in (4, 5) else 2.0 for i in range(20)}


def test_merging_empty_repeated_and_incomplete_rows(spark):
    table = PanelTable(spark, f"{work_root(spark, 'upsert_test')}/panel")
    panel = lambda *rows: spark.createDataFrame([*rows], MACRO_RELEASES).select(*PANEL_COLUMNS)
    rows = panel(_release(1, "AA", 1950, 10, 11, 2.0), _release(2, None, 1950, 10, 11, 4.0), _release(3, "AA", None, 10, 11, 5.0))
    table.merge_panel_rows(rows.where("false"))
    assert table.read().count() == 0
    for _ in range(2):
        table.merge_panel_rows(rows.unionByName(rows))
        table.merge_panel_rows(rows.where("false"))
    assert {(r["iso"], r["year"], r["gdp"]) for r in table.read().collect()} == {("AA", 1950, 2.0), (None, 1950, 4.0), ("AA", None, 5.0)}
    assert table.read().count() == 3
    table.merge_panel_rows(panel(_release(4, "BB", None, 10, 11, None)))
    assert {(r["iso"], r["year"]) for r in table.read().collect()} == {("AA", 1950), (None, 1950), ("BB", None)}


def test_stream_survives_a_restart(spark, tmp_path):
    run = work_root(spark, "stream_test")
    rows = [_release(i, f"E{i % 3}", 1900 + i % 5, i % 7, i, float(i)) for i in range(1, 41)]
    for b in range(4):
        chunk = spark.createDataFrame(rows[b * 10:(b + 1) * 10], MACRO_RELEASES)
        chunk.coalesce(1).write.parquet(f"{run}/landing/b{b}")
    table = PanelTable(spark, f"{run}/panel")
    q, bad = start_panel_stream(spark, f"{run}/landing/*", table, f"{run}/ckpt", files_per_batch=1)
    q.awaitTermination()
    bad.awaitTermination()
    first = table.read().count()
    more = spark.createDataFrame([_release(99, "E1", 1901, 50, 60, 99.0)], MACRO_RELEASES)
    more.coalesce(1).write.parquet(f"{run}/landing/b9")
    q, bad = start_panel_stream(spark, f"{run}/landing/*", table, f"{run}/ckpt", files_per_batch=1)
    q.awaitTermination()
    bad.awaitTermination()
    got = table.read().toPandas()
    best = {}
    for r in rows + [_release(99, "E1", 1901, 50, 60, 99.0)]:
        rid, iso, year, vintage = r[0], r[1], r[2], r[3]
        best[(iso, year)] = max(best.get((iso, year), (vintage, rid)), (vintage, rid))
    assert first == 15
    assert len(got) == 15
    winners = {(r.iso, r.year): r.release_id for r in got.itertuples()}
    assert winners == {k: v[1] for k, v in best.items()}
    assert list(got.columns) == PANEL_COLUMNS and set(MEASURES) <= set(got.columns)
