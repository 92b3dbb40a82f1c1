"""Steps that many jobs share: each is run once, on no more rows and columns than it needs."""

from __future__ import annotations

import datetime
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidewatch.operators import design, master
from tidewatch.plans.design import panel_with_flags
from tidewatch.plans.master import core_panel, master_panel
from tidewatch.session import materialise


def test_readers_of_a_materialised_frame_take_only_their_columns(spark):
    stored = materialise(spark.range(100).select("id", (F.col("id") * 2).alias("twice"), F.lit("x").alias("unread")))
    one = stored.select("twice")
    assert one.agg(F.sum("twice")).first()[0] == 9900
    assert "ReadSchema: struct<twice:bigint>" in one._jdf.queryExecution().executedPlan().toString()


def test_constant_columns_are_found_without_distinct_values(spark):
    nan = float("nan")
    rows = spark.createDataFrame([(1.0, 2.0, None, nan, 0.0), (1.0, 3.0, None, nan, -0.0), (None, None, None, nan, 0.0), (1.0, 2.0, None, nan, 0.0)],
                                 "a double, b double, c double, d double, e double")
    kept, names = design.drop_constant(rows, rows.columns)
    assert names == kept.columns == ["b"]
    assert kept.count() == 4


def test_core_panel_equals_the_same_columns_of_the_master_panel(spark):
    root = os.path.join(data_dir(), "sf0.001")
    core, full = (df.orderBy("iso", "year").toPandas() for df in (
        core_panel(spark, root), master.select_core(master_panel(spark, root))))
    pd.testing.assert_frame_equal(core, full, rtol=1e-6, atol=1e-6)
