"""Master panel, core table and modelling design jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import master
from tidewatch.plans.design import panel_with_flags
from tidewatch.session import work_root
from tidewatch.sources.tables import read_parquet, write_table


def master_panel(spark: SparkSession, root: str) -> DataFrame:
    return master.build_master(panel_with_flags(spark, root))


def build_master(spark: SparkSession, root: str) -> DataFrame:
    """Raw releases and both chronologies to the 53-column master panel."""
    return master_panel(spark, root)


def core_panel(spark: SparkSession, root: str) -> DataFrame:
    """The flags and the 16 core indicators, without the rest of the master panel."""
    return master.build_master(panel_with_flags(spark, root, master.CORE_MEASURES), features=master.CORE)


def labelled_core(spark: SparkSession, root: str, targets: set[str]) -> DataFrame:
    """The core panel with the labels of ``targets``."""
    panel = master.with_labels(panel_with_flags(spark, root, master.CORE_MEASURES), targets)
    return master.build_master(panel, features=master.CORE, keep=master.label_columns(targets))


def select_core(spark: SparkSession, root: str) -> DataFrame:
    """Write the core table (flags and 16 indicators) and its label lookup;
    return the written core table."""
    out = work_root(spark, "select_core")
    write_table(core_panel(spark, root), f"{out}/core")
    write_table(master.core_labels(spark), f"{out}/core_labels")
    return read_parquet(spark, f"{out}/core")


def build_design(spark: SparkSession, root: str, target: str = "joint",
                 total_credit: bool = True) -> DataFrame:
    """Labelled, pooled-scaled modelling table for one target and credit variant."""
    design, _ = master.build_design(core_panel(spark, root), target, total_credit)
    return design
