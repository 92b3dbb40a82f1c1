"""Report tables for readers outside Spark: readable names, one folder per run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import posterior
from tidewatch.operators.master import CORE_LABELS
from tidewatch.session import work_root
from tidewatch.sources.tables import read_parquet, read_table, write_report

#: Display label by variable name without its scope (``_dom`` or ``_glo``).
LABELS = {name.removesuffix("_dom"): label for name, label in CORE_LABELS if name.endswith("_dom")}


def display_label(varname: str = "varname") -> Column:
    """Readable name of a variable, with a star if it describes the other economies; NULL if it has none."""
    known = F.create_map(*[F.lit(x) for pair in LABELS.items() for x in pair])
    stem = F.regexp_replace(varname, "_[^_]*$", "")
    return F.concat(F.try_element_at(known, stem), F.when(F.col(varname).endswith("_glo"), "*").otherwise(""))


def write_reports(quantiles: DataFrame, runs: DataFrame, out: str, fmt: str = "parquet") -> None:
    """Write the heat table and the band table of every run below ``out``, in place of the former ones.

    Tables of runs that no longer exist go too, since each export replaces both tables as a whole."""
    keys = F.broadcast(runs.select("run_id", "run_key"))
    for name, table in (("heat", posterior.coefficient_heat(quantiles, runs)),
                        ("bands", posterior.credible_bands(quantiles, runs))):
        write_report(table.join(keys, "run_id").withColumn("label", display_label()), f"{out}/{name}", fmt, "run_key")


def list_reports(spark: SparkSession, variables: DataFrame, out: str) -> DataFrame:
    """What an export holds for each of ``variables`` (run_id, run_key, varname)."""
    listed = variables.withColumn("label", display_label())
    for name, column in (("heat", "heat_rows"), ("bands", "band_rows")):
        written = read_parquet(spark, f"{out}/{name}").groupBy("run_id", "varname").agg(F.count(F.lit(1)).alias(column))
        listed = listed.join(written, ["run_id", "varname"], "left").withColumn(column, F.coalesce(column, F.lit(0)))
    return listed.select("run_id", "run_key", "varname", "label", "heat_rows", "band_rows")


def export_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Export the report tables of all saved runs, to ``out`` or a fresh shared folder, and list them."""
    out = out or work_root(spark, "reports")
    beta, runs = read_table(spark, root, "beta_draws"), read_table(spark, root, "model_runs")
    write_reports(posterior.coefficient_quantiles(beta), runs, out)
    variables = beta.where(F.col("varname") != "intercept").select("run_id", "varname").distinct()
    return list_reports(spark, variables.join(F.broadcast(runs.select("run_id", "run_key")), "run_id"), out)
