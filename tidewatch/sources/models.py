"""The model store: coefficient tables and step-size draws of fitted runs.

Layout under a root folder::

    coefficients/sample=<sample>/run_key=<run key>/part-*.parquet
    step_sizes/sample=<sample>/run_key=<run key>/part-*.parquet

Writes use dynamic partition overwrite, so rewriting one run replaces only its
own partitions. Reading one run filters on the partition columns, which Spark
turns into partition pruning: only that run's files are listed and read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITIONS = ["sample", "run_key"]


def _write(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITIONS).parquet(path))


def write_model(coefficients: DataFrame, step_sizes: DataFrame | None, root: str) -> None:
    """Write (or replace) the runs present in ``coefficients`` / ``step_sizes``.

    Both frames must carry ``sample`` and ``run_key`` columns."""
    _write(coefficients, f"{root}/coefficients")
    if step_sizes is not None:
        _write(step_sizes, f"{root}/step_sizes")


def read_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/coefficients")


def read_step_sizes(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/step_sizes")


def read_model(spark: SparkSession, root: str, sample: str, run_key: str) -> tuple[DataFrame, DataFrame]:
    """One run's coefficient table and step-size draws, read by partition."""
    sel = (F.col("sample") == sample) & (F.col("run_key") == run_key)
    return (read_coefficients(spark, root).where(sel), read_step_sizes(spark, root).where(sel))
