"""Readers and writers for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema when one exists."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write a Parquet table; with ``partition_by`` and dynamic overwrite mode,
    rewriting a subset replaces only the partitions it contains."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_report(df: DataFrame, path: str, fmt: str = "parquet", folder_per: str | None = None) -> None:
    """Export the table behind a chart or report (parquet, csv or json) in place of the former one,
    with a folder for each value of ``folder_per``."""
    # A session that replaces partitions one by one would leave those that this table no longer has.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").format(fmt)
    if folder_per:
        writer = writer.partitionBy(folder_per)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
