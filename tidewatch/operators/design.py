"""Modelling sample: staying rows, labels, splits, period index and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.labels import (
    clean_history, in_excluded_era, pre_event_label, split_by_time,
)


def design_rows(flags: DataFrame, target: str = "joint", cutoff: int = 1990,
                extra: list[str] | None = None) -> DataFrame:
    """Rows a crisis-warning model learns from.

    On each economy's rows ordered by year: ``label`` is 1 if the target is 1
    in the next or second-next row, 0 if both are 0, else NULL. A row stays if
    the target is known 0 in it and its 4 preceding rows, its year lies outside
    the excluded eras, and its label is known. ``split`` is 'train' before the
    cutoff year. Labels and exclusions are computed on all rows before any
    filter, so that removed years still count as rows for the offsets.
    """
    extra = extra or []
    marked = flags.select(
        "iso", "year", *extra,
        pre_event_label(target).alias("label"),
        clean_history(target).alias("_clean"))
    return (marked
            .where(F.col("_clean") & ~in_excluded_era(F.col("year")) & F.col("label").isNotNull())
            .select("iso", "year", "label", split_by_time(F.col("year"), cutoff).alias("split"),
                    *extra))


def design_summary(rows: DataFrame) -> DataFrame:
    """Counts of rows, positives and distinct periods, overall and per split.

    One rollup over ``split`` yields the per-split rows and the overall row in
    a single pass; a fixed three-row list of split names keeps empty splits."""
    summary = (rows.rollup("split")
               .agg(F.count(F.lit(1)).alias("rows"),
                    F.sum("label").cast("bigint").alias("positives"),
                    F.countDistinct("year").alias("periods"),
                    F.grouping("split").alias("_total"))
               .select(F.when(F.col("_total") == 1, F.lit("all")).otherwise(F.col("split")).alias("split"),
                       "rows", "positives", "periods"))
    names = F.broadcast(rows.sparkSession.createDataFrame(
        [("all",), ("train",), ("test",)], "split string"))
    return (names.join(summary, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
                    F.coalesce("periods", F.lit(0)).cast("bigint").alias("periods")))


def time_index(rows: DataFrame, time: str = "year") -> DataFrame:
    """Dense 1..T numbering of the distinct periods present.

    The distinct periods are bounded by the calendar, so numbering them in one
    ordered window is cheap; the observations themselves are not sorted."""
    periods = rows.select(time).distinct()
    return periods.select(time, F.row_number().over(Window.orderBy(time)).cast("int").alias("time_id"))


def pooled_zscores(df: DataFrame, cols: dict[str, str], fit_filter=None) -> DataFrame:
    """Replace each ``src`` column by ``(x - mean) / sd`` named ``dst``, with the
    pooled mean and sample standard deviation of its non-null values.

    ``fit_filter`` restricts the rows the statistics are computed on (all rows
    by default). The statistics are a one-row aggregate attached by broadcast.
    """
    fit = df if fit_filter is None else df.where(fit_filter)
    stats = fit.agg(*[F.avg(s).alias(f"_m_{s}") for s in cols],
                    *[F.stddev_samp(s).alias(f"_s_{s}") for s in cols]).withColumn("_k", F.lit(0))
    joined = df.withColumn("_k", F.lit(0)).join(F.broadcast(stats), "_k", "left")
    z = {dst: F.try_divide(F.col(src) - F.col(f"_m_{src}"), F.col(f"_s_{src}"))
         for src, dst in cols.items()}
    keep = [c for c in df.columns if c not in cols]
    return joined.select(*keep, *[v.alias(k) for k, v in z.items()])


def scaled_features(rows: DataFrame, preds: list[str], versions: tuple | list = ()) -> DataFrame:
    """Complete rows with ``features``: 1 and the z-score of each predictor, by the mean and sample
    deviation of its known values (within each version). A constant predictor becomes 0.

    ``rows`` are read twice, so they should be stored. The statistics are one row per version."""
    keys = [*versions, "_all"]
    keyed = rows.withColumn("_all", F.lit(0))
    stats = keyed.groupBy(*keys).agg(
        *[f(p).alias(f"_{k}_{p}") for p in preds
          for k, f in (("m", F.avg), ("s", F.stddev_samp), ("lo", F.min), ("hi", F.max))])
    joined = keyed.na.drop(subset=preds).join(F.broadcast(stats), keys)
    z = [F.when(F.col(f"_lo_{p}") == F.col(f"_hi_{p}"), 0.0)
         .otherwise((F.col(p) - F.col(f"_m_{p}")) / F.col(f"_s_{p}")) for p in preds]
    return joined.select(*[c for c in rows.columns if c not in preds], F.array(F.lit(1.0), *z).alias("features"))


def distinct_value_counts(df: DataFrame, cols: list[str], name_col: str = "predictor") -> DataFrame:
    """Number of distinct non-null values of each column, one row per column.

    One aggregate computes all counts; a column with fewer than two distinct
    values carries no information for a regression and is dropped from it."""
    agg = df.agg(*[F.countDistinct(c).alias(c) for c in cols])
    long = agg.unpivot([], cols, name_col, "distinct_values")
    return long.select(name_col, F.col("distinct_values").cast("bigint"),
                       (F.col("distinct_values") >= 2).alias("kept"))


def drop_constant(df: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """Drop columns with fewer than two distinct values; rows are never dropped.

    Returns the narrowed frame and the kept column names. A column has two values
    if its least and largest differ, so no row is shuffled, and the decision
    needs one small aggregate (one flag per column) on the driver."""
    varies = df.agg(*[(F.min(c) < F.max(c)).alias(c) for c in cols]).first()
    kept = [c for c in cols if varies[c]]
    return df.drop(*[c for c in cols if c not in kept]), kept
