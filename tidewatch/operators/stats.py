"""Panel statistics and reshaping: correlations and their tests, missing-value
profiles, wide-to-long and long-to-wide reshapes, calendar completion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.columns import clamp
from tidewatch.functions.distributions import student_t_two_sided


def _pair_partials(cols: list[str], centre: np.ndarray):
    """Per task: for every ordered pair (a, b), over rows where both are
    non-null, the count and the sums of x_a, x_b, x_a^2, x_b^2 and x_a x_b,
    each value centred at its pooled mean (which keeps the sums well scaled)."""
    k = len(cols)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((6, k, k))
        for pdf in batches:
            if pdf.empty:
                continue
            X = pdf[cols].to_numpy(dtype=float, na_value=np.nan) - centre[None, :]
            M = (~np.isnan(X)).astype(float)
            X0 = np.where(M > 0, X, 0.0)
            acc[0] += M.T @ M                       # n_ab
            acc[1] += X0.T @ M                      # sum of x_a where b is known
            acc[2] += M.T @ X0                      # sum of x_b where a is known
            acc[3] += (X0 * X0).T @ M               # sum of x_a^2 where b is known
            acc[4] += M.T @ (X0 * X0)               # sum of x_b^2 where a is known
            acc[5] += X0.T @ X0                     # sum of x_a x_b
        a, b = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
        yield pd.DataFrame({"var_a": np.array(cols)[a.ravel()], "var_b": np.array(cols)[b.ravel()],
                            **{f"s{i}": acc[i].ravel() for i in range(6)}})
    return run


def pairwise_corr(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, each on its own complete rows.

    One pass: each task reduces its rows to k x k pairwise sums with NumPy
    (values centred at pooled means from a one-row aggregate), and Spark adds
    the per-task partials per pair. ``r`` is NULL when n < 2 or either
    variance is 0 on the pair's rows."""
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centre = np.array([means[c] if means[c] is not None else 0.0 for c in cols], dtype=float)
    schema = "var_a string, var_b string, " + ", ".join(f"s{i} double" for i in range(6))
    partials = df.select(*[F.col(c).cast("double") for c in cols]).mapInPandas(
        _pair_partials(cols, centre), schema)
    sums = partials.groupBy("var_a", "var_b").agg(*[F.sum(f"s{i}").alias(f"s{i}") for i in range(6)])
    n = F.col("s0")
    sxx = F.col("s3") - F.col("s1") * F.col("s1") / n
    syy = F.col("s4") - F.col("s2") * F.col("s2") / n
    sxy = F.col("s5") - F.col("s1") * F.col("s2") / n
    # A column constant on the pair's rows has sxx = 0 up to rounding of the sums.
    known = (n >= 2) & (sxx > F.lit(1e-12) * F.col("s3")) & (syy > F.lit(1e-12) * F.col("s4"))
    r = F.when(known, sxy / F.sqrt(sxx * syy))
    r = F.when(F.col("var_a") == F.col("var_b"), F.when(known, F.lit(1.0))).otherwise(clamp(r, -1.0, 1.0))
    return sums.select("var_a", "var_b", n.cast("bigint").alias("n"), r.alias("r"))


def corr_significance(corr: DataFrame, alpha: float = 0.01, basis: str = "rows") -> DataFrame:
    """Two-sided test of each correlation with n - 2 degrees of freedom.

    ``t = r * sqrt((n - 2) / (1 - r^2))``. The diagonal and |r| = 1 give
    p = 0; p is NULL if r is NULL or n < 3. With ``basis="rows"`` n is the
    pair's row count (the valid test); ``basis="matrix"`` uses the number of
    variables instead, as when a correlation matrix itself is fed to the test."""
    r = F.col("r")
    if basis == "matrix":
        corr = corr.withColumn("n", F.size(F.collect_set("var_a").over(Window.partitionBy())).cast("bigint"))
    n = F.col("n")
    t = r * F.sqrt(F.try_divide((n - 2).cast("double"), 1 - r * r))
    p = (F.when(r.isNull() | (n < 3), F.lit(None).cast("double"))
         .when((F.col("var_a") == F.col("var_b")) | (F.abs(r) >= 1), F.lit(0.0))
         .otherwise(student_t_two_sided(t, n - 2)))
    return corr.withColumn("p_value", p).withColumn(
        "significant", F.when(F.col("p_value").isNotNull(), F.col("p_value") < alpha))


def profile_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows and missing (NULL or NaN) count per column, from one aggregate."""
    def missing(c: str):
        dtype = dict(df.dtypes)[c]
        isnull = F.col(c).isNull()
        if dtype in ("double", "float"):
            isnull = isnull | F.isnan(c)
        return F.sum(F.when(isnull, 1).otherwise(0)).cast("bigint").alias(c)

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[missing(c) for c in cols])
    return (agg.unpivot(["_rows"], cols, "column_name", "missing")
            .select("column_name", F.col("_rows").alias("rows"), "missing"))


def to_long(df: DataFrame, ids: list[str], cols: list[str], name: str = "measure",
            value: str = "value") -> DataFrame:
    """Wide to long, one row per id and column; NULL values are kept."""
    return df.unpivot(ids, cols, name, value)


def to_wide(df: DataFrame, ids: list[str], key: str, value: str, keys: list[str]) -> DataFrame:
    """Long to wide with a fixed list of keys (no extra pass to discover them)."""
    return df.groupBy(*ids).pivot(key, keys).agg(F.first(value))


def complete_periods(df: DataFrame, entity: str = "iso", time: str = "year",
                     carry: list[str] | None = None) -> DataFrame:
    """One row per entity and every period from its first to its last.

    ``observed`` tells whether a row existed; carried columns are NULL for
    inserted periods. One pass over an entity window: each observed row emits
    itself and the missing periods up to the entity's next observed one, so
    the input is neither aggregated nor joined back. A repeated key (not
    expected in a panel) yields one observed row per copy, as a join would."""
    carry = carry or []
    nxt = F.lead(time, 1).over(Window.partitionBy(entity).orderBy(time))
    # A repeated key would give next - 1 < year; the guard keeps the sequence ascending.
    last = F.greatest(F.coalesce(nxt - 1, F.col(time)), F.col(time))
    gaps = df.select(entity, time, *carry, last.alias("_last"))
    filled = gaps.select(entity, time, *carry,
                         F.explode(F.sequence(F.col(time), F.col("_last"))).alias("_period"))
    observed = F.col("_period") == F.col(time)
    return filled.select(entity, F.col("_period").alias(time), observed.alias("observed"),
                         *[F.when(observed, F.col(c)).alias(c) for c in carry])


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the source columns in ``mapping`` under their new names."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def select_family(df: DataFrame, prefix: str = "", suffix: str = "",
                  keep: list[str] | tuple = ("iso", "year")) -> DataFrame:
    """Keep the key columns and every column with the given prefix and suffix."""
    picked = [c for c in df.columns if c not in keep and c.startswith(prefix) and c.endswith(suffix)]
    return df.select(*keep, *picked)


def tag_scope(df: DataFrame, cols: list[str], suffix: str = "_dom", swap_from: str | None = None) -> DataFrame:
    """Append a scope suffix to feature names, or swap one suffix for another."""
    def rename(c: str) -> str:
        if swap_from and c.endswith(swap_from):
            return c[: -len(swap_from)] + suffix
        return c + suffix
    return df.withColumnsRenamed({c: rename(c) for c in cols})


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values of the key columns, in key order."""
    return df.select(*cols).distinct().orderBy(*cols)
