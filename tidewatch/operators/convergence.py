"""Whether the chains of a sampler agree.

Every chain is reduced to its number of draws, mean and variance, which Spark merges from
partial sums of each task. So the work per group doesn't depend on which task holds a chain,
and only one small row per chain is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def potential_scale_reduction(draws: DataFrame, by: list[str], value: str = "value", chain: str = "chain") -> DataFrame:
    """R-hat of each group: near 1 if the spread between chains adds nothing to the spread within them.

    With n draws per chain on average, W the mean of the chains' variances and V the variance of
    their means, it is ``sqrt(((n - 1) / n * W + V) / W)``. NULL for a single chain, for a chain of
    one draw, and where no chain moves."""
    chains = draws.groupBy(*by, chain).agg(
        F.count(value).alias("_n"), F.avg(value).alias("_mean"), F.var_samp(value).alias("_var"))
    groups = chains.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_m"), F.min("_n").alias("_least"), F.avg("_n").alias("_n"),
        F.avg("_var").alias("_w"), F.var_samp("_mean").alias("_v"))
    n, w = F.col("_n"), F.col("_w")
    rhat = F.when((F.col("_m") >= 2) & (F.col("_least") >= 2) & (w > 0), F.sqrt(((n - 1) / n * w + F.col("_v")) / w))
    return groups.select(*by, rhat.alias("rhat"))


def convergence(beta: DataFrame, theta: DataFrame) -> DataFrame:
    """Per run and variable the largest R-hat over the periods of its coefficient path, with that
    period (the first of equals), and the R-hat of its step size."""
    keys = ["run_id", "varname"]
    worst = F.max(F.when(F.col("rhat").isNotNull(), F.struct("rhat", (-F.col("time_id")).alias("t"))))
    paths = potential_scale_reduction(beta, [*keys, "time_id"]).groupBy(*keys).agg(worst.alias("_w"))
    steps = potential_scale_reduction(theta, keys).withColumnRenamed("rhat", "theta_rhat")
    return paths.join(steps, keys, "left").select(
        *keys, F.col("_w.rhat").alias("beta_rhat"), (-F.col("_w.t")).cast("int").alias("worst_time_id"), "theta_rhat")
