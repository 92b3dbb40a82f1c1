"""Summaries of posterior draws of time-varying coefficients and step sizes.

Draw tables are long: one row per run, variable, (period,) chain and draw.
Quantiles are exact and distributed (:mod:`tidewatch.functions.ranks`), so a
run with very many draws per period is spread over many tasks. Tables keyed by
run, variable and period are small (their size does not grow with the number
of draws) and the period-to-year map is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.ranks import QUANTILE_BANDS, exact_quantiles, ranked_values
from tidewatch.operators.labels import EXCLUDED_ERAS, in_excluded_era

FIRST_MODEL_YEAR = 1874
LAST_YEAR_FULL = 2016
LAST_YEAR_TRAIN = 1989
BAND_COLUMNS = list(QUANTILE_BANDS)
# Years shaded in band charts: around the First World War and around the
# Depression and the Second World War.
SHADED_ERAS = ((1913, 1919), (1932, 1946))


def last_model_year(sample: F.Column) -> F.Column:
    return F.when(sample == "train1990", F.lit(LAST_YEAR_TRAIN)).otherwise(F.lit(LAST_YEAR_FULL))


def run_calendar(runs: DataFrame) -> DataFrame:
    """Every calendar year 1874..L of each run, with the period index of the
    years that are modelled (excluded eras get a NULL ``time_id``)."""
    years = runs.select(
        "run_id", F.explode(F.sequence(F.lit(FIRST_MODEL_YEAR), last_model_year(F.col("sample"))))
        .alias("year"))
    modelled = ~in_excluded_era(F.col("year"), EXCLUDED_ERAS)
    w = Window.partitionBy("run_id", modelled).orderBy("year")
    return years.select(
        "run_id", F.col("year").cast("int").alias("year"),
        F.when(modelled, F.row_number().over(w)).cast("int").alias("time_id"))


def period_years(runs: DataFrame) -> DataFrame:
    """``(run_id, time_id, year)`` for the modelled years of each run."""
    return run_calendar(runs).where(F.col("time_id").isNotNull())


def coefficient_quantiles(beta: DataFrame) -> DataFrame:
    """5, 16, 50, 84 and 95% quantiles per run, variable and period."""
    return exact_quantiles(beta, ["run_id", "varname", "time_id"], "value", QUANTILE_BANDS).drop("n")


def approx_coefficient_quantiles(beta: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles for very large draw sets: each reported value is a
    value of the group, its rank off by at most n / ``accuracy``."""
    q = F.percentile_approx("value", list(QUANTILE_BANDS.values()), accuracy)
    return (beta.groupBy("run_id", "varname", "time_id").agg(q.alias("_q"))
            .select("run_id", "varname", "time_id",
                    *[F.col("_q")[i].alias(n) for i, n in enumerate(QUANTILE_BANDS)]))


def coefficients_by_year(quantiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``run_key``, ``sample`` and the calendar year of each period."""
    years = F.broadcast(period_years(runs))
    meta = F.broadcast(runs.select("run_id", "run_key", "sample"))
    return (quantiles.join(meta, "run_id")
            .join(years, ["run_id", "time_id"], "left"))


def significant_terms(quantiles: DataFrame) -> DataFrame:
    """Per run and variable other than the intercept: does some period's 90%
    band exclude zero?"""
    sig = (F.col("p05") > 0) | (F.col("p95") < 0)
    return (quantiles.where(F.col("varname") != "intercept")
            .groupBy("run_id", "varname")
            .agg(F.max(sig).alias("significant")))


def _calendar_grid(quantiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's variables crossed with its calendar (both bounded), with the
    quantiles of the period mapped to each year, NULL where there is none."""
    cal = F.broadcast(run_calendar(runs))
    variables = quantiles.select("run_id", "varname").distinct()
    grid = variables.join(cal, "run_id")
    return grid.join(quantiles, ["run_id", "varname", "time_id"], "left")


def coefficient_heat(quantiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Variable-by-year grid of medians, intercept excluded, gap years NULL."""
    q = quantiles.where(F.col("varname") != "intercept")
    return _calendar_grid(q, runs).select("run_id", "varname", "year", "median")


def calendar_bands(quantiles: DataFrame, runs: DataFrame) -> DataFrame:
    """The bands of every year 1874..L, NULL in years that aren't modelled, with war and
    depression years flagged ``shaded``."""
    return _calendar_grid(quantiles, runs).select(
        "run_id", "varname", "year", *BAND_COLUMNS, in_excluded_era(F.col("year"), SHADED_ERAS).alias("shaded"))


def credible_bands(quantiles: DataFrame, runs: DataFrame) -> DataFrame:
    """Median with 68% and 90% bands for each run's significant variables,
    every year 1874..L, with war and depression years flagged ``shaded``."""
    sig = significant_terms(quantiles).where("significant").select("run_id", "varname")
    return calendar_bands(quantiles.join(sig, ["run_id", "varname"], "left_semi"), runs)


def extend_horizon(quantiles: DataFrame, runs: DataFrame, until: int = 2020) -> DataFrame:
    """Carry each run's last-period bands flat to ``until``.

    Per run and variable, Y is the year of the largest period; the result has a
    row for every year Y..until (only Y when Y >= until)."""
    years = F.broadcast(period_years(runs))
    w = Window.partitionBy("run_id", "varname")
    last = (quantiles.withColumn("_last", F.max("time_id").over(w))
            .where(F.col("time_id") == F.col("_last"))
            .join(years, ["run_id", "time_id"]))
    span = F.sequence(F.col("year"), F.greatest(F.col("year"), F.lit(until)))
    return last.select("run_id", "varname", F.col("year").alias("_y"), *BAND_COLUMNS,
                       F.explode(span).alias("year")).select(
        "run_id", "varname", F.col("year").cast("int").alias("year"), *BAND_COLUMNS,
        (F.col("year") > F.col("_y")).alias("extended"))


def latest_coefficients(beta: DataFrame, runs: DataFrame) -> DataFrame:
    """Posterior medians of each run's last period (its largest time_id)."""
    last = beta.groupBy("run_id").agg(F.max("time_id").alias("time_id"))
    draws = beta.join(F.broadcast(last), ["run_id", "time_id"], "left_semi")
    med = exact_quantiles(draws, ["run_id", "varname", "time_id"], "value", {"median": 0.5})
    years = F.broadcast(period_years(runs))
    return med.join(years, ["run_id", "time_id"], "left").select(
        "run_id", "varname", "time_id", "year", "median")


def step_size_quantiles(theta: DataFrame) -> DataFrame:
    """Quantiles of each coefficient's random-walk step size, with the draw count."""
    q = exact_quantiles(theta, ["run_id", "varname"], "value", QUANTILE_BANDS)
    return q.select("run_id", "varname", *BAND_COLUMNS, F.col("n").cast("bigint").alias("draws"))


def assign_chains(draws: DataFrame, k: int = 4) -> DataFrame:
    """Chains by position for draws saved without a chain id.

    Per run and variable, rows ordered by (chain, draw) are numbered r = 1..n
    and get ``ceiling(r / (n / k))``, computed in integers as
    ``(k*r + n - 1) div n``. Ranks come from the distributed ranking, not from a
    window over the whole group."""
    keyed = draws.select("run_id", "varname", "chain", "draw",
                         (F.col("chain").cast("long") * F.lit(1 << 32)
                          + F.col("draw").cast("long") + F.lit(1 << 31)).alias("_pos"))
    ranked = ranked_values(keyed, ["run_id", "varname"], "_pos")
    r = F.col("n_before") + 1
    n = F.col("n_total")
    return ranked.select(
        "run_id", "varname",
        F.floor(F.col("_pos") / F.lit(1 << 32)).cast("int").alias("chain"),
        (F.pmod(F.col("_pos"), F.lit(1 << 32)) - F.lit(1 << 31)).cast("int").alias("draw"),
        F.floor((F.lit(k) * r + n - 1) / n).cast("int").alias("position_chain"))


# --- kernel densities -------------------------------------------------------

DENSITY_POINTS = 512
# Width of the cells that draws are gathered in, as a share of the bandwidth.
DENSITY_CELL = 0.05


def bandwidth_nrd0(sd: F.Column, iqr: F.Column, first_abs: F.Column, n: F.Column) -> F.Column:
    """Silverman's rule: 0.9 * min(sd, IQR/1.34) * n^-0.2, falling back to sd,
    then |first value|, then 1 when the spread is 0."""
    lo = F.least(sd, iqr / 1.34)
    lo = F.when(lo > 0, lo).when(sd > 0, sd).when(first_abs > 0, first_abs).otherwise(F.lit(1.0))
    return 0.9 * lo * F.pow(n.cast("double"), -0.2)


def _density_task(points: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        lo, hi, bw, n = (float(pdf["_lo"].iloc[0]), float(pdf["_hi"].iloc[0]),
                         float(pdf["_bw"].iloc[0]), float(pdf["_n"].iloc[0]))
        x = lo + np.arange(points) * ((hi - lo) / (points - 1))
        centres = pdf["_centre"].to_numpy(dtype=float)
        weights = pdf["_w"].to_numpy(dtype=float)
        dens = np.zeros(points)
        for k in range(0, len(centres), 4096):
            z = (x[:, None] - centres[None, k:k + 4096]) / bw
            dens += np.exp(-0.5 * z * z) @ weights[k:k + 4096]
        dens /= n * bw * np.sqrt(2 * np.pi)
        keys = {c: pdf[c].iloc[0] for c in ("run_id", "varname", "chain")}
        return pd.DataFrame({**{c: [v] * points for c, v in keys.items()},
                             "point": np.arange(1, points + 1, dtype=np.int32),
                             "x": x, "density": dens})
    return run


def density_by_chain(theta: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density of each (run, variable, chain) sample on
    ``points`` evenly spaced x from min - 3bw to max + 3bw.

    Draws are first shared out linearly between the ends of narrow cells by a Spark
    aggregate. Cells are a fixed part of the bandwidth wide, so the density matches
    the direct sum to well under 1% of its peak whatever the sample's tails, and
    only cells that hold draws reach the per-group step."""
    keys = ["run_id", "varname", "chain"]
    q = exact_quantiles(theta, keys, "value", {"_q25": 0.25, "_q75": 0.75})
    w_first = F.min_by(F.abs(F.col("value")), F.col("draw"))
    basic = theta.groupBy(*keys).agg(
        F.count("value").alias("_n"), F.stddev_samp("value").alias("_sd"),
        F.min("value").alias("_min"), F.max("value").alias("_max"), w_first.alias("_first"))
    stats = (basic.where(F.col("_n") >= 2).join(q.drop("n"), keys)
             .withColumn("_bw", bandwidth_nrd0(F.col("_sd"), F.col("_q75") - F.col("_q25"),
                                               F.col("_first"), F.col("_n")))
             .withColumn("_lo", F.col("_min") - 3 * F.col("_bw"))
             .withColumn("_hi", F.col("_max") + 3 * F.col("_bw")))
    # Group statistics are one row per group (bounded by runs x variables x chains).
    joined = theta.select(*keys, "value").join(stats, keys)
    step = F.col("_bw") * DENSITY_CELL
    pos = (F.col("value") - F.col("_lo")) / step
    cell = F.floor(pos)
    frac = pos - F.floor(pos)
    spread = joined.select(
        *keys, "_lo", "_hi", "_bw", "_n",
        F.explode(F.array(
            F.struct(cell.alias("_cell"), (1 - frac).alias("_w")),
            F.struct((cell + 1).alias("_cell"), frac.alias("_w")))).alias("_b"))
    binned = (spread.groupBy(*keys, "_lo", "_hi", "_bw", "_n", F.col("_b._cell").alias("_cell"))
              .agg(F.sum("_b._w").alias("_w"))
              .withColumn("_centre", F.col("_lo") + F.col("_cell") * step))
    schema = "run_id bigint, varname string, chain int, point int, x double, density double"
    return binned.groupBy(*keys).applyInPandas(_density_task(points), schema)

