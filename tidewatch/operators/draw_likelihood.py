"""The exact likelihood of observations under many posterior draws.

Every row meets every draw of its period. Rows and draws are cut into blocks, and a task multiplies one
block of rows with one of draws, so its memory is bounded however many there are of either. What leaves
the task is a few sums per row, which are put together over the blocks of draws.

The same product corrects draws that were made from an approximate likelihood: :func:`draw_weights` sums
up per draw how far the approximation is off, and :func:`weighted_bands` weighs the draws by it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.ranks import QUANTILE_BANDS

BLOCK = 1024
#: Periods, draws and rows that a task holds at once, and rows that it multiplies with all of its draws.
PERIODS, PATHS, ROWS, STEP = 8, 1 << 13, 1 << 17, 512
_PARTS = "n bigint, top double, mass double, mean double, squares double"


def _matrix(table: pa.Table, column: str) -> np.ndarray:
    """Arrays of one length as the rows of a matrix."""
    return pc.list_flatten(table[column]).to_numpy().reshape(table.num_rows, -1)


def _block_sums(rows: pa.Table, draws: pa.Table) -> pa.Table:
    keys = rows.select(["run_id", "iso", "year"])
    if not rows.num_rows or not draws.num_rows:
        sums = [np.empty(0)] * 4
        keys = keys.slice(0, 0)
    else:
        eta = _matrix(rows, "features") @ _matrix(draws, "beta").T
        loglik = rows["label"].to_numpy()[:, None] * eta - np.logaddexp(0.0, eta)
        top, mean = loglik.max(1), loglik.mean(1)
        sums = [top, np.exp(loglik - top[:, None]).sum(1), mean, ((loglik - mean[:, None]) ** 2).sum(1)]
    out = keys.append_column("n", pa.array(np.full(keys.num_rows, draws.num_rows)))
    for name, values in zip(("top", "mass", "mean", "squares"), sums):
        out = out.append_column(name, pa.array(values))
    return out


def _blocks(df: DataFrame) -> int:
    """Blocks that the largest period needs."""
    largest = df.groupBy("run_id", "year").count().agg(F.max("count")).first()[0] or 0
    return max(-(-largest // BLOCK), 1)


def pointwise_fit(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """Per row ``fit``, the log of its mean probability over all draws, and ``penalty``, the sample
    variance of its log-probability.

    ``rows`` has ``run_id, iso, year, label, features``; ``draws`` has ``run_id, year, chain, draw, beta``
    with coefficients in the order of the features. Logarithms are added up relative to their
    maximum, so that very small probabilities stay finite."""
    row_blocks, draw_blocks = _blocks(rows), _blocks(draws)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("_r", F.pmod(F.xxhash64("iso"), F.lit(row_blocks)).cast("int")).withColumn("_d", every(draw_blocks))
    right = draws.withColumn("_d", F.pmod(F.xxhash64("chain", "draw"), F.lit(draw_blocks)).cast("int")).withColumn("_r", every(row_blocks))
    keys = ["run_id", "year", "_r", "_d"]
    parts = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _block_sums, f"run_id bigint, iso string, year int, {_PARTS}")
    add = lambda f: F.aggregate("p", F.lit(0.0), lambda a, x: a + f(x))
    merged = (parts.groupBy("run_id", "iso", "year")
              .agg(F.collect_list(F.struct("n", "top", "mass", "mean", "squares")).alias("p"),
                   F.sum("n").alias("_n"), F.max("top").alias("_top"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_mean")))
    squares = add(lambda x: x["squares"] + x["n"] * (x["mean"] - F.col("_mean")) * (x["mean"] - F.col("_mean")))
    mass = add(lambda x: x["mass"] * F.exp(x["top"] - F.col("_top")))
    return merged.select("run_id", "iso", "year", (F.col("_top") + F.log(mass / F.col("_n"))).alias("fit"),
                         F.when(F.col("_n") > 1, squares / (F.col("_n") - 1)).alias("penalty"))


def predictive_accuracy(fits: DataFrame) -> DataFrame:
    """Expected log predictive density of each run with its standard error, and the number of
    parameters that its draws effectively use."""
    gain = F.col("fit") - F.col("penalty")
    return fits.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(gain).alias("elpd"), F.sum("penalty").alias("effective_parameters"),
        F.sqrt(F.count(F.lit(1)) * F.var_samp(gain)).alias("std_error"))


# --- correcting draws of an approximate likelihood ---------------------------------------------

def _softplus(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0) + np.log(1 + np.exp(-np.abs(x)))


def _path_gaps(rows: pa.Table, draws: pa.Table) -> pa.Table:
    """Sum over the rows of the exact minus the expanded log-likelihood, for each draw. Paths begin with
    period 0 of the rows' ``place``."""
    draws = draws.sort_by([("chain", "ascending"), ("draw", "ascending"), ("place", "ascending")])
    variables = pc.max(draws["place"]).as_py() or 0
    one = draws.filter(pc.equal(draws["place"], 1)).select(["run_id", "chain", "draw"])
    gap = np.zeros(one.num_rows)
    if rows.num_rows and one.num_rows:
        paths = _matrix(draws, "path").reshape(one.num_rows, variables, -1)
        x, centre = _matrix(rows, "features"), rows["centre"].to_numpy()[:, None]
        period = rows["place"].to_numpy()
        p = 1 / (1 + np.exp(-centre))
        for t in np.unique(period):
            beta, found = paths[:, :, t].T, np.flatnonzero(period == t)
            for k in range(0, len(found), STEP):
                here = found[k:k + STEP]
                eta = x[here] @ beta
                move = eta - centre[here]
                # Both sides hold y * eta, which cancels.
                gap += (_softplus(centre[here]) + move * (p[here] + p[here] * (1 - p[here]) / 2 * move) - _softplus(eta)).sum(0)
    return one.append_column("gap", pa.array(gap))


def draw_weights(rows: DataFrame, draws: DataFrame) -> DataFrame:
    """``run_id, chain, draw, weight`` of draws made from a likelihood expanded to second order. The
    weights, exact over expanded likelihood, add up to 1 in each run.

    ``rows`` has ``run_id, iso, time_id, label, features, centre``, where ``centre`` is the linear predictor at
    which the row's likelihood was expanded; ``draws`` has ``run_id, chain, draw, place, path``: a row for each
    variable, with its place among the features from 1 on and its coefficient in every period."""
    # Rows meet the draws of a few periods at a time, so each is sent once, unless there are very many draws.
    most = lambda df, *keys: df.groupBy("run_id", *keys).count().agg(F.max("count")).first()[0] or 0
    span = F.floor((F.col("time_id") - 1) / PERIODS).cast("int")
    row_blocks = max(-(-most(rows, span) // ROWS), 1)
    draw_blocks = max(-(-most(draws.where("place = 1")) // PATHS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (rows.select("run_id", span.alias("_t"), ((F.col("time_id") - 1) % PERIODS).alias("place"), "features", "centre",
                        F.pmod(F.xxhash64("iso", "time_id"), F.lit(row_blocks)).cast("int").alias("_r"))
            .withColumn("_d", every(draw_blocks)))
    spans = F.sequence(F.lit(0), F.floor((F.size("path") - 1) / PERIODS).cast("int"))
    right = (draws.select("run_id", "chain", "draw", "place", "path", F.explode(spans).alias("_t"))
             .withColumn("path", F.slice("path", F.col("_t") * PERIODS + 1, F.lit(PERIODS)))
             .withColumn("_d", F.pmod(F.xxhash64("chain", "draw"), F.lit(draw_blocks)).cast("int")).withColumn("_r", every(row_blocks)))
    keys = ["run_id", "_t", "_r", "_d"]
    gaps = (left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_path_gaps, "run_id bigint, chain int, draw int, gap double")
            .groupBy("run_id", "chain", "draw").agg(F.sum("gap").alias("gap")))
    top = gaps.groupBy("run_id").agg(F.max("gap").alias("top"))
    raw = gaps.join(F.broadcast(top), "run_id").withColumn("raw", F.exp(F.col("gap") - F.col("top")))    # one row per run
    total = F.broadcast(raw.groupBy("run_id").agg(F.sum("raw").alias("total")))
    return raw.join(total, "run_id").select("run_id", "chain", "draw", (F.col("raw") / F.col("total")).alias("weight"))


def effective_draws(weights: DataFrame) -> DataFrame:
    """``run_id, draws, effective_draws``: how many equally weighted draws would be as precise."""
    return weights.groupBy("run_id").agg(F.count(F.lit(1)).alias("draws"), (1 / F.sum(F.col("weight") ** 2)).alias("effective_draws"))


def _weighted_quantiles(values: np.ndarray, weight: np.ndarray, levels: list[float]) -> np.ndarray:
    """Quantiles of each column: the middle of each value's share of the weight is its level, with
    straight lines in between."""
    order = np.argsort(values, axis=0, kind="stable")
    shares = weight[order]
    middle = np.cumsum(shares, axis=0) - shares / 2
    ranked = np.take_along_axis(values, order, axis=0)
    return np.stack([np.interp(levels, middle[:, t], ranked[:, t]) for t in range(values.shape[1])])


def weighted_bands(draws: DataFrame, weights: DataFrame, drawn: bool = False) -> DataFrame:
    """``run_id, varname, time_id`` and the quantiles of the weighted draws; with ``drawn`` also those of the
    draws as they are, as ``drawn_p05`` and so on. A task takes all paths of one variable of a run, the size
    of which the sampler sets."""
    names = [*QUANTILE_BANDS, *[f"drawn_{q}" for q in QUANTILE_BANDS if drawn]]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["chain", "draw"])
        paths, levels = np.stack(pdf["path"]), list(QUANTILE_BANDS.values())
        weightings = [pdf["weight"].to_numpy(), *[np.full(len(pdf), 1 / len(pdf))] * drawn]
        out = pd.DataFrame(np.hstack([_weighted_quantiles(paths, w, levels) for w in weightings]), columns=names)
        out.insert(0, "run_id", pdf["run_id"].iloc[0])
        out.insert(1, "varname", pdf["varname"].iloc[0])
        out.insert(2, "time_id", np.arange(1, len(out) + 1))
        return out

    return (draws.select("run_id", "varname", "chain", "draw", "path").join(F.broadcast(weights), ["run_id", "chain", "draw"])
            .groupBy("run_id", "varname").applyInPandas(
                run, f"run_id bigint, varname string, time_id int, {', '.join(f'{q} double' for q in names)}"))
