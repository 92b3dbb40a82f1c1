"""Time-varying logit jobs: per-period likelihood statistics, fits under the
three priors, posterior draws, the full grid of runs, the prediction backtest,
and the linear variant on a forward equity return.

Runs come from the ``model_runs`` table. Each run's design follows its
settings: crisis definition (``JST`` or ``joint``), total or split credit,
and for runs trained before 1990 the prediction-study predictors on training
years only. One Spark pass per iteration serves every run.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.ranks import QUANTILE_BANDS, exact_quantiles
from tidewatch.operators import evaluation, glm, master, posterior, scoring, tvp
from tidewatch.operators.convergence import convergence
from tidewatch.operators.design import pooled_zscores
from tidewatch.operators.draw_likelihood import draw_weights, effective_draws, pointwise_fit, predictive_accuracy, weighted_bands
from tidewatch.operators.features import forward_return
from tidewatch.operators.labels import in_excluded_era
from tidewatch.plans import study
from tidewatch.plans.design import panel_with_flags
from tidewatch.plans.master import labelled_core
from tidewatch.session import materialise, saved, work_root
from tidewatch.sources import models as store
from tidewatch.sources.tables import read_table

BANDS = list(QUANTILE_BANDS)
#: Years ahead of the equity return that the linear model explains.
HORIZONS = (1, 2)


def _prior(row) -> tvp.Prior:
    if row["prior"] == "NGG" and row["hyper"] is not None:
        h = row["hyper"]
        return tvp.Prior("NGG", a_xi=h["a_xi"], c_xi=h["c_xi"], kappa_b=h["kappa_b"],
                         a_tau=h["a_tau"], c_tau=h["c_tau"], lambda_b=h["lambda_b"])
    if row["prior"] == "NGG":
        return tvp.Prior("NGG")
    if row["prior"] == "reghorse":
        return tvp.Prior("reghorse", tau0=float(row["tau0"] if row["tau0"] is not None else 1.0))
    return tvp.Prior("horseshoe")


def run_designs(spark: SparkSession, root: str, runs: DataFrame):
    """The design rows (``variant, time_id, iso, year, features, label``), one spec per run, and the
    calendar of every run (``run_id, time_id, year``).

    Runs with the same crisis definition, credit choice and sample share a variant, so their
    rows are stored once."""
    grid = runs.collect()                          # a handful of rows
    core = materialise(labelled_core(spark, root, {r["target"] for r in grid}))
    variants, parts, specs = {}, [], {}
    for r in grid:
        train = r["sample"] == "train1990"
        key = (r["target"], r["credit"] == "tot", train)
        if key not in variants:
            preds = master.spec_predictors(key[1], master.PREDICTION_DROPS if train else ())
            design, preds = master.scaled_design(master.staying_rows(core, r["target"], preds), preds)
            if train:
                design = design.where(F.col("split") == "train")
            design = materialise(_numbered(design).select(
                F.lit(len(variants)).alias("variant"), "time_id", "iso", "year", F.col("crisis").alias("label"),
                F.array(F.lit(1.0), *[F.col(p) for p in preds]).alias("features")).sortWithinPartitions("time_id"))
            parts.append(design)
            variants[key] = len(variants), ["intercept", *preds], design.agg(F.max("time_id")).first()[0] or 0
        variant, names, periods = variants[key]
        specs[r["run_id"]] = tvp.RunSpec(r["run_id"], variant, periods, names, _prior(r), r["seed"])
    stacked = reduce(DataFrame.unionByName, parts)
    of_run = spark.createDataFrame([(s.run_id, s.variant) for s in specs.values()], "run_id long, variant int")
    calendar = stacked.select("variant", "time_id", "year").distinct().join(F.broadcast(of_run), "variant")
    return stacked, specs, materialise(calendar.drop("variant"))


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the years that have rows 1, 2, ... as ``time_id``."""
    years = rows.select("year").distinct().select(
        "year", F.row_number().over(Window.orderBy("year")).cast("int").alias("time_id"))
    return rows.join(F.broadcast(years), "year")


def _runs(spark: SparkSession, root: str, prior: str | None = None,
          sample: str | None = None) -> DataFrame:
    runs = read_table(spark, root, "model_runs")
    if prior:
        runs = runs.where(F.col("prior") == prior)
    if sample:
        runs = runs.where(F.col("sample") == sample)
    return runs


# --- period_likelihood ------------------------------------------------------------

def period_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Per run and period: rows, Bernoulli log-likelihood, gradient and Hessian
    of each run's design at the saved posterior medians of that period.

    A variable without saved draws counts with coefficient 0."""
    runs = _runs(spark, root)
    design, specs, _ = run_designs(spark, root, runs)
    med = exact_quantiles(read_table(spark, root, "beta_draws"),
                          ["run_id", "varname", "time_id"], "value", {"median": 0.5})
    # Saved draws index periods by the calendar rule; attach years to line them up.
    med = med.join(F.broadcast(posterior.period_years(runs)), ["run_id", "time_id"])
    names = spark.createDataFrame([(s.run_id, s.variant, s.names) for s in specs.values()],
                                  "run_id long, variant int, names array<string>")
    found = med.groupBy("run_id", "year").agg(F.map_from_entries(
        F.collect_list(F.struct("varname", "median"))).alias("median"))
    coefs = found.join(F.broadcast(names), "run_id").select(
        "variant", "run_id", F.col("year").alias("time_id"),
        F.transform("names", lambda n: F.coalesce(F.try_element_at("median", n), F.lit(0.0))).alias("beta"))
    p_max = max(s.p for s in specs.values())
    stats = tvp.period_statistics(design.withColumn("time_id", F.col("year")), coefs, p_max)
    dims = spark.createDataFrame([(s.run_id, s.p) for s in specs.values()], "run_id long, p int")
    return tvp.period_likelihood_table(stats, dims, p_max).withColumnRenamed("time_id", "year").select(
        "run_id", "year", "n", "loglik", "gradient", "hessian")


# --- compare_run_fit --------------------------------------------------------------

def compare_run_fit(spark: SparkSession, root: str) -> DataFrame:
    """Expected predictive accuracy of every saved run, from the exact likelihood of each design row
    under each of its draws. A variable without saved draws counts with coefficient 0."""
    runs = _runs(spark, root)
    design, specs, _ = run_designs(spark, root, runs)
    names = F.broadcast(spark.createDataFrame([(s.run_id, s.variant, s.names) for s in specs.values()],
                                              "run_id long, variant int, names array<string>"))
    beta = read_table(spark, root, "beta_draws")
    # Draws of periods outside a run's calendar meet no rows, but count as draws, so that one pass serves both.
    value = F.map_from_entries(F.collect_list(F.struct("varname", "value")))
    draws = materialise(
        beta.groupBy("run_id", "time_id", "chain", "draw").agg(F.when(F.col("time_id").isNotNull(), value).alias("value"))
        .join(F.broadcast(posterior.period_years(runs)), ["run_id", "time_id"], "left").join(names, "run_id")
        .select("run_id", "year", "chain", "draw", F.transform(
            "names", lambda n: F.coalesce(F.try_element_at("value", n), F.lit(0.0))).alias("beta")))
    numbers = draws.select("run_id", "chain", "draw").distinct().groupBy("run_id").agg(F.count(F.lit(1)).alias("draws"))
    rows = design.join(names, "variant").select("run_id", "iso", "year", "label", "features")
    found = predictive_accuracy(pointwise_fit(rows, draws.where("year IS NOT NULL")))
    return (found.join(numbers.where(F.col("draws") >= 2), "run_id").join(F.broadcast(runs.select("run_id", "run_key")), "run_id")
            .select("run_id", "run_key", "rows", "draws", "elpd", "effective_parameters", "std_error"))


# --- fits ----------------------------------------------------------------------------

def fit_runs(spark: SparkSession, root: str, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the runs. Returns their posterior summaries, written once, and their coefficient
    quantiles by calendar year."""
    design, specs, calendar = run_designs(spark, root, runs)
    paths, stats = tvp.fit_paths(design, specs)
    summaries = saved(tvp.posterior_summaries(stats, specs, paths), "posterior_summaries")
    table = (tvp.bands(summaries).join(F.broadcast(calendar), ["run_id", "time_id"])
             .join(F.broadcast(runs.select("run_id", "run_key", "sample")), "run_id"))
    return summaries, table


def _fit_table(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    return fit_runs(spark, root, runs)[1].select("run_id", "run_key", "varname", "year", *BANDS)


def fit_tvp_horseshoe(spark: SparkSession, root: str) -> DataFrame:
    """Horseshoe-prior time-varying logit for every horseshoe run: posterior
    quantiles per variable and year."""
    return _fit_table(spark, root, _runs(spark, root, "horseshoe"))


def fit_tvp_reghorse(spark: SparkSession, root: str) -> DataFrame:
    """The time-varying logit with a chosen global step-size scale tau0, for
    each such run (tau0 0.2, 0.4, 0.6 and 0.8 in the grid)."""
    return _fit_table(spark, root, _runs(spark, root, "reghorse"))


def fit_tvp_ngg(spark: SparkSession, root: str) -> DataFrame:
    """The time-varying logit with normal-gamma-gamma priors."""
    return _fit_table(spark, root, _runs(spark, root, "NGG"))


def posterior_draws(spark: SparkSession, root: str) -> DataFrame:
    """Every draw of every run, written by run and read back: one row per run, variable, chain
    and draw with the step size and the coefficient path (``path[t - 1]`` is period ``t``)."""
    design, specs, _ = run_designs(spark, root, _runs(spark, root))
    paths, stats = tvp.fit_paths(design, specs)
    return saved(tvp.posterior_paths(stats, specs, paths), "posterior_draws")


def fit_grid(spark: SparkSession, root: str) -> DataFrame:
    """Fit every run of the grid, write each run's coefficient table and
    step-size draws to the model store; return the stored coefficient table."""
    runs = _runs(spark, root)
    summaries, table = fit_runs(spark, root, runs)
    meta = F.broadcast(runs.select("run_id", "run_key", "sample"))
    chains = summaries.select("run_id", "varname", F.posexplode("steps").alias("chain", "values"))
    steps = chains.select("run_id", "varname", (F.col("chain") + 1).alias("chain"),
                          F.posexplode("values").alias("draw", "value"))
    out = work_root(spark, "fit_grid")
    store.write_model(table.select("sample", "run_key", "varname", "year", *BANDS),
                      steps.withColumn("draw", F.col("draw") + 1).join(meta, "run_id"), out)
    return store.read_coefficients(spark, out).select("sample", "run_key", "varname", "year", *BANDS)


# --- backtest ------------------------------------------------------------------------------

def backtest(spark: SparkSession, root: str) -> DataFrame:
    """Prediction study with our own fits: every training-sample run of the
    grid is fitted on years before 1990, scored in-sample with each year's
    medians and out-of-sample with the last training year's medians; the
    static baselines score both splits; AUCs per method and split."""
    runs = _runs(spark, root, sample="train1990")
    med = fit_runs(spark, root, runs)[1].select("run_id", "varname", "time_id", "year", "median")
    design, preds = study.prediction_design(spark, root)
    wide = scoring.pivot_coefficients(med, ["run_id", "year"], preds)
    in_sample = scoring.score(design.where(F.col("split") == "train"), wide, ["year"], preds)
    last = med.withColumn("_last", F.max("time_id").over(Window.partitionBy("run_id"))).where(
        F.col("time_id") == F.col("_last"))
    wide_last = scoring.pivot_coefficients(last, ["run_id"], preds).withColumn("_k", F.lit(0))
    out_sample = scoring.score(design.where(F.col("split") == "test").withColumn("_k", F.lit(0)),
                               wide_last, ["_k"], preds).drop("_k")
    keys = F.broadcast(runs.select("run_id", "run_key"))
    tvp_scores = in_sample.unionByName(out_sample).join(keys, "run_id").select(
        F.col("run_key").alias("method"), "split", "crisis", F.col("probability").alias("score"))
    fits = study.static_fits(design, preds)
    static = design.select(
        "split", "crisis",
        glm.logistic_score(F.col("features"), fits["logit"]).alias("logit"),
        glm.logistic_score(F.col("features"), fits["lasso"]).alias("lasso"))
    base = static.select(F.lit("logit").alias("method"), "split", "crisis", F.col("logit").alias("score")) \
        .unionByName(static.select(F.lit("lasso").alias("method"), "split", "crisis",
                                   F.col("lasso").alias("score")))
    auc = evaluation.roc_auc(tvp_scores.unionByName(base), ["method", "split"], "score", "crisis")
    return auc.groupBy("method").agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("in_sample"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("out_of_sample"))


# --- linear TVP on the forward equity return -------------------------------------------

def fit_tvp_linear(spark: SparkSession, root: str) -> DataFrame:
    """Linear time-varying regression of the (trimmed) equity return one and two years ahead
    (``horizon``) on the core predictors with total credit, horseshoe prior: posterior
    quantiles per variable and year. One pass gathers all that the fit needs."""
    # The panel is built once; the predictors and the target both derive from it.
    panel = materialise(panel_with_flags(spark, root))
    core = master.select_core(master.build_master(panel))
    preds = master.spec_predictors(True)
    returns = forward_return(panel).select("iso", "year", *[f"fwd{h}" for h in HORIZONS])
    rows = materialise(core.join(returns, ["iso", "year"]).where(~in_excluded_era(F.col("year"))).na.drop(subset=preds))
    parts = []
    for h in HORIZONS:
        known = pooled_zscores(rows.where(F.col(f"fwd{h}").isNotNull()), {p: p for p in preds})
        parts.append(_numbered(known).select(
            F.lit(h).alias("variant"), "time_id", "year", F.col(f"fwd{h}").alias("label"),
            F.array(F.lit(1.0), *[F.col(p) for p in preds]).alias("features")))
    design = materialise(reduce(DataFrame.unionByName, parts))
    periods = dict(design.groupBy("variant").agg(F.max("time_id")).collect())
    names = ["intercept", *preds]
    specs = {h: tvp.RunSpec(h, h, T, names, tvp.Prior()) for h, T in periods.items()}
    zero = {h: np.zeros((s.T, s.p)) for h, s in specs.items()}
    stats = tvp.period_statistics(design, tvp.coefficient_paths(spark, specs, zero), len(names), linear=True)
    fitted = tvp.bands(saved(tvp.posterior_summaries(stats, specs, zero, linear=True), "posterior_summaries"))
    years = design.select(F.col("variant").cast("long").alias("run_id"), "time_id", "year").distinct()
    return fitted.join(F.broadcast(years), ["run_id", "time_id"]).select(
        F.col("run_id").cast("int").alias("horizon"), "varname", "year", *BANDS)


# --- fit_convergence ----------------------------------------------------------------------

def fit_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Whether the chains of our own fits agree: R-hat of every coefficient path (its worst period) and
    step size, over all draws of all runs."""
    draws = posterior_draws(spark, root)
    keys = ["run_id", "varname", "chain", "draw"]
    beta = draws.select(*keys, F.posexplode("path").alias("time_id", "value")).withColumn("time_id", F.col("time_id") + 1)
    return convergence(beta, draws.select(*keys, F.col("step").alias("value")))


# --- reweight_draws -----------------------------------------------------------------------

def reweight_draws(spark: SparkSession, root: str) -> DataFrame:
    """Bands of our own fits under the exact likelihood, per run, variable and year.

    The sampler draws from a likelihood expanded to second order. Each draw is weighted by how far that is
    off over all its design rows. ``p05`` to ``p95`` are the weighted bands, ``drawn_p05`` to ``drawn_p95`` those of the
    draws as they are. ``effective_draws`` tells how far to trust the correction: with few left, the
    weighted bands rest on few draws."""
    design, specs, calendar = run_designs(spark, root, _runs(spark, root))
    paths, stats = tvp.fit_paths(design, specs)
    places = spark.createDataFrame([(s.run_id, name, j + 1) for s in specs.values() for j, name in enumerate(s.names)],
                                   "run_id long, varname string, place int")
    draws = saved(tvp.posterior_paths(stats, specs, paths).join(F.broadcast(places), ["run_id", "varname"]), "posterior_draws")
    centre = F.aggregate(F.zip_with("features", "beta", lambda x, b: x * b), F.lit(0.0), lambda a, x: a + x)
    rows = design.join(F.broadcast(tvp.coefficient_paths(spark, specs, paths)), ["variant", "time_id"]).select(
        "run_id", "iso", "time_id", "label", "features", centre.alias("centre"))
    weights = saved(draw_weights(rows, draws), "draw_weights")
    return (weighted_bands(draws, weights, drawn=True).join(F.broadcast(calendar), ["run_id", "time_id"])
            .join(F.broadcast(effective_draws(weights)), "run_id").join(F.broadcast(_runs(spark, root).select("run_id", "run_key")), "run_id")
            .select("run_id", "run_key", "varname", "year", *BANDS, *[f"drawn_{b}" for b in BANDS], "draws", "effective_draws"))
