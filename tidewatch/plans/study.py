"""The prediction study: train before 1990, test from 1990.

The design is the core panel with the joint crisis target, total credit, and
neither public debt nor the exchange-rate change (12 predictors). Time-varying
models are scored with the posterior medians of the saved training-sample
runs: in-sample with each row's own year's medians, out-of-sample with the
last training year's medians. The static baselines (plain logit and the
cross-validated LASSO) are fitted once on the training rows and score both
splits. Everything is then compared side by side and by AUC.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.ranks import exact_quantiles
from tidewatch.operators import evaluation, glm, master, posterior, scoring
from tidewatch.plans import baselines
from tidewatch.plans.master import labelled_core
from tidewatch.session import materialise, saved
from tidewatch.sources.tables import read_table

SAMPLE = "train1990"
CUTOFF = 1990
COMPARED_TERMS = ["diff_credit_dom", "diff_credit_glo", "intercept"]
HORIZON = 2020


def prediction_design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Scaled study design with a ``features`` array [1, predictors...],
    written once so that iterative fits re-read it cheaply."""
    preds = master.spec_predictors(True, master.PREDICTION_DROPS)
    rows = materialise(master.staying_rows(labelled_core(spark, root, {"joint"}), "joint", preds, CUTOFF))
    design, preds = master.scaled_design(rows, preds)
    design = design.withColumn("features", F.array(F.lit(1.0), *[F.col(p) for p in preds]))
    return materialise(design), preds


def static_fits(design: DataFrame, preds: list[str]) -> dict:
    """Plain logit and the LASSO at the cross-validated penalty, both on the
    training rows; coefficients on the design's (z) scale with true intercepts."""
    train = materialise(design.where(F.col("split") == "train"))
    p = len(preds) + 1
    logit = glm.fit_logit(train, p, label="crisis")
    lams, dev, _ = baselines.cross_validate_lasso(train, predictors=preds, label="crisis")
    lam = float(lams[baselines.select_penalty(lams, dev)])
    weights = np.concatenate([[0.0], baselines.population_scales(train, preds)])
    lasso = glm.fit_lasso(train, p, lam, weights, label="crisis")
    return {"logit": logit, "lasso": lasso, "lambda": lam, "names": ["intercept", *preds]}


def _runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "model_runs").where(F.col("sample") == SAMPLE)


def _beta(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    return read_table(spark, root, "beta_draws").join(F.broadcast(runs.select("run_id")), "run_id",
                                                      "left_semi")


def medians_by_year(spark: SparkSession, root: str) -> DataFrame:
    """``(run_id, year, varname, median)`` of every training-sample run."""
    runs = _runs(spark, root)
    med = exact_quantiles(_beta(spark, root, runs), ["run_id", "varname", "time_id"], "value",
                          {"median": 0.5})
    return med.join(F.broadcast(posterior.period_years(runs)), ["run_id", "time_id"])


def _run_keys(spark: SparkSession, root: str) -> DataFrame:
    return F.broadcast(_runs(spark, root).select("run_id", "run_key", "prior"))


def score_by_period_frame(spark: SparkSession, root: str, design: DataFrame,
                          preds: list[str]) -> DataFrame:
    wide = scoring.pivot_coefficients(medians_by_year(spark, root), ["run_id", "year"], preds)
    train = design.where(F.col("split") == "train")
    return scoring.score(train, wide, ["year"], preds)


def score_latest_frame(spark: SparkSession, root: str, design: DataFrame,
                       preds: list[str]) -> DataFrame:
    runs = _runs(spark, root)
    latest = posterior.latest_coefficients(_beta(spark, root, runs), runs)
    wide = scoring.pivot_coefficients(latest, ["run_id"], preds).withColumn("_sample", F.lit(SAMPLE))
    test = design.where(F.col("split") == "test").withColumn("_sample", F.lit(SAMPLE))
    return scoring.score(test, wide, ["_sample"], preds).drop("_sample")


SCORE_COLUMNS = ["run_id", "run_key", "iso", "year", "split", "crisis", "probability"]


def score_latest(spark: SparkSession, root: str) -> DataFrame:
    """Out-of-sample probabilities from each training run's last-year medians."""
    design, preds = prediction_design(spark, root)
    return score_latest_frame(spark, root, design, preds).join(
        _run_keys(spark, root), "run_id").select(*SCORE_COLUMNS)


def score_by_period(spark: SparkSession, root: str) -> DataFrame:
    """In-sample probabilities with each row's own year's posterior medians."""
    design, preds = prediction_design(spark, root)
    return score_by_period_frame(spark, root, design, preds).join(
        _run_keys(spark, root), "run_id").select(*SCORE_COLUMNS)


def _static_scores(design: DataFrame, fits: dict) -> DataFrame:
    return design.select(
        "iso", "year", "split", "crisis",
        glm.logistic_score(F.col("features"), fits["logit"]).alias("logit"),
        glm.logistic_score(F.col("features"), fits["lasso"]).alias("lasso"))


def score_static(spark: SparkSession, root: str) -> DataFrame:
    """Plain-logit and LASSO probabilities for training and test rows."""
    design, preds = prediction_design(spark, root)
    return _static_scores(design, static_fits(design, preds))


def _tvp_scores(spark: SparkSession, root: str, design: DataFrame, preds: list[str]) -> DataFrame:
    both = score_by_period_frame(spark, root, design, preds).unionByName(
        score_latest_frame(spark, root, design, preds))
    return both.join(_run_keys(spark, root), "run_id")


def compare_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Label beside the time-varying (horseshoe run), logit and LASSO
    probabilities per economy-year, both splits."""
    design, preds = prediction_design(spark, root)
    tvp = (_tvp_scores(spark, root, design, preds).where(F.col("prior") == "horseshoe")
           .select("iso", "year", F.col("probability").alias("tvp")))
    static = _static_scores(design, static_fits(design, preds))
    return static.join(tvp, ["iso", "year"], "left").select(
        "iso", "year", "split", "crisis", "tvp", "logit", "lasso")


def method_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each design row by every training run and both baselines, in long form."""
    design, preds = prediction_design(spark, root)
    tvp = _tvp_scores(spark, root, design, preds).select(
        F.col("run_key").alias("method"), "split", "iso", "year", "crisis", F.col("probability").alias("score"))
    static = _static_scores(design, static_fits(design, preds)).unpivot(
        ["split", "iso", "year", "crisis"], ["logit", "lasso"], "method", "score")
    return tvp.unionByName(static)


def auc_table(spark: SparkSession, root: str) -> DataFrame:
    """In-sample and out-of-sample AUC of every training run and of both baselines."""
    scores = saved(method_scores(spark, root), "method_scores")
    auc = evaluation.roc_auc(scores, ["method", "split"], "score", "crisis")
    return auc.groupBy("method").agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("in_sample"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("out_of_sample"))


def _static_table(spark: SparkSession, fits: dict) -> DataFrame:
    rows = [(n, float(a), float(b)) for n, a, b in zip(fits["names"], fits["logit"], fits["lasso"])]
    return spark.createDataFrame(rows, "varname string, logit double, lasso double")


def compare_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Each training run's coefficient bands by year beside the static logit
    and LASSO coefficient of the same variable."""
    design, preds = prediction_design(spark, root)
    static = F.broadcast(_static_table(spark, static_fits(design, preds)))
    runs = _runs(spark, root)
    q = posterior.coefficient_quantiles(_beta(spark, root, runs))
    bands = posterior.coefficients_by_year(q, runs)
    return bands.join(static, "varname", "left").select(
        "run_id", "run_key", "varname", "year", *posterior.BAND_COLUMNS, "logit", "lasso")


def tidy_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Static logit and LASSO coefficients with clean names and display labels,
    beside the last-year posterior median of each training run."""
    design, preds = prediction_design(spark, root)
    static = _static_table(spark, static_fits(design, preds))
    labels = master.core_labels(spark).unionByName(
        spark.createDataFrame([("intercept", "Intercept")], "varname string, label string"))
    runs = _runs(spark, root)
    latest = posterior.latest_coefficients(_beta(spark, root, runs), runs)
    tvp = latest.join(_run_keys(spark, root), "run_id").select(
        "varname", "run_key", F.col("median").alias("tvp_median"))
    return (static.join(F.broadcast(labels), "varname", "left")
            .join(tvp, "varname", "left")
            .select("varname", "label", "logit", "lasso", "run_key", "tvp_median"))


def comparison_series(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Long table per training run and selected variable: the posterior median
    and bands by year, carried flat to 2020, beside flat logit and LASSO lines.

    Every calendar year has a row. Years that aren't modelled have no estimate, so
    that lines break there, and ``shaded`` marks the eras around them."""
    terms = terms or COMPARED_TERMS
    design, preds = prediction_design(spark, root)
    static = _static_table(spark, static_fits(design, preds))
    runs = _runs(spark, root)
    q = posterior.coefficient_quantiles(_beta(spark, root, runs).where(F.col("varname").isin(terms)))
    return compared_lines(q, runs, static).join(_run_keys(spark, root), "run_id").select(
        "run_id", "run_key", "varname", "year", "method", "estimate",
        *[c for c in posterior.BAND_COLUMNS if c != "median"], "extended", "shaded")


def compared_lines(quantiles: DataFrame, runs: DataFrame, static: DataFrame) -> DataFrame:
    """The lines of :func:`comparison_series` from coefficient quantiles and the table
    ``varname, logit, lasso``."""
    path = posterior.calendar_bands(quantiles, runs).withColumn("extended", F.lit(False))
    ahead = posterior.extend_horizon(quantiles, runs, HORIZON).where("extended").withColumn("shaded", F.lit(False))
    both = path.unionByName(ahead).join(F.broadcast(static), "varname", "left")
    bands = [c for c in posterior.BAND_COLUMNS if c != "median"]
    modelled = F.col("median").isNotNull()
    lines = [F.struct(F.lit("bayes").alias("method"), F.col("median").alias("estimate"), *bands)]
    lines += [F.struct(F.lit(m).alias("method"), F.when(modelled, F.col(m)).alias("estimate"),
                       *[F.lit(None).cast("double").alias(c) for c in bands]) for m in ("logit", "lasso")]
    return both.select("run_id", "varname", "year", "extended", "shaded", F.inline(F.array(*lines)))
