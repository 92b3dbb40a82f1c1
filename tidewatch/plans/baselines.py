"""Static baselines on the two-signal design: plain logit, the LASSO penalty
path, ten-fold cross-validated LASSO, the LASSO at a fixed penalty, and the
plain logit's crisis probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import glm
from tidewatch.plans.design import credit_slope_frame
from tidewatch.session import materialise

TERMS = ["intercept", "z_credit", "z_slope"]
PREDICTORS = ["z_credit", "z_slope"]
PATH_LENGTH = 100
PATH_RATIO = 1e-4
FOLDS = 10


def training_design(spark: SparkSession, root: str, frame: DataFrame | None = None) -> DataFrame:
    """Training rows of the two-signal design (of ``frame`` when given),
    written to the checkpoint folder so that the iterative fits re-read a
    small table, not the whole lineage."""
    frame = credit_slope_frame(spark, root) if frame is None else frame
    train = frame.where(F.col("split") == "train")
    return materialise(train.select("iso", "year", "label", *PREDICTORS, "features"))


def _terms(spark: SparkSession, beta: np.ndarray) -> DataFrame:
    return spark.createDataFrame([(t, float(b)) for t, b in zip(TERMS, beta)],
                                 "term string, coefficient double")


def fit_logit_coefficients(train: DataFrame) -> np.ndarray:
    return glm.fit_logit(train, len(TERMS))


def fit_logit(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalised pooled logit of the pre-crisis label on the two z-scores,
    fitted on the training years."""
    return _terms(spark, fit_logit_coefficients(training_design(spark, root)))


def population_scales(train: DataFrame, predictors: list[str] = PREDICTORS) -> np.ndarray:
    """Population standard deviation of each predictor over the training rows."""
    row = train.agg(*[F.stddev_pop(c).alias(c) for c in predictors]).first()
    return np.array([row[c] for c in predictors], dtype=float)


def lambda_max(train: DataFrame, predictors: list[str] = PREDICTORS, label: str = "label") -> float:
    """Smallest penalty at which every standardised coefficient is zero:
    max_j |sum_i u_ij (y_i - ybar)| / n = max_j |cov(z_j, y)| / sd(z_j)."""
    row = train.agg(*[F.try_divide(F.abs(F.covar_pop(c, F.col(label).cast("double"))),
                                   F.stddev_pop(c)).alias(c) for c in predictors]).first()
    return float(max(row[c] for c in predictors if row[c] is not None))


def penalty_path(lam_max: float, length: int = PATH_LENGTH, ratio: float = PATH_RATIO) -> np.ndarray:
    """Log-spaced penalties from lam_max down to ratio * lam_max."""
    steps = np.arange(length)
    return lam_max * ratio ** (steps / (length - 1))


def lasso_penalty_path(spark: SparkSession, root: str) -> DataFrame:
    """The candidate L1 penalties searched by the cross-validated LASSO."""
    train = training_design(spark, root)
    lam_max = lambda_max(train)
    path = spark.range(1, PATH_LENGTH + 1).select(F.col("id").cast("int").alias("step"))
    return path.select("step", (F.lit(lam_max) * F.pow(F.lit(PATH_RATIO),
                                                      (F.col("step") - 1) / (PATH_LENGTH - 1)))
                       .alias("lambda"))


def _lasso_weights(scales: np.ndarray) -> np.ndarray:
    # Penalising |c_j| on the standardised scale is penalising s_j * |b_j| on the
    # z scale; the intercept is free.
    return np.concatenate([[0.0], scales])


def fit_lasso_coefficients(train: DataFrame, lam: float) -> np.ndarray:
    return glm.fit_lasso(train, len(TERMS), lam, _lasso_weights(population_scales(train)))


def fit_lasso(spark: SparkSession, root: str, lam: float = 0.01) -> DataFrame:
    """L1-penalised logit at penalty ``lam``, reported on the z scale with its
    true intercept."""
    return _terms(spark, fit_lasso_coefficients(training_design(spark, root), lam))


def assign_folds(df: DataFrame, k: int = FOLDS, keys=("iso", "year")) -> DataFrame:
    """Fold 0..k-1 from a hash of the row keys: stable, and independent of
    partitioning and row order."""
    return df.withColumn("fold", F.pmod(F.xxhash64(*keys), F.lit(k)).cast("int"))


def cross_validate_lasso(train: DataFrame, k: int = FOLDS, predictors: list[str] = PREDICTORS,
                         label: str = "label") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Held-out deviance of every (fold, penalty) pair, all fitted together.

    ``train`` carries ``features`` ([1, predictors...]) and the label. Each
    fold's model standardises with its own training rows' scales. Returns the
    path, mean deviance per penalty and its standard error."""
    folded = materialise(assign_folds(train, k))
    lams = penalty_path(lambda_max(train, predictors, label))
    sums = (folded.groupBy("fold")
            .agg(F.count(F.lit(1)).alias("n"),
                 *[F.sum(c).alias(f"s_{c}") for c in predictors],
                 *[F.sum(F.col(c) * F.col(c)).alias(f"q_{c}") for c in predictors])
            .collect())
    tot_n = sum(r["n"] for r in sums)
    scales = {}
    for r in sums:
        n = tot_n - r["n"]
        sc = []
        for c in predictors:
            s = sum(x[f"s_{c}"] for x in sums) - r[f"s_{c}"]
            q = sum(x[f"q_{c}"] for x in sums) - r[f"q_{c}"]
            sc.append(np.sqrt(max(q / n - (s / n) ** 2, 0.0)))
        scales[r["fold"]] = np.array(sc)
    folds = sorted(scales)
    holdout = np.array([f for f in folds for _ in lams])
    lam = np.array([l for _ in folds for l in lams])
    weights = np.array([_lasso_weights(scales[f]) for f in folds for _ in lams])
    # Every model starts at the intercept-only fit: all penalised coefficients
    # are zero at the top of the path, and close to it further down.
    ybar = folded.agg(F.avg(F.col(label).cast("double"))).first()[0]
    start = np.zeros((len(lam), len(predictors) + 1))
    start[:, 0] = np.log(ybar / (1 - ybar)) if 0 < ybar < 1 else 0.0
    batch = glm.ModelBatch(start, holdout, lam, weights)
    res = glm.fit_batch(folded, batch, label=label, fold="fold", max_iter=100, tol=1e-9)
    dev = (-2.0 * res.loglik_test).reshape(len(folds), len(lams))
    n_test = res.n_test.reshape(len(folds), len(lams))
    per_fold = dev / np.maximum(n_test, 1.0)
    w = n_test[:, 0]
    mean = (per_fold * w[:, None]).sum(axis=0) / w.sum()
    var = (((per_fold - mean) ** 2) * w[:, None]).sum(axis=0) / w.sum() / max(len(folds) - 1, 1)
    return lams, mean, np.sqrt(var)


def select_penalty(lams: np.ndarray, deviance: np.ndarray) -> int:
    """Index of the lowest deviance; ties go to the larger penalty."""
    best = np.min(deviance)
    return int(np.flatnonzero(deviance <= best)[0])


def cv_lasso(spark: SparkSession, root: str) -> DataFrame:
    """Ten-fold cross-validated deviance along the penalty path, with the
    chosen penalty (lowest deviance) flagged."""
    lams, mean, se = cross_validate_lasso(training_design(spark, root))
    chosen = select_penalty(lams, mean)
    rows = [(i + 1, float(l), float(m), float(s), i == chosen)
            for i, (l, m, s) in enumerate(zip(lams, mean, se))]
    return spark.createDataFrame(
        rows, "step int, lambda double, cv_deviance double, cv_se double, selected boolean")


def credit_logit_scores(spark: SparkSession, root: str) -> DataFrame:
    """In-sample and out-of-sample probabilities of the plain credit-and-slope logit."""
    design = credit_slope_frame(spark, root)
    beta = fit_logit_coefficients(training_design(spark, root, design))
    return design.select("iso", "year", "split", "label",
                         glm.logistic_score(F.col("features"), beta).alias("probability"))
