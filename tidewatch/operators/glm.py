"""Logistic regression fitted with distributed passes over the data.

Each pass evaluates a batch of models at once: for every model (a coefficient
vector, a set of training rows given by a held-out fold, and L1 penalty
weights) each Spark task computes, with NumPy over its Arrow batches, the
training log-likelihood, gradient and Hessian and the held-out log-likelihood.
Spark sums those per-task partials, so the driver receives
``models x (p^2 + p + 4)`` numbers per pass, whatever the row count, and
updates every model:

* unpenalised models take damped Newton steps;
* L1-penalised models take proximal Newton steps (coordinate descent on the
  local quadratic model, as in glmnet), with step halving when the objective
  does not decrease.

Cross-validation over a penalty path therefore costs one pass per iteration
for all folds and penalties together, instead of one fit per pair.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Numbers (rows x models) that a task holds at once in each of its work arrays.
BLOCK_VALUES = 1 << 20


@dataclass
class ModelBatch:
    """Models evaluated together. ``holdout[m]`` is the fold a model does not
    train on (-1: trains on every row); ``lam[m]`` and ``weights[m]`` give the
    L1 penalty ``lam * sum_j weights_j * |b_j|`` (weight 0: unpenalised).
    With ``span``, model m trains on the folds ``span[m, 0]`` to ``span[m, 1]`` instead."""

    beta: np.ndarray                    # (m, p)
    holdout: np.ndarray                 # (m,)
    lam: np.ndarray                     # (m,)
    weights: np.ndarray                 # (m, p)
    span: np.ndarray | None = None      # (m, 2)

    def at(self, beta: np.ndarray, models: np.ndarray) -> ModelBatch:
        """Some of the models, at other coefficients."""
        return ModelBatch(beta[models], self.holdout[models], self.lam[models], self.weights[models],
                          None if self.span is None else self.span[models])

    def trains_on(self, fold: np.ndarray) -> np.ndarray:
        """Whether each row (by its fold) is a training row of each model."""
        if self.span is None:
            return fold[:, None] != self.holdout[None, :]
        return (fold[:, None] >= self.span[:, 0]) & (fold[:, None] <= self.span[:, 1])


def _stats_width(p: int) -> int:
    # n_train, loglik_train, grad (p), hessian (p*p), n_test, loglik_test
    return 4 + p + p * p


def _partition_stats(batch: ModelBatch, features: str, label: str, fold: str | None):
    beta = batch.beta
    m, p = beta.shape
    width = _stats_width(p)
    block = max(BLOCK_VALUES // m, 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.zeros((m, width))
        for pdf in (b[k:k + block] for b in batches for k in range(0, len(b), block)):
            X = np.stack(pdf[features].to_numpy()).astype(float)
            y = pdf[label].to_numpy(dtype=float)
            f = pdf[fold].to_numpy(dtype=np.int64) if fold else np.zeros(len(pdf), dtype=np.int64)
            eta = X @ beta.T                                    # (n, m)
            train = batch.trains_on(f).astype(float)
            test = 1.0 - train
            prob = 1.0 / (1.0 + np.exp(-eta))
            ll = y[:, None] * eta - np.logaddexp(0.0, eta)      # (n, m)
            resid = (y[:, None] - prob) * train
            w = prob * (1.0 - prob) * train
            acc[:, 0] += train.sum(axis=0)
            acc[:, 1] += (ll * train).sum(axis=0)
            acc[:, 2:2 + p] += resid.T @ X
            # All models' Hessians in one matrix product: w' (x outer x).
            outer = (X[:, :, None] * X[:, None, :]).reshape(len(pdf), p * p)
            acc[:, 2 + p:2 + p + p * p] += w.T @ outer
            acc[:, 2 + p + p * p] += test.sum(axis=0)
            acc[:, 3 + p + p * p] += (ll * test).sum(axis=0)
        yield pd.DataFrame({"stats": [acc.ravel()]})

    return run


def batch_statistics(df: DataFrame, batch: ModelBatch, features: str = "features",
                     label: str = "label", fold: str | None = None) -> np.ndarray:
    """One distributed pass: per-model statistics, shape (m, width)."""
    m, p = batch.beta.shape
    width = _stats_width(p)
    cols = [features, label] + ([fold] if fold else [])
    partial = df.select(*cols).mapInPandas(
        _partition_stats(batch, features, label, fold),
        "stats array<double>")
    summed = (partial.select(F.posexplode("stats").alias("i", "v"))
              .groupBy("i").agg(F.sum("v").alias("v")))
    # The summed statistics (models x width numbers) come back as one array.
    packed = summed.agg(F.array_sort(F.collect_list(F.struct("i", "v"))).alias("s")).select(
        F.transform("s", lambda x: x["v"]).alias("v")).first()["v"]
    return np.array(packed, dtype=float).reshape(m, width)


def _split(stats: np.ndarray, p: int):
    n = stats[:, 0]
    ll = stats[:, 1]
    grad = stats[:, 2:2 + p]
    hess = stats[:, 2 + p:2 + p + p * p].reshape(-1, p, p)
    return n, ll, grad, hess, stats[:, 2 + p + p * p], stats[:, 3 + p + p * p]


def _soft(z: float, t: float) -> float:
    return np.sign(z) * max(abs(z) - t, 0.0)


def _prox_newton_direction(b: np.ndarray, grad: np.ndarray, hess: np.ndarray, n: float,
                           lam: float, weights: np.ndarray, sweeps: int = 2000,
                           tol: float = 1e-15) -> np.ndarray:
    """Minimise 1/2 d'Ad - c'd + lam * sum_j w_j |b_j + d_j| by coordinate descent,
    with A = H/n and c = g/n (the local quadratic model of -loglik/n)."""
    A = hess / n
    c = grad / n
    p = len(b)
    beta = b.copy()
    for _ in range(sweeps):
        biggest = 0.0
        for j in range(p):
            if A[j, j] <= 0:
                continue
            d = beta - b
            g_j = A[j] @ d - c[j]
            old = beta[j]
            if weights[j] > 0:
                beta[j] = _soft(A[j, j] * beta[j] - g_j, lam * weights[j]) / A[j, j]
            else:
                beta[j] = beta[j] - g_j / A[j, j]
            biggest = max(biggest, abs(beta[j] - old))
        if biggest < tol:
            break
    return beta - b


def _objective(ll: np.ndarray, n: np.ndarray, beta: np.ndarray, lam: np.ndarray,
               weights: np.ndarray) -> np.ndarray:
    return -ll / np.maximum(n, 1.0) + lam * np.abs(beta * weights).sum(axis=1)


@dataclass
class FitResult:
    beta: np.ndarray            # (m, p)
    objective: np.ndarray       # (m,)
    n_train: np.ndarray
    n_test: np.ndarray
    loglik_test: np.ndarray     # held-out log-likelihood at the solution
    iterations: int
    converged: np.ndarray


def fit_batch(df: DataFrame, batch: ModelBatch, features: str = "features", label: str = "label",
              fold: str | None = None, max_iter: int = 50, tol: float = 1e-12) -> FitResult:
    """Fit every model of the batch; one distributed pass per iteration.

    Each pass evaluates every unfinished model at its candidate point. A
    candidate that lowers the objective is accepted and a new (proximal)
    Newton direction is computed from the statistics just gathered; otherwise
    the step is halved. A model is done when its objective stops improving."""
    m, p = batch.beta.shape
    current = batch.beta.astype(float).copy()
    cur_obj = np.full(m, np.inf)
    step = np.ones(m)
    direction = np.zeros((m, p))
    candidate = current.copy()
    done = np.zeros(m, dtype=bool)
    n_train, n_test, ll_test = np.zeros(m), np.zeros(m), np.zeros(m)
    it = 0
    for it in range(1, max_iter + 1):
        # Only models still iterating are evaluated, so late passes are cheap.
        active = np.flatnonzero(~done)
        sub = batch_statistics(df, batch.at(candidate, active), features, label, fold)
        stats = np.zeros((m, sub.shape[1]))
        stats[active] = sub
        n, ll, grad, hess, nt, llt = _split(stats, p)
        obj = _objective(ll, n, candidate, batch.lam, batch.weights)
        for k in range(m):
            if done[k]:
                continue
            improved = obj[k] <= cur_obj[k] + 1e-15 * max(1.0, abs(obj[k]))
            if not improved:
                if step[k] > 1e-8:
                    step[k] /= 2.0
                    candidate[k] = current[k] + step[k] * direction[k]
                else:
                    done[k] = True
                continue
            gain = cur_obj[k] - obj[k]
            current[k], cur_obj[k] = candidate[k], obj[k]
            n_train[k], n_test[k], ll_test[k] = n[k], nt[k], llt[k]
            if gain <= tol * max(1.0, abs(obj[k])):
                done[k] = True
                continue
            if batch.lam[k] > 0 and np.any(batch.weights[k] > 0):
                d = _prox_newton_direction(current[k], grad[k], hess[k], n[k], batch.lam[k],
                                           batch.weights[k])
            else:
                try:
                    d = np.linalg.solve(hess[k], grad[k])
                except np.linalg.LinAlgError:
                    d = np.linalg.lstsq(hess[k], grad[k], rcond=None)[0]
            if np.max(np.abs(d)) < 1e-14:
                done[k] = True
                continue
            direction[k], step[k] = d, 1.0
            candidate[k] = current[k] + d
        if done.all():
            break
    if not done.all():
        log.warning("%d of %d logistic fits still improve after %d passes", (~done).sum(), m, it)
    return FitResult(current, cur_obj, n_train, n_test, ll_test, it, done)


def fit_logit(df: DataFrame, p: int, features: str = "features", label: str = "label",
              max_iter: int = 50) -> np.ndarray:
    """Unpenalised logistic regression; ``features`` includes the leading 1."""
    batch = ModelBatch(np.zeros((1, p)), np.array([-1]), np.zeros(1), np.zeros((1, p)))
    return fit_batch(df, batch, features, label, max_iter=max_iter).beta[0]


def fit_spans(df: DataFrame, p: int, fold: str, spans: list[tuple[int, int]], features: str = "features",
              label: str = "label", max_iter: int = 50) -> FitResult:
    """One unpenalised logistic regression per span, on the rows whose ``fold`` (an integer such as
    the year) lies in it, bounds included. All are fitted in the same passes over the rows."""
    m = len(spans)
    batch = ModelBatch(np.zeros((m, p)), np.full(m, -1), np.zeros(m), np.zeros((m, p)),
                       np.array(spans, np.int64).reshape(m, 2))
    return fit_batch(df, batch, features, label, fold, max_iter=max_iter)


def fit_lasso(df: DataFrame, p: int, lam: float, weights: np.ndarray, features: str = "features",
              label: str = "label", max_iter: int = 100) -> np.ndarray:
    """L1-penalised logistic regression: minimises -loglik/n + lam * sum w_j |b_j|."""
    batch = ModelBatch(np.zeros((1, p)), np.array([-1]), np.array([lam]), weights.reshape(1, p))
    return fit_batch(df, batch, features, label, max_iter=max_iter).beta[0]


def logistic_score(features: F.Column, beta) -> F.Column:
    """``1 / (1 + exp(-x.b))`` with the coefficients as a literal array."""
    coef = F.array(*[F.lit(float(b)) for b in beta])
    eta = F.aggregate(F.zip_with(features, coef, lambda x, b: x * b), F.lit(0.0), lambda a, v: a + v)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
