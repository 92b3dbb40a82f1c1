"""Tail probabilities that Spark has no built-in for.

These are the Student-t tail (for correlation tests) and the normal tail (for
differences between AUCs). They run as vectorised pandas UDFs over small tables
of test statistics (one row per pair of measures or methods), never over
observation rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_iter: int = 20000,
            eps: float = 1e-15) -> np.ndarray:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros_like(x, dtype=bool)
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < eps
        if done.all():
            break
    return h


def regularized_beta(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """I_x(a, b) for arrays of equal shape, 0 <= x <= 1."""
    x = np.asarray(x, dtype=float)
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    out = np.full(x.shape, np.nan)
    out[x <= 0] = 0.0
    out[x >= 1] = 1.0
    mid = (x > 0) & (x < 1)
    if mid.any():
        xm, am, bm = x[mid], a[mid], b[mid]
        lbeta = (np.array([math.lgamma(v) for v in am + bm])
                 - np.array([math.lgamma(v) for v in am])
                 - np.array([math.lgamma(v) for v in bm]))
        front = np.exp(lbeta + am * np.log(xm) + bm * np.log1p(-xm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty_like(xm)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def student_t_two_sided_np(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """P(|T| >= |t|) for Student's t with ``df`` degrees of freedom."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    out = np.full(t.shape, np.nan)
    ok = np.isfinite(t) & (df > 0)
    x = df[ok] / (df[ok] + t[ok] ** 2)
    out[ok] = regularized_beta(x, df[ok] / 2.0, np.full(x.shape, 0.5))
    out[np.isinf(t) & (df > 0)] = 0.0
    return out


@F.pandas_udf(T.DoubleType())
def _student_t_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    vals = student_t_two_sided_np(t.to_numpy(dtype=float, na_value=np.nan),
                                  df.to_numpy(dtype=float, na_value=np.nan))
    return pd.Series(vals)


def student_t_two_sided(t: Column, df: Column) -> Column:
    """Two-sided Student-t tail probability as a column expression (NULL in, NULL out)."""
    p = _student_t_two_sided(t.cast("double"), df.cast("double"))
    return F.when(t.isNotNull() & df.isNotNull(), F.nanvl(p, F.lit(None).cast("double")))


@F.pandas_udf(T.DoubleType())
def _normal_two_sided(z: pd.Series) -> pd.Series:
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)), na_action="ignore")


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided tail probability of the standard normal distribution (NULL in, NULL out)."""
    return F.when(z.isNotNull(), F.nanvl(_normal_two_sided(z.cast("double")), F.lit(None).cast("double")))
