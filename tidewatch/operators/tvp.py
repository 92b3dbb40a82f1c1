"""Time-varying-parameter (TVP) regressions with random-walk coefficients.

Model: ``y_i ~ Bernoulli(sigmoid(x_i . beta_t(i)))`` (or ``N(x_i . beta_t, s^2)``
for the linear variant), ``beta_1 ~ N(0, diag(start^2))`` and
``beta_t = beta_{t-1} + N(0, diag(theta^2))``; the step sizes ``theta`` and
start scales get sparsity priors (horseshoe, horseshoe with a chosen global
scale ``tau0``, or normal-gamma-gamma).

Observations touch the model only through their own period's coefficients, so
one Spark aggregate (:func:`period_statistics`) yields, per run and period, the
log-likelihood, gradient and information matrix: runs x periods x p^2 numbers,
independent of the number of rows. A logit fit (:func:`fit_paths`) repeats it
until the most likely path stops moving, then samples step sizes, prior scales
and paths from the quadratic expansion of the likelihood there, one task per
run (:mod:`tidewatch.operators.path_sampler`). For the linear model the
statistics are exact and one pass over the rows is enough.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewatch.operators.path_sampler import Prior, sample_posterior
from tidewatch.session import saved

log = logging.getLogger(__name__)

CHAINS = 4
WARMUP = 1000
DRAWS = 1000
#: Passes of the short run that finds typical scales for the expansion of the likelihood.
PILOT = 300
#: Smallest step size at which the likelihood is expanded. Draws know no such limit.
EXPANSION_STEP = 0.01
QUANTILES = {"p05": 0.05, "p16": 0.16, "median": 0.5, "p84": 0.84, "p95": 0.95}


# --- distributed statistics ------------------------------------------------------

def _row_terms(eta: np.ndarray, y: np.ndarray, linear: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Residual, weight and log-likelihood of rows at their linear predictors."""
    if linear:
        resid = y - eta
        return resid, np.ones_like(eta), -0.5 * resid * resid
    small = np.exp(-np.abs(eta))
    q = np.where(eta >= 0, 1.0, small) / (1.0 + small)
    return y - q, q * (1.0 - q), y * eta - np.maximum(eta, 0.0) - np.log1p(small)


def _row_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of each variant and period that lie together in a batch: ``variant, time_id, x, y``."""
    for batch in batches:
        for variant in pc.unique(batch.column("variant")).to_pylist():
            rows = batch.filter(pc.equal(batch.column("variant"), variant))
            period = rows.column("time_id").to_numpy()
            order = np.argsort(period, kind="stable")
            x = pc.fill_null(rows.column("features").flatten(), 0.0).to_numpy().reshape(len(period), -1)[order]
            y, period = rows.column("label").to_numpy(zero_copy_only=False)[order], period[order]
            cuts = [0, *(np.flatnonzero(np.diff(period)) + 1).tolist(), len(period)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                yield variant, int(period[start]), x[start:end], y[start:end]


def _stored_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The blocks that :func:`design_blocks` wrote, as :func:`_row_blocks` gives them."""
    for batch in batches:
        for variant, t, x, y in zip(*[batch.column(c) for c in ("variant", "time_id", "x", "y")]):
            y = np.frombuffer(y.as_buffer())
            yield variant.as_py(), t.as_py(), np.frombuffer(x.as_buffer()).reshape(len(y), -1), y


def _design_rows(design: DataFrame) -> DataFrame:
    return design.select("variant", "time_id", F.col("label").cast("double").alias("label"), "features")


def design_blocks(design: DataFrame) -> DataFrame:
    """The design as matrices, written once: ``variant, time_id, x, y``, each with up to a batch of rows of one
    period. A fit passes over the rows many times, and takes matrices much faster than single rows."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for variant, t, x, y in _row_blocks(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([variant], pa.int32()), pa.array([t], pa.int32()), pa.array([x.tobytes()]), pa.array([y.tobytes()])],
                ["variant", "time_id", "x", "y"])

    return saved(_design_rows(design).mapInArrow(pack, "variant int, time_id int, x binary, y binary"), "design_blocks")


def period_statistics(design: DataFrame, coefs: DataFrame, p_max: int,
                      linear: bool = False) -> DataFrame:
    """Per ``(run_id, time_id)``: rows, log-likelihood, gradient ``g_j`` and the
    upper triangle ``h_a_c`` of the information matrix (minus the Hessian) at
    the period's coefficients.

    ``design`` has ``variant, time_id, features, label``, where runs on the same rows
    share a variant, or is what :func:`design_blocks` makes of it; ``coefs`` has ``variant, run_id, time_id, beta``, one coefficient for each feature, and is
    bounded by runs x periods, so every task gets all of it. A task multiplies the rows of a period as one matrix,
    which is fastest where they lie together, and returns its sums. For the linear model the statistics are those
    of least squares (``sum x x'``, ``sum x (y - x.b)``, ``-1/2 sum (y - x.b)^2``)."""
    paths: dict = {}
    for r in coefs.select("variant", "run_id", "time_id", "beta").collect():
        paths.setdefault((r["variant"], r["time_id"]), []).append((r["run_id"], r["beta"]))
    sent = design.sparkSession.sparkContext.broadcast(
        {key: ([run for run, _ in found], np.array([beta for _, beta in found])) for key, found in paths.items()})
    rows, blocks = (design, _stored_blocks) if "x" in design.columns else (_design_rows(design), _row_blocks)
    pairs = [(a, c) for a in range(p_max) for c in range(a, p_max)]
    names = ["loglik", *[f"g_{j}" for j in range(p_max)], *[f"h_{a}_{c}" for a, c in pairs]]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for variant, t, x, y in blocks(batches):
            key = variant, t
            if key not in sent.value:
                continue
            beta = sent.value[key][1]
            resid, weight, loglik = _row_terms(beta @ x.T, y, linear)
            found = (len(y), loglik.sum(1), resid @ x, (weight[:, None, :] * x.T) @ x)
            sums[key] = tuple(map(np.add, sums[key], found)) if key in sums else found
        columns: list = [[], [], []]
        values = []
        for (variant, t), (n, loglik, gradient, info) in sums.items():
            runs = sent.value[variant, t][0]
            for column, new in zip(columns, (runs, [t] * len(runs), [int(n)] * len(runs))):
                column += new
            full = np.full((len(runs), p_max, p_max + 1), np.nan)
            full[:, :gradient.shape[1], 0] = gradient
            full[:, :gradient.shape[1], 1:gradient.shape[1] + 1] = info
            values.append(np.column_stack([loglik, full[:, :, 0], *[full[:, a, c + 1] for a, c in pairs]]))
        if values:
            types = pa.int64(), pa.int32(), pa.int64()
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns, types), *[pa.array(v, from_pandas=True) for v in np.concatenate(values).T]],
                ["run_id", "time_id", "n", *names])

    return (rows.mapInArrow(add_up, f"run_id bigint, time_id int, n bigint, {', '.join(f'{c} double' for c in names)}")
            .groupBy("run_id", "time_id").agg(*[F.sum(c).alias(c) for c in ("n", *names)]))


def period_likelihood_table(stats: DataFrame, dims: DataFrame, p_max: int) -> DataFrame:
    """Statistics with arrays: ``gradient`` (p) and ``hessian`` (p*p, row-major)
    trimmed to each run's own ``p`` (from ``dims``: run_id, p)."""
    g = F.array(*[F.col(f"g_{j}") for j in range(p_max)])
    h = F.array(*[-F.col(f"h_{min(a, c)}_{max(a, c)}") for a in range(p_max) for c in range(p_max)])
    with_p = stats.join(F.broadcast(dims), "run_id")
    pm = F.lit(p_max)
    return with_p.select(
        "run_id", "time_id", "n", "loglik",
        F.slice(g, 1, F.col("p")).alias("gradient"),
        F.filter(h, lambda v, i: (F.floor(i / pm) < F.col("p")) & (i % pm < F.col("p"))).alias("hessian"))


# --- block-tridiagonal algebra -------------------------------------------------------

def precision_blocks(info: np.ndarray, theta: np.ndarray, start: np.ndarray):
    """Diagonal blocks D_t and the (constant) sub-diagonal block E of the
    posterior precision of the path."""
    T, p, _ = info.shape
    qinv = np.diag(1.0 / (theta * theta))
    D = info.copy()
    D[0] += np.diag(1.0 / (start * start))
    if T > 1:
        D[:-1] += qinv
        D[1:] += qinv
    return D, -qinv


def _diagonal(E: np.ndarray) -> np.ndarray:
    """The random-walk coupling block is diagonal (-1/theta^2); its diagonal
    turns every product with it into an elementwise scaling."""
    return np.diag(E).copy() if E.ndim == 2 else E


def _forward(D: np.ndarray, E: np.ndarray):
    T = D.shape[0]
    e = _diagonal(E)
    ee = np.outer(e, e)                            # E X E' = X * e e'
    Sinv = np.empty_like(D)
    Sinv[0] = np.linalg.inv(D[0])
    for t in range(1, T):
        Sinv[t] = np.linalg.inv(D[t] - Sinv[t - 1] * ee)
    return Sinv


def solve_blocks(D: np.ndarray, E: np.ndarray, r: np.ndarray, Sinv=None) -> np.ndarray:
    """Solve H d = r for the block-tridiagonal H (diag D_t, off-diagonal E)."""
    Sinv = _forward(D, E) if Sinv is None else Sinv
    e = _diagonal(E)
    T = D.shape[0]
    y = r.copy()
    for t in range(1, T):
        y[t] = r[t] - e * (Sinv[t - 1] @ y[t - 1])
    d = np.empty_like(r)
    d[T - 1] = Sinv[T - 1] @ y[T - 1]
    for t in range(T - 1, 0, -1):
        d[t - 1] = Sinv[t - 1] @ (y[t - 1] - e * d[t])
    return d


# --- fitting -------------------------------------------------------------------------

@dataclass
class RunSpec:
    """One run: its rows (``variant``), periods, coefficient names, prior and seed."""

    run_id: int
    variant: int
    T: int
    names: list
    prior: Prior
    seed: int = 2292

    @property
    def p(self) -> int:
        return len(self.names)


def coefficient_paths(spark, specs: dict, paths: dict) -> DataFrame:
    """Paths (run_id -> periods x p) as the table that :func:`period_statistics` takes."""
    rows = [(specs[rid].variant, int(rid), t + 1, [float(v) for v in path[t]])
            for rid, path in paths.items() for t in range(len(path))]
    return spark.createDataFrame(rows, "variant int, run_id long, time_id int, beta array<double>")


def _quadratic(pdf: pd.DataFrame, spec: RunSpec, path: np.ndarray):
    """The log-likelihood of one run, expanded at ``path``, as ``r . b - b' I b / 2`` per
    period (periods without rows stay zero): ``I`` and ``r``."""
    rhs = np.zeros((spec.T, spec.p))
    info = np.zeros((spec.T, spec.p, spec.p))
    t = pdf["time_id"].to_numpy(dtype=int) - 1
    for a in range(spec.p):
        rhs[t, a] = pdf[f"g_{a}"].to_numpy(dtype=float)
        for c in range(a, spec.p):
            info[t, a, c] = info[t, c, a] = pdf[f"h_{a}_{c}"].to_numpy(dtype=float)
    return info, rhs + np.einsum("tab,tb->ta", info, path)


def _task_per_run(stats: DataFrame, specs: dict) -> GroupedData:
    """Group by run with a partition for each: hashing a few runs would put some into one task."""
    return stats.repartitionByRange(len(specs), "run_id").groupBy("run_id")


def posterior_modes(design: DataFrame, specs: dict, scales: dict, paths: dict,
                    tol: float = 1e-3, max_passes: int = 100) -> dict:
    """Most likely path of every run, given its step sizes and start scales.

    Newton's method: each pass is one aggregate over the rows for all runs that still move,
    and one small solve per run. A run that has not settled after ``max_passes`` is named in
    a warning."""
    spark = design.sparkSession
    p_max = max(s.p for s in specs.values())
    paths, moving = dict(paths), set(specs)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        rid = int(pdf["run_id"].iloc[0])
        info, rhs = _quadratic(pdf, specs[rid], current[rid])
        move = solve_blocks(*precision_blocks(info, *scales[rid]), rhs) - current[rid]
        largest = float(np.abs(move).max())
        path = current[rid] + move * min(1.0, 2.0 / max(largest, 1e-300))
        return pd.DataFrame({"run_id": [rid], "path": [path.ravel()], "change": [largest]})

    for _ in range(max_passes):
        current = {rid: paths[rid] for rid in moving}
        stats = period_statistics(design, coefficient_paths(spark, specs, current), p_max)
        for row in stats.groupBy("run_id").applyInPandas(
                solve, "run_id long, path array<double>, change double").collect():
            rid = row["run_id"]
            paths[rid] = np.array(row["path"]).reshape(paths[rid].shape)
            if row["change"] < tol:
                moving.discard(rid)
        if not moving:
            return paths
    log.warning("Coefficient paths of runs %s still move after %d passes", sorted(moving), max_passes)
    return paths


def fit_paths(design: DataFrame, specs: dict):
    """Expand the likelihood of every run of ``specs`` (run_id -> RunSpec) where its posterior lies.

    The first expansion uses middling scales. A short sampler run then finds typical ones,
    and the path is sought again under these. Returns the paths and the per-period statistics there."""
    spark, design = design.sparkSession, design_blocks(design)
    p_max = max(s.p for s in specs.values())
    paths = {rid: np.zeros((s.T, s.p)) for rid, s in specs.items()}
    scales = {rid: (np.full(s.p, 0.2), np.ones(s.p)) for rid, s in specs.items()}
    paths = posterior_modes(design, specs, scales, paths)

    def typical(pdf: pd.DataFrame) -> pd.DataFrame:
        spec = specs[int(pdf["run_id"].iloc[0])]
        out = sample_posterior(*_quadratic(pdf, spec, first[spec.run_id]), spec.prior,
                               np.random.default_rng([spec.seed, spec.run_id, 0]), CHAINS, PILOT, PILOT)
        step, start = (np.maximum(np.median(out[k], axis=(0, 1)), EXPANSION_STEP) for k in ("step", "start_sd"))
        return pd.DataFrame({"run_id": [spec.run_id], "step": [step], "start": [start]})

    first = paths
    stats = period_statistics(design, coefficient_paths(spark, specs, first), p_max)
    found = _task_per_run(stats, specs).applyInPandas(typical, "run_id long, step array<double>, start array<double>")
    scales |= {r["run_id"]: (np.array(r["step"]), np.array(r["start"])) for r in found.collect()}
    paths = posterior_modes(design, specs, scales, paths)
    return paths, period_statistics(design, coefficient_paths(spark, specs, paths), p_max)


# --- draws -----------------------------------------------------------------------------

SUMMARY_SCHEMA = ("run_id long, varname string, "
                  f"bands array<struct<time_id: int, {', '.join(f'{q}: double' for q in QUANTILES)}>>, "
                  "steps array<array<double>>")
DRAW_SCHEMA = "run_id long, varname string, chain int, draw int, step double, path array<double>"


def _summary(spec: RunSpec, out: dict):
    levels = np.quantile(out["path"], list(QUANTILES.values()), axis=(0, 1))
    yield pd.DataFrame({
        "run_id": spec.run_id, "varname": spec.names,
        "bands": [[{"time_id": t + 1} | dict(zip(QUANTILES, levels[:, t, j].tolist())) for t in range(spec.T)]
                  for j in range(spec.p)],
        "steps": [list(out["step"][:, :, j].T) for j in range(spec.p)]})


def _all_draws(spec: RunSpec, out: dict):
    """One frame per variable and chain, so that no frame holds a whole run."""
    draws, chains = out["step"].shape[:2]
    for j, name in enumerate(spec.names):
        for c in range(chains):
            yield pd.DataFrame({"run_id": spec.run_id, "varname": name, "chain": c + 1,
                                "draw": np.arange(1, draws + 1), "step": out["step"][:, c, j],
                                "path": list(out["path"][:, c, :, j])})


def _sample(stats: DataFrame, specs: dict, paths: dict, draws: int, linear: bool, shape, schema: str) -> DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pdf = pd.concat(frames, ignore_index=True)
        spec = specs[int(pdf["run_id"].iloc[0])]
        noise = (float(pdf["n"].sum()), -2.0 * float(pdf["loglik"].sum())) if linear else None
        yield from shape(spec, sample_posterior(
            *_quadratic(pdf, spec, paths[spec.run_id]), spec.prior,
            np.random.default_rng([spec.seed, spec.run_id, 1]), CHAINS, WARMUP, draws, noise))

    return _task_per_run(stats, specs).applyInPandas(run, schema)


def posterior_summaries(stats: DataFrame, specs: dict, paths: dict, draws: int = DRAWS,
                        linear: bool = False) -> DataFrame:
    """One row per run and variable: quantiles of each period's coefficient (``bands``) and
    every draw of the step size, chain by chain (``steps``).

    The draws of a run, periods x variables x chains x draws, are reduced in the task that
    makes them. ``linear`` takes statistics of the linear model at zero paths."""
    return _sample(stats, specs, paths, draws, linear, _summary, SUMMARY_SCHEMA)


def posterior_paths(stats: DataFrame, specs: dict, paths: dict, draws: int = DRAWS) -> DataFrame:
    """Every draw: one row per run, variable, chain and draw with the step size and the path."""
    return _sample(stats, specs, paths, draws, False, _all_draws, DRAW_SCHEMA)


def bands(summaries: DataFrame) -> DataFrame:
    """Coefficient quantiles in long form: run_id, varname, time_id and the quantiles."""
    return summaries.select("run_id", "varname", F.inline("bands"))
