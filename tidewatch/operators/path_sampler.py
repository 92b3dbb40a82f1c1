"""Gibbs sampler for random-walk coefficient paths, from per-period statistics.

The data enter as a quadratic log-likelihood per period, ``r_t . b_t - b_t' I_t b_t / 2``,
so the work does not depend on the number of observations. Paths are written as
``b_t = b_1 + theta * z_t`` with a walk ``z`` of unit steps: that form stays regular when a
step size ``theta`` goes to 0, so the sampler can both enter and leave "constant coefficient".
All chains of a run advance together as stacked matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

THETA_MAX = 5.0


@dataclass
class Prior:
    """Prior on step sizes and start values: ``horseshoe``, ``reghorse`` (with
    global scale ``tau0``) or ``NGG`` (with gamma hyper-parameters)."""

    kind: str = "horseshoe"
    tau0: float = 1.0
    a_xi: float = 0.1
    c_xi: float = 0.1
    kappa_b: float = 20.0
    a_tau: float = 0.1
    c_tau: float = 0.1
    lambda_b: float = 20.0


class _Shrinkage:
    """Scales of one block of coefficients: ``x_j ~ N(0, (common * local_j)^2)``.

    Horseshoe: half-Cauchy local and common scales. Normal-gamma-gamma: gamma local scales
    whose rates have a gamma prior, and no common scale."""

    def __init__(self, rng, chains: int, p: int, tau0: float, gamma: tuple | None):
        self.rng, self.tau0, self.gamma = rng, tau0, gamma
        self.local = np.exp(0.5 * rng.standard_normal((chains, p)))
        self.common = np.full((chains, 1), 1.0 if gamma else 0.3 * tau0)
        self.rate = np.full((chains, p), gamma[0] * gamma[2] / 2) if gamma else None

    @property
    def sd(self) -> np.ndarray:
        return self.common * self.local

    def log_local(self, s: np.ndarray, j=slice(None)) -> np.ndarray:
        """Log prior density of the logarithm of local scales."""
        if self.gamma:
            return self.gamma[0] * np.log(s) - self.rate[:, j] * s
        return np.log(s) - np.log1p(s * s)

    def log_common(self, t: np.ndarray) -> np.ndarray:
        return np.log(t) - np.log1p((t / self.tau0) ** 2)

    def update(self, x: np.ndarray) -> None:
        """Metropolis steps, narrow and wide, on each scale given the coefficients."""
        for width in (0.5, 2.0):
            new = self.local * np.exp(width * self.rng.standard_normal(x.shape))
            gain = (self.log_local(new) - self.log_local(self.local) - np.log(new / self.local)
                    - 0.5 * (x / self.common) ** 2 * (new ** -2.0 - self.local ** -2.0))
            self.local = np.where(np.log(self.rng.random(x.shape)) < gain, new, self.local)
            if self.gamma:
                continue
            new = self.common * np.exp(width / np.sqrt(x.shape[1]) * self.rng.standard_normal(self.common.shape))
            gain = (self.log_common(new) - self.log_common(self.common) - x.shape[1] * np.log(new / self.common)
                    - 0.5 * ((x / self.local) ** 2).sum(1, keepdims=True) * (new ** -2.0 - self.common ** -2.0))
            self.common = np.where(np.log(self.rng.random(new.shape)) < gain, new, self.common)
        if self.gamma:
            a, c, b = self.gamma
            kappa = self.rng.gamma(a + c, 1.0, x.shape) / (a * self.local / 2 + c / b)
            self.rate = a * kappa / 2


def _draw_walk(info, root, rhs, theta, weight, rng) -> np.ndarray:
    """Unit-step walks (period, chain, variable) given start values and signed step sizes.

    Solves the block-tridiagonal normal equations with a right-hand side disturbed by noise
    of the same covariance as the equations, which yields exact draws."""
    steps, chains, p = rhs.shape
    diagonal = info[:, None] * (theta[:, :, None] * theta[:, None, :] * weight[:, None, None])
    diagonal += 2.0 * np.eye(p)
    diagonal[-1] -= np.eye(p)
    noise = np.matmul(rng.standard_normal((steps, chains, p)), root.transpose(0, 2, 1))
    r = theta * (rhs * weight[:, None] + noise * np.sqrt(weight)[:, None])
    e = rng.standard_normal((steps, chains, p))
    r += e
    r[:-1] -= e[1:]
    r = r[..., None]
    inverse = np.empty_like(diagonal)
    inverse[0] = np.linalg.inv(diagonal[0])
    for t in range(1, steps):
        inverse[t] = np.linalg.inv(diagonal[t] - inverse[t - 1])
        r[t] += inverse[t - 1] @ r[t - 1]
    r[-1] = inverse[-1] @ r[-1]
    for t in range(steps - 2, -1, -1):
        r[t] = inverse[t] @ (r[t] + r[t + 1])
    return r[..., 0]


def sample_posterior(info: np.ndarray, rhs: np.ndarray, prior: Prior, rng: np.random.Generator,
                     chains: int, warmup: int, draws: int, noise: tuple | None = None) -> dict:
    """Posterior draws after ``warmup`` passes.

    ``info`` (periods, p, p) and ``rhs`` (periods, p) state the log-likelihood. For a linear
    model with unknown noise variance they are the cross-products of a unit variance, and
    ``noise`` is (number of rows, sum of squared targets).

    Returns ``path`` (draw, chain, period, variable), ``step`` and ``start_sd`` (draw, chain,
    variable)."""
    T, p = rhs.shape
    ngg = prior.kind == "NGG"
    tau0 = prior.tau0 if prior.kind == "reghorse" else 1.0
    start = _Shrinkage(rng, chains, p, 1.0, (prior.a_tau, prior.c_tau, prior.lambda_b) if ngg else None)
    step = _Shrinkage(rng, chains, p, tau0, (prior.a_xi, prior.c_xi, prior.kappa_b) if ngg else None)
    values, vectors = np.linalg.eigh(info)
    root = vectors * np.sqrt(np.maximum(values, 0.0))[:, None, :]
    weight = np.full(chains, 1.0 if noise is None else noise[0] / max(noise[1], 1e-300))
    x = np.concatenate([np.zeros((chains, p)), 0.1 * np.exp(0.5 * rng.standard_normal((chains, p)))], axis=1)
    z = np.zeros((T, chains, p))
    total_info, total_rhs = info.sum(0), rhs.sum(0)
    out = {"path": np.empty((draws, chains, T, p)), "step": np.empty((draws, chains, p)),
           "start_sd": np.empty((draws, chains, p))}
    for k in range(warmup + draws):
        b, theta = x[:, :p], x[:, p:]
        if T > 1:
            z[1:] = _draw_walk(info[1:], root[1:], rhs[1:, None] - b @ info[1:], theta, weight, rng)

        # Start values and step sizes together: a regression with 2p coefficients given z.
        cross = np.empty((chains, 2 * p, 2 * p))
        cross[:, :p, :p] = total_info
        cross[:, :p, p:] = (info[:, None] * z[:, :, None, :]).sum(0)
        cross[:, p:, :p] = cross[:, :p, p:].transpose(0, 2, 1)
        cross[:, p:, p:] = (info[:, None] * (z[:, :, :, None] * z[:, :, None, :])).sum(0)
        target = np.concatenate([np.broadcast_to(total_rhs, (chains, p)), (z * rhs[:, None]).sum(0)], axis=1)
        cross, target = cross * weight[:, None, None], target * weight[:, None]
        sd = np.concatenate([start.sd, step.sd], axis=1)
        system = np.eye(2 * p) + cross * (sd[:, :, None] * sd[:, None, :])
        disturbed = (sd * target)[..., None] + np.linalg.cholesky(system) @ rng.standard_normal((chains, 2 * p, 1))
        new = sd * np.linalg.solve(system, disturbed)[..., 0]
        inside = (np.abs(new[:, p:]) < THETA_MAX).all(1, keepdims=True)
        x = np.where(inside, new, x)

        _rescale(x, cross, target, start, step, rng)
        start.update(x[:, :p])
        step.update(x[:, p:])
        if T > 1:
            _stretch(x[:, p:], z, step.sd, rng)
        b, theta = x[:, :p], x[:, p:]
        path = b + theta * z
        if noise is not None:
            fitted = np.einsum("tcp,tcp->c", path, path @ info)
            rss = noise[1] - 2 * np.einsum("tcp,tp->c", path, rhs) + fitted
            weight = rng.gamma(noise[0] / 2, 1.0, chains) / np.maximum(rss / 2, 1e-300)
        if k >= warmup:
            out["path"][k - warmup] = path.transpose(1, 0, 2)
            out["step"][k - warmup] = np.abs(theta)
            out["start_sd"][k - warmup] = start.sd
    return out


def _rescale(x, cross, target, start, step, rng) -> None:
    """Metropolis steps that scale a coefficient together with its own prior scale.

    Steps on one of the two alone hardly move while both are near 0."""
    p = x.shape[1] // 2
    pull = target - (cross @ x[..., None])[..., 0]
    factors = np.exp(1.5 * rng.standard_normal(x.shape))
    chance = np.log(rng.random(x.shape))
    for j in range(2 * p):
        block, i = (start, j) if j < p else (step, j - p)
        new = block.local[:, i] * factors[:, j]
        change = x[:, j] * (factors[:, j] - 1)
        gain = (change * pull[:, j] - 0.5 * cross[:, j, j] * change * change
                + block.log_local(new, i) - block.log_local(block.local[:, i], i))
        accept = chance[:, j] < gain
        if j >= p:
            accept &= np.abs(x[:, j] + change) < THETA_MAX
        change = np.where(accept, change, 0.0)
        x[:, j] += change
        block.local[:, i] = np.where(accept, new, block.local[:, i])
        pull -= cross[:, :, j] * change[:, None]


def _stretch(theta, z, sd, rng) -> None:
    """Metropolis step on each step size with the path itself held fixed."""
    steps = z.shape[0] - 1
    squares = (np.diff(z, axis=0) ** 2).sum(0)
    factor = np.exp(1.7 / np.sqrt(steps) * rng.standard_normal(theta.shape))
    gain = ((1 - steps) * np.log(factor) - 0.5 * squares * (factor ** -2.0 - 1)
            - 0.5 * (theta / sd) ** 2 * (factor ** 2 - 1))
    accept = (np.log(rng.random(theta.shape)) < gain) & (np.abs(theta * factor) < THETA_MAX)
    factor = np.where(accept, factor, 1.0)
    theta *= factor
    z /= factor
