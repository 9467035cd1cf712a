"""Per-series trend-plus-seasonality fitting in NumPy (after Taylor and Letham, 2018).

    y / y_scale = offset + slope*t + sum_j delta_j * max(t - c_j, 0) + Fourier terms

``t`` is time scaled to 0..1 over the training window and ``y_scale`` the
largest magnitude of ``y``.  Up to 25 changepoints ``c_j`` sit at evenly spaced
observations in the first 80% of the window.  Daily (4 harmonics) and weekly
(3 harmonics) seasonality are used when the window spans two of their periods;
their phase is taken from absolute time, so forecasts repeat them.  The
estimate is the posterior mode under a Laplace(0.05) prior on ``delta`` and
Normal(0, 10^2) on the seasonal coefficients, solved on the Gram matrix (ADMM,
then an exact active-set step) with the noise variance re-estimated between
solves.
"""

from __future__ import annotations

import math

import numpy as np

MIN_OBS = 2
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
CHANGEPOINT_SCALE = 0.05
SEASONAL_SCALE = 10.0
TREND_SCALE = 5.0
# (period in days, harmonics): daily then weekly, in the order of the stored coefficients.
SEASONALITIES = ((1.0, 4), (7.0, 3))
N_SEASONAL = 2 * sum(h for _, h in SEASONALITIES)
HOURS_PER_DAY = 24.0


def seasonal_features(days: np.ndarray, enabled: list[bool]) -> np.ndarray:
    """Fourier columns in stored order: per seasonality, per harmonic, sin then cos."""
    cols = []
    for (period, harmonics), on in zip(SEASONALITIES, enabled):
        for k in range(1, harmonics + 1):
            arg = 2.0 * math.pi * k * days / period
            if on:
                cols.extend([np.sin(arg), np.cos(arg)])
            else:
                cols.extend([np.zeros_like(days), np.zeros_like(days)])
    return np.column_stack(cols)


def changepoint_positions(t: np.ndarray) -> np.ndarray:
    n = len(t)
    hist = int(math.floor(n * CHANGEPOINT_RANGE))
    count = min(N_CHANGEPOINTS, hist - 1)
    if count < 1:
        return np.zeros(0)
    idx = np.round(np.linspace(0, hist - 1, count + 1)).astype(int)[1:]
    return t[idx]


def _l1_quadratic(A: np.ndarray, b: np.ndarray, lam: np.ndarray, iters: int = 200) -> np.ndarray:
    """Minimise 0.5 x'Ax - b'x + sum lam_j |x_j| for positive definite A.

    ADMM with one cached inverse brings x near the optimum; an active-set step
    then solves the optimality conditions exactly on the non-zero coordinates.
    """
    k = len(b)
    l1 = lam > 0
    rho = max(float(np.mean(np.diag(A))), 1e-9)
    M = np.linalg.inv(A + rho * np.eye(k))
    z = np.zeros(k)
    u = np.zeros(k)
    thr = lam / rho
    for _ in range(iters):
        x = M @ (b + rho * (z - u))
        v = x + u
        z_new = np.where(l1, np.sign(v) * np.maximum(np.abs(v) - thr, 0.0), v)
        u += x - z_new
        done = np.max(np.abs(z_new - z)) < 1e-11 and np.max(np.abs(x - z_new)) < 1e-11
        z = z_new
        if done:
            break
    x = z
    for _ in range(4 * k + 10):
        active = ~l1 | (x != 0)
        sign = np.where(l1, np.sign(x), 0.0)
        idx = np.flatnonzero(active)
        sol = np.zeros(k)
        if len(idx):
            sol[idx] = np.linalg.solve(A[np.ix_(idx, idx)], b[idx] - lam[idx] * sign[idx])
        flipped = l1 & active & (np.sign(sol) != sign)
        if np.any(flipped):
            x = np.where(flipped, 0.0, sol)
            continue
        grad = b - A @ sol
        violate = l1 & ~active & (np.abs(grad) > lam * (1 + 1e-9) + 1e-15)
        if not np.any(violate):
            return sol
        j = np.flatnonzero(violate)[np.argmax(np.abs(grad[violate]) - lam[violate])]
        x = sol.copy()
        x[j] = np.sign(grad[j]) * 1e-300
    return x


def _map_fit(X: np.ndarray, y: np.ndarray, l2: np.ndarray, l1: np.ndarray,
             outer: int = 6) -> tuple[np.ndarray, float]:
    """Posterior mode for fixed noise variance, re-estimating the variance between solves."""
    G = X.T @ X
    b = X.T @ y
    floor = 1e-8
    beta = np.linalg.solve(G + np.diag(l2 + 1e-9), b)
    resid = y - X @ beta
    s2 = max(float(resid @ resid) / len(y), floor)
    for _ in range(outer):
        A = G + s2 * np.diag(l2)
        beta = _l1_quadratic(A, b, s2 * l1)
        resid = y - X @ beta
        new = max(float(resid @ resid) / len(y), floor)
        if abs(new - s2) <= 1e-10 * s2:
            s2 = new
            break
        s2 = new
    return beta, s2


def fit_series(hours: np.ndarray, y: np.ndarray) -> dict:
    """Fit one series given its hours since the epoch and values."""
    n = len(y)
    row = {"n_obs": n, "y_scale": None, "offset": None, "slope": None, "changepoints": None,
           "deltas": None, "seasonal": None, "sigma2": None}
    if n < MIN_OBS:
        return {**row, "status": "too_short"}
    scale = float(np.max(np.abs(y)))
    if scale == 0.0:
        scale = 1.0
    if np.all(y == y[0]):
        return {**row, "status": "constant", "y_scale": scale, "offset": float(y[0]) / scale,
                "slope": 0.0, "changepoints": [], "deltas": [], "seasonal": [0.0] * N_SEASONAL,
                "sigma2": 0.0}
    span = hours[-1] - hours[0]
    t = (hours - hours[0]) / span
    ys = y / scale
    cps = changepoint_positions(t)
    hinges = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((n, 0))
    span_days = span / HOURS_PER_DAY
    enabled = [span_days >= 2.0 * period for period, _ in SEASONALITIES]
    season = seasonal_features(hours / HOURS_PER_DAY, enabled)
    X = np.column_stack([np.ones(n), t, hinges, season])
    n_cp = len(cps)
    l2 = np.concatenate([[1.0 / TREND_SCALE ** 2] * 2, np.zeros(n_cp),
                         np.full(N_SEASONAL, 1.0 / SEASONAL_SCALE ** 2)])
    l1 = np.concatenate([[0.0, 0.0], np.full(n_cp, 1.0 / CHANGEPOINT_SCALE), np.zeros(N_SEASONAL)])
    beta, s2 = _map_fit(X, ys, l2, l1)
    seasonal = beta[2 + n_cp:]
    seasonal = [float(v) if on else 0.0
                for v, on in zip(seasonal, np.repeat(enabled, [2 * h for _, h in SEASONALITIES]))]
    return {**row, "status": "ok", "y_scale": scale, "offset": float(beta[0]),
            "slope": float(beta[1]), "changepoints": [float(v) for v in cps],
            "deltas": [float(v) for v in beta[2:2 + n_cp]], "seasonal": seasonal,
            "sigma2": float(s2) * scale * scale}


def predict(row: dict, first_hours: float, last_hours: float, hours: np.ndarray) -> np.ndarray:
    """Evaluate a fitted row at absolute hours in NumPy (the Spark jobs do this in the JVM)."""
    span = last_hours - first_hours
    t = (hours - first_hours) / span if span > 0 else np.zeros_like(hours)
    v = row["offset"] + row["slope"] * t
    for c, dlt in zip(row["changepoints"], row["deltas"]):
        v = v + dlt * np.maximum(t - c, 0.0)
    season = seasonal_features(hours / HOURS_PER_DAY, [True, True])
    v = v + season @ np.asarray(row["seasonal"])
    return row["y_scale"] * v
