"""The short solves behind the ARIMA fit, on sums of products that Spark has taken.

A least-squares regression needs only the products of its columns, summed over the
rows.  All columns here are a series' own values some rows back, so their products
follow from one running sum per distance, and the sums over a window of the series are
the difference between two of its rows.  :mod:`stormline.plans.arima` takes the running
sums; here one small matrix per window gives the unit-root test, the innovations and
every candidate model.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

MAX_P = 3
MAX_Q = 3
MAX_D = 2
MIN_OBS = 10

# MacKinnon (2010) response surface for the 5% critical value of the ADF test
# with a constant and a linear trend: tau_inf, beta_1, beta_2, beta_3.
ADF_CT_5PCT = (-3.41049, -4.3904, -9.036, -45.374)


def test_lags(n: int) -> int:
    """Lagged differences in the unit-root test of ``n`` values: the cube root of n - 1, rounded down."""
    return math.floor(math.cbrt(max(n - 1, 0)) + 1e-9)


def reach(n: int) -> int:
    """How many rows back the regressions of a window of ``n`` values look."""
    return test_lags(n) + 1 + MAX_Q + MAX_D


@dataclass
class RunningSums:
    """A series' sums over its rows 1 to ``t``.

    ``products[k]`` sums x[t] * x[t-k], and ``total`` and ``trend`` sum x[t] and t * x[t].
    ``changes[d]`` counts the values, differenced ``d`` times, that differ from the one
    before.  ``latest`` holds the newest values, oldest first, one more than the longest
    distance; those before the first row are 0.
    """

    t: int
    products: np.ndarray
    total: float
    trend: float
    changes: np.ndarray
    latest: np.ndarray

    def moments(self) -> np.ndarray:
        """Products of the columns (1, t, x[t], x[t-1], ...), summed over rows 1 to ``t``."""
        back = len(self.products) - 1
        rows, i = self.t + back, np.arange(back + 1)
        # Until ``back`` rows after the last value, every product of a distance occurs in each pair of columns.
        full = np.zeros((back + 3, back + 3))
        full[0, :2], full[1, 1] = (rows, rows * (rows + 1) / 2), rows * (rows + 1) * (2 * rows + 1) / 6
        full[0, 2:], full[1, 2:] = self.total, self.trend + i * self.total
        full[2:, 2:] = self.products[np.abs(i[:, None] - i)]
        later = _columns(np.r_[self.latest[1:], np.zeros(back)], self.t + 1, back)
        return np.triu(full) + np.triu(full, 1).T - later.T @ later


def _columns(values: np.ndarray, t: int, back: int) -> np.ndarray:
    """Columns (1, t, x[t], ..., x[t-back]) of the rows from ``t`` on; ``values`` starts ``back`` rows earlier."""
    lags = np.lib.stride_tricks.sliding_window_view(values, back + 1)[:, ::-1]
    return np.column_stack([np.ones(len(lags)), t + np.arange(len(lags)), lags])


class WindowSums:
    """Sums over the rows after ``start`` up to ``end``, from the running sums at two rows.

    ``early`` is the row by which every column holds a value of the window, or the
    window's last row if that comes first.
    """

    def __init__(self, start: int, early: RunningSums, end: RunningSums):
        back, first = len(end.products) - 1, early.latest[len(early.latest) - (early.t - start):]
        self.n, self.start, self.end = end.t - start, start, end
        self.later = end.moments() - early.moments()
        self.first = _columns(np.r_[np.zeros(back), first], start + 1, back)
        self.changed = []
        for d in range(MAX_D + 1):
            steps = np.diff(first, d)
            self.changed.append(bool(end.changes[d] > early.changes[d] or np.any(steps[1:] != steps[:-1])))

    def moments(self, back: int, d: int) -> np.ndarray:
        """Products of the columns (1, t, w[t], w[t-1], ...), where w is x differenced ``d`` times.

        They are summed over the rows whose values up to ``back`` rows earlier are in the
        window.  The trend is centred and scaled to keep the regressions well-conditioned.
        """
        rows = self.first[back:]
        sums = (self.later + rows.T @ rows)[:back + 3, :back + 3]
        basis = np.eye(back + 3)
        basis[1, :2] = -(self.start / self.n + 0.5), 1 / self.n
        for _ in range(d):
            basis = np.vstack([basis[:2], basis[2:-1] - basis[3:]])
        return basis @ sums @ basis.T


def regress(moments: np.ndarray, y: int, xs: list[int]) -> tuple[np.ndarray, float, bool]:
    """Regress variable ``y`` on ``xs``: coefficients, squared error, and whether they are unique."""
    scale = np.sqrt(np.maximum(np.diag(moments)[xs], 0.0))  # rounding leaves a column of zeros just below 0
    scale[scale == 0] = 1.0
    a = moments[np.ix_(xs, xs)] / np.outer(scale, scale)
    b = moments[xs, y] / scale
    coefs, _, rank, _ = np.linalg.lstsq(a, b, rcond=1e-12)
    return coefs / scale, max(moments[y, y] - b @ coefs, 0.0), rank == len(xs)


def unit_root(moments: np.ndarray, lags: int) -> bool | None:
    """Augmented Dickey-Fuller test at 5%: does the series keep a unit root?

    The variables are a constant, a trend, the value and its ``lags + 1`` predecessors.
    Returns None when the regression has too few rows or dependent columns.
    """
    rows, columns = moments[0, 0], 3 + lags
    if not rows > columns + 1:
        return None
    size = len(moments)
    steps = np.eye(size)[2:-1] - np.eye(size)[3:]  # each value less the one before it
    basis = np.vstack([steps[0], np.eye(size)[[0, 1, 3]], steps[1:lags + 1]])
    tested = basis @ moments @ basis.T
    coefs, error, unique = regress(tested, 0, list(range(1, columns + 1)))
    if not unique or error <= 1e-12 * tested[0, 0]:
        return None
    variance = np.linalg.inv(tested[1:, 1:])[2, 2]
    if variance <= 0:
        return None
    spread = math.sqrt(error / (rows - columns) * variance)
    t_inf, b1, b2, b3 = ADF_CT_5PCT
    return bool(coefs[2] / spread >= t_inf + b1 / rows + b2 / rows ** 2 + b3 / rows ** 3)


def stable(coefs: np.ndarray, margin: float = 1e-6) -> bool:
    """True when 1 + sum(c_i z^i) has all roots outside the unit circle (Schur-Cohn)."""
    a = np.trim_zeros(np.asarray(coefs, dtype=float), "b")
    while len(a):
        k = a[-1]
        if abs(k) >= 1.0 - margin:
            return False
        a = (a[:-1] - k * a[-2::-1]) / (1.0 - k * k)
    return True


def candidates(moments: np.ndarray, d: int) -> list[dict]:
    """Every stationary and invertible ARMA(p, q), with a constant when ``d`` < 2.

    The variables are a constant, the value, its last ``MAX_P`` values and the last
    ``MAX_Q`` innovations; all candidates are fitted to the same rows.
    """
    rows, found = moments[0, 0], []
    constant = [0] if d < 2 else []
    for p in range(MAX_P + 1):
        for q in range(MAX_Q + 1):
            xs = constant + list(range(2, 2 + p)) + list(range(2 + MAX_P, 2 + MAX_P + q))
            if p + q and rows < len(xs) + 2:
                continue
            coefs, error, unique = regress(moments, 1, xs) if xs else (np.zeros(0), moments[1, 1], True)
            ar, ma = coefs[len(constant):len(constant) + p], coefs[len(constant) + p:]
            if p + q and not (unique and stable(-ar) and stable(ma)):
                continue
            sigma2 = error / rows
            aic = rows * (math.log(2 * math.pi * max(sigma2, 1e-300)) + 1) + 2 * (len(xs) + 1)
            found.append({"p": p, "q": q, "constant": coefs[0] if constant else 0.0, "ar": ar, "ma": ma,
                          "sigma2": sigma2, "aic": aic})
    return found


def integrated_ar(ar: np.ndarray, d: int) -> np.ndarray:
    """Coefficients phi* of y_t = sum phi*_i y_{t-i} + ... for phi(B)(1-B)^d."""
    poly = np.concatenate([[1.0], -np.asarray(ar, dtype=float)])
    for _ in range(d):
        poly = np.convolve(poly, [1.0, -1.0])
    return -poly[1:]


def fit(window: WindowSums, centre: float) -> dict:
    """The model with the lowest AIC for a window of values less ``centre``.

    The values are differenced until the unit-root test rejects a unit root or they are
    all equal.  A long autoregression then estimates the innovations, which are columns
    of every candidate's regression (Hannan and Rissanen, 1982).
    """
    if window.n < MIN_OBS:
        return {"status": "too_short"}
    for d in range(MAX_D + 1):
        lags = test_lags(window.n - d)
        moments = window.moments(lags + 1 + d, d)
        root = unit_root(moments, lags)
        # A straight line has no unique regression, yet needs the difference that makes it constant.
        if d == MAX_D or not window.changed[d] or not (not window.changed[d + 1] if root is None else root):
            break
    long, _, _ = regress(moments, 2, [0, *range(3, lags + 4)])
    moments = window.moments(lags + 1 + MAX_Q + d, d)
    basis = np.zeros((2 + MAX_P + MAX_Q, len(moments)))
    basis[0, 0] = 1
    basis[1:2 + MAX_P, 2:3 + MAX_P] = np.eye(1 + MAX_P)
    error = np.r_[1.0, -long[1:]]
    for i in range(1, MAX_Q + 1):
        basis[1 + MAX_P + i, 0], basis[1 + MAX_P + i, 2 + i:2 + i + len(error)] = -long[0], error
    fits = candidates(basis @ moments @ basis.T, d)
    best = min(fits, key=lambda found: found["aic"]) if window.changed[d] else fits[0]
    latest = np.diff(window.end.latest, d)
    residuals = np.convolve(latest, error, "valid")[-MAX_Q:] - long[0]
    order = best["p"] + d
    model = {"status": "ok", "d": d, "intercept": best["constant"] + (centre * (1 - best["ar"].sum()) if d == 0 else 0.0),
             "phi_star": integrated_ar(best["ar"], d), "last_values": window.end.latest[len(window.end.latest) - order:] + centre,
             "last_residuals": residuals[MAX_Q - best["q"]:], **{k: best[k] for k in ("p", "q", "ar", "ma", "sigma2", "aic")}}
    if not window.changed[0]:
        model |= {"status": "constant", "intercept": window.end.latest[-1] + centre, "sigma2": 0.0, "aic": None}
    return model
