from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from stormline.models import arima
from stormline.plans import forecast as fc

START = dt.datetime(2024, 1, 1)


def _series(spark, found: dict[int, dict[int, float]]):
    """Series of temperatures from {station: {hour: value}}."""
    return spark.createDataFrame([(station, "temp", START + dt.timedelta(hours=hour), float(y))
                                  for station, values in found.items() for hour, y in values.items()],
                                 "station_id long, measure string, ts timestamp_ntz, y double")


def _ends(x: np.ndarray, t: int, back: int) -> arima.RunningSums:
    past = np.r_[np.zeros(back), x[:t]]
    seen = [past[back - k:len(past) - k] for k in range(back + 1)]
    changes = [np.sum(np.diff(x[:t], d)[1:] != np.diff(x[:t], d)[:-1]) for d in range(3)]
    return arima.RunningSums(t, np.array([x[:t] @ s for s in seen]), x[:t].sum(), x[:t] @ np.arange(1, t + 1),
                             np.array(changes), past[-back - 1:])


@pytest.mark.parametrize("start,n", [(0, 300), (40, 200), (0, 11), (7, 15)])
@pytest.mark.parametrize("d", [0, 1, 2])
def test_sums_over_a_window_equal_its_rows(start, n, d):
    x = np.random.default_rng(n).normal(size=400).cumsum()
    window = arima.WindowSums(start, _ends(x, start + min(12, n), 12), _ends(x, start + n, 12))
    w = np.diff(x[start:start + n], d)
    for back in (4 + d, 8):
        rows = np.arange(back - d, len(w))
        columns = np.column_stack([np.ones(len(rows)), (rows + d + 1) / n - 0.5, *[w[rows - i] for i in range(back - d + 1)]])
        assert np.allclose(window.moments(back, d), columns.T @ columns, atol=1e-7)


def test_lags_at_exact_cubes():
    # A series of n values has the cube root of n - 1 lagged differences in its unit-root test.
    assert [arima.test_lags(root ** 3 + more) for root in range(2, 12) for more in (0, 1)] == [
        lags for root in range(2, 12) for lags in (root - 1, root)]


def test_a_window_has_the_model_of_its_rows_alone(spark):
    rng = np.random.default_rng(5)
    wave = 280 + 5 * np.sin(np.arange(700) / 4) + rng.normal(size=700)
    flat = np.r_[wave[:90], np.full(300, 281.3), wave[390:450]]
    found = _series(spark, {1: dict(enumerate(wave)), 2: dict(enumerate(flat))})
    models = {(r.station_id, r.window, r.family): r for r in fc.fit_models(found, length=200, stride=100).collect()}
    assert sorted(models) == [(s, w, f) for s, n in ((1, 5), (2, 3)) for w in range(n) for f in ("additive", "arima")]
    for (station, window, family), model in models.items():
        ys = (wave if station == 1 else flat)[100 * window:100 * window + 200]
        alone = fc.fit_models(_series(spark, {0: dict(enumerate(ys, 100 * window))}), (family,), length=200).first()
        assert (alone.status, alone.n_obs, alone.last_ts, alone.p, alone.d, alone.q) == (
            model.status, model.n_obs, model.last_ts, model.p, model.d, model.q)
        for name in ("intercept", "sigma2", "offset"):
            assert alone[name] is None or math.isclose(alone[name], model[name], rel_tol=1e-5, abs_tol=1e-6)
    assert models[2, 1, "arima"].status == "constant" and models[2, 1, "arima"].intercept == 281.3
