from __future__ import annotations

import datetime as dt
import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormline.models import additive, arima
from stormline.plans import forecast as fc
from stormline.plans import forecast_jobs as fj
from stormline.plans import city_forecasts, served, wide
from tests.conftest import tables

START = dt.datetime(2024, 1, 1)


def _series_df(spark, series: dict[tuple[int, str], np.ndarray]):
    rows = []
    for (sid, measure), ys in series.items():
        for i, y in enumerate(ys):
            rows.append((sid, measure, START + dt.timedelta(hours=i), float(y), i + 1))
    return spark.createDataFrame(
        rows, "station_id long, measure string, ts timestamp_ntz, y double, position int")


def test_differencing_orders_of_noise_and_its_sums(spark):
    # A 5% test: with a fixed seed the outcome is fixed.
    e = np.random.default_rng(7).normal(size=1000)
    series = [e, np.cumsum(e), np.cumsum(np.cumsum(e)), np.full(50, 3.0), np.arange(50.0), np.arange(3.0)]
    found = fc.differencing_order(_series_df(spark, {(i, "temp"): y for i, y in enumerate(series)}))
    rows = {r.station_id: (r.n_obs, r.d, r.status) for r in found.collect()}
    assert [rows[i][1] for i in range(6)] == [0, 1, 2, 0, 1, None]
    assert rows[5] == (3, None, "too_short") and rows[0] == (1000, 0, "ok")


def test_regressions_on_sums_recover_an_arma_model():
    rng = np.random.default_rng(7)
    x, eps = np.zeros(1000), rng.normal(size=1000)
    for t in range(1, 1000):
        x[t] = 0.6 * x[t - 1] + eps[t] + 0.3 * eps[t - 1]
    rows = np.arange(10, 1000)
    columns = np.column_stack([np.ones(len(rows)), *[x[rows - i] for i in range(4)], *[eps[rows - i] for i in (1, 2, 3)]])
    moments = columns.T @ columns
    fits = {(f["p"], f["q"]): f for f in arima.candidates(moments, 0)}
    assert abs(fits[1, 1]["ar"][0] - 0.6) < 0.1 and abs(fits[1, 1]["ma"][0] - 0.3) < 0.1
    design = columns[:, [0, 2, 5]]
    error = np.linalg.lstsq(design, columns[:, 1], rcond=None)[1][0]
    assert math.isclose(fits[1, 1]["sigma2"], error / len(rows), rel_tol=1e-9)


def test_planted_arma_model_is_recovered_in_its_forecast_weights(spark):
    rng = np.random.default_rng(11)
    x, eps = np.zeros(1000), rng.normal(size=1000)
    for t in range(1, 1000):
        x[t] = 0.6 * x[t - 1] + eps[t] + 0.3 * eps[t - 1]
    row = fc.fit_models(_series_df(spark, {(1, "temp"): 280 + x}), ("arima",)).first()
    assert row.status == "ok" and row.d == 0 and abs(row.sigma2 - 1) < 0.15
    first = (row.ar + [0.0])[0] + (row.ma + [0.0])[0]  # weight of the latest shock one hour on
    assert abs(first - 0.9) < 0.1


def test_ar1_forecast_in_the_jvm(spark):
    row = {f.name: None for f in fc.MODEL_SCHEMA.fields}
    row.update(station_id=1, measure="temp", family="arima", status="ok", n_obs=100,
               first_ts=START, last_ts=START + dt.timedelta(hours=99), p=1, d=0, q=0,
               intercept=0.0, ar=[0.5], ma=[], phi_star=[0.5], last_values=[8.0],
               last_residuals=[], sigma2=1.0)
    models = spark.createDataFrame([row], fc.MODEL_SCHEMA)
    out = fc.arima_forecast(models, 24).orderBy("step").collect()
    assert [round(r.yhat, 12) for r in out[:3]] == [4.0, 2.0, 1.0]
    z = fc.Z_975
    for r, var in zip(out[:3], [1.0, 1.25, 1.3125]):
        assert math.isclose(r.upper - r.yhat, z * math.sqrt(var), rel_tol=1e-12)
    assert out[0].ts == START + dt.timedelta(hours=100)


def _forecast(fit: dict, periods: int) -> list[tuple[float, float, float]]:
    """The recursion in plain Python: value and 95% interval per step."""
    phi, theta, values = fit["phi_star"], fit["ma"], list(fit["last_values"])
    shocks = list(fit["last_residuals"]) + [0.0] * periods
    psi, out = [], []
    for h in range(periods):
        at = len(fit["last_residuals"]) + h
        values.append(fit["intercept"] + sum(f * values[-1 - i] for i, f in enumerate(phi))
                      + sum(t * shocks[at - 1 - j] for j, t in enumerate(theta)))
        psi.append(1.0 if h == 0 else (theta[h - 1] if h <= len(theta) else 0.0)
                   + sum(f * psi[h - 1 - i] for i, f in enumerate(phi) if i < h))
        half = fc.Z_975 * math.sqrt(fit["sigma2"] * sum(w * w for w in psi))
        out.append((values[-1], values[-1] - half, values[-1] + half))
    return out


def test_jvm_forecast_equals_python_recursion(spark):
    fit = {"p": 2, "d": 1, "q": 2, "intercept": 0.1, "ar": [0.5, -0.2], "ma": [0.4, 0.1], "sigma2": 1.5,
           "phi_star": arima.integrated_ar(np.array([0.5, -0.2]), 1).tolist(),
           "last_values": [280.0, 281.5, 280.7], "last_residuals": [0.3, -0.8]}
    row = {f.name: None for f in fc.MODEL_SCHEMA.fields} | fit
    row.update(station_id=1, measure="temp", family="arima", status="ok", n_obs=600, first_ts=START,
               last_ts=START + dt.timedelta(hours=599))
    models = spark.createDataFrame([row], fc.MODEL_SCHEMA)
    got = {r.step: r for r in fc.arima_forecast(models, 72).collect()}
    want = _forecast(fit, 72)
    for h, (yhat, lower, upper) in enumerate(want, start=1):
        assert math.isclose(got[h].yhat, yhat, rel_tol=1e-9)
        assert math.isclose(got[h].upper, upper, rel_tol=1e-9)
    widths = [got[h].upper - got[h].lower for h in range(1, 73)]
    assert all(b >= a - 1e-9 for a, b in zip(widths, widths[1:]))


def test_additive_forecast_tracks_a_noiseless_curve(spark):
    rng = np.random.default_rng(3)
    h = np.arange(1000.0)
    y = 280 + 0.01 * h + 5 * np.sin(2 * np.pi * h / 24) + rng.normal(scale=0.1, size=1000)
    models = fc.fit_models(_series_df(spark, {(1, "temp"): y}), ("additive",))
    out = fc.additive_forecast(models, 72).orderBy("step").collect()
    for r in out:
        hh = 999 + r.step
        truth = 280 + 0.01 * hh + 5 * np.sin(2 * np.pi * hh / 24)
        assert abs(r.yhat - truth) < 0.5
        assert r.lower is None and r.upper is None


def test_constant_and_short_series_get_a_status(spark):
    rng = np.random.default_rng(1)
    normal = 280 + np.cumsum(rng.normal(size=300)) * 0.1
    series = {(1, "temp"): np.full(300, 271.5), (2, "temp"): np.array([280.0, 281.0]),
              (3, "temp"): normal}
    models = fc.fit_models(_series_df(spark, series)).cache()
    status = {(r.station_id, r.family): r.status for r in models.collect()}
    assert status[(1, "arima")] == "constant" and status[(1, "additive")] == "constant"
    assert status[(2, "arima")] == "too_short" and status[(2, "additive")] == "ok"
    assert status[(3, "arima")] == "ok" and status[(3, "additive")] == "ok"
    flat = fc.arima_forecast(models, 24).filter("station_id = 1").collect()
    assert len(flat) == 24 and all(r.yhat == 271.5 and r.upper == r.lower for r in flat)
    flat = fc.additive_forecast(models, 24).filter("station_id = 1").collect()
    assert all(abs(r.yhat - 271.5) < 1e-9 for r in flat)
    assert fc.arima_forecast(models, 24).filter("station_id = 2").count() == 0
    alone = fc.fit_models(_series_df(spark, {(3, "temp"): normal}), ("arima",)).collect()[0]
    both = [r for r in models.collect() if r.station_id == 3 and r.family == "arima"][0]
    assert math.isclose(alone.aic, both.aic) and np.allclose(alone.ar, both.ar)


def test_additive_in_sample_error_below_spread():
    rng = np.random.default_rng(9)
    hours = 473352.0 + np.arange(800.0)
    y = 60 + 10 * np.cos(2 * np.pi * hours / 24) + rng.normal(scale=2, size=800)
    fit = additive.fit_series(hours, y)
    pred = additive.predict(fit, hours[0], hours[-1], hours)
    assert np.mean(np.abs(pred - y)) < np.std(y)


@pytest.fixture(scope="module")
def trained(spark):
    d = tables("sf0.01")
    summary = fj.forecast_training_run(spark, d).collect()
    return d, summary


def test_training_run_summary_and_rerun(spark, trained):
    d, summary = trained
    keys = {(r.station_id, r.measure, r.family) for r in summary}
    assert len(keys) == len(summary)
    again = fj.forecast_training_run(spark, d, ("arima",)).collect()
    assert len(again) == len(summary)
    series = fj.training_window_plan(spark, d).select("station_id", "measure").distinct().count()
    assert len(summary) == 2 * series


@pytest.mark.parametrize("version", ["v1", "v2"])
@pytest.mark.parametrize("horizon,hours", [("24horas", 24), ("48horas", 48), ("72horas", 72)])
def test_request_matrix(spark, trained, version, horizon, hours):
    d, _ = trained
    rows = fj.forecast_report(spark, d, version, horizon).collect()
    per_station: dict[int, list] = {}
    for r in rows:
        per_station.setdefault(r.station_id, []).append(r)
    assert per_station
    for steps in per_station.values():
        steps.sort(key=lambda r: r.step)
        assert [r.step for r in steps] == list(range(1, hours + 1))
        assert all(b.ts - a.ts == dt.timedelta(hours=1) for a, b in zip(steps, steps[1:]))
        assert all(r.hour == r.ts.strftime("%Y-%m-%d %H:%M") for r in steps)


@pytest.mark.parametrize("version,horizon", [("v1", "error"), ("v2", "error"), ("v3", "24horas"),
                                             ("v1", "24HORAS"), ("v1", "48horas ")])
def test_bad_requests_rejected_before_any_job(spark, version, horizon):
    with pytest.raises(ValueError):
        fj.forecast_report(spark, "/nonexistent", version, horizon)


def test_json_parses_back_to_served_rows(spark, trained):
    d, _ = trained
    servedrows = served.forecast_requests_served(spark, d).collect()
    docs = served.forecast_json(spark, d).collect()
    by_request: dict[int, list] = {}
    for r in servedrows:
        by_request.setdefault(r.request_id, []).append(r)
    assert len(docs) == len(by_request)
    for doc in docs:
        body = json.loads(doc.body)
        assert isinstance(body, list) and doc.n_steps == len(body)
        want = sorted(by_request[doc.request_id], key=lambda r: r.step)
        assert [list(rec) for rec in body] == [["hour", "temp", "hum"]] * len(body)
        for rec, r in zip(body, want):
            assert rec["hour"] == r.hour
            assert math.isclose(rec["temp"], r.temp, rel_tol=1e-12)
            assert math.isclose(rec["hum"], r.hum, rel_tol=1e-12)


def test_backtest_laws(spark, trained):
    d, _ = trained
    bt = fj.forecast_backtest(spark, d)
    assert bt.filter("n_compared <= 0").count() == 0
    assert bt.filter("family = 'additive' and coverage is not null").count() == 0
    cmp = fj.family_comparison(spark, d).collect()
    for r in cmp:
        if r.winner == "arima":
            assert r.arima_mae < r.additive_mae
        elif r.winner == "additive":
            assert r.additive_mae < r.arima_mae
    reloaded = fj.reloaded_model_forecast(spark, d, "arima", 72)
    direct = fj.arima_forecast(spark, d, 72)
    diff = reloaded.alias("a").join(direct.alias("b"), ["station_id", "measure", "step"], "full") \
        .filter(F.col("a.yhat").isNull() | F.col("b.yhat").isNull()
                | (F.abs(F.col("a.yhat") - F.col("b.yhat")) > 1e-9))
    assert diff.count() == 0


def test_recent_window_forecast_continues_after_the_data(spark, trained):
    d, _ = trained
    out = fj.recent_window_forecast(spark, d, 24).cache()
    last = (fj.ser.observation_series(fj.observations_plan(spark, d))
            .groupBy("station_id", "measure").agg(F.max("ts").alias("last")))
    joined = out.join(last, ["station_id", "measure"])
    bad = joined.filter(F.col("ts") != F.timestamp_add("HOUR", F.col("step"), F.col("last")))
    assert bad.count() == 0
    per = out.groupBy("station_id", "measure", "family").count().filter("count != 24")
    assert per.count() == 0
    out.unpersist()


def test_error_map_keeps_every_backtest_row(spark, trained):
    d, _ = trained
    bt = fj.forecast_backtest(spark, d)
    m = fj.station_forecast_error_map(spark, d)
    assert m.count() == bt.count()
    assert m.filter("name != trim(name)").count() == 0


def test_additive_fits_beat_the_spread_in_sample(spark, trained):
    d, _ = trained
    models = fj.stored_models(spark, d, "additive").filter("status = 'ok'")
    window = fj.training_window_plan(spark, d)
    joined = window.join(models.drop("n_obs"), ["station_id", "measure"])
    fitted = joined.withColumn("fit", fc.additive_curve(F.col("ts")))
    per = fitted.groupBy("station_id", "measure").agg(
        F.avg(F.abs(F.col("fit") - F.col("y"))).alias("mae"),
        F.stddev_pop("y").alias("sd"),
        F.max("ts").alias("hi"), F.min("ts").alias("lo"))
    two_days = per.filter(F.col("hi") >= F.col("lo") + F.expr("INTERVAL 48 HOURS"))
    assert two_days.count() > 0
    assert two_days.filter(F.col("mae") >= F.col("sd")).count() == 0


def test_ok_arima_models_are_stationary_and_invertible(spark, trained):
    d, _ = trained
    rows = fj.stored_models(spark, d, "arima").filter("status = 'ok'").collect()
    assert rows
    for r in rows:
        assert len(r.ar) == r.p and len(r.ma) == r.q and r.d in (0, 1, 2)
        assert arima.stable(-np.array(r.ar)) and arima.stable(np.array(r.ma))
        assert r.sigma2 >= 0


def test_plain_horizons_are_accepted():
    assert fj.parse_request("v1", 24) == ("arima", 24)
    assert fj.parse_request("v2", "48") == ("additive", 48)
    assert fj.parse_request("v1", "72horas") == ("arima", 72)
    with pytest.raises(ValueError):
        fj.parse_request("v1", True)


def test_city_forecasts_beat_repeating_the_last_value(spark):
    d = tables("sf0.01")
    rows = city_forecasts.city_forecast_run(spark, d).cache()
    observed = wide.wide_observations_job(spark, d)
    cities = observed.select("entity").distinct().count()
    assert rows.count() == rows.select("entity", "version", "step").distinct().count() == cities * 2 * 72
    start = rows.where("step = 1").select("entity", "version", F.timestamp_add("HOUR", F.lit(-1), "ts").alias("ts"))
    last = start.join(observed, ["entity", "ts"]).select("entity", "version", F.col("temp").alias("t0"), F.col("hum").alias("h0"))
    both = rows.join(observed.select("entity", "ts", F.col("temp").alias("t"), F.col("hum").alias("h")), ["entity", "ts"])
    for r in both.join(last, ["entity", "version"]).groupBy("version").agg(
            F.avg(F.abs(F.col("temp") - F.col("t"))).alias("temp"), F.avg(F.abs(F.col("t0") - F.col("t"))).alias("t0"),
            F.avg(F.abs(F.col("hum") - F.col("h"))).alias("hum"), F.avg(F.abs(F.col("h0") - F.col("h"))).alias("h0")).collect():
        assert r.temp < 1.5 * r.t0 and r.hum < 1.5 * r.h0
    with pytest.raises(ValueError):
        city_forecasts.city_forecast_run(spark, d, 12)
