"""Forecast jobs over stations whose sensor reports one value only."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest

from stormline.plans import forecast_jobs

START, HOURS = dt.datetime(2024, 1, 1), 1500
#: The means of 270.01 and 270.02 over many hours differ from them by rounding.
STUCK = {1: 270.01, 2: 270.02}


@pytest.fixture(scope="module")
def stuck(tmp_path_factory):
    """Made-up readings of two stations with a stuck thermometer and one that works."""
    folder = tmp_path_factory.mktemp("stuck")
    hours = [START + dt.timedelta(hours=i) for i in range(HOURS)]
    day = [math.sin(i * math.pi / 12) + (i * i % 7) / 10 for i in range(HOURS)]
    for table, first, values in (("temperature_readings", 0, {**STUCK, 3: None}), ("humidity_readings", 10 ** 6, dict.fromkeys((1, 2, 3)))):
        frames = [pd.DataFrame({"reading_id": range(first + s * HOURS, first + (s + 1) * HOURS), "station_id": s, "observed_at": hours,
                                "value": [v if v else 50 + s + x for x in day], "received_at": hours, "batch": "made up"})
                  for s, v in values.items()]
        pd.concat(frames).to_parquet(folder / f"{table}.parquet", coerce_timestamps="us")
    pd.DataFrame({"station_id": [1, 2, 3], "station_code": ["A", "B", "C"], "name": ["a", "b", "c"], "latitude": 1.0, "longitude": 2.0,
                  "elevation_m": 3.0}).to_parquet(folder / "weather_stations.parquet")
    pd.DataFrame({"request_id": [1, 2, 3], "station_id": [1, 2, 3], "api_version": "v1", "horizon": "24horas",
                  "requested_at": hours[-3:]}).to_parquet(folder / "forecast_requests.parquet", coerce_timestamps="us")
    return str(folder)


def test_models_of_stuck_sensors_are_constant(spark, stuck):
    status = {(r.station_id, r.measure): r.status for r in forecast_jobs.arima_models(spark, stuck).collect()}
    assert status == {(s, m): "constant" if s in STUCK and m == "temp" else "ok" for s in (1, 2, 3) for m in ("temp", "hum")}
