"""Stored results: readable while newer ones are written, and renewed when their input changes."""

from __future__ import annotations

import shutil

from stormline.plans import forecast_jobs, observation_jobs
from stormline.sources import runs
from tests.conftest import tables


def test_results_survive_later_runs(spark, tmp_path):
    folder = str(tmp_path / "job")
    assert runs.latest_run(spark, folder) is None
    first = runs.publish(spark.range(5), folder, "a")
    runs.publish(spark.range(7), folder, "b")
    assert first.count() == 5
    assert [spark.read.parquet(runs.latest_run(spark, folder, v)).count() for v in ("a", "b", None)] == [5, 7, 7]
    assert runs.latest_run(spark, folder, "c") is None


def test_interrupted_runs_are_never_read(spark, tmp_path):
    folder = str(tmp_path / "job")
    spark.range(3).write.parquet(runs.new_run(folder))  # stopped before it was recorded
    assert runs.latest_run(spark, folder) is None
    runs.publish(spark.range(5), folder)
    spark.range(3).write.parquet(runs.new_run(folder))
    assert spark.read.parquet(runs.latest_run(spark, folder)).count() == 5


def test_models_follow_the_readings(spark, tmp_path, monkeypatch):
    for name in observation_jobs.READING_TABLES:
        shutil.copyfile(f"{tables('sf0.001')}/{name}.parquet", tmp_path / f"{name}.parquet")
    d = str(tmp_path)
    models = forecast_jobs.stored_models(spark, d, "arima")
    before = models.count()
    monkeypatch.setattr(forecast_jobs, "hourly_observations", None)  # stored models are not trained again
    assert forecast_jobs.stored_models(spark, d, "arima").count() == before
    monkeypatch.undo()
    readings = spark.read.parquet(f"{tables('sf0.001')}/temperature_readings.parquet")
    stations = [r[0] for r in readings.select("station_id").dropna().distinct().orderBy("station_id").limit(2).collect()]
    readings.where(readings.station_id.isin(stations)).toPandas().to_parquet(
        f"{d}/temperature_readings.parquet", coerce_timestamps="us")
    after = {r.station_id for r in forecast_jobs.stored_models(spark, d, "arima").collect()}
    assert after <= set(stations) and models.count() == before
