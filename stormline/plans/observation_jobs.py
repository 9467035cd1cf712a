"""Jobs over the raw readings tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds ``temperature_readings``, ``humidity_readings`` and
``weather_stations`` as Parquet.  Jobs that write tables put them under the
session's shared folder (see :mod:`stormline.session`), each run in a folder of its
own (see :mod:`stormline.sources.runs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.plans import readings, series
from stormline.session import job_dir
from stormline.sources.runs import input_version, latest_run, publish

READING_TABLES = ["temperature_readings", "humidity_readings", "weather_stations"]


def reading_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid readings with the first reason they fail, written to a quarantine table."""
    checked = readings.checked_readings(spark, tables_dir)
    return publish(readings.quarantined_readings(checked), job_dir(spark, tables_dir, "reading_quarantine"))


def hourly_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperature and humidity per station, stored beside the quarantine of invalid readings."""
    inputs = input_version(spark, tables_dir, READING_TABLES)
    checked = readings.checked_readings(spark, tables_dir)
    publish(readings.quarantined_readings(checked), job_dir(spark, tables_dir, "reading_quarantine"), inputs)
    return publish(readings.hourly_observations(checked), job_dir(spark, tables_dir, "hourly_observations"), inputs)


def stored_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly observation table of the present readings, built first if there is none."""
    path = latest_run(spark, job_dir(spark, tables_dir, "hourly_observations"),
                      input_version(spark, tables_dir, READING_TABLES))
    return spark.read.parquet(path) if path else hourly_observations(spark, tables_dir)


def observations_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly observation table as a lazy plan (nothing written)."""
    return readings.hourly_observations(readings.checked_readings(spark, tables_dir))


def station_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.station_completeness(readings.checked_readings(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.series_gaps(readings.checked_readings(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.ingest_audit(readings.checked_readings(spark, tables_dir))


def station_positional_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.station_positional_pairs(readings.checked_readings(spark, tables_dir))


def observation_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.observation_series(observations_plan(spark, tables_dir))


def training_window(spark: SparkSession, tables_dir: str, n: int = series.TRAINING_ROWS) -> DataFrame:
    return series.training_window(observation_series(spark, tables_dir), n)


def latest_window(spark: SparkSession, tables_dir: str, n: int = series.TRAINING_ROWS) -> DataFrame:
    return series.latest_window(observation_series(spark, tables_dir), n)


def future_hours(spark: SparkSession, tables_dir: str, periods: int = 24) -> DataFrame:
    return series.future_hours(training_window(spark, tables_dir), periods)


def station_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily cycle: mean temperature and humidity per hour of day over the whole record."""
    return observations_plan(spark, tables_dir).groupBy("station_id", F.hour("ts").alias("hour_of_day")).agg(
        F.avg("temp").alias("mean_temp"), F.avg("hum").alias("mean_hum"), F.count(F.lit(1)).alias("n_hours"))
