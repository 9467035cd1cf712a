"""Forecasting jobs, each a function of ``(spark, tables_dir)``.

The training run stores the quarantine, the hourly observation table and the models of
each family under the session's shared folder.  The report, request and backtest jobs
read the stored models and never refit, unless the readings changed or none are stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.plans import forecast as fc
from stormline.plans import series as ser
from stormline.plans.observation_jobs import (
    READING_TABLES, hourly_observations, observations_plan, stored_observations,
)
from stormline.session import job_dir
from stormline.sources.runs import input_version, latest_run, publish
from stormline.sources.tables import read_table

# The forecast service's version and horizon tokens.
VERSION_FAMILY = {"v1": "arima", "v2": "additive"}
HORIZON_HOURS = {"24horas": 24, "48horas": 48, "72horas": 72, "24": 24, "48": 48, "72": 72}


def parse_request(version: str, horizon: str | int) -> tuple[str, int]:
    """Map a version and horizon to (family, hours), or raise ``ValueError``.

    Runs before any Spark job, as the service answers 400 before predicting.
    """
    if version not in VERSION_FAMILY:
        raise ValueError(f"unknown version {version!r}; expected 'v1' or 'v2'")
    key = str(horizon) if not isinstance(horizon, bool) else ""
    if key not in HORIZON_HOURS:
        raise ValueError(f"unknown horizon {horizon!r}; expected 24horas, 48horas or 72horas")
    return VERSION_FAMILY[version], HORIZON_HOURS[key]


def training_window_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ser.training_window(ser.observation_series(observations_plan(spark, tables_dir)))


def differencing_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.differencing_order(training_window_plan(spark, tables_dir))


def arima_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.arima_models(fc.fit_models(training_window_plan(spark, tables_dir), ("arima",)))


def additive_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.additive_models(fc.fit_models(training_window_plan(spark, tables_dir), ("additive",)))


def _trained(spark: SparkSession, tables_dir: str, families: tuple[str, ...], inputs: str) -> dict[str, DataFrame]:
    """Build the observation table, then fit and store the models of ``families``."""
    window = ser.training_window(ser.observation_series(hourly_observations(spark, tables_dir)))
    return {family: publish(fc.fit_models(window, (family,)), job_dir(spark, tables_dir, f"models/{family}"), inputs)
            for family in families}


def _stored(spark: SparkSession, tables_dir: str, families: tuple[str, ...], inputs: str) -> dict[str, DataFrame]:
    """The newest models of those ``families`` that were trained on the input version ``inputs``."""
    paths = {f: latest_run(spark, job_dir(spark, tables_dir, f"models/{f}"), inputs) for f in families}
    return {f: fc.load_models(spark, path) for f, path in paths.items() if path}


def forecast_training_run(spark: SparkSession, tables_dir: str,
                          families: tuple[str, ...] = fc.FAMILIES) -> DataFrame:
    """Readings to observations to models of ``families``, all stored.

    Returns a summary of all stored models of the present readings, those of a family
    that this run left alone included.
    """
    inputs = input_version(spark, tables_dir, READING_TABLES)
    _trained(spark, tables_dir, families, inputs)
    return reduce(DataFrame.unionByName, _stored(spark, tables_dir, fc.FAMILIES, inputs).values()).select(
        "station_id", "measure", "family", "status", "n_obs", "last_ts")


def stored_models(spark: SparkSession, tables_dir: str, family: str | None = None) -> DataFrame:
    """The stored models of one family or both, trained first unless they belong to the present readings."""
    inputs, wanted = input_version(spark, tables_dir, READING_TABLES), (family,) if family else fc.FAMILIES
    found = _stored(spark, tables_dir, wanted, inputs)
    missing = tuple(f for f in wanted if f not in found)
    if missing:
        found |= _trained(spark, tables_dir, missing, inputs)
    return reduce(DataFrame.unionByName, found.values())


def arima_forecast(spark: SparkSession, tables_dir: str, periods: int = 72) -> DataFrame:
    return fc.arima_forecast(stored_models(spark, tables_dir, "arima"), periods)


def additive_forecast(spark: SparkSession, tables_dir: str, periods: int = 72) -> DataFrame:
    return fc.additive_forecast(stored_models(spark, tables_dir, "additive"), periods)


def reloaded_model_forecast(spark: SparkSession, tables_dir: str, family: str = "arima",
                            periods: int = 72) -> DataFrame:
    """Forecasts from the stored model table of one family, refitting nothing."""
    return fc.forecast(stored_models(spark, tables_dir, family), family, periods)


def report_rows(models: DataFrame, family: str, hours: int, place: str = "station_id") -> DataFrame:
    """Temperature and humidity forecasts side by side per station (or other place) and step."""
    from stormline.functions.expressions import hour_label
    rows = fc.forecast(models, family, hours, [place, "measure"])
    temp = rows.filter(F.col("measure") == "temp").select(
        place, "step", "ts", F.col("yhat").alias("temp"))
    hum = rows.filter(F.col("measure") == "hum").select(
        place, "step", F.col("yhat").alias("hum"))
    out = temp.join(hum, [place, "step"])
    return out.select(place, "step", "ts", hour_label("ts").alias("hour"), "temp", "hum")


def forecast_report(spark: SparkSession, tables_dir: str, version: str = "v1",
                    horizon: str = "24horas") -> DataFrame:
    """Answer one version-and-horizon request for every station from the stored models."""
    family, hours = parse_request(version, horizon)
    return report_rows(stored_models(spark, tables_dir, family), family, hours)


def backtest_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of the stored models paired with the observations they were trained beside."""
    models = stored_models(spark, tables_dir)
    series = ser.observation_series(stored_observations(spark, tables_dir))
    return fc.backtest_pairs(models, series)


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_backtest(backtest_pairs(spark, tables_dir))


def family_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.family_comparison(forecast_backtest(spark, tables_dir))


def backtest_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.backtest_by_step(backtest_pairs(spark, tables_dir))


def recent_window_forecast(spark: SparkSession, tables_dir: str, periods: int = 72) -> DataFrame:
    """Both families fitted on each series' latest 1,000 hours, forecast past the data's end.

    The training-window jobs fit the earliest hours, as the service's models do;
    this is the operational variant that forecasts the hours right after the
    latest observation.  One row per (station, measure, family, step).
    """
    window = ser.latest_window(ser.observation_series(observations_plan(spark, tables_dir)))
    models = fc.fit_models(window)
    parts = [fc.forecast(models, family, periods).withColumn("family", F.lit(family))
             for family in fc.FAMILIES]
    out = parts[0].unionByName(parts[1])
    return out.select("station_id", "measure", "family", "step", "ts", "yhat", "lower", "upper")


def station_forecast_error_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest error per station, measure and family beside the station's location.

    Station names are trimmed and title-cased, since the registry spells them
    inconsistently; stations without a backtest give no rows.
    """
    from stormline.functions.expressions import strip_ws
    stations = read_table(spark, tables_dir, "weather_stations",
                          ["station_id", "station_code", "name", "latitude", "longitude",
                           "elevation_m"])
    named = stations.select("station_id", "station_code",
                            F.initcap(strip_ws("name")).alias("name"),
                            "latitude", "longitude", "elevation_m")
    errors = forecast_backtest(spark, tables_dir)
    return errors.join(named, "station_id").select(
        "station_id", "station_code", "name", "latitude", "longitude", "elevation_m",
        "measure", "family", "n_compared", "mae", "rmse", "coverage")
