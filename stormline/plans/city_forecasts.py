"""Forecasts for the cities of the two hourly exports, from export to forecast in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.operators.series import series_head, to_series
from stormline.plans import forecast as fc
from stormline.plans.forecast_jobs import VERSION_FAMILY, report_rows
from stormline.plans.series import TRAINING_ROWS
from stormline.plans.wide import wide_observations_job
from stormline.session import job_dir
from stormline.sources.runs import publish

KEYS = ["entity", "measure"]


def city_forecast_run(spark: SparkSession, tables_dir: str, horizon: int = 72) -> DataFrame:
    """Temperature and humidity of every city for the hours after its training window.

    Writes the observation table, fits both model families on each city's first
    ``TRAINING_ROWS`` hours, stores the models and forecasts from the stored ones.
    """
    if horizon not in (24, 48, 72):
        raise ValueError(f"horizon must be 24, 48 or 72, got {horizon}")
    series = to_series(wide_observations_job(spark, tables_dir), ["entity"], "ts", ["temp", "hum"])
    models = publish(fc.fit_models(series_head(series, KEYS, "ts", TRAINING_ROWS), keys=KEYS),
                     job_dir(spark, tables_dir, "city_models"))
    reports = [report_rows(models, family, horizon, "entity").withColumn("version", F.lit(version))
               for version, family in VERSION_FAMILY.items()]
    return reports[0].unionByName(reports[1]).select("entity", "version", "step", "ts", "hour", "temp", "hum")
