"""Serving the request log from stored models, and rendering JSON replies.

Every accepted request gets its station's forecast rows for its family and
horizon, labelled from the hour it was made as the service labels replies.
Forecasts are computed once per (station, family) for the longest horizon and
joined to the requests, so a station asked for many times costs one forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.expressions import add_hours, hour_floor, hour_label
from stormline.plans import forecast_jobs as fj
from stormline.plans.forecast import FAMILIES
from stormline.plans.requests import load_requests, validate_requests
from stormline.session import job_dir
from stormline.sources.runs import publish
from stormline.sources.tables import read_table

LONGEST_HORIZON = 72


def family_reports(models: DataFrame) -> DataFrame:
    """Report rows for every station, both families, steps 1..72, with a family column."""
    parts = [fj.report_rows(models, family, LONGEST_HORIZON).withColumn("family", F.lit(family))
             for family in FAMILIES]
    return parts[0].unionByName(parts[1]).select("station_id", "family", "step", "temp", "hum")


def serve_requests(validated: DataFrame, reports: DataFrame) -> DataFrame:
    """Forecast rows of every accepted request that has both measures' forecasts."""
    accepted = validated.filter(F.col("accepted")).select(
        "request_id", "station_id", "family", "hours", "requested_at")
    joined = accepted.join(reports, ["station_id", "family"]).filter(F.col("step") <= F.col("hours"))
    ts = add_hours(hour_floor("requested_at"), F.col("step") - 1)
    return joined.select("request_id", "station_id", "step", hour_label(ts).alias("hour"),
                         "temp", "hum")


def unserved_requests(validated: DataFrame, models: DataFrame) -> DataFrame:
    """Accepted requests whose station lacks a usable model of a measure in the requested family."""
    accepted = validated.filter(F.col("accepted"))
    available = (models.where(F.col("status").isin("ok", "constant")).groupBy("station_id", "family")
                 .agg(F.count_distinct("measure").alias("_measures")).where("_measures = 2").drop("_measures"))
    return accepted.join(available, ["station_id", "family"], "left_anti")


def render_json(served: DataFrame) -> DataFrame:
    """One JSON array per request: ``{"hour", "temp", "hum"}`` records in step order.

    A request has at most 72 records, so collecting them per request is bounded.
    Null values are written as ``null`` rather than omitted.
    """
    records = served.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("step", "hour", "temp", "hum"))).alias("_r"))
    body = F.to_json(F.transform("_r", lambda r: F.struct(r["hour"].alias("hour"),
                                                          r["temp"].alias("temp"),
                                                          r["hum"].alias("hum"))),
                     {"ignoreNullFields": "false"})
    return records.select("request_id", F.size("_r").cast("int").alias("n_steps"), body.alias("body"))


def forecast_requests_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serve the whole request log; accepted requests that cannot be served are written aside."""
    stations = read_table(spark, tables_dir, "weather_stations", ["station_id"])
    validated = validate_requests(load_requests(spark, tables_dir), stations)
    models = fj.stored_models(spark, tables_dir)
    publish(unserved_requests(validated, models), job_dir(spark, tables_dir, "unserved_requests"))
    return publish(serve_requests(validated, family_reports(models)), job_dir(spark, tables_dir, "served_requests"))


def forecast_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_json(forecast_requests_served(spark, tables_dir))
