"""The forecast service's request log: validation and hour labels.

The service accepts exactly ``v1`` (ARIMA) or ``v2`` (trend plus seasonality)
and a horizon token ``24horas``, ``48horas`` or ``72horas``; matching is exact,
as in its routes.  Replies label step 1 with the hour the request was made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.expressions import hour_label
from stormline.operators.series import hour_spine
from stormline.session import job_dir
from stormline.sources.runs import publish
from stormline.sources.tables import read_table

# The service's accepted tokens, as its routes spell them.
VERSIONS = {"v1": "arima", "v2": "additive"}
HORIZONS = {"24horas": 24, "48horas": 48, "72horas": 72}

REQUEST_COLUMNS = ["request_id", "station_id", "api_version", "horizon", "requested_at"]


def validate_requests(requests: DataFrame, stations: DataFrame,
                      deduplicate: bool = True) -> DataFrame:
    """One row per distinct request with ``accepted``, ``reason``, ``hours`` and ``family``.

    Retries are copies of a request; pass ``deduplicate=False`` when the input
    already holds one row per request_id.
    """
    distinct = requests.select(*REQUEST_COLUMNS)
    if deduplicate:
        distinct = distinct.dropDuplicates(["request_id"])
    known = stations.select("station_id", F.lit(True).alias("_known")).dropDuplicates(["station_id"])
    joined = distinct.join(known, "station_id", "left")
    version = F.col("api_version")
    horizon = F.col("horizon")
    version_ok = version.isin(*VERSIONS)
    horizon_ok = horizon.isin(*HORIZONS)
    reason = (F.when(~version_ok | version.isNull(), "bad_version")
              .when(~horizon_ok | horizon.isNull(), "bad_horizon")
              .when(F.col("_known").isNull(), "unknown_station"))
    hours = F.when(horizon_ok, F.regexp_extract(horizon, r"^([0-9]+)", 1).cast("int"))
    family = F.when(version == "v1", "arima").when(version == "v2", "additive")
    return joined.select(*REQUEST_COLUMNS, reason.isNull().alias("accepted"), reason.alias("reason"),
                         hours.alias("hours"), family.alias("family"))


def request_hour_labels(validated: DataFrame) -> DataFrame:
    """Hours of each accepted request's reply, step 1 being the request's own hour."""
    accepted = validated.filter(F.col("accepted")).select("request_id", "requested_at", "hours")
    spine = hour_spine(accepted, "requested_at", "hours")
    return spine.select("request_id", "step", "ts", hour_label("ts").alias("hour"))


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_requests", REQUEST_COLUMNS)


def request_validation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated requests; rejected ones are written with their reason."""
    stations = read_table(spark, tables_dir, "weather_stations", ["station_id"])
    validated = validate_requests(load_requests(spark, tables_dir), stations)
    publish(validated.filter(~F.col("accepted")), job_dir(spark, tables_dir, "rejected_requests"))
    return validated


def request_hour_labels_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    stations = read_table(spark, tables_dir, "weather_stations", ["station_id"])
    return request_hour_labels(validate_requests(load_requests(spark, tables_dir), stations))
