"""Stations' own daily logs, which arrive as zipped CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.session import job_dir
from stormline.sources.archives import csv_records, typed
from stormline.sources.runs import publish
from stormline.sources.tables import read_table

LOG_SCHEMA = "station_id long, observed_at timestamp_ntz, temperature double, humidity double, remark string"


def archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged line of every archive, with its archive, member and line position.

    Archives that can't be read are listed in the table ``unreadable_archives``.
    """
    archives = read_table(spark, tables_dir, "weather_archives", ["file_name", "content"])
    records = publish(csv_records(archives.withColumnRenamed("file_name", "archive")),
                      job_dir(spark, tables_dir, "archive_records"))
    publish(records.where(F.col("error").isNotNull()).select("archive", "error"),
            job_dir(spark, tables_dir, "unreadable_archives"))
    return typed(records, LOG_SCHEMA)
