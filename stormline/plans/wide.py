"""The two hourly wide exports: one column per city, one line per hour.

Humidity and temperature come as separate files meant to match line by line.
They do not quite: lines go missing and repeat.  This module pairs them by
datetime (the right way), pairs them by position (the legacy way, drift
included), finds where positions disagree, and unpivots cities into entities.

Line positions come from Parquet's per-file row index with per-file offsets
(:func:`stormline.sources.tables.with_file_order`), so they are exact without
funnelling the export through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.functions.expressions import present, strip_ws
from stormline.operators.tables import align_by_position
from stormline.session import job_dir
from stormline.sources.archives import archive_files, csv_records, typed
from stormline.sources.runs import publish
from stormline.sources.tables import read_table, table_path, with_file_order, write_csv

HUMIDITY = "humidity_wide"
TEMPERATURE = "temperature_wide"
TIME_COLUMN = "datetime"
# An export line's time: 'yyyy-MM-dd HH:mm:ss'.
DATETIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def parse_datetime(c) -> "F.Column":
    """Parse 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp; null when it does not parse."""
    c = F.col(c) if isinstance(c, str) else c

    def part(i: int):
        return F.regexp_extract(c, DATETIME_PATTERN, i).cast("int")

    ts = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    return F.when(c.rlike(DATETIME_PATTERN), ts)


def city_columns(export: DataFrame) -> list[str]:
    return [c for c in export.columns if c not in (TIME_COLUMN, "row_idx")]


def load_export(spark: SparkSession, tables_dir: str, name: str,
                cities: Sequence[str] | None = None) -> DataFrame:
    """One export with its 0-based line position; only datetime and the cities are read."""
    df = spark.read.parquet(table_path(tables_dir, name))
    cols = [TIME_COLUMN, *(cities if cities is not None else
                           [c for c in df.columns if c != TIME_COLUMN])]
    return with_file_order(df.select(*[F.col(f"`{c}`") for c in cols]))


def first_lines(export: DataFrame) -> DataFrame:
    """Lines whose datetime parses, keeping only the first line of a repeated datetime.

    ``min_by`` aggregates partially before the shuffle, so a datetime repeated on
    many lines never gathers them all in one task.
    """
    parsed = export.withColumn("ts", parse_datetime(TIME_COLUMN)).filter(F.col("ts").isNotNull())
    cols = [c for c in parsed.columns if c != "ts"]
    line = F.struct(*[F.col(f"`{c}`") for c in cols])
    first = parsed.groupBy("ts").agg(F.min_by(line, F.col("row_idx")).alias("_line"))
    return first.select("ts", *[F.col("_line").getField(c).alias(c) for c in cols])


def to_long(export: DataFrame, cities: Sequence[str], measure: str | None = None) -> DataFrame:
    """Unpivot city columns into ``(entity, ts, y)`` rows with a present value."""
    lines = first_lines(export)
    long = lines.unpivot(["ts"], list(cities), "entity", "y").filter(present("y"))
    if measure is not None:
        long = long.withColumn("measure", F.lit(measure))
    return long


def wide_observations(humidity: DataFrame, temperature: DataFrame,
                      cities: Sequence[str] | None = None) -> DataFrame:
    """One row per (city, hour) present in both exports with both values present."""
    cities = list(cities) if cities is not None else city_columns(humidity)
    hum = to_long(humidity, cities).select("entity", "ts", F.col("y").alias("hum"))
    temp = to_long(temperature, cities).select("entity", "ts", F.col("y").alias("temp"))
    return temp.join(hum, ["entity", "ts"]).select("entity", "ts", "temp", "hum")


def wide_positional_pairs(humidity: DataFrame, temperature: DataFrame,
                          cities: Sequence[str] | None = None) -> DataFrame:
    """Line i of humidity paired with line i of temperature, per city, both values present."""
    cities = list(cities) if cities is not None else city_columns(humidity)
    hum = humidity.select("row_idx", parse_datetime(TIME_COLUMN).alias("ts"),
                          *[F.col(f"`{c}`") for c in cities])
    hum = hum.unpivot(["row_idx", "ts"], cities, "entity", "hum")
    temp = temperature.unpivot(["row_idx"], cities, "entity", "temp")
    joined = hum.join(temp, ["row_idx", "entity"])
    return (joined.filter(present("hum") & present("temp"))
            .select("entity", "row_idx", "ts", "temp", "hum"))


def wide_alignment_check(humidity: DataFrame, temperature: DataFrame) -> DataFrame:
    """Line positions where the two exports' datetimes differ, or only one has a line."""
    h = humidity.select("row_idx", F.col(TIME_COLUMN).alias("humidity_datetime"))
    t = temperature.select("row_idx", F.col(TIME_COLUMN).alias("temperature_datetime"))
    j = align_by_position(h, t, "row_idx")
    differ = (F.col("humidity_datetime").isNull() | F.col("temperature_datetime").isNull()
              | (strip_ws("humidity_datetime") != strip_ws("temperature_datetime")))
    return j.filter(differ).select("row_idx", "humidity_datetime", "temperature_datetime")


def wide_to_long(humidity: DataFrame, temperature: DataFrame) -> DataFrame:
    """Every present cell of both exports as ``(measure, entity, ts, y)``."""
    h = to_long(humidity, city_columns(humidity), "hum")
    t = to_long(temperature, city_columns(temperature), "temp")
    return h.unionByName(t).select("measure", "entity", "ts", "y")


def _exports(spark: SparkSession, tables_dir: str, cities: Sequence[str] | None = None):
    hum = load_export(spark, tables_dir, HUMIDITY, cities)
    chosen = cities if cities is not None else city_columns(hum)
    return hum, load_export(spark, tables_dir, TEMPERATURE, chosen), chosen


def wide_observations_job(spark: SparkSession, tables_dir: str,
                          cities: Sequence[str] | None = None) -> DataFrame:
    """Combine the exports by datetime; write the table and a comma-separated copy."""
    hum, temp, chosen = _exports(spark, tables_dir, cities)
    out = publish(wide_observations(hum, temp, chosen), job_dir(spark, tables_dir, "wide_observations"))
    write_csv(out, job_dir(spark, tables_dir, "wide_observations_csv"))
    return out


def wide_positional_pairs_job(spark: SparkSession, tables_dir: str,
                              cities: Sequence[str] | None = None) -> DataFrame:
    hum, temp, chosen = _exports(spark, tables_dir, cities)
    return wide_positional_pairs(hum, temp, chosen)


def wide_alignment_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hum = with_file_order(read_table(spark, tables_dir, HUMIDITY, [TIME_COLUMN]))
    temp = with_file_order(read_table(spark, tables_dir, TEMPERATURE, [TIME_COLUMN]))
    return wide_alignment_check(hum, temp)


def wide_to_long_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    hum = load_export(spark, tables_dir, HUMIDITY)
    temp = load_export(spark, tables_dir, TEMPERATURE)
    return wide_to_long(hum, temp)


def load_export_archives(spark: SparkSession, path: str,
                         cities: Sequence[str] | None = None) -> DataFrame:
    """An export delivered as zipped CSV: the same shape as :func:`load_export`.

    Each member's own header line names its columns; values of the city columns are
    doubles.  ``row_idx`` is the line position within the archive's CSV member.
    """
    records = csv_records(archive_files(spark, path))
    if cities is None:
        names = records.select(F.explode(F.map_keys("fields")).alias("name")).distinct().collect()
        cities = sorted(r["name"] for r in names if r["name"] != TIME_COLUMN)
    ddl = ", ".join([f"`{TIME_COLUMN}` string", *[f"`{c}` double" for c in cities]])
    return typed(records, ddl).drop("archive", "member")


def wide_observations_from_archives(spark: SparkSession, humidity_path: str, temperature_path: str,
                                    cities: Sequence[str] | None = None) -> DataFrame:
    """:func:`wide_observations` over exports delivered as zipped CSV archives."""
    hum = load_export_archives(spark, humidity_path, cities)
    chosen = list(cities) if cities is not None else city_columns(hum)
    temp = load_export_archives(spark, temperature_path, chosen)
    return wide_observations(hum, temp, chosen)
