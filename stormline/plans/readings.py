"""Raw sensor readings to hourly observations.

Temperature and humidity readings arrive as long tables, one row per sensor
report, with resent copies, impossible values and late arrivals.  This module
validates them, sets invalid ones aside with a reason, and builds the hourly
observation table every forecast trains on, plus completeness and ingest
reports over the same validated readings.

Scale notes: the station registry is joined with Spark's size-checked automatic
broadcast (or a sort-merge join with adaptive skew splitting beyond the
threshold).  One station may hold a large share of all readings, so nothing is
grouped by station alone: aggregations key on (station, hour) or finer, and the
positional numbering of a station's readings is done per day with per-day
offsets instead of one window over the whole station.  Resent copies are
dropped by a deduplication that aggregates partially in each map task, so a
reading resent many times never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.functions.expressions import (
    MAX_HUMIDITY, MIN_HUMIDITY, MIN_KELVIN, hour_floor, hours_between, is_missing,
)
from stormline.sources.tables import read_table

READING_COLUMNS = ["reading_id", "station_id", "observed_at", "value", "received_at", "batch"]
MEASURE_TABLES = {"temp": "temperature_readings", "hum": "humidity_readings"}


def load_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both readings tables as one long table with a ``measure`` column."""
    parts = [read_table(spark, tables_dir, table, READING_COLUMNS)
             .select(F.lit(measure).alias("measure"), *READING_COLUMNS)
             for measure, table in MEASURE_TABLES.items()]
    return parts[0].unionByName(parts[1])


def load_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_stations", ["station_id"])


def with_reason(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or null for a valid reading.

    Checks in order: no_station, unknown_station, no_time, no_value (null or
    NaN), out_of_range (below 0 kelvin; humidity outside 0..100).
    """
    known = stations.select("station_id", F.lit(True).alias("_known")).dropDuplicates(["station_id"])
    joined = readings.join(known, "station_id", "left")
    v = F.col("value")
    out_of_range = F.when(F.col("measure") == "temp", v < MIN_KELVIN).otherwise(
        (v < MIN_HUMIDITY) | (v > MAX_HUMIDITY))
    reason = (F.when(F.col("station_id").isNull(), "no_station")
              .when(F.col("_known").isNull(), "unknown_station")
              .when(F.col("observed_at").isNull(), "no_time")
              .when(is_missing(v), "no_value")
              .when(out_of_range, "out_of_range"))
    return joined.select("measure", *READING_COLUMNS, reason.alias("reason"))


def quarantined_readings(checked: DataFrame) -> DataFrame:
    """One row per distinct invalid (measure, reading_id) with its reason."""
    return (checked.filter(F.col("reason").isNotNull())
            .dropDuplicates(["measure", "reading_id"])
            .select("measure", "reading_id", "station_id", "observed_at", "value",
                    "received_at", "batch", "reason"))


def valid_hourly_readings(checked: DataFrame) -> DataFrame:
    """Valid readings with their hour ``ts``; copies are still present."""
    return (checked.filter(F.col("reason").isNull())
            .select("measure", "reading_id", "station_id", "observed_at", "value",
                    hour_floor("observed_at").alias("ts")))


def hourly_observations(checked: DataFrame) -> DataFrame:
    """Mean temperature and humidity per station and hour.

    Keeps hours with at least one valid reading of each measure.  Copies are
    dropped first: the deduplication aggregates partially in every map task,
    so even a reading resent a huge number of times leaves one row per task
    before any shuffle.  The hourly means then aggregate by (station, hour).
    """
    valid = valid_hourly_readings(checked)
    deduped = valid.dropDuplicates(["measure", "reading_id"])
    is_t = F.col("measure") == "temp"
    is_h = F.col("measure") == "hum"
    agg = deduped.groupBy("station_id", "ts").agg(
        F.avg(F.when(is_t, F.col("value"))).alias("temp"),
        F.avg(F.when(is_h, F.col("value"))).alias("hum"),
        F.count(F.when(is_t, F.lit(1))).alias("n_temp"),
        F.count(F.when(is_h, F.lit(1))).alias("n_hum"))
    return agg.filter((F.col("n_temp") > 0) & (F.col("n_hum") > 0))


def present_hours(checked: DataFrame) -> DataFrame:
    """Distinct (station_id, measure, ts) hours with a valid reading."""
    return valid_hourly_readings(checked).select("station_id", "measure", "ts").distinct()


def station_completeness(checked: DataFrame) -> DataFrame:
    """Span, present and missing hours, longest gap and distinct values per series.

    Present hours and distinct values are two grouped aggregates over the same
    validated readings, each keyed finer than the station (by hour or by value),
    so a station with a large share of the readings is still spread out.
    """
    base = valid_hourly_readings(checked).select("station_id", "measure", "ts", "value").distinct()
    hours = base.select("station_id", "measure", "ts").distinct()
    series = Window.partitionBy("station_id", "measure").orderBy("ts")
    gaps = hours.select("station_id", "measure", "ts",
                        (hours_between(F.lag("ts").over(series), F.col("ts")) - 1).alias("gap"))
    spans = gaps.groupBy("station_id", "measure").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("hours_present"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap_hours"))
    values = (base.select("station_id", "measure", "value").distinct()
              .groupBy("station_id", "measure")
              .agg(F.count(F.lit(1)).alias("distinct_values")))
    expected = hours_between("first_ts", "last_ts") + 1
    return (spans.join(values, ["station_id", "measure"])
            .select("station_id", "measure", "first_ts", "last_ts",
                    expected.alias("hours_expected"), "hours_present",
                    (expected - F.col("hours_present")).alias("hours_missing"),
                    "longest_gap_hours", "distinct_values"))


def series_gaps(checked: DataFrame) -> DataFrame:
    """Every run of missing hours strictly inside a series' span."""
    hours = present_hours(checked)
    series = Window.partitionBy("station_id", "measure").orderBy("ts")
    prev = F.lag("ts").over(series)
    runs = hours.select("station_id", "measure", "ts", prev.alias("prev"))
    runs = runs.filter(hours_between("prev", "ts") > 1)
    return runs.select(
        "station_id", "measure",
        F.timestamp_add("HOUR", F.lit(1), F.col("prev")).alias("gap_start"),
        F.timestamp_add("HOUR", F.lit(-1), F.col("ts")).alias("gap_end"),
        (hours_between("prev", "ts") - 1).alias("gap_hours"))


def ingest_audit(checked: DataFrame) -> DataFrame:
    """Rows, copies, invalid and late readings per (measure, batch).

    Two grouped passes instead of several distinct counts: first one row per
    (measure, batch, reading_id) with its copy count and flags, keyed by the
    reading so a busy batch is spread, then per-batch sums of those rows after
    map-side partial aggregation.
    """
    late = (F.col("observed_at").isNotNull()
            & (F.col("received_at") > F.timestamp_add("HOUR", F.lit(1), F.col("observed_at"))))
    per_reading = checked.groupBy("measure", "batch", "reading_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("reason").isNotNull().cast("int")).alias("_invalid"),
        F.max(late.cast("int")).alias("_late"),
        F.min("received_at").alias("_first"),
        F.max("received_at").alias("_last"))
    out = per_reading.groupBy("measure", "batch").agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("distinct_readings"),
        F.sum("_invalid").cast("bigint").alias("invalid"),
        F.sum("_late").cast("bigint").alias("late"),
        F.min("_first").alias("first_received"),
        F.max("_last").alias("last_received"))
    return out.select("measure", "batch", "n_rows", "distinct_readings",
                      (F.col("n_rows") - F.col("distinct_readings")).alias("copies"),
                      "invalid", "late", "first_received", "last_received")


def positional_index(rows: DataFrame, keys: list[str], order: list[str],
                     bucket: str, name: str = "row_idx") -> DataFrame:
    """0-based position of each row within ``keys`` in ``order``.

    ``bucket`` must be a column that ``order`` sorts first (e.g. the day of the
    timestamp).  Rows are counted per (keys, bucket), the buckets' running offsets
    are computed on that small table, and each row is numbered inside its own
    bucket only, so a key holding a large share of the rows is still spread over
    many tasks.
    """
    counts = rows.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w = (Window.partitionBy(*keys).orderBy(bucket)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = counts.select(*keys, bucket, (F.sum("_n").over(w) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy(*keys, bucket).orderBy(*order)
    numbered = rows.withColumn("_rn", F.row_number().over(inner)).join(offsets, [*keys, bucket])
    return numbered.select(*rows.columns, (F.col("_offset") + F.col("_rn") - 1).alias(name))


def station_positional_pairs(checked: DataFrame) -> DataFrame:
    """Pair each station's i-th valid temperature and i-th valid humidity reading."""
    valid = valid_hourly_readings(checked)

    def numbered(measure: str) -> DataFrame:
        # Copies are dropped with map-side partial aggregation before any shuffle.
        rows = (valid.filter(F.col("measure") == measure)
                .select("reading_id", "station_id", "observed_at", "value")
                .dropDuplicates(["reading_id"])
                .withColumn("day", F.to_date("observed_at")))
        return positional_index(rows, ["station_id"], ["observed_at", "reading_id"], "day")

    temp = numbered("temp").select("station_id", "row_idx", F.col("value").alias("temp"))
    hum = numbered("hum").select("station_id", "row_idx", F.col("observed_at").alias("ts"),
                                 F.col("value").alias("hum"))
    return temp.join(hum, ["station_id", "row_idx"]).select(
        "station_id", "row_idx", "ts", "temp", "hum")


def checked_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All readings with their validation reason."""
    return with_reason(load_readings(spark, tables_dir), load_stations(spark, tables_dir))
