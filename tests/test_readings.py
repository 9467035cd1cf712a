from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stormline.plans import observation_jobs as jobs
from stormline.plans import readings, reference_sql
from tests.conftest import assert_same_rows, tables

CASES = [
    ("reading_quarantine", jobs.reading_quarantine),
    ("hourly_observations", jobs.hourly_observations),
    ("station_completeness", jobs.station_completeness),
    ("series_gaps", jobs.series_gaps),
    ("ingest_audit", jobs.ingest_audit),
    ("station_positional_pairs", jobs.station_positional_pairs),
    ("observation_series", jobs.observation_series),
    ("training_window", jobs.training_window),
    ("latest_window", jobs.latest_window),
    ("future_hours", jobs.future_hours),
]


def test_quarantine_and_observations_partition_readings(spark):
    d = tables("odd")
    checked = readings.checked_readings(spark, d)
    quarantined = checked.filter("reason is not null").select("measure", "reading_id").distinct()
    valid = checked.filter("reason is null").select("measure", "reading_id").distinct()
    assert quarantined.join(valid, ["measure", "reading_id"]).count() == 0
    total = checked.select("measure", "reading_id").distinct().count()
    assert quarantined.count() + valid.count() == total


def test_gaps_sum_to_missing_hours(spark):
    d = tables("sf0.01")
    comp = jobs.station_completeness(spark, d)
    gaps = jobs.series_gaps(spark, d).groupBy("station_id", "measure").agg(
        F.sum("gap_hours").alias("s"), F.max("gap_hours").alias("m"))
    joined = comp.join(gaps, ["station_id", "measure"], "left").fillna(0, ["s", "m"])
    bad = joined.filter((F.col("s") != F.col("hours_missing"))
                        | (F.col("m") != F.col("longest_gap_hours")))
    assert bad.count() == 0


def test_rerun_replaces_observations(spark):
    d = tables("sf0.001")
    first = jobs.hourly_observations(spark, d).count()
    second = jobs.hourly_observations(spark, d).count()
    assert first == second > 0


def test_positional_pairs_exact_across_many_partitions(spark):
    d = tables("sf0.01")
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = jobs.station_positional_pairs(spark, d)
        assert_same_rows(df, reference_sql.load("station_positional_pairs"), d)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_positional_pairs_number_readings_once_per_measure(spark):
    df = jobs.station_positional_pairs(spark, tables("sf0.001"))
    assert df._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 2


def test_positional_pairs_across_days_and_copies(spark):
    def at(day, hour, minute=0):
        return dt.datetime(2024, 1, day, hour, minute)

    # Made-up readings: late rows come first, some are sent twice, some lack a station, a time or a value.
    rows = [("temp", 5, 1, at(2, 0), 283.0), ("temp", 9, 1, at(1, 23, 59), 282.0), ("temp", 7, 1, at(1, 23, 59), 281.0),
            ("temp", 5, 1, at(2, 0), 283.0), ("temp", 1, 1, at(4, 3), 284.0), ("temp", 2, None, at(1, 0), 280.0),
            ("temp", 3, 1, None, 280.0), ("temp", 4, 1, at(1, 0), None), ("temp", 6, 2, at(1, 0), 290.0),
            ("hum", 5, 1, at(3, 1), 41.0), ("hum", 6, 1, at(3, 0), 40.0), ("hum", 7, 1, at(5, 0), 42.0),
            ("hum", 7, 1, at(5, 0), 42.0), ("hum", 8, 1, at(1, 0), 101.0)]
    sent = spark.createDataFrame([(*r, at(9, 0), "b1") for r in rows],
                                 "measure string, reading_id long, station_id long, observed_at timestamp_ntz, "
                                 "value double, received_at timestamp_ntz, batch string")
    stations = spark.createDataFrame([(1,), (2,)], "station_id long")
    pairs = readings.station_positional_pairs(readings.with_reason(sent, stations))
    assert sorted(tuple(r) for r in pairs.collect()) == [
        (1, 0, at(3, 0), 281.0, 40.0), (1, 1, at(3, 1), 282.0, 41.0), (1, 2, at(5, 0), 283.0, 42.0)]
