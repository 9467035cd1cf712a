"""Zone-less times give the same results in every session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stormline.functions.expressions import hour_label, hours_between, seconds_between
from stormline.plans import observation_jobs
from stormline.plans.tuning import partitions_for

from .conftest import tables


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/New_York"])
def zone(request, spark):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_hours_across_summer_time(spark, zone):
    times = spark.sql("SELECT timestamp_ntz'2024-03-09 22:00:00' AS a, timestamp_ntz'2024-03-31 02:00:00' AS b")
    row = times.select(hour_label("b"), hours_between("a", "b"), hours_between("b", "a"), seconds_between("a", "b")).first()
    assert tuple(row) == ("2024-03-31 02:00", 508, -508, 508 * 3600.0)


def test_gaps_do_not_depend_on_the_zone(spark, zone):
    gaps = observation_jobs.series_gaps(spark, tables("sf0.001"))
    found = gaps.agg(F.count("*"), F.bit_xor(F.xxhash64(*[F.col(c).cast("string") for c in gaps.columns]))).first()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    gaps = observation_jobs.series_gaps(spark, tables("sf0.001"))
    assert found == gaps.agg(F.count("*"), F.bit_xor(F.xxhash64(*[F.col(c).cast("string") for c in gaps.columns]))).first()


def test_training_partitions_follow_the_rows():
    assert [partitions_for(n) for n in (0, 200_000, 200_001, 10**8)] == [1, 1, 2, 500]
