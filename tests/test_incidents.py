from __future__ import annotations

import pytest
from pyspark.sql import Row

from stormline.plans import incidents as inc
from tests.conftest import tables

CASES = [
    ("incident_time_parse", inc.incident_time_parse_job),
    ("incident_counts_by_category", inc.incident_counts_by_category_job),
    ("busiest_time_slots", inc.busiest_time_slots_job),
    ("busiest_slots_by_category", inc.busiest_slots_by_category_job),
    ("busiest_slots_by_district", inc.busiest_slots_by_district_job),
    ("incident_report", inc.incident_report_job),
    ("incident_daily_counts", inc.incident_daily_counts_job),
]


def test_six_hour_slots_share_rank(spark):
    # Made-up incident times for the test.
    rows = [Row(incident_id=i, occurred=o, category="A", district=1)
            for i, o in enumerate(["1/1/24 0:00", "1/1/24 5:59", "1/1/24 6:00", "1/1/24 11:59",
                                   "1/1/24 23:59", None])]
    out = inc.busiest_time_slots(spark.createDataFrame(rows), slot_hours=6, k=1).collect()
    assert sorted((r.slot_start, r.slot_end, r.n, r.rank) for r in out) == [(0, 6, 2, 1), (6, 12, 2, 1)]


def test_time_parse_rejects_impossible(spark):
    # Made-up log texts for the test, some deliberately impossible.
    texts = [" 3/7/24 9:05 ", "13/45/24 27:61", "2/30/24 1:00", "2/29/24 23:59", "", "N/A", None,
             "1/1/24 24:00", "1/1/24 9:5"]
    rows = [Row(incident_id=i, occurred=t) for i, t in enumerate(texts)]
    got = {r.incident_id: r.occurred_ts for r in inc.incident_time_parse(spark.createDataFrame(
        rows, "incident_id long, occurred string")).collect()}
    assert str(got[0]) == "2024-03-07 09:05:00"
    assert str(got[3]) == "2024-02-29 23:59:00"
    assert all(got[i] is None for i in (1, 2, 4, 5, 6, 7, 8))


def test_slot_hours_must_divide_day(spark):
    with pytest.raises(ValueError):
        inc.busiest_time_slots(spark.createDataFrame([Row(incident_id=1, occurred="1/1/24 1:00")]), 5)


def test_category_normalisation_keeps_inner_characters(spark):
    # Made-up incident categories for the test, one with an en dash.
    cats = ["theft - from vehicle", "  THEFT - FROM VEHICLE ", "Assault – simple", "", "   ",
            None, "fraud\tcard"]
    rows = [Row(incident_id=i, category=c) for i, c in enumerate(cats)] + [Row(incident_id=0, category=cats[0])]
    df = spark.createDataFrame(rows, "incident_id long, category string")
    got = {r.category: r.n for r in inc.counts_by_category(df).collect()}
    assert got == {"THEFT - FROM VEHICLE": 2, "ASSAULT – SIMPLE": 1, None: 3, "FRAUD\tCARD": 1}


def test_slot_counts_sum_to_valid_incidents(spark):
    incidents = inc.load_incidents(spark, tables("odd"))
    slots = inc.busiest_slots_by_district(incidents, 1, None)
    per = {r.district: r.n for r in slots.groupBy("district").agg({"n": "sum"})
           .withColumnRenamed("sum(n)", "n").collect()}
    valid = inc.valid_time_incidents(incidents, ["district"]).filter("district is not null")
    want = {r.district: r["count"] for r in valid.groupBy("district").count().collect()}
    assert per == want
    overall = inc.busiest_time_slots(incidents, 4, None).collect()
    assert len(overall) == 6 and sum(r.n for r in overall) == valid.count() + \
        inc.valid_time_incidents(incidents, ["district"]).filter("district is null").count()
