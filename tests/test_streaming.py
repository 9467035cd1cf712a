"""Streams fed in chunks, stopped and restarted, end equal to the batch jobs."""
from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stormline.plans import incidents as inc
from stormline.plans import observation_jobs, readings
from stormline.plans import requests as rq
from stormline.streaming import jobs as st
from tests.conftest import tables


def _chunks(table: pa.Table, n: int) -> list[pa.Table]:
    size = -(-table.num_rows // n)
    return [table.slice(i, size) for i in range(0, table.num_rows, size)]


def _stage(chunks: list[pa.Table], folder: str, upto: int, start: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:04d}.parquet"))


def _same(a, b, cols):
    def rows(df):
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)
    return rows(a) == rows(b)


def test_incident_streams_survive_restart(spark):
    d = tables("odd")
    table = pq.read_table(os.path.join(d, "incidents.parquet"))
    # Copies are appended at the end so that some arrive far from their original.
    table = pa.concat_tables([table, table.slice(0, 5)])
    chunks = _chunks(table, 4)
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    like = spark.read.parquet(os.path.join(d, "incidents.parquet"))
    _stage(chunks, src, 2)
    stream = st.stream_folder(spark, src, like, max_files_per_trigger=1)
    st.incident_counts_stream_run(stream.select("incident_id", "category"), f"{work}/counts")
    st.slot_counts_stream_run(stream.select("incident_id", "occurred"), f"{work}/slots")
    _stage(chunks, src, len(chunks), start=2)
    stream = st.stream_folder(spark, src, like, max_files_per_trigger=1)
    st.incident_counts_stream_run(stream.select("incident_id", "category"), f"{work}/counts")
    st.slot_counts_stream_run(stream.select("incident_id", "occurred"), f"{work}/slots")
    batch = inc.counts_by_category(like)
    assert _same(st.incident_counts_current(spark, f"{work}/counts"), batch, ["category", "n"])
    slots = inc.busiest_time_slots(like, 1, None)
    assert _same(st.slot_counts_current(spark, f"{work}/slots"), slots,
                 ["slot_start", "slot_end", "n", "rank"])


def _any_order(table):
    """The rows shuffled, so that some arrive long after newer ones."""
    return table.take(np.random.default_rng(5).permutation(table.num_rows))


def test_request_stream_matches_batch(spark):
    d = tables("odd")
    table = _any_order(pq.read_table(os.path.join(d, "forecast_requests.parquet")))
    chunks = _chunks(table, 3)
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "src")
    like = spark.read.parquet(os.path.join(d, "forecast_requests.parquet"))
    stations = spark.read.parquet(os.path.join(d, "weather_stations.parquet"))
    _stage(chunks, src, 1)
    st.request_validation_stream_run(st.stream_folder(spark, src, like, 1), stations, f"{work}/out")
    _stage(chunks, src, len(chunks), start=1)
    st.request_validation_stream_run(st.stream_folder(spark, src, like, 1), stations, f"{work}/out")
    got = st.request_validation_current(spark, f"{work}/out")
    want = rq.validate_requests(like, stations)
    assert _same(got, want, got.columns)


def test_observation_stream_matches_batch(spark):
    d = tables("odd")
    work = tempfile.mkdtemp(prefix="stream-")
    streams = {}
    staged = {}
    for name in ("temperature_readings", "humidity_readings"):
        table = _any_order(pq.read_table(os.path.join(d, f"{name}.parquet")))
        staged[name] = _chunks(table, 3)
        _stage(staged[name], os.path.join(work, name), 2)
    stations = spark.read.parquet(os.path.join(d, "weather_stations.parquet"))

    def run():
        for name in staged:
            like = spark.read.parquet(os.path.join(d, f"{name}.parquet"))
            streams[name] = st.stream_folder(spark, os.path.join(work, name), like, 1)
        st.observations_stream_run(streams["temperature_readings"], streams["humidity_readings"],
                                   stations, f"{work}/out")

    run()
    for name in staged:
        _stage(staged[name], os.path.join(work, name), len(staged[name]), start=2)
    run()
    got = st.observations_current(spark, f"{work}/out")
    want = observation_jobs.observations_plan(spark, d)
    keyed = got.alias("g").join(want.alias("w"), ["station_id", "ts"], "full")
    bad = keyed.filter(
        F.col("g.n_temp").isNull() | F.col("w.n_temp").isNull()
        | (F.col("g.n_temp") != F.col("w.n_temp")) | (F.col("g.n_hum") != F.col("w.n_hum"))
        | (F.abs(F.col("g.temp") - F.col("w.temp")) > 1e-9)
        | (F.abs(F.col("g.hum") - F.col("w.hum")) > 1e-9))
    assert bad.count() == 0
    quarantined = spark.read.parquet(f"{work}/out/quarantine").drop("batch_id")
    batch_q = readings.quarantined_readings(readings.checked_readings(spark, d))
    assert _same(quarantined, batch_q, ["measure", "reading_id", "reason"])


def test_a_repeated_batch_is_merged_once(spark, tmp_path):
    def part(*rows):
        return spark.createDataFrame([(s, dt.datetime(2024, 1, d, 5), float(n), n, float(n), n) for s, d, n in rows],
                                     "station_id long, ts timestamp_ntz, sum_temp double, n_temp long, sum_hum double, n_hum long")

    def current():
        return {(r.station_id, r.ts.day): r.n_temp for r in st.observations_current(spark, out).collect()}

    out = str(tmp_path)
    st.merge_sums(part((1, 1, 2), (1, 2, 3)), out, 0)
    st.merge_sums(part((1, 1, 10), (2, 1, 1)), out, 1)
    assert current() == {(1, 1): 12, (2, 1): 1, (1, 2): 3}
    for _ in range(2):  # stopped after its sums were written, and run again
        st.merge_sums(part((1, 1, 100), (1, 3, 7)), out, 2)
        assert current() == {(1, 1): 112, (2, 1): 1, (1, 2): 3, (1, 3): 7}
    st.merge_sums(part((1, 1, 1000)), out, 3)
    assert current() == {(1, 1): 1112, (2, 1): 1, (1, 2): 3, (1, 3): 7}
    slots = spark.read.parquet(f"{out}/sums").select("day", "slot").distinct().groupBy("day").count()
    assert max(r["count"] for r in slots.collect()) == 2


def test_registered_streams_read_the_tables(spark):
    d = tables("sf0.001")
    got = st.incident_counts_stream(spark, d)
    want = inc.counts_by_category(inc.load_incidents(spark, d))
    assert _same(got, want, ["category", "n"])
    again = st.incident_counts_stream(spark, d)
    assert _same(again, want, ["category", "n"])
