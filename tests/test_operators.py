from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from stormline.operators.series import future_frame, hour_spine
from stormline.operators.tables import align_by_position, drop_missing, round_labels
from stormline.sources.tables import scan_csv, scan_csv_columns, write_csv


def test_csv_names_with_space_and_hyphen_survive(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "in.csv")
    # A made-up export for the test, with a space and a hyphen in column names.
    with open(path, "w") as fh:
        fh.write("datetime,San Francisco,PredRCH_r1_-4\n2024-01-01 00:00:00,281.5,3\n"
                 "2024-01-01 01:00:00,NA,4\n")
    df = scan_csv(spark, path, null_value="NA")
    assert df.columns == ["datetime", "San Francisco", "PredRCH_r1_-4"]
    two = scan_csv_columns(spark, path, ["San Francisco", "PredRCH_r1_-4"])
    assert two.columns == ["San Francisco", "PredRCH_r1_-4"]
    renamed = df.select(df["datetime"].alias("DATE"), df["San Francisco"].alias("TEMP"))
    assert renamed.columns == ["DATE", "TEMP"]
    out = os.path.join(folder, "out")
    write_csv(renamed, out)
    back = scan_csv(spark, out, schema="DATE string, TEMP double")
    assert sorted(r.TEMP for r in back.collect() if r.TEMP is not None) == [281.5]


def test_positional_alignment_pads_and_drop_missing(spark):
    hum = spark.createDataFrame([(0, None), (1, 88.0), (2, 87.0), (3, 86.0)], "row_idx long, hum double")
    temp = spark.createDataFrame([(0, 280.0), (1, 281.0), (2, None)], "row_idx long, temp double")
    aligned = align_by_position(hum, temp)
    assert aligned.count() == 4
    complete = drop_missing(aligned).collect()
    assert [(r.row_idx, r.temp, r.hum) for r in complete] == [(1, 281.0, 88.0)]
    nan = spark.createDataFrame([(1, float("nan")), (2, float("inf"))], "k long, v double")
    assert [r.k for r in drop_missing(nan).collect()] == [2]


def test_round_labels_halves_away_from_zero(spark):
    df = spark.createDataFrame([(2.5, 0.4), (-2.5, 1.6)], "prediction double, label double")
    out = round_labels(df, ["prediction", "label"]).collect()
    assert [(r.prediction, r.label) for r in out] == [(3.0, 0.0), (-3.0, 2.0)]
    assert dict(round_labels(df, ["prediction"]).dtypes)["prediction"] == "float"


def test_hour_spine_and_future_frame(spark):
    df = spark.createDataFrame([(1, dt.datetime(2024, 2, 28, 23, 45))], "k int, origin timestamp_ntz")
    spine = hour_spine(df, "origin", 3).orderBy("step").collect()
    assert [r.ts for r in spine] == [dt.datetime(2024, 2, 28, 23), dt.datetime(2024, 2, 29, 0),
                                     dt.datetime(2024, 2, 29, 1)]
    hist = spark.createDataFrame([(1, dt.datetime(2024, 1, 30, 22)), (1, dt.datetime(2024, 1, 30, 23))],
                                 "k int, ts timestamp_ntz")
    fut = future_frame(hist, ["k"], "ts", 2).orderBy("step").collect()
    assert [r.ts for r in fut] == [dt.datetime(2024, 1, 31, 0), dt.datetime(2024, 1, 31, 1)]
    assert hist.agg(F.max("ts")).first()[0] < fut[0].ts


def test_file_order_spans_several_files(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq
    folder = tempfile.mkdtemp(prefix="parts-")
    values = list(range(25))
    # A table written in three parts; positions continue across files in path order.
    for i, chunk in enumerate([values[:7], values[7:19], values[19:]]):
        pq.write_table(pa.table({"v": chunk}), os.path.join(folder, f"part-{i}.parquet"))
    from stormline.sources.tables import with_file_order
    df = with_file_order(spark.read.parquet(folder).repartition(4))
    got = sorted((r.row_idx, r.v) for r in df.collect())
    assert got == list(enumerate(values))
