from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from stormline.functions.expressions import text_to_int
from stormline.operators import sampling
from stormline.plans import classify as cl
from stormline.plans import requests as rq
from tests.conftest import tables

CASES = [
    ("request_validation", rq.request_validation_job),
    ("request_hour_labels", rq.request_hour_labels_job),
    ("clean_samples", cl.clean_samples_job),
    ("class_counts", cl.class_counts_job),
    ("balanced_samples", cl.balanced_samples_job),
    ("balanced_class_counts", cl.balanced_class_counts_job),
    ("bernoulli_sample", cl.bernoulli_sample_job),
    ("train_test_split", cl.train_test_split_job),
    ("feature_vectors", cl.feature_vectors_job),
    ("feature_auc_screen", cl.feature_auc_screen_job),
    ("feature_cast_audit", cl.feature_cast_audit_job),
]


def test_text_to_int_cases(spark):
    texts = ["3", "3.7", "-3.7", " 4 ", "x", "", "3000000000", None, "-0.5", ".5", "+7", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(text_to_int("t")).collect()]
    assert got == [3, 3, -3, 4, None, None, None, None, 0, 0, 7, None]


def test_feature_screen_reads_the_samples_once(spark):
    plan = cl.feature_auc_screen_job(spark, tables("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert plan.collectLeaves().size() == 1


def test_undersample_edge_cases(spark):
    def run(sizes):
        rows = [Row(sample_id=i * 10 + c, label=c) for c, n in sizes.items() for i in range(n)]
        df = spark.createDataFrame(rows, "sample_id long, label int")
        return sampling.undersample(df, "label", "sample_id").count()
    assert run({0: 5, 1: 5}) == 10
    assert run({0: 5}) == 0
    assert run({0: 5, 1: 5, 2: 3}) == 10


def test_split_is_partition_independent(spark):
    df = spark.range(5000).withColumnRenamed("id", "sample_id")
    a = sampling.train_test_split(df.repartition(3), "sample_id").filter("split = 'train'")
    b = sampling.train_test_split(df.repartition(11), "sample_id").filter("split = 'train'")
    assert a.subtract(b).count() == 0 and b.subtract(a).count() == 0
    n = a.count()
    assert abs(n - 3500) <= 4 * (5000 * 0.21) ** 0.5


def test_keyed_draws_ignore_partitioning(spark):
    clean = cl.clean_samples(cl.load_samples(spark, tables("sf0.01")))
    def keys(df):
        return sorted(r[0] for r in df.select(cl.KEY).collect())
    a = cl.balanced_samples(clean.repartition(3))
    b = cl.balanced_samples(clean.repartition(11).orderBy(F.rand(1)))
    assert keys(a) == keys(b)
    s1 = cl.split_samples(a).filter("split = 'train'")
    s2 = cl.split_samples(b.repartition(5)).filter("split = 'train'")
    assert keys(s1) == keys(s2)
    assert keys(cl.bernoulli_sample(clean.repartition(2), 0.3)) == keys(cl.bernoulli_sample(clean.repartition(9), 0.3))


def test_sampling_laws(spark):
    clean = cl.clean_samples(cl.load_samples(spark, tables("sf0.01"))).cache()
    n = clean.count()
    for f in (0.0, 0.3, 1.0):
        kept = cl.bernoulli_sample(clean, f).count()
        assert abs(kept - n * f) <= 4 * (n * f * (1 - f)) ** 0.5
    counts = {r["class"]: r["count"] for r in clean.groupBy("class").count().collect()}
    m, big = min(counts.values()), max(counts.values())
    minority = min(counts, key=counts.get)
    balanced = cl.balanced_samples(clean)
    got = {r["class"]: r["count"] for r in balanced.groupBy("class").count().collect()}
    assert got[minority] == m
    majority = 1 - minority
    assert abs(got[majority] - m) <= 4 * (m * (1 - m / big)) ** 0.5
    assert balanced.join(clean, cl.KEY, "left_anti").count() == 0
    clean.unpersist()


def test_request_tokens_match_exactly(spark):
    import datetime as dt
    t = dt.datetime(2024, 4, 1, 9, 30)
    # Made-up request log rows for the test.
    rows = [(1, 10, "v1", "24horas", t), (2, 10, " v2", "24horas", t), (3, 10, "V1", "48horas", t),
            (4, 10, "v2", "48horas ", t), (5, 10, "v2", "24", t), (6, 99, "v1", "72horas", t),
            (7, 10, None, None, t), (1, 10, "v1", "24horas", t)]
    requests = spark.createDataFrame(
        rows, "request_id long, station_id long, api_version string, horizon string, "
              "requested_at timestamp_ntz")
    stations = spark.createDataFrame([(10,)], "station_id long")
    got = {r.request_id: (r.accepted, r.reason, r.hours, r.family)
           for r in rq.validate_requests(requests, stations).collect()}
    assert got == {1: (True, None, 24, "arima"), 2: (False, "bad_version", 24, None),
                   3: (False, "bad_version", 48, None), 4: (False, "bad_horizon", None, "additive"),
                   5: (False, "bad_horizon", None, "additive"),
                   6: (False, "unknown_station", 72, "arima"), 7: (False, "bad_version", None, None)}
    labels = rq.request_hour_labels(rq.validate_requests(requests, stations)).orderBy("step").collect()
    assert [r.hour for r in labels[:2]] == ["2024-04-01 09:00", "2024-04-01 10:00"] and len(labels) == 24


def test_cast_outcomes(spark):
    from stormline.functions.expressions import cast_outcome
    texts = ["3", "3.7", "-3.7", " 4 ", "x", "", "3000000000", None, "NA", "?", "-", "1.0", "4 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(cast_outcome("t")).collect()]
    assert got == ["integer", "truncated", "truncated", "padded", "not_numeric", "empty",
                   "out_of_range", "null", "not_numeric", "not_numeric", "not_numeric",
                   "truncated", "padded"]
