"""Fingerprints against exact sets of shingles."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from stormline.llm import sketches


def _words(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))


def _prints(spark, texts: dict):
    df = spark.createDataFrame([(k, v, "own") for k, v in texts.items()], "name string, text string, limit string")
    return {r["name"]: r["p"] for r in df.select("name", sketches.fingerprint(F.col("text")).alias("p")).collect()}


def _compare(spark, a: list, b: list) -> tuple[float, list]:
    df = spark.createDataFrame([(a, b)], "a array<long>, b array<long>")
    return tuple(df.select(sketches.containment(F.col("a"), F.col("b")), sketches.merged(F.col("a"), F.col("b"))).first())


def test_containment_of_unequal_texts(spark):
    short, rest = _words(1, 3000), _words(2, 60_000)
    found = _prints(spark, {"short": short, "long": f"{rest} {short}", "rest": rest, "tiny": " ".join(short.split()[:40])})
    assert len(found["tiny"]) == 36 and len(found["long"]) > 10 * len(found["short"])
    assert _compare(spark, found["short"], found["long"])[0] == 1.0
    assert 0.02 < _compare(spark, found["long"], found["short"])[0] < 0.08
    assert _compare(spark, found["short"], found["rest"])[0] == 0.0


def test_merging_equals_the_joint_text(spark):
    # Joining the texts would add shingles across the seam, so their sets are joined instead.
    for n, m in ((10, 30), (40, 300), (5000, 20), (3000, 4000)):
        a, b = _words(n, n), _words(m, m)
        joint = sorted({*sketches.shingle_hashes(a).tolist(), *sketches.shingle_hashes(b).tolist()})
        kept = joint[:max(sketches.LEAST, sum(h < sketches.THRESHOLD for h in joint))]
        found = _prints(spark, {"a": a, "b": b})
        assert _compare(spark, found["a"], found["b"])[1] == kept


def test_odd_texts(spark):
    found = _prints(spark, {"null": None, "empty": "", "blank": " \t\n", "one": "Word", "lower": "word", "twice": "a b c d e f " * 9})
    assert found["null"] == found["empty"] == found["blank"] == []
    assert found["one"] == found["lower"] and len(found["one"]) == 1
    assert len(found["twice"]) == 6
    assert [_compare(spark, found[a], found[b])[0] for a, b in (("null", "empty"), ("null", "one"), ("one", "null"))] == [1, 0, 0]
