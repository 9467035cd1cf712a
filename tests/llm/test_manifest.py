"""Merkle proofs of small tables against a plain tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from stormline.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def _proofs(df):
    leaf = manifest.row_digest(F.col("id"), F.col("body"))
    return manifest.merkle_proofs(df.withColumn("leaf", leaf), "place", ["id"], "leaf")


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3, None: 4}, {"a": 28, "": 2, None: 1, "ä": 9}, {"a": 85}])
def test_every_leaf_reaches_the_root(spark, sizes):
    rows = [(place, i, f"{place} {i}") for place, n in sizes.items() for i in range(n)]
    found = _proofs(spark.createDataFrame(rows, "place string, id long, body string").repartition(5)).select(
        "row.*", "subroot", "root", "path", manifest.folded(F.col("row.leaf"), F.col("path")).alias("end"),
        manifest.folded(F.sha2(F.lit("another"), 256), F.col("path")).alias("other_end")).collect()
    assert len(found) == len(rows)
    places = sorted(sizes, key=lambda p: (p is not None, (p or "").encode()))
    subroots = {p: _root([_hash(f"{len(str(i))}:{i}", f"{len(f'{p} {i}'.encode())}:{p} {i}") for i in range(sizes[p])])
                for p in places}
    root = _root([subroots[p] for p in places])
    for row in found:
        assert (row["subroot"], row["root"], row["end"]) == (subroots[row["place"]], root, root)
        assert row["other_end"] != root


def test_odd_rows(spark):
    copies = [("a", 1, "x")] * 40 + [("a", None, None), (None, None, "x"), ("a", 1, "y")]
    df = spark.createDataFrame([(*row, "own") for row in copies], "place string, id long, body string, path string")
    found = _proofs(df)
    assert found.where(manifest.folded(F.col("row.leaf"), F.col("path")) == F.col("root")).count() == len(copies)
    assert {r["path"] for r in found.select("row.path").collect()} == {"own"}
    assert _proofs(df.limit(0)).count() == 0


def test_nulls_and_lengths_tell_rows_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "abc")]
    leaves = spark.createDataFrame(rows, "a string, b string").select(manifest.row_digest(F.col("a"), F.col("b"))).distinct()
    assert leaves.count() == len(rows)
