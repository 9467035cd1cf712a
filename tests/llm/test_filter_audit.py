"""The filter audit against a plain run of every order, on the stored tables and on built rows."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from stormline.llm import filter_audit, term_matrix

from ..conftest import tables

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def _plain(docs: list[tuple], labels: dict) -> dict[tuple, tuple]:
    """Run the filters one after another in every order; ``docs`` are (id, text, part)."""
    first = {}
    for key, text, _ in docs:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    fails, parts = [], sorted({part or "" for _, _, part in docs})
    for key, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": key is not None and first[text] < key}
        fails.append((part or "", {f for f, failed in tests.items() if failed}, labels.get(key, (0, 0))))
    out, shapley = {}, Counter()
    for part in parts:
        mine = [(failed, marks) for p, failed, marks in fails if p == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                gone = [marks for failed, marks in left if f in failed]
                left = [row for row in left if f not in row[0]]
                failing = sum(f in failed for failed, _ in mine)
                shapley[part, f] += len(gone)
                out[part, order, step] = [len(left), len(gone), failing - len(gone), sum(failed == {f} for failed, _ in mine),
                                          sum(m[0] == 1 for m in gone), sum(m[1] == 1 for m in gone)]
    return {(p, o, s): (*values, shapley[p, o[s - 1]]) for (p, o, s), values in out.items()}


def _found(df) -> dict[tuple, tuple]:
    rows = df.collect()
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in COUNTS) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_audit_equals_running_every_order(spark, sf):
    docs = pd.read_parquet(f"{tables(sf)}/documents.parquet", columns=["doc_id", "text", "lang"]).astype(object)
    docs = docs.where(docs.notna(), None).itertuples(index=False, name=None)
    labels = pd.read_parquet(f"{tables(sf)}/labels.parquet").itertuples(index=False, name=None)
    assert _found(filter_audit.document_filter_audit(spark, tables(sf))) == _plain(
        list(docs), {key: marks for key, *marks in labels})


def test_odd_rows(spark, tmp_path):
    many = " ".join(f"word{i}" for i in range(300))
    docs = [(1, many, "en"), (2, many, "en"), (None, many, None), (3, None, None), (4, "", ""), (5, " \t ", "en"),
            (6, "a " * 500, "en"), (6, "a " * 500, "en"), (7, many + " #", "de"), (8, "A" * 20 + many, "de")]
    df = spark.createDataFrame([(*d, "x") for d in docs], "id long, text string, part string, n_words string")
    labels = spark.createDataFrame([(2, 1, 0), (6, None, 1), (99, 1, 1)], "id long, quality int, toxic int")
    found = filter_audit.audit_filters(df, "id", "text", "part", labels, str(tmp_path / "a"))
    assert _found(found) == _plain(docs, {2: (1, 0), 6: (0, 1)})
    assert filter_audit.audit_filters(df.limit(0), "id", "text", "part", labels, str(tmp_path / "b")).count() == 0


def test_matrix_holds_every_word(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 20)
    texts = {1: "b a b", 2: None, 3: "A a\x1ca \n", 4: "b " * 40, 5: "c"}
    df = spark.createDataFrame(list(texts.items()), "row long, text string").coalesce(2)
    matrix, dictionary = term_matrix.write_term_matrix(df, "row", "text", str(tmp_path))
    words = {r["term"]: r["word"] for r in dictionary.collect()}
    assert len(words) == dictionary.count() == len(set(words.values()))
    found = {}
    for shard in matrix.collect():
        starts, columns, counts = (np.frombuffer(shard[name], "<i4") for name in ("starts", "columns", "counts"))
        for i, row in enumerate(shard["rows"]):
            entries = slice(starts[i], starts[i + 1])
            found[row] = {words[shard["terms"][c]]: n for c, n in zip(columns[entries], counts[entries])}
    assert found == {key: Counter(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for key, text in texts.items()}
