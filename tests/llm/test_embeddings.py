from __future__ import annotations

import numpy as np

from stormline.llm.embeddings import embedding_groups


def test_links_and_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = [c + rng.normal(scale=0.05 * (i % 4), size=16) for i, c in enumerate(np.repeat(centres, 8, axis=0))]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(900, rows[0][1], 0), (901, None, 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 1), (904, rows[2][1], None),
             (905, [1.0, None], 1), (906, [1.0, 0.0], 1), (907, [2.0, 0.0], 1), (908, [], 1)]
    sound = {i: (np.array(v) / np.linalg.norm(v), k) for i, v, k in rows
             if v and k is not None and None not in v and np.isfinite(v).all() and any(v)}
    linked = {i: {j for j, (w, m) in sound.items() if j != i and m == k and len(v) == len(w) and v @ w >= 0.98}
              for i, (v, k) in sound.items()}

    def reach(i):
        seen, open_ = {i}, [i]
        while open_:
            new = linked.get(open_.pop(), set()) - seen
            seen |= new
            open_ += new
        return min(seen)

    table = spark.createDataFrame(rows, "id long, v array<double>, k int")
    found = embedding_groups(table, "id", "v", "k", cell_rows=20).collect()
    assert {tuple(r) for r in found} == {(i, len(linked.get(i, ())), reach(i), reach(i) == i) for i, _, _ in rows}
    assert embedding_groups(table.where("false"), "id", "v", "k").count() == 0
