"""Hard negatives against a comparison of all rows, on built vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives
from eventide.llm.hard_negatives import CoverTree, mine_hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<float>, rank string"


def by_comparison(rows, is_anchor):
    rows = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v, *_ in rows
            if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if len(v) == len(vector) and i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 37])
def test_against_all_rows(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 5)
    monkeypatch.setattr(hard_negatives, "LEAF", 4)
    rng = np.random.default_rng(block)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] * rng.uniform(0.5, 2) + rng.normal(size=8) * 0.2).tolist(), "x") for i in range(300)]
    rows += [(300 + i, i % 3, rows[10][2], "x") for i in range(12)]  # ties
    rows += [(400, None, rows[0][2], "x"), (401, 1, None, "x"), (402, 1, [1.0, None] * 4, "x"), (403, 1, [float("nan")] * 8, "x"),
             (404, 1, [float("inf")] * 8, "x"), (405, 1, [0.0] * 8, "x"), (410, 2, [1.0, 2.0], "x"), (411, 2, [1.0, 2.0], "x"), (412, 1, [0.5, 1.0], "x"), (420, 1, [], "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[:3], SCHEMA), F.col("vec_id") % 10 == 0)
    got = [tuple(r) for r in found.collect()]
    want = by_comparison(rows, lambda i: i % 10 == 0)
    assert len(got) == len(want) > 500 and set(got) == want


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_search_skips_balls_outside_the_window():
    rng = np.random.default_rng(2)
    centres = np.eye(8) * 200
    rows = np.floor(np.concatenate([centre + rng.normal(size=(600, 8)) for centre in centres]))
    tree = CoverTree(rows)
    scored = []
    products = hard_negatives.products
    hard_negatives.products = lambda some, query: scored.append(len(some)) or products(some, query)
    try:
        (best,) = tree.search(rows[0], [(30_000, 50_000)], 5, np.ones(len(rows), bool), np.arange(len(rows)))
    finally:
        hard_negatives.products = products
    assert best == sorted((-int(s), i) for i, s in enumerate(rows @ rows[0]) if 30_000 <= s <= 50_000)[:5]
    assert 0 < sum(scored) < len(rows) / 4
