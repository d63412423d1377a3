"""Related items and daily leaders against plain versions, on made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.overlap import most_overlapping
from eventide.operators.ranking import top_n_by_day


@pytest.mark.parametrize("busy", [0, 3, 100])
def test_most_overlapping_counts_every_pair(spark, busy):
    """However many members count as busy, the outcome is that of comparing all pairs."""
    rng = random.Random(busy)
    rows = [(f"w{rng.randrange(40)}", min(rng.randrange(30), rng.randrange(30))) for _ in range(220)]
    rows += [(f"w{i}", 99) for i in range(45)] + [(None, 1), ("w1", None), ("", 3), ("alone", 1000)]
    sets = {}
    for word, user in rows:
        if word is not None and user is not None:
            sets.setdefault(word, set()).add(user)
    want = []
    for a in sets:
        others = sorted((-len(sets[a] & sets[b]) / len(sets[a] | sets[b]), b) for b in sets if a != b and sets[a] & sets[b])
        want += [(a, i + 1, b, len(sets[a] & sets[b]), -s) for i, (s, b) in enumerate(others[:5])]
    got = most_overlapping(spark.createDataFrame(rows, "word string, user bigint"), "word", "user", 5, busy)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_top_n_by_day_over_long_and_short_spans(spark):
    rng = random.Random(4)
    rows = [(i, start := rng.randrange(-50, 150), start + rng.choice([0, 3, 31, 32, 90]), rng.randrange(20)) for i in range(120)]
    want = []
    for day in range(-50, 240):
        held = sorted((-score, i) for i, first, last, score in rows if first <= day <= last)
        want += [(day, rank + 1, i) for rank, (_, i) in enumerate(held[:3])]
    df = spark.createDataFrame(rows, "id int, first int, last int, score int")
    got = top_n_by_day(df, "first", "last", [F.desc("score"), F.asc("id")], 3).select("day", "rank", "id")
    assert sorted(map(tuple, got.collect())) == want
