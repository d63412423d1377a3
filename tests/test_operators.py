"""Generic operators on small tables built here, including null keys, ties and repeats."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.aggregates import idle_count_changelog
from eventide.operators.changelog import snapshot
from eventide.operators.joins import lookup_join
from eventide.operators.scan import Scan, keyed_scan, seq_bucket
from eventide.sources.readers import conform, read_records
from tests.compare import rows_of


def test_keyed_scan_equals_plain_windows(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(600):
        key = rng.choice([None, 1, 2, 2, 2, 3])  # key 2 is hot, None is its own group
        value = rng.choice([None, -5, 0, 3, 10, 10])
        rows.append((key, seq, value))
    df = spark.createDataFrame(rows, "k int, seq long, v long")
    scans = [Scan("s", "sum", F.col("v")), Scan("c", "count", F.col("v")), Scan("mx", "max", F.col("v")),
             Scan("mn_b", "min_before", F.col("v")), Scan("last_b", "last_before", F.col("v")),
             Scan("nxt", "next", F.col("v"))]
    got = keyed_scan(df, ["k"], ["seq"], seq_bucket("seq", 37), scans)
    w = Window.partitionBy("k").orderBy("seq")
    upto, before = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.sum("v").over(upto).alias("s"), F.count("v").over(upto).alias("c"),
                     F.max("v").over(upto).alias("mx"), F.min("v").over(before).alias("mn_b"),
                     F.last("v", ignorenulls=True).over(before).alias("last_b"),
                     F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias("nxt"))
    cols = ["k", "seq", "v", "s", "c", "mx", "mn_b", "last_b", "nxt"]
    assert rows_of(got.select(*cols)) == rows_of(want.select(*cols))


def test_keyless_scan_spans_buckets(spark):
    df = spark.createDataFrame([(i, (i * 7919) % 101) for i in range(500)], "seq long, v long")
    got = keyed_scan(df, [], ["seq"], seq_bucket("seq", 16), [Scan("m", "max_before", F.col("v"))])
    expected, best = {}, None
    for i in range(500):
        expected[i] = best
        best = (i * 7919) % 101 if best is None else max(best, (i * 7919) % 101)
    assert {r.seq: r.m for r in got.collect()} == expected


def test_snapshot_by_key_and_keyless(spark):
    log = spark.createDataFrame([
        (1, "+I", "a", 1), (2, "+U", "a", 2), (3, "-D", "a", 2), (4, "+I", "b", 5),
        (5, "+I", "c", 1), (6, "-U", "c", 1), (7, "+U", "c", 9), (8, "+I", None, 4),
    ], "seq long, op string, name string, score int")
    keyed = snapshot(log, ["name"], ["seq"])
    assert rows_of(keyed) == Counter({("b", 5): 1, ("c", 9): 1, (None, 4): 1})
    keyless = snapshot(log.withColumn("name", F.lit("x")), None, ["seq"])
    # +I 1, +U 2, -D 2, +I 5, +I 1, -U 1, +U 9, +I 4 over one name: 1 and 5, 9, 4 stay live
    assert rows_of(keyless) == Counter({("x", 1): 1, ("x", 5): 1, ("x", 9): 1, ("x", 4): 1})


def test_read_records_with_custom_delimiter(spark):
    folder = tempfile.mkdtemp(prefix="records-")
    with open(os.path.join(folder, "feed.txt"), "w") as fh:
        fh.write("a,1;b,2;;c,3")
    got = [r.value for r in read_records(spark, folder, delimiter=";").collect()]
    assert got == ["a,1", "b,2", "", "c,3"]


def test_conform_by_position(spark):
    df = spark.createDataFrame([("1", 2.5), (None, None)], "x string, y double")
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("rate", T.FloatType())])
    out = conform(df, schema)
    assert out.schema == schema
    assert [tuple(r) for r in out.collect()] == [(1, 2.5), (None, None)]


def test_lookup_keeps_rows_that_the_dimension_lists(spark):
    dim = spark.createDataFrame([(i, f"n{i}") for i in range(10)], "k int, name string")
    facts = spark.createDataFrame([(i % 12,) for i in range(50)], "fk int")
    assert lookup_join(facts, dim, [("fk", "k")]).count() == sum(1 for i in range(50) if i % 12 < 10)
    assert lookup_join(facts, dim, [("fk", "k")], "left").where("name IS NULL").count() == sum(1 for i in range(50) if i % 12 >= 10)


def test_session_ids_across_buckets(spark):
    import datetime as dt

    from eventide.operators.joins import session_ids

    rng = random.Random(11)
    base = dt.datetime(2025, 3, 1)
    rows, t = [], 0.0
    for i in range(400):
        t += rng.choice([0.0, 1.0, 4.0, 5.0, 5.5, 12.0, 40.0])
        rows.append((rng.choice([1, 1, 1, 2, None]), i, base + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(rows, "k int, seq long, ts timestamp")
    got = {r.seq: r.session_start for r in session_ids(df, ["k"], "ts", 5.0, ["seq"], bucket_seconds=20.0).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        start, prev = None, None
        for _, seq, ts in mine:
            if prev is None or ts > prev + dt.timedelta(seconds=5):
                start = ts
            expected[seq] = start
            prev = ts
    assert got == expected


IDLE_COLUMNS = "user_id bigint, seq bigint, ts timestamp, n bigint"


def at(seconds):
    return dt.datetime(2025, 3, 1) + dt.timedelta(seconds=seconds)


def idle_changes(rows, idle_seconds):
    """The changelog of idle counts by a plain loop; rows without a time each open a count."""
    last, changes = {}, []
    for user, seq, ts, n in sorted(rows, key=lambda r: (r[2] is not None, r[2] or at(0), r[1])):
        before, count = last.get(user, (None, 0))
        if ts is None or before is None or ts >= before + dt.timedelta(seconds=idle_seconds):
            changes.append((seq, 0, user, "+I", n))
            count = 0
        else:
            changes += [(seq, 0, user, "-U", count + n - 1), (seq, 1, user, "+U", count + n)]
        if ts is not None:
            last[user] = (ts, count + n)
    return changes


@pytest.mark.parametrize("bucket_seconds", [4.0, 20.0, 1000.0])
def test_idle_counts_go_on_over_buckets(spark, bucket_seconds):
    rng = random.Random(5)
    times = [rng.choice([1, 1, 3, 9.5, 10, 10.5, 45]) for _ in range(300)]
    rows = [(rng.choice([1, 1, 1, 2, None]), i, at(sum(times[:i]) / 2), 1) for i in range(300)]
    rows += [(1, 300, None, 1), (1, 301, None, 1), (3, 302, None, 1), (1, 303, rows[40][2], 1), (4, 304, at(7), 5), (4, 305, at(12), 1)]
    df = spark.createDataFrame(rows, IDLE_COLUMNS)
    got = idle_count_changelog(df, ["user_id"], "ts", 10.0, ["ts", "seq"], bucket_seconds, [("seq", "seq")], weight="n")
    order = lambda r: (r[0], r[1])
    assert sorted(map(tuple, got.collect()), key=order) == sorted(idle_changes(rows, 10), key=order)
    assert not idle_count_changelog(df.limit(0), ["user_id"], "ts", 10.0, ["ts", "seq"], bucket_seconds, [("seq", "seq")]).count()


def test_idle_counts_shuffle_rows_once(spark):
    df = spark.createDataFrame([(1, 1, at(0), 1)], IDLE_COLUMNS)
    log = idle_count_changelog(df, ["user_id"], "ts", 10.0, ["ts", "seq"], 60.0, [("seq", "seq")])
    # The rows' own shuffle stands in both branches of the plan and runs once; two more carry counts between buckets.
    assert log._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 4
