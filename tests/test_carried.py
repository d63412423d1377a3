"""Streams that carry little between batches equal their batch jobs, in one run and in three."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from eventide.plans import activity, reference_sql, search
from eventide.streaming import carried
from eventide.streaming.runtime import BatchLedger, await_done, table_schema
from tests.compare import assert_same, duck
from tests.test_streaming import land, same, split_into_runs


@pytest.fixture(scope="module", params=["odd", "dense"])
def data_dir(request, spark, data_root, tmp_path_factory):
    """A stored data set, and made-up feeds so dense that windows fire again and counts go on."""
    if request.param == "odd":
        path = os.path.join(data_root, request.param)
        return path if os.path.isdir(path) else pytest.skip("no such data set")
    path, rng = str(tmp_path_factory.mktemp("dense")), random.Random(3)
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    actions = [(i, i % 2, "view", at(i / 3 - rng.choice([0, 0, 1, 5, 9, 30])), at(i / 3), i, None, "") for i in range(600)]
    actions += [actions[7], (600, None, "view", at(1), at(200), 1, None, ""), (601, 1, "view", None, at(200), 1, None, "")]
    spark.createDataFrame(actions, "action_id bigint, user_id bigint, action string, event_time timestamp, received_at timestamp, value bigint, city string, context string") \
        .coalesce(1).write.parquet(f"{path}/user_actions.parquet")
    clocks = [i * rng.choice([1, 1, 1, 1.5]) for i in range(400)]
    line = lambda i: f"2025-03-01 08:00:{i % 60:02d}.5,{rng.randrange(8)},word" if i % 50 else "no search"
    searches = [(i % 2, i // 2, at(s), line(i)) for i, s in enumerate(sorted(clocks))]
    spark.createDataFrame(searches + searches[:2], "kafka_partition int, kafka_offset bigint, received_at timestamp, line string") \
        .coalesce(1).write.parquet(f"{path}/search_log.parquet")
    assert activity.window_refirings_with_lateness(spark, path).where("firing > 2").count()
    assert search.search_count_changelog_idle(spark, path).where("cnt > 2").count()
    return path


def in_order(spark, data_dir, table, seq, start):
    folder, staged = split_into_runs(spark, data_dir, table, seq, 3)
    for part, path in staged:
        land(spark, part, path, f"{folder}/feed")
        await_done(start(spark, f"{folder}/feed", table_schema(spark, data_dir, table), f"{folder}/job"))
    return f"{folder}/job"


def test_refirings(spark, data_dir):
    want = activity.window_refirings_with_lateness(spark, data_dir)
    same(carried.stream_window_refirings(spark, data_dir), want, want.columns)
    root = in_order(spark, data_dir, "user_actions", "action_id", carried.window_refiring_stream)
    same(carried.read_firings(spark, root), want, want.columns)


def test_idle_counts(spark, data_dir, tmp_path):
    want = search.search_count_changelog_idle(spark, data_dir)
    same(carried.stream_search_count_changelog_idle(spark, data_dir), want, want.columns)
    log = spark.read.parquet(f"{data_dir}/search_log.parquet")
    log.selectExpr("*", "unix_micros(received_at) AS at").write.parquet(f"{tmp_path}/search_log.parquet")
    root = in_order(spark, str(tmp_path), "search_log", "at", carried.idle_count_stream)
    same(BatchLedger(spark, root).read_all("changes", carried.SEARCH_COUNT_CHANGE_SCHEMA), want, want.columns)


def test_dense_feeds_match_reference_sql(spark, data_dir):
    if not os.path.isdir(f"{data_dir}/user_actions.parquet"):
        return  # stored data sets are compared elsewhere
    con = duck("")
    for table in ("user_actions", "search_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet/*.parquet')")
    assert_same(activity.window_refirings_with_lateness(spark, data_dir), con, reference_sql.WINDOW_REFIRINGS_WITH_LATENESS_SQL)
    assert_same(search.search_count_changelog_idle(spark, data_dir), con, reference_sql.SEARCH_COUNT_CHANGELOG_IDLE_SQL)
