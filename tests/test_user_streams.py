"""Streams that carry one row per user: equal to the batch jobs over three runs, and joined as tables for many users."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventide.plans import activity
from eventide.streaming import jobs
from eventide.streaming.runtime import BatchLedger, await_done
from tests.test_streaming import land, same

ACTIONS = "action_id bigint, user_id bigint, action string, event_time timestamp, received_at timestamp, value bigint, city string, context string"
RULES = "rule_seq bigint, user_id bigint, kind string, rule string, issued_at timestamp"


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Activity and rules of a few users, made up for the test, as stored tables."""
    path, rng = str(tmp_path_factory.mktemp("user-feeds")), random.Random(3)
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    kinds = ["signup", "purchase", "click", " Purchase"]
    actions = [(2 * i, rng.choice([None, *range(12)]), rng.choice(kinds), at(rng.randrange(3000)), at(i * 3), rng.choice([None, 1, 2, 30]), f"c{i % 5}", "")
               for i in range(600)]
    spark.createDataFrame(actions + actions[:20], ACTIONS).coalesce(1).write.parquet(f"{path}/user_actions.parquet")
    rules = [(2 * rng.randrange(600) + 1, rng.choice([None, *range(8)]), kind, "", at(0)) for kind in ("block", "Watch", "watch", "BLOCK") for _ in range(4)]
    spark.createDataFrame(rules, RULES).coalesce(1).write.parquet(f"{path}/control_rules.parquet")
    return path


def control(kind):
    return lambda spark, a, sa, r, sr, out, ck: jobs.control_stream(spark, a, sa, r, sr, kind, out, ck)


def single(stream, **options):
    return lambda spark, a, sa, r, sr, out, ck: stream(spark, a, sa, out, ck, **options)


@pytest.mark.parametrize("start, job", [
    (control("watch"), activity.watched_user_action_pairs),
    (single(jobs.running_sum_stream), activity.user_running_value_sum),
    (single(jobs.running_sum_stream, ttl_seconds=10.0), activity.user_expiring_value_sum),
    (control("block"), activity.blocked_user_actions_filter),
    (single(jobs.first_signup_stream), activity.purchase_first_signup_enrich),
    (single(jobs.running_count_stream), activity.user_running_count),
    (single(jobs.pair_mean_stream), activity.user_pair_mean)],
    ids=["watch", "sum", "expiring", "block", "signup", "count", "pairs"])
def test_three_runs_equal_the_batch_job(spark, feeds, tmp_path, start, job):
    actions, rules = (spark.read.parquet(f"{feeds}/{t}.parquet") for t in ("user_actions", "control_rules"))
    for i in range(3):
        for df, seq, name in ((actions, "action_id", "a"), (rules, "rule_seq", "r")):
            land(spark, df.where(F.col(seq).between(400 * i, 400 * i + 399)), f"{tmp_path}/staging/{name}{i}", f"{tmp_path}/{name}")
        await_done(start(spark, f"{tmp_path}/a", actions.schema, f"{tmp_path}/r", rules.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    want = job(spark, feeds)
    assert want.count() > 20
    same(jobs.read_results(spark, f"{tmp_path}/out"), want, want.columns)


def test_many_users_are_handled_as_tables(spark):
    """200,000 users with a rule before the second of their three actions."""
    rows = spark.range(800_000).selectExpr("id % 200000 AS user_id", "id AS seq", "id BETWEEN 200000 AND 399999 AS is_control", "id AS action_id", "'view' AS action",
                                           "timestamp_seconds(id) AS event_time", "id AS value")
    nobody = spark.createDataFrame([], "user_id bigint, seq bigint, action_id bigint, action string")
    assert jobs.unblocked(rows, nobody).count() == 200_000
    assert jobs.watched_pairs(rows, nobody).where("action_id = prev_action_id + 200000").count() == 200_000
    assert jobs.last_watched(rows, nobody, None).where("action_id >= 600000").count() == 200_000


def test_last_alert_comes_with_the_watermark_and_is_corrected(spark, tmp_path):
    """User 1 is idle from the start, user 2 comes much later, and then a late row of user 1."""
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    logs = []
    for i, (user, second) in enumerate([(1, 0), (2, 1000), (1, 30)]):
        part = spark.createDataFrame([(i, user, "view", at(second), at(i), 1, "", "")], ACTIONS)
        land(spark, part, f"{tmp_path}/staging/a{i}", f"{tmp_path}/a")
        await_done(jobs.inactivity_stream(spark, f"{tmp_path}/a", part.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        log = BatchLedger(spark, f"{tmp_path}/out").read_batch("changes", i, jobs.ALERT_CHANGE_SCHEMA)
        logs.append(sorted((r.op, r.user_id, int(r.alert_time.timestamp() - at(0).timestamp()), r["count"]) for r in log.collect()))
    assert logs == [[], [("+I", 1, 60, 1)], [("+I", 1, 90, 2), ("-D", 1, 60, 1)]]
    alerts = jobs.read_alerts(spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted((r.user_id, r["count"]) for r in alerts.collect()) == [(1, 2), (2, 1)]


@pytest.mark.parametrize("start", [
    single(jobs.inactivity_stream), single(jobs.running_sum_stream, ttl_seconds=10.0), control("block"), single(jobs.first_signup_stream), single(jobs.running_count_stream)],
    ids=["alerts", "expiring", "block", "signup", "count"])
def test_redelivered_actions_count_once_without_a_state_of_ids(spark, feeds, tmp_path, start):
    """All actions come, then the later half again beside new copies of the earlier one."""
    actions, rules = (spark.read.parquet(f"{feeds}/{t}.parquet") for t in ("user_actions", "control_rules"))
    land(spark, rules, f"{tmp_path}/staging/r", f"{tmp_path}/r")
    counts = []
    for i, part in enumerate((actions, actions.where("action_id >= 600"), actions.where("action_id < 600"))):
        land(spark, part, f"{tmp_path}/staging/a{i}", f"{tmp_path}/a")
        await_done(start(spark, f"{tmp_path}/a", actions.schema, f"{tmp_path}/r", rules.schema, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
        out = f"{tmp_path}/out/changes" if (tmp_path / "out" / "changes").exists() else f"{tmp_path}/out"
        counts.append(spark.read.parquet(out).count())
    assert counts[0] > 20 and len(set(counts)) == 1
    assert not (tmp_path / "checkpoint" / "state").exists()
