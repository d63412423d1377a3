"""Session and window joins on made-up feeds so dense that most rows find partners."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventide.plans import activity, reference_sql
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    path, rng = str(tmp_path_factory.mktemp("dense-joins")), random.Random(5)
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    actions = [(i, i % 5, rng.choice(["view", "purchase", "click", " Click"]), at(rng.randrange(3500)), at(i), i, None, "") for i in range(2000)]
    # Visits that end exactly at the gap, just past it, and across two time buckets.
    actions += [(3000 + i, 9, kind, at(s), at(s), i, None, "") for i, (kind, s) in enumerate(
        [("view", 0), ("purchase", 5), ("purchase", 10.5), ("view", 598), ("purchase", 602), ("view", 606)])]
    spark.createDataFrame(actions + actions[:9], "action_id bigint, user_id bigint, action string, event_time timestamp, received_at timestamp, value bigint, city string, context string") \
        .repartition(3).write.parquet(f"{path}/user_actions.parquet")
    searches = [(i % 2, i, at(i), f"2025-03-01 08:{i // 60 % 60:02d}:{i % 60:02d}.5,{i % 7},word{i % 3}") for i in range(0, 3500, 2)]
    spark.createDataFrame(searches, "kafka_partition int, kafka_offset bigint, received_at timestamp, line string").write.parquet(f"{path}/search_log.parquet")
    return path


@pytest.mark.parametrize("job, least", [("view_purchase_session_join", 100), ("click_search_window_join", 300)])
def test_pairs(spark, data_dir, job, least):
    con = duck("")
    for table in ("user_actions", "search_log"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet/*.parquet')")
    pairs = getattr(activity, job)(spark, data_dir)
    assert pairs.count() > least
    assert_same(pairs, con, getattr(reference_sql, f"{job.upper()}_SQL"))
