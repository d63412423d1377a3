"""Streams that correct what they wrote: the same table whatever order their input comes in."""

from __future__ import annotations

import datetime as dt

from eventide.plans import rates, reference_sql
from eventide.streaming import corrections, shop_traffic
from eventide.streaming.runtime import BatchLedger, await_done, table_schema
from tests.compare import assert_same, duck
from tests.test_streaming import data_dir, land, same, split_into_runs  # data_dir is a fixture


def over_runs(spark, data_dir, tables, start):
    """Run a stream over two tables in three runs, the latest part of the first one first."""
    (a, a_seq), (b, b_seq) = tables
    (folder, first), (_, second) = split_into_runs(spark, data_dir, a, a_seq, 3), split_into_runs(spark, data_dir, b, b_seq, 3)
    for (part_a, path_a), (part_b, path_b) in zip(reversed(first), second):
        land(spark, part_a, path_a, f"{folder}/a")
        land(spark, part_b, path_b, f"{folder}/b")
        await_done(start(spark, f"{folder}/a", table_schema(spark, data_dir, a), f"{folder}/b", table_schema(spark, data_dir, b), f"{folder}/job"))
    return f"{folder}/job"


def test_session_pairs_over_runs(spark, data_dir):
    root = over_runs(spark, data_dir, [("shop_views", "view_id"), ("shop_purchases", "purchase_id")], corrections.session_join_stream)
    pairs = corrections.read_session_pairs(spark, root)
    assert pairs.count()
    assert_same(pairs, duck(data_dir), reference_sql.STREAM_VIEW_PURCHASE_SESSION_JOIN_SQL)


def test_late_view_merges_two_sessions(spark, tmp_path):
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    views = "view_id bigint, user_id bigint, view_time timestamp"
    purchases = "purchase_id bigint, user_id bigint, purchase_time timestamp, value bigint"
    runs = [([(1, 7, at(0))], [(1, 7, at(8), 50)]), ([(2, 7, at(4))], [(2, 8, at(4), 60)]), ([(2, 7, at(4)), (3, None, at(4))], [])]
    sizes = []
    for i, (seen, bought) in enumerate(runs):
        v, p = spark.createDataFrame(seen, views), spark.createDataFrame(bought, purchases)
        land(spark, v, f"{tmp_path}/staging/v{i}", f"{tmp_path}/v")
        land(spark, p, f"{tmp_path}/staging/p{i}", f"{tmp_path}/p")
        await_done(corrections.session_join_stream(spark, f"{tmp_path}/v", v.schema, f"{tmp_path}/p", p.schema, f"{tmp_path}/job"))
        sizes.append(sorted((r.view_id, r.purchase_id) for r in corrections.read_session_pairs(spark, f"{tmp_path}/job").collect()))
    assert sizes == [[], [(1, 1), (2, 1)], [(1, 1), (2, 1)]]


def test_only_sessions_with_new_rows_are_written(spark):
    at = lambda s: dt.datetime(2025, 3, 1) + dt.timedelta(seconds=s)
    rows = [(7, False, 1, at(0), None, at(0)), (7, True, 1, at(5), 50, None), (7, True, 1, at(5), 50, None),  # a row that came twice
            (7, False, 2, at(20), None, at(20)), (8, True, 2, at(4), None, None)]
    df = spark.createDataFrame(rows, "user_id bigint, is_purchase boolean, id bigint, seen_at timestamp, value bigint, replaces timestamp")
    visits = corrections._gained_sessions(df, 5.0)
    got = sorted((r.user_id, r.is_purchase, r.id, r.session_start, r.last_seen) for r in visits.collect())
    assert got == [(7, False, 1, at(0), at(5)), (7, True, 1, at(0), at(5)), (7, True, 1, at(0), at(5)), (8, True, 2, at(4), at(4))]
    assert not corrections._gained_sessions(df.limit(0), 5.0).count()
    # Sessions are formed once: no join of the rows with a second copy of them.
    assert visits._jdf.queryExecution().executedPlan().toString().count("SortMergeJoin") <= 1


def test_tick_values_over_runs(spark, data_dir):
    root = over_runs(spark, data_dir, [("rate_ticks", "tick_id"), ("currency_orders", "order_id")],
                     lambda spark, t, ts, o, os, job: corrections.order_tick_value_stream(spark, o, os, t, ts, job))
    want = rates.order_value_asof_ticks(spark, data_dir)
    same(corrections.read_tick_values(spark, root), want, want.columns)


def test_order_tick_pairs_over_runs(spark, data_dir):
    root = over_runs(spark, data_dir, [("currency_orders", "order_id"), ("rate_ticks", "tick_id")], corrections.order_tick_interval_stream)
    want = rates.order_rate_interval_join(spark, data_dir)
    same(BatchLedger(spark, root).read_all("pairs", corrections.ORDER_TICK_SCHEMA), want, want.columns)


def test_traffic_report_over_runs(spark, data_dir):
    root = over_runs(spark, data_dir, [("shop_views", "view_id"), ("shop_purchases", "purchase_id")],
                     lambda *a: shop_traffic.shop_traffic_stream(*a, f"{a[-1]}/report"))
    assert_same(spark.read.parquet(f"{root}/report").drop("day"), duck(data_dir), reference_sql.STREAM_SHOP_TRAFFIC_REPORT_SQL)
