"""Streaming jobs: equal to their batch forms, and resumable across runs without loss or repeats.

Resume tests split a stored table into a few files by ranges of its sequence column and
let each run find one more file, so every run is one micro-batch that starts from the
checkpoint the previous run left.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import activity, rates, sales
from eventide.sources.actions import clean_actions
from eventide.streaming import corrections, jobs
from eventide.streaming.runtime import BatchLedger, await_done, table_schema
from tests.compare import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {request.param}")
    return path


def same(a, b, cols):
    got, want = rows_of(a.select(*cols)), rows_of(b.select(*cols))
    assert got == want, f"{sum(got.values())} vs {sum(want.values())}: extra {list(got - want)[:3]} missing {list(want - got)[:3]}"


def test_resumable_count_equals_batch(spark, data_dir):
    same(jobs.resumable_user_count(spark, data_dir), activity.user_running_count(spark, data_dir),
         ["action_id", "user_id", "running_count"])


def test_pending_pairs_read_from_state(spark, data_dir):
    same(jobs.user_pending_pair_state(spark, data_dir), activity.user_pending_pair_state_recomputed(spark, data_dir),
         ["user_id", "pending_count", "pending_sum"])


def test_versioned_view_equals_batch_changelog(spark, data_dir):
    cols = ["trigger_id", "op", "tick_id", "currency", "conversion_rate", "update_time"]
    same(jobs.stream_rate_versioned_view(spark, data_dir), rates.rate_ticks_latest_changelog(spark, data_dir), cols)


def test_interval_stream_equals_batch_join(spark, data_dir):
    stream = corrections.stream_order_rate_interval_join(spark, data_dir)
    same(stream, rates.order_rate_interval_join(spark, data_dir), stream.columns)


def expected_top_changelog(reports, n=5):
    """Replay the reports in report_id order with a plain list per category."""
    tops, out = {}, Counter()
    for report_id, category, value in sorted(reports):
        top = tops.setdefault(category, [])
        if len(top) < n:
            top.append((value, report_id))
            out[(report_id, 0, "+I", category, report_id, value)] += 1
            continue
        worst = min(top, key=lambda r: (r[0], -r[1]))
        if value > worst[0] or (value == worst[0] and report_id < worst[1]):
            top.remove(worst)
            top.append((value, report_id))
            out[(report_id, 0, "+I", category, report_id, value)] += 1
            out[(report_id, 1, "-D", category, worst[1], worst[0])] += 1
    return out


def test_top5_changelog_replays_and_folds_to_top5(spark, data_dir):
    log = jobs.category_top5_sales_changelog(spark, data_dir)
    reports = [(r.report_id, r.category, r.sales) for r in spark.read.parquet(f"{data_dir}/product_sales.parquet")
               .where("category IS NOT NULL AND sales IS NOT NULL").select("report_id", "category", "sales").collect()]
    assert rows_of(log.select("trigger_id", "sub", "op", "category", "report_id", "sales")) == expected_top_changelog(reports)
    live = log.groupBy("category", "report_id", "sales").agg(
        F.sum(F.when(F.col("op") == "+I", 1).otherwise(-1)).alias("n")).where("n > 0")
    same(live, sales.category_top5_sales(spark, data_dir), ["category", "report_id", "sales"])


def split_into_runs(spark, data_dir, table, seq, parts):
    """Write ``table`` as ``parts`` files of consecutive ``seq`` ranges; return (folder, [paths])."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    lo, hi = df.agg(F.min(seq), F.max(seq)).first()
    width = (hi - lo) // parts + 1
    folder = tempfile.mkdtemp(prefix=f"feed-{table}-")
    staged = []
    for i in range(parts):
        part = df.where((F.col(seq) >= lo + i * width) & (F.col(seq) < lo + (i + 1) * width))
        staged.append((part, f"{folder}/staging/part{i}"))
    return folder, staged


def land(spark, part, path, feed):
    """Write one part and move its data file into the feed folder, as a new file landing."""
    part.coalesce(1).write.mode("overwrite").parquet(path)
    name = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
    os.makedirs(feed, exist_ok=True)
    os.replace(os.path.join(path, name), os.path.join(feed, os.path.basename(path) + ".parquet"))


def test_running_count_resumes_over_runs(spark, data_dir):
    folder, staged = split_into_runs(spark, data_dir, "user_actions", "action_id", 3)
    schema = table_schema(spark, data_dir, "user_actions")
    feed, out, ck = f"{folder}/feed", f"{folder}/out", f"{folder}/checkpoint"
    for part, path in staged:
        land(spark, part, path, feed)
        await_done(jobs.running_count_stream(spark, feed, schema, out, ck))
    same(spark.read.parquet(out), activity.user_running_count(spark, data_dir), ["action_id", "user_id", "running_count"])


def test_dedupe_resumes_without_repeats(spark, data_dir):
    folder, staged = split_into_runs(spark, data_dir, "currency_orders", "order_id", 3)
    schema = table_schema(spark, data_dir, "currency_orders")
    feed, out, ck = f"{folder}/feed", f"{folder}/out", f"{folder}/checkpoint"
    for part, path in staged:
        land(spark, part, path, feed)
        await_done(jobs.dedupe_orders_stream(spark, feed, schema, out, ck))
    # the last part is delivered again as a new file: its orders must not be written twice
    land(spark, staged[-1][0], staged[-1][1] + "_again", feed)
    await_done(jobs.dedupe_orders_stream(spark, feed, schema, out, ck))
    got = spark.read.parquet(out)
    assert got.count() == got.select("order_id").distinct().count()
    same(got, rates.currency_orders_first_arrival(spark, data_dir), got.columns)


def test_late_split_judges_each_batch_by_earlier_batches(spark, data_dir):
    folder, staged = split_into_runs(spark, data_dir, "user_actions", "action_id", 3)
    schema = table_schema(spark, data_dir, "user_actions")
    feed, root = f"{folder}/feed", f"{folder}/ledger"
    for part, path in staged:
        land(spark, part, path, feed)
        await_done(jobs.late_split_stream(spark, feed, schema, root))
    ledger = BatchLedger(spark, root)
    got_main = {r.action_id for r in ledger.read_all("main", jobs.SPLIT_SCHEMA).collect()}
    got_late = {r.action_id for r in ledger.read_all("late", jobs.SPLIT_SCHEMA).collect()}

    expected_main, expected_late, max_before = set(), set(), None
    for part, _ in staged:
        rows = clean_actions(part).rows.select("action_id", "event_time").collect()
        for r in rows:
            end_s = (int(r.event_time.timestamp()) // 10 + 1) * 10
            late = max_before is not None and end_s <= max_before.timestamp() - 3
            (expected_late if late else expected_main).add(r.action_id)
        batch_max = max((r.event_time for r in rows), default=None)
        if batch_max is not None:
            max_before = batch_max if max_before is None else max(max_before, batch_max)
    assert got_main == expected_main
    assert got_late == expected_late


def test_buffered_export_sends_whole_chunks_once(spark, data_dir):
    folder, staged = split_into_runs(spark, data_dir, "user_actions", "action_id", 2)
    schema = table_schema(spark, data_dir, "user_actions")
    feed, root = f"{folder}/feed", f"{folder}/export"
    for part, path in staged:
        land(spark, part, path, feed)
        await_done(jobs.buffered_export_stream(spark, feed, schema, root, 7))
    jobs.flush_export(spark, root)
    chunks = spark.read.parquet(f"{root}/chunks")
    sizes = {r.chunk: r.n for r in chunks.groupBy("chunk").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert all(n == 7 for c, n in sizes.items() if c != "final")
    assert sizes.get("final", 0) < 7
    same(chunks.drop("chunk"), activity.actions(spark, data_dir), ["action_id"])


def test_stream_alerts_equal_batch_alerts(spark, data_dir):
    same(jobs.stream_user_inactivity_alerts(spark, data_dir), activity.user_inactivity_alerts(spark, data_dir), ["user_id", "alert_time", "count"])


def test_late_rows_correct_alerts(spark, data_dir):
    root = in_any_order(spark, data_dir, "user_actions", "action_id",
                        lambda feed, schema, job: jobs.inactivity_stream(spark, feed, schema, f"{job}/out", f"{job}/checkpoint"))
    same(jobs.read_alerts(spark, f"{root}/out", f"{root}/checkpoint"), activity.user_inactivity_alerts(spark, data_dir), ["user_id", "alert_time", "count"])


def test_buffered_export_calls_the_receiver_per_chunk(spark, data_dir):
    folder, staged = split_into_runs(spark, data_dir, "user_actions", "action_id", 2)
    schema = table_schema(spark, data_dir, "user_actions")
    feed, root, received = f"{folder}/feed", f"{folder}/export", f"{folder}/received"
    os.makedirs(received)

    def send(chunk_id, rows):
        # an idempotent receiver: one file per chunk id, replaced if the chunk is sent again
        with open(os.path.join(received, f"{chunk_id}.txt"), "w") as fh:
            fh.write("\n".join(str(r["action_id"]) for r in rows))

    for part, path in staged:
        land(spark, part, path, feed)
        await_done(jobs.buffered_export_stream(spark, feed, schema, root, 11, send=send))
    jobs.flush_export(spark, root, send=send)
    chunks = {}
    for name in os.listdir(received):
        with open(os.path.join(received, name)) as fh:
            chunks[name[:-4]] = [int(x) for x in fh.read().split("\n") if x]
    assert all(len(ids) == 11 for c, ids in chunks.items() if c != "final")
    assert len(chunks.get("final", [])) < 11
    sent = sorted(i for ids in chunks.values() for i in ids)
    assert sent == sorted(r.action_id for r in activity.actions(spark, data_dir).select("action_id").collect())
    numbered = sorted((int(c), ids) for c, ids in chunks.items() if c != "final")
    flat = [i for _, ids in numbered for i in ids] + sorted(chunks.get("final", []))
    assert flat == sorted(flat)


def in_any_order(spark, data_dir, table, seq, start):
    """Run a stream once per part of a stored table, the latest part first."""
    folder, staged = split_into_runs(spark, data_dir, table, seq, 3)
    schema = table_schema(spark, data_dir, table)
    for part, path in reversed(staged):
        land(spark, part, path, f"{folder}/feed")
        await_done(start(f"{folder}/feed", schema, f"{folder}/job"))
    return f"{folder}/job"


def test_window_amounts_count_late_orders(spark, data_dir):
    root = in_any_order(spark, data_dir, "currency_orders", "order_id", lambda *a: jobs.tumbling_amount_stream(spark, *a))
    same(jobs.read_amounts(spark, root), rates.currency_amount_tumbling_sum(spark, data_dir),
         ["currency", "window_start", "window_end", "total_amount", "n_orders"])


def test_latest_actions_take_late_rows(spark, data_dir):
    root = in_any_order(spark, data_dir, "user_actions", "action_id", lambda *a: jobs.latest_action_window_stream(spark, *a))
    same(jobs.read_latest_actions(spark, root), activity.user_latest_action_window(spark, data_dir),
         ["user_id", "window_start", "window_end", "action_id", "action", "event_time"])


def test_current_rates_are_merged_over_runs(spark, data_dir):
    root = in_any_order(spark, data_dir, "rate_changelog", "kafka_offset", lambda *a: jobs.current_rates_stream(spark, *a))
    changes = rates.decoded_changes(spark, data_dir).rows
    same(jobs.read_current_rates(spark, root), rates.live_rates(rates.last_changes(changes)),
         ["currency", "conversion_rate", "update_time", "version_time"])
    assert BatchLedger(spark, root).last_batch("quarantine") == 2
