"""Jobs over the user activity log (``user_actions``) and the control rules acting on it.

Every job starts from the cleaned log: one row per ``action_id`` (redeliveries dropped),
action names trimmed and lower-cased, rows without user, action or event time set aside.
``action_id`` is the arrival sequence and ``received_at`` the processing-time clock.

One crawler account holds a large share of all rows, so per-user ordered computations run
through ``keyed_scan`` over ranges of ``action_id`` (or of event time) rather than one
window partition per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import epoch_millis, instant_to_local_text, time_bucket, window_bounds
from eventide.operators.aggregates import expiring_sum, pair_means, pending_pairs, running_count, running_sum
from eventide.operators.joins import enrich_first, session_join, window_join
from eventide.operators.keyed import block_by_control, first_rule, inactivity_alerts, pairs_after_rule, route
from eventide.operators.lateness import on_time_window_sums, watermark_audit, window_firings
from eventide.operators.scan import seq_bucket
from eventide.plans.search import parsed_searches
from eventide.session import job_folder
from eventide.sources.actions import clean_actions
from eventide.sources.tables import Parsed, read_table, store_parsed, stored, stored_routes

# Ranges of the arrival sequence scanned as one unit; bounds the rows of one window task.
ACTION_ID_BUCKET = 1 << 20
# Width of event-time buckets for per-user scans ordered by event time.
EVENT_BUCKET_SECONDS = 600.0
# Watermark delay, window size and allowed lateness of the lateness jobs.
WATERMARK_DELAY_SECONDS = 3.0
LATENESS_WINDOW_SECONDS = 10.0
ALLOWED_LATENESS_SECONDS = 3.0


def cleaned(spark: SparkSession, data_dir: str) -> Parsed:
    return clean_actions(read_table(spark, data_dir, "user_actions"))


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).rows


def id_bucket() -> F.Column:
    return seq_bucket("action_id", ACTION_ID_BUCKET)


def user_actions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned activity log and the unusable rows, each written as a table; returns the log."""
    return store_parsed(spark, cleaned(spark, data_dir), "actions").rows


def user_running_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("action_id", "user_id", "value")
    return running_sum(rows, ["user_id"], "value", ["action_id"], id_bucket())


def user_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("action_id", "user_id")
    out = running_count(rows, ["user_id"], ["action_id"], id_bucket())
    return out.withColumn("running_count", F.col("running_count").cast("bigint"))


def valued_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions(spark, data_dir).where(F.col("value").isNotNull())


def user_pair_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valued_actions(spark, data_dir).select("action_id", "user_id", "value")
    return pair_means(rows, ["user_id"], "value", ["action_id"], id_bucket())


def user_pending_pair_state_recomputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pairwise mean job holds after all input, recomputed from the log.

    The streaming job keeps this in its state store; this form checks it.
    """
    return pending_pairs(valued_actions(spark, data_dir), ["user_id"], "value", "action_id")


def user_expiring_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valued_actions(spark, data_dir).select("action_id", "user_id", "value", "received_at")
    out = expiring_sum(rows, ["user_id"], "value", "received_at", 10.0, ["action_id"], id_bucket())
    return out.select("action_id", "user_id", "value", "expiring_sum")


def user_latest_action_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 14 s event-time window, the action with the latest event time."""
    rows = actions(spark, data_dir).select("user_id", "action_id", "action", "event_time",
                                           *window_bounds(F.col("event_time"), 14.0))
    best = rows.groupBy("user_id", "window_start", "window_end").agg(F.max_by(
        F.struct("action_id", "action", "event_time"), F.struct("event_time", -F.col("action_id"))).alias("a"))
    return best.select("user_id", "window_start", "window_end", "a.action_id", "a.action", "a.event_time")


def _arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir)
    return rows.select("action", "action_id", "user_id", "value", *window_bounds(F.col("received_at"), 15.0))


def action_value_avg_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrival_windows(spark, data_dir).groupBy("action", "window_end").agg(
        F.avg(F.col("value").cast("double")).alias("avg_value"))


def action_value_max_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrival_windows(spark, data_dir).groupBy("action", "window_end").agg(F.max("value").alias("max_value"))


def action_value_argmax_window(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _arrival_windows(spark, data_dir).where(F.col("value").isNotNull())
    best = rows.groupBy("action", "window_end").agg(
        F.max_by(F.struct("action_id", "user_id", "value"), F.struct("value", "action_id")).alias("a"))
    return best.select("action", "window_end", "a.action_id", "a.user_id", "a.value")


def action_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions(spark, data_dir).select("action_id", "user_id", "event_time",
                                           *window_bounds(F.col("event_time"), 10.0))


def audited_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("action_id", "user_id", "event_time", "value")
    return watermark_audit(rows, "event_time", ["action_id"], id_bucket(), WATERMARK_DELAY_SECONDS,
                           LATENESS_WINDOW_SECONDS)


def action_watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audited_actions(spark, data_dir).select(
        "action_id", "event_time", "max_before", "watermark_before", "watermark_after", "window_end",
        "behind", "window_closed")


def late_action_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action routed 'main' (keyed by user) or 'late' (its window had closed on arrival), each route written as a table."""
    audited = audited_actions(spark, data_dir)
    late = F.col("window_closed")
    routed = audited.select("action_id", F.when(late, F.lit("late")).otherwise(F.lit("main")).alias("route"),
                            F.when(late, F.lit("late")).otherwise(F.col("user_id").cast("string")).alias("key"),
                            "window_start", "window_end")
    return stored_routes(routed, job_folder(spark, "late-split"))


def on_time_value_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_time_window_sums(audited_actions(spark, data_dir), ["user_id"], "value", LATENESS_WINDOW_SECONDS)


def window_refirings_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    audited = audited_actions(spark, data_dir).select("user_id", "window_start", "window_end", "action_id", "watermark_before")
    audited = stored(audited, job_folder(spark, "audited-actions"))  # read several times
    out = window_firings(audited, ["user_id"], "action_id", ALLOWED_LATENESS_SECONDS)
    return out.select("user_id", "window_start", F.col("firing").cast("int").alias("firing"), "action_id")


def user_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("user_id", "event_time", "action_id")
    return inactivity_alerts(rows, "user_id", "event_time", 60.0, "action_id",
                             time_bucket(F.col("event_time"), EVENT_BUCKET_SECONDS))


def localize_action_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions(spark, data_dir).select("action_id", epoch_millis(F.col("event_time")).alias("event_ms"),
                                           instant_to_local_text(F.col("event_time"), "+08:00").alias("local_text"))


def action_side_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main output for every action and an alerting side output for errors, written as two tables in one pass."""
    rows = actions(spark, data_dir).select("action_id", "user_id", "action")
    label = F.concat(F.lit("sideout-"), F.col("action_id").cast("string"))
    routed = route(rows, [("main", F.lit(True), F.lit(None)), ("side", F.col("action") == "error", label)])
    return stored_routes(routed.select("route", "action_id", "user_id", "action", "label"), job_folder(spark, "routed-actions"))


def purchase_first_signup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir)
    signups = rows.where(F.col("action") == "signup").select("user_id", "action_id", "city")
    purchases = rows.where(F.col("action") == "purchase").select(
        "user_id", F.col("action_id").alias("purchase_id"), F.col("event_time").alias("purchase_time"), "value")
    out = enrich_first(purchases, signups, "user_id", "action_id", "purchase_id",
                       {"action_id": "signup_id", "city": "signup_city"})
    return out.select("user_id", "signup_id", "signup_city", "purchase_id", "purchase_time", "value")


def view_purchase_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir)
    views = rows.where(F.col("action") == "view")
    purchases = rows.where(F.col("action") == "purchase")
    return session_join(views, purchases, "user_id", "event_time", "event_time", 5.0,
                        {"action_id": "view_id", "event_time": "view_time"},
                        {"action_id": "purchase_id", "event_time": "purchase_time", "value": "purchase_value"},
                        bucket_seconds=EVENT_BUCKET_SECONDS, keep=lambda sessions: stored(sessions, job_folder(spark, "sessions")))


def click_search_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = actions(spark, data_dir).where(F.col("action") == "click").select(
        "user_id", "action_id", F.col("event_time").alias("click_time"))
    searches = parsed_searches(spark, data_dir).rows.select(
        F.col("user_id").alias("_search_user"), "kafka_partition", "kafka_offset", "search_time", "word")
    out = window_join(clicks, searches, [("user_id", "_search_user")], "click_time", "search_time", 10.0)
    return out.select("user_id", "window_start", "window_end", "action_id", "click_time", "kafka_partition",
                      "kafka_offset", "search_time", "word")


def _rules(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rules = read_table(spark, data_dir, "control_rules")
    return rules.where((F.lower(F.col("kind")) == kind) & F.col("user_id").isNotNull())


def watched_user_action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("user_id", "action_id", "action")
    pairs = pairs_after_rule(rows, _rules(spark, data_dir, "watch"), "user_id", "action_id", "rule_seq",
                             ["action_id", "action"], id_bucket())
    return pairs.select("user_id", "prev_action_id", "prev_action", "action_id", "action")


def blocked_user_actions_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = actions(spark, data_dir).select("action_id", "user_id", "action", "event_time", "value")
    return block_by_control(rows, _rules(spark, data_dir, "block"), "user_id", "action_id", "rule_seq")


def blocked_user_purchase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blocked user: purchases that passed before the first block and purchases it stopped."""
    blocks = first_rule(_rules(spark, data_dir, "block"), "user_id", "rule_seq", "first_block_seq")
    purchases = actions(spark, data_dir).where(F.col("action") == "purchase").select("user_id", "action_id", "value")
    marked = purchases.join(blocks, "user_id").withColumn("_blocked", F.col("action_id") > F.col("first_block_seq"))
    agg = marked.groupBy("user_id").agg(
        F.count(F.when(~F.col("_blocked"), 1)).alias("kept_purchases"),
        F.sum(F.when(~F.col("_blocked"), F.col("value"))).alias("kept_value"),
        F.count(F.when(F.col("_blocked"), 1)).alias("blocked_purchases"),
        F.sum(F.when(F.col("_blocked"), F.col("value"))).alias("blocked_value"))
    out = blocks.join(agg, "user_id", "left")
    return out.select("user_id", "first_block_seq",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("kept_purchases", "kept_value", "blocked_purchases", "blocked_value")])
