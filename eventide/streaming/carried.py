"""Streams that give exactly what their batch jobs give, from little carried between batches.

The input comes in its arrival order, in any number of runs. Each micro-batch runs the batch
operator over its own rows and those few of earlier batches that can still matter: rows of
windows that late rows may fire again, or counts that have not been idle for long enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import plus_seconds, window_bounds
from eventide.operators.aggregates import idle_count_changelog
from eventide.operators.lateness import window_firings
from eventide.operators.scan import seq_bucket
from eventide.session import job_folder
from eventide.sources.search_log import parse_search_log
from eventide.streaming.jobs import (
    ARRIVAL_BUCKET_SECONDS, SEQ_BUCKET, carried_max, usable_actions, watermark_before, write_max)
from eventide.streaming.runtime import BatchLedger, await_done, read_stream, table_schema, table_source


# ---- windows that fire again --------------------------------------------------------------

MEMBER_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("action_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("watermark_before", T.TimestampType())])
FIRING_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                              T.StructField("firing", T.IntegerType()), T.StructField("action_id", T.LongType())])


def _firings(members: DataFrame, lateness_seconds: float) -> DataFrame:
    fired = window_firings(members, ["user_id"], "action_id", lateness_seconds)
    return fired.withColumn("firing", F.col("firing").cast("int"))


def window_refiring_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, window_seconds: float = 10.0,
                           delay_seconds: float = 3.0, lateness_seconds: float = 3.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each firing of each user's windows once, with all rows that it holds.

    A window fires when the watermark passes its end, and again for each row that comes within
    the allowed lateness. The watermark before a row is that of all earlier rows. Only rows of
    windows that can still fire are carried on.
    """
    ledger = BatchLedger(spark, root)
    raw = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select("user_id", "action_id", "event_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ledger.write_new(batch, "rows", batch_id, "action_id").select("*", *window_bounds(F.col("event_time"), window_seconds))
        before = carried_max(ledger, batch_id)
        write_max(ledger, spark, batch_id, rows, "event_time", before)
        since = F.lit(rows.agg(F.min("action_id")).first()[0]).cast("bigint")
        marked = watermark_before(rows, "event_time", ["action_id"], seq_bucket("action_id", SEQ_BUCKET), before, delay_seconds)
        members = marked.withColumnRenamed("_wm", "watermark_before").select(*MEMBER_SCHEMA.fieldNames())
        members = members.unionByName(ledger.read_batch("members", batch_id - 1, MEMBER_SCHEMA))
        ledger.write(members, "seen", batch_id)
        members = ledger.read_batch("seen", batch_id, MEMBER_SCHEMA)
        closed_before, closed_now = (plus_seconds(F.lit(m).cast("timestamp"), -delay_seconds) for m in (before, carried_max(ledger, batch_id + 1)))
        end = plus_seconds(F.col("window_start"), window_seconds)
        closes = (end <= closed_now) & (closed_before.isNull() | (end > closed_before))
        fired = _firings(members, lateness_seconds).where(F.when(F.col("fired_by").isNull(), closes).otherwise(F.col("fired_by") >= since))
        ledger.write(fired.select(*FIRING_SCHEMA.fieldNames()), "firings", batch_id)
        done = plus_seconds(F.col("window_end"), lateness_seconds) <= closed_now
        ledger.write(members.where(done.isNull() | ~done), "members", batch_id)

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def read_firings(spark: SparkSession, root: str, window_seconds: float = 10.0, delay_seconds: float = 3.0) -> DataFrame:
    """All firings if the input ends here: those written, and one of each window that is still open."""
    ledger = BatchLedger(spark, root)
    last = ledger.last_batch("members")
    watermark = plus_seconds(F.lit(carried_max(ledger, last + 1)).cast("timestamp"), -delay_seconds)
    waiting = _firings(ledger.read_batch("members", last, MEMBER_SCHEMA), 0.0).where(
        F.col("fired_by").isNull() & (plus_seconds(F.col("window_start"), window_seconds) > watermark))
    return ledger.read_all("firings", FIRING_SCHEMA).unionByName(waiting.select(*FIRING_SCHEMA.fieldNames()))


def stream_window_refirings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's ten-second windows as they fire, and fire again for rows up to three seconds late."""
    root = job_folder(spark, "stream_window_refirings")
    await_done(window_refiring_stream(spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), root))
    return read_firings(spark, root)


# ---- counts that start again after idle time ----------------------------------------------

SEARCH_COUNT_CHANGE_SCHEMA = T.StructType([
    T.StructField("trigger_partition", T.IntegerType()), T.StructField("trigger_offset", T.LongType()), T.StructField("sub", T.IntegerType()),
    T.StructField("user_id", T.LongType()), T.StructField("op", T.StringType()), T.StructField("cnt", T.LongType())])
COUNT_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("received_at", T.TimestampType()), T.StructField("cnt", T.LongType())])


def idle_count_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, idle_seconds: float = 10.0,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Search count per user as a changelog; a count starts again after ``idle_seconds`` without a search.

    Time is when a record was received. A user's last count goes on to the next batch as one row
    that stands for the searches it counts, and only while it has not been idle for too long.
    """
    ledger = BatchLedger(spark, root)
    raw = read_stream(spark, source, schema, max_files_per_trigger).dropDuplicates(["kafka_partition", "kafka_offset"])
    order = ["received_at", "kafka_partition", "kafka_offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_search_log(batch)
        ledger.write(parsed.quarantine, "quarantine", batch_id)
        rows = parsed.rows.select("user_id", *order, F.lit(1).cast("bigint").alias("cnt"))
        carried = ledger.read_batch("counts", batch_id - 1, COUNT_SCHEMA).select(  # ahead of records received at the same time
            "user_id", "received_at", F.lit(-1).alias("kafka_partition"), F.lit(-1).cast("bigint").alias("kafka_offset"), "cnt")
        rows = rows.unionByName(carried).persist()  # parsed once, though buckets are read twice below
        log = idle_count_changelog(rows, ["user_id"], "received_at", idle_seconds, order, ARRIVAL_BUCKET_SECONDS,
                                   [("kafka_partition", "trigger_partition"), ("kafka_offset", "trigger_offset"), ("received_at", "received_at")], weight="cnt")
        log = log.persist()
        ledger.write(log.where("trigger_partition >= 0").select(*SEARCH_COUNT_CHANGE_SCHEMA.fieldNames()), "changes", batch_id)
        now = F.lit(log.agg(F.max("received_at")).first()[0]).cast("timestamp")
        at = F.struct("received_at", "trigger_partition", "trigger_offset")
        live = log.where((F.col("op") != "-U") & (F.col("received_at") > plus_seconds(now, -idle_seconds)))
        last = live.groupBy("user_id").agg(F.max("received_at").alias("received_at"), F.max_by("cnt", at).alias("cnt"))
        ledger.write(last, "counts", batch_id)
        log.unpersist()
        rows.unpersist()
        batch.unpersist()

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_search_count_changelog_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes of each user's search count, which starts again after ten seconds without a search."""
    root = job_folder(spark, "stream_search_count_changelog_idle")
    await_done(idle_count_stream(spark, table_source(data_dir, "search_log"), table_schema(spark, data_dir, "search_log"), root))
    return BatchLedger(spark, root).read_all("changes", SEARCH_COUNT_CHANGE_SCHEMA)
