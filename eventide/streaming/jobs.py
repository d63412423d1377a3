"""Streaming jobs over the feeds, each restartable from its checkpoint.

Every job has a builder that takes source paths (folders or globs of parquet files), an
output folder and a checkpoint folder and returns the started query; a ``(spark,
data_dir)`` form runs the job to completion over the stored tables in a fresh folder under
the shared checkpoint root and returns what it wrote.

Four kinds of plans are used:

* Spark's own stateful operators where their semantics are the job's: deduplication and
  the watermarked stream-stream interval join.
* ``transformWithStateInPandas`` with the processors in ``processors`` for keyed state
  machines over few keys (latest-version changelogs, top-N, score totals).
* Batch operators over a micro-batch and one carried row per user, for running counts and
  sums, pair means, rules and first signups, so that users are not handled one by one.
* ``foreachBatch`` with a ``BatchLedger`` where a record's fate depends on the exact
  watermark before it (the greatest event time of all earlier records), which Spark only
  advances between micro-batches. Within a batch the running maximum is an ordered scan;
  across batches it is carried in the ledger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import floor_time, plus_seconds, time_bucket, window_bounds
from eventide.operators.aggregates import expiring_sum, pair_means, pending_pairs, running_sum
from eventide.operators.changelog import snapshot
from eventide.operators.joins import enrich_first
from eventide.operators.keyed import first_rule, idle_ends, route
from eventide.operators.scan import Scan, keyed_scan, seq_bucket
from eventide.plans.rates import (
    amount_per_window, current_rate_lookup, first_orders, last_changes, live_rates, value_orders, version_intervals)
from eventide.plans.tickets import price_at_order_time
from eventide.session import job_folder
from eventide.sources.actions import normalise_action
from eventide.sources.cdc import decode_rate_changelog
from eventide.sources.changelog_csv import parse_score_changes, parse_seat_price_log
from eventide.sources.search_log import parse_search_log
from eventide.streaming import processors
from eventide.streaming.processors import LatestVersion, TopN, TotalsChangelog
from eventide.streaming.runtime import (
    BatchLedger, append_to_parquet, await_done, read_stream, table_schema, table_source)

# The processors ship to Python workers by value, so a cluster runs them without the
# package installed on every node (they depend on pandas and pyspark only).
cloudpickle.register_pickle_by_value(processors)

ARRIVAL_BUCKET_SECONDS = 60.0
EVENT_BUCKET_SECONDS = 600.0
SEQ_BUCKET = 1 << 20


def usable_actions(raw: DataFrame) -> DataFrame:
    usable = F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("event_time").isNotNull()
    return raw.where(usable).withColumn("action", normalise_action(F.col("action")))


def _run(spark: SparkSession, job: str, start: Callable[[str, str], StreamingQuery]) -> str:
    folder = job_folder(spark, job)
    await_done(start(f"{folder}/out", f"{folder}/checkpoint"))
    return folder


# ---- one carried row per user -------------------------------------------------------------

def carry_on(rows: DataFrame, out: str, checkpoint: str, carried: str, make: Callable[[DataFrame, DataFrame], DataFrame],
             keep: Callable[[DataFrame, DataFrame, DataFrame], DataFrame], once: tuple[str, ...] = ("action_id",)) -> StreamingQuery:
    """Append to ``out`` what ``make(new, before)`` gives for each micro-batch.

    ``new`` are its rows without redelivered ones, which are equal in the columns ``once``.
    ``before`` is what the batch before carried on, at most one row per user with the columns
    ``carried``; ``keep(new, before, written)`` gives what this batch carries on. It lies in the
    checkpoint folder. Every batch replaces its own folders, so a retried one repeats nothing.
    """
    spark, schema = rows.sparkSession, T.StructType.fromDDL(carried)
    folder, name = out.rsplit("/", 1)
    results, progress = BatchLedger(spark, folder), BatchLedger(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new, before = progress.write_new(batch, "rows", batch_id, *once), progress.read_batch("carried", batch_id - 1, schema)
        made = make(new, before)
        results.write(made, name, batch_id)
        written = results.read_batch(name, batch_id, made.schema)
        progress.write(keep(new, before, written).select(*schema.fieldNames()), "carried", batch_id)

    return (rows.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """The rows of all batches so far."""
    return spark.read.parquet(out).drop("batch_id")


#: The order in which a user's rows count: the carried one, then new ones by id.
IN_TURN = ["is_new", "action_id"]


def behind(new: DataFrame, carried: DataFrame) -> DataFrame:
    """New rows and carried ones together, marked for ``IN_TURN``."""
    return new.withColumn("is_new", F.lit(True)).unionByName(carried.withColumn("is_new", F.lit(False)), allowMissingColumns=True)


def turn_bucket() -> F.Column:
    return F.when(F.col("is_new"), seq_bucket("action_id", SEQ_BUCKET)).otherwise(F.lit(-1 << 62))


def last_in_turn(rows: DataFrame, *columns: str) -> DataFrame:
    """Each user's last row."""
    last = rows.groupBy("user_id").agg(F.max_by(F.struct(*columns), F.struct(*IN_TURN)).alias("_last"))
    return last.select("user_id", "_last.*")


def running_count_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-user running count of cleaned actions in action_id order, written exactly once."""
    rows = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select(
        "action_id", "user_id", F.lit(1).cast("bigint").alias("n"))

    def make(new: DataFrame, before: DataFrame) -> DataFrame:
        counted = running_sum(behind(new, before), ["user_id"], "n", IN_TURN, turn_bucket(), "running_count")
        return counted.where("is_new").select("action_id", "user_id", "running_count")

    def keep(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        return new.select("user_id", "n").unionByName(before).groupBy("user_id").agg(F.sum("n").alias("n"))

    return carry_on(rows, out, checkpoint, "user_id bigint, n bigint", make, keep)


def resumable_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "resumable_user_count", lambda out, ck: running_count_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck))
    return read_results(spark, f"{folder}/out")


def pair_mean_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Per-user integer mean of each consecutive pair of valued actions; the unpaired half
    is carried on."""
    rows = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).where(
        F.col("value").isNotNull()).select("action_id", "user_id", "value")

    def make(new: DataFrame, before: DataFrame) -> DataFrame:
        return pair_means(behind(new, before), ["user_id"], "value", IN_TURN, turn_bucket(), end_col="action_id")

    def keep(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        rows = behind(new, before).withColumn("turn", F.struct(*IN_TURN))
        return pending_pairs(rows, ["user_id"], "value", "turn").withColumnRenamed("pending_sum", "value")

    return carry_on(rows, out, checkpoint, "user_id bigint, value bigint", make, keep)


def read_pending_pairs(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Users holding an unpaired value, read from what the pair-mean job carries on."""
    ledger = BatchLedger(spark, checkpoint)
    pending = ledger.read_batch("carried", ledger.last_batch("carried"), T.StructType.fromDDL("user_id bigint, value bigint"))
    return pending.select("user_id", F.lit(1).cast("bigint").alias("pending_count"), F.col("value").alias("pending_sum"))


def user_pending_pair_state(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "user_pending_pair_state", lambda out, ck: pair_mean_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck))
    return read_pending_pairs(spark, f"{folder}/checkpoint")


# ---- keyed state with transformWithStateInPandas ------------------------------------------

def latest_tick_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Versioned view of the rate ticks: the latest tick per currency as a changelog."""
    ticks = read_stream(spark, source, schema, max_files_per_trigger)
    changes = ticks.groupBy("currency").transformWithStateInPandas(
        statefulProcessor=LatestVersion("tick_id", "update_time", ["conversion_rate"], "currency"),
        outputStructType="trigger_id long, op string, tick_id long, currency string, "
                         "conversion_rate decimal(32,2), update_time timestamp",
        outputMode="Append", timeMode="None")
    return append_to_parquet(changes, out, checkpoint)


def stream_rate_versioned_view(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_rate_versioned_view", lambda out, ck: latest_tick_stream(
        spark, table_source(data_dir, "rate_ticks"), table_schema(spark, data_dir, "rate_ticks"), out, ck))
    return spark.read.parquet(f"{folder}/out")


def top_reports_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                       n: int = 5, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Top-n sales reports per category maintained as a changelog while reports arrive."""
    reports = read_stream(spark, source, schema, max_files_per_trigger).where(
        F.col("category").isNotNull() & F.col("sales").isNotNull()).select("report_id", "category", "sales")
    changes = reports.groupBy("category").transformWithStateInPandas(
        statefulProcessor=TopN("report_id", "sales", "category", n),
        outputStructType="trigger_id long, sub long, op string, category long, report_id long, sales long",
        outputMode="Append", timeMode="None")
    typed = changes.select("trigger_id", F.col("sub").cast("int").alias("sub"), "op",
                           F.col("category").cast("int").alias("category"), "report_id", "sales")
    return append_to_parquet(typed, out, checkpoint)


def category_top5_sales_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "category_top5_sales_changelog", lambda out, ck: top_reports_stream(
        spark, table_source(data_dir, "product_sales"), table_schema(spark, data_dir, "product_sales"), out, ck))
    return spark.read.parquet(f"{folder}/out")


# ---- inactivity alerts --------------------------------------------------------------------

SEEN_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("action_id", T.LongType()), T.StructField("event_time", T.TimestampType())])
ALERT_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("alert_time", T.TimestampType()), T.StructField("count", T.LongType())])
ALERT_CHANGE_SCHEMA = T.StructType([T.StructField("op", T.StringType()), *ALERT_SCHEMA.fields])


def inactivity_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                      timeout_seconds: float = 60.0, delay_seconds: float = 10.0,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Event-time inactivity alerts, appended as a changelog that late rows correct.

    A user's last alert so far waits until the watermark passes it, also when the user has no new
    rows; all others are written at once. A micro-batch finds the alerts of its own users again over
    all their rows, and writes what came (``+I``) and what no longer holds (``-D``). The watermark
    only decides when an alert is due: no row is dropped for being late.
    """
    ledger = BatchLedger(spark, out)
    raw = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select(*SEEN_SCHEMA.fieldNames())
    alert = ALERT_SCHEMA.fieldNames()

    def alerts(rows: DataFrame, watermark: F.Column) -> DataFrame:
        ends = idle_ends(rows, "user_id", "event_time", timeout_seconds, "action_id", time_bucket(F.col("event_time"), EVENT_BUCKET_SECONDS))
        return ends.withColumn("due", ~F.col("is_last") | F.coalesce(F.col("alert_time") <= watermark, F.lit(False)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = ledger.write_new(batch, "rows", batch_id, "action_id")
        earlier = carried_max(ledger, batch_id)
        write_max(ledger, spark, batch_id, new, "event_time", earlier)
        passed, now = (plus_seconds(F.lit(m).cast("timestamp"), -delay_seconds) for m in (earlier, carried_max(ledger, batch_id + 1)))
        users = new.select("user_id").distinct()
        kept = ledger.read_all("rows", SEEN_SCHEMA, batch_id - 1).join(users, "user_id", "left_semi").select(*SEEN_SCHEMA.fieldNames())
        ledger.write(alerts(kept.unionByName(new), now), "found", batch_id)
        found = ledger.read_batch("found", batch_id, T.StructType([*ALERT_SCHEMA.fields, T.StructField("due", T.BooleanType())]))
        others = ledger.read_batch("waiting", batch_id - 1, ALERT_SCHEMA).join(users, "user_id", "left_anti").withColumn(
            "due", F.coalesce(F.col("alert_time") <= now, F.lit(False)))
        # An alert that stood before counts -1 and one that stands now 1, so those that stay cancel out.
        sides = alerts(kept, passed).where("due").select(*alert, F.lit(-1).alias("n")).unionByName(
            found.unionByName(others).where("due").select(*alert, F.lit(1).alias("n")))
        changed = sides.groupBy(*alert).agg(F.sum("n").alias("n")).where("n != 0")
        ledger.write(changed.select(F.when(F.col("n") > 0, "+I").otherwise("-D").alias("op"), *alert), "changes", batch_id)
        ledger.write(found.unionByName(others).where("NOT due").select(*alert), "waiting", batch_id)

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_alerts(spark: SparkSession, out: str, checkpoint: str) -> DataFrame:
    """The alerts as they stand if no more rows come: those written and not retracted, and each
    user's last one, which waits until the watermark passes it."""
    ledger = BatchLedger(spark, out)
    written = snapshot(ledger.read_all("changes", ALERT_CHANGE_SCHEMA), None, [])
    waiting = ledger.read_batch("waiting", ledger.last_batch("waiting"), ALERT_SCHEMA)
    return written.select(*ALERT_SCHEMA.fieldNames()).unionByName(waiting)


def stream_user_inactivity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """An alert for every sixty seconds without activity of a user, those after the last action included."""
    folder = _run(spark, "stream_user_inactivity_alerts", lambda out, ck: inactivity_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck))
    return read_alerts(spark, f"{folder}/out", f"{folder}/checkpoint")


# ---- Spark's own stateful operators -------------------------------------------------------

def dedupe_orders_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each order_id once, as its first arrival; seen ids live in checkpointed state."""
    orders = read_stream(spark, source, schema, max_files_per_trigger)
    return append_to_parquet(orders.dropDuplicates(["order_id"]), out, checkpoint)


def stream_orders_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_orders_dedupe", lambda out, ck: dedupe_orders_stream(
        spark, table_source(data_dir, "currency_orders"), table_schema(spark, data_dir, "currency_orders"), out, ck))
    return spark.read.parquet(f"{folder}/out")


# ---- exact per-record watermarks with foreachBatch ----------------------------------------

MAX_SCHEMA = T.StructType([T.StructField("max_time", T.TimestampType())])


def carried_max(ledger: BatchLedger, batch_id: int):
    rows = ledger.read_batch("maxima", batch_id - 1, MAX_SCHEMA).collect()
    return rows[0]["max_time"] if rows else None


def write_max(ledger: BatchLedger, spark: SparkSession, batch_id: int, rows: DataFrame, time_col: str, prev) -> None:
    batch_max = rows.agg(F.max(time_col).alias("m")).select(
        F.greatest(F.col("m"), F.lit(prev).cast("timestamp")).alias("max_time"))
    ledger.write(batch_max, "maxima", batch_id)


def watermark_before(rows: DataFrame, time_col: str, order: list[str], bucket, prev, delay_seconds: float) -> DataFrame:
    """Add ``_wm``: greatest ``time_col`` of all earlier records (this batch and before) minus delay."""
    scanned = keyed_scan(rows, [], order, bucket, [Scan("_mb", "max_before", F.col(time_col))])
    best = F.greatest(F.col("_mb"), F.lit(prev).cast("timestamp"))
    return scanned.withColumn("_wm", plus_seconds(best, -delay_seconds)).drop("_mb")


SEARCH_COUNT_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("window_end", T.TimestampType()),
                                    T.StructField("cnt", T.LongType())])


def search_window_count_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Ten-second search counts per user with a zero-delay watermark, as windows close.

    A record is dropped when its window had closed before it arrived; each closed window is
    written once, in the batch that closed it. ``finish_search_windows`` closes the rest when
    the input has ended.
    """
    ledger = BatchLedger(spark, root)
    raw = read_stream(spark, source, schema, max_files_per_trigger).dropDuplicates(["kafka_partition", "kafka_offset"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_search_log(batch)
        ledger.write(parsed.quarantine, "quarantine", batch_id)
        rows = parsed.rows.select("kafka_partition", "kafka_offset", "received_at", "search_time", "user_id",
                                  *window_bounds(F.col("search_time"), 10.0))
        prev = carried_max(ledger, batch_id)
        marked = watermark_before(rows, "search_time", ["received_at", "kafka_partition", "kafka_offset"],
                                   time_bucket(F.col("received_at"), ARRIVAL_BUCKET_SECONDS), prev, 0.0)
        kept = marked.where(F.col("_wm").isNull() | (F.col("window_end") > F.col("_wm")))
        counts = kept.groupBy("user_id", "window_end").agg(F.count(F.lit(1)).alias("cnt"))
        pending = ledger.read_batch("pending", batch_id - 1, SEARCH_COUNT_SCHEMA)
        merged = counts.unionByName(pending).groupBy("user_id", "window_end").agg(F.sum("cnt").alias("cnt")).persist()
        write_max(ledger, spark, batch_id, rows, "search_time", prev)
        now = carried_max(ledger, batch_id + 1)
        closed = F.lit(now).cast("timestamp").isNotNull() & (F.col("window_end") <= F.lit(now).cast("timestamp"))
        ledger.write(merged.where(closed), "out", batch_id)
        ledger.write(merged.where(~closed), "pending", batch_id)
        merged.unpersist()

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def finish_search_windows(spark: SparkSession, root: str) -> None:
    """Close every window still open once the input has ended."""
    ledger = BatchLedger(spark, root)
    last = ledger.last_batch("pending")
    ledger.write(ledger.read_batch("pending", last, SEARCH_COUNT_SCHEMA), "out", "final")


def stream_search_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_search_window_counts")
    await_done(search_window_count_stream(spark, table_source(data_dir, "search_log"),
                                          table_schema(spark, data_dir, "search_log"), root))
    finish_search_windows(spark, root)
    return BatchLedger(spark, root).read_all("out", SEARCH_COUNT_SCHEMA)


def _tagged(df: DataFrame, side: str, key: F.Column) -> DataFrame:
    return df.select(F.lit(side).alias("_side"), key.cast("string").alias("_dedupe_key"),
                     F.struct(*[F.col(c) for c in df.columns]).alias(side))


def two_feeds(spark: SparkSession, first: tuple[str, str, T.StructType, F.Column],
               second: tuple[str, str, T.StructType, F.Column]) -> DataFrame:
    """One stream of two tagged feeds; each record deduplicated by its feed-qualified key."""
    frames = []
    for side, source, schema, key in (first, second):
        frames.append(_tagged(read_stream(spark, source, schema), side, F.concat(F.lit(side + ":"), key)))
    a, b = frames
    a = a.withColumn(second[0], F.lit(None).cast(b.schema[second[0]].dataType))
    b = b.withColumn(first[0], F.lit(None).cast(a.schema[first[0]].dataType))
    return a.unionByName(b).dropDuplicates(["_dedupe_key"])


TICKET_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("movie_id", T.LongType()),
                              T.StructField("user_id", T.LongType()), T.StructField("order_time", T.TimestampType())])
PRICE_SCHEMA = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("op", T.StringType()),
                             T.StructField("order_id", T.LongType()), T.StructField("seat_price", T.IntegerType()),
                             T.StructField("price_time", T.TimestampType())])
PRICED_SCHEMA = T.StructType(TICKET_SCHEMA.fields + [T.StructField("seat_price", T.IntegerType()),
                                                     T.StructField("price_time", T.TimestampType())])


def ticket_price_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, lines_source: str,
                        lines_schema: T.StructType, root: str, delay_seconds: float = 3.0) -> StreamingQuery:
    """Price each ticket order once the price feed's watermark has passed its order time.

    A price line is ignored as late when its time is at or behind the watermark before it.
    An order waits until the watermark reaches its order time, then takes the last kept
    change of its order id at or before that time; later kept lines cannot change it.
    """
    ledger = BatchLedger(spark, root)
    feed = two_feeds(spark, ("o", orders_source, orders_schema, F.col("order_id")),
                      ("p", lines_source, lines_schema, F.col("line_no")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed = parse_seat_price_log(batch.where("_side = 'p'").select("p.*"))
        ledger.write(parsed.quarantine, "quarantine", batch_id)
        prev = carried_max(ledger, batch_id)
        marked = watermark_before(parsed.rows, "price_time", ["line_no"], seq_bucket("line_no", SEQ_BUCKET),
                                   prev, delay_seconds)
        kept = marked.where(F.col("_wm").isNull() | (F.col("price_time") > F.col("_wm"))).drop("_wm")
        ledger.write(kept, "prices", batch_id)
        write_max(ledger, spark, batch_id, parsed.rows, "price_time", prev)
        now = carried_max(ledger, batch_id + 1)
        wm = plus_seconds(F.lit(now).cast("timestamp"), -delay_seconds)
        orders = batch.where("_side = 'o'").select("o.order_id", "o.movie_id", "o.user_id", "o.order_time")
        waiting = orders.unionByName(ledger.read_batch("pending", batch_id - 1, TICKET_SCHEMA)).persist()
        due = wm.isNotNull() & (F.col("order_time") <= wm)
        release = waiting.where(due)
        ledger.write(_price(ledger, release, batch_id), "out", batch_id)
        ledger.write(waiting.where(~due), "pending", batch_id)
        waiting.unpersist()
        batch.unpersist()

    return (feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def _price(ledger: BatchLedger, orders: DataFrame, upto: int | None) -> DataFrame:
    prices = ledger.read_all("prices", PRICE_SCHEMA, upto)
    relevant = prices.join(orders.select("order_id"), "order_id", "left_semi")
    return price_at_order_time(orders, relevant).select(*[f.name for f in PRICED_SCHEMA.fields])


def finish_ticket_prices(spark: SparkSession, root: str) -> None:
    """Release every order still waiting once both feeds have ended."""
    ledger = BatchLedger(spark, root)
    last = ledger.last_batch("pending")
    ledger.write(_price(ledger, ledger.read_batch("pending", last, TICKET_SCHEMA), None), "out", "final")


def stream_ticket_price_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_ticket_price_asof")
    await_done(ticket_price_stream(spark, table_source(data_dir, "ticket_orders"), table_schema(spark, data_dir, "ticket_orders"),
                                   table_source(data_dir, "seat_price_log"), table_schema(spark, data_dir, "seat_price_log"), root))
    finish_ticket_prices(spark, root)
    return BatchLedger(spark, root).read_all("out", PRICED_SCHEMA)


ORDER_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("user_id", T.LongType()),
                             T.StructField("currency", T.StringType()), T.StructField("amount", T.IntegerType()),
                             T.StructField("order_time", T.TimestampType()), T.StructField("received_at", T.TimestampType())])
CHANGE_SCHEMA = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                              T.StructField("received_at", T.TimestampType()), T.StructField("sub", T.IntegerType()),
                              T.StructField("op", T.StringType()), T.StructField("currency", T.StringType()),
                              T.StructField("conversion_rate", T.DecimalType(32, 2)),
                              T.StructField("update_time", T.TimestampType()), T.StructField("version_time", T.TimestampType())])
VALUED_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("user_id", T.LongType()),
                              T.StructField("currency", T.StringType()), T.StructField("amount", T.IntegerType()),
                              T.StructField("order_time", T.TimestampType()),
                              T.StructField("conversion_rate", T.DecimalType(32, 2)),
                              T.StructField("version_time", T.TimestampType()), T.StructField("value", T.DecimalType(38, 2))])


def order_value_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, rates_source: str,
                       rates_schema: T.StructType, root: str, delay_seconds: float = 3.0) -> StreamingQuery:
    """Value each order once the rate feed's watermark has passed its order time.

    Rate records behind the watermark before them are ignored as late; versions are built
    from the kept records. A kept record arriving after an order's release starts after the
    order time, so it cannot change the version that order matched.
    """
    ledger = BatchLedger(spark, root)
    feed = two_feeds(spark, ("o", orders_source, orders_schema, F.col("order_id")),
                      ("r", rates_source, rates_schema,
                       F.concat_ws(":", F.col("kafka_partition"), F.col("kafka_offset"))))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded = decode_rate_changelog(batch.where("_side = 'r'").select("r.*"))
        ledger.write(decoded.quarantine, "quarantine", batch_id)
        records = decoded.rows.where(F.col("sub") == 0).select("kafka_partition", "kafka_offset", "received_at",
                                                              "version_time")
        prev = carried_max(ledger, batch_id)
        marked = watermark_before(records, "version_time", ["received_at", "kafka_partition", "kafka_offset"],
                                   time_bucket(F.col("received_at"), ARRIVAL_BUCKET_SECONDS), prev, delay_seconds)
        kept_ids = marked.where(F.col("_wm").isNull() | (F.col("version_time") > F.col("_wm"))).select(
            "kafka_partition", "kafka_offset")
        kept = decoded.rows.join(kept_ids, ["kafka_partition", "kafka_offset"], "left_semi")
        ledger.write(kept.select(*[f.name for f in CHANGE_SCHEMA.fields]), "changes", batch_id)
        write_max(ledger, spark, batch_id, records, "version_time", prev)
        now = carried_max(ledger, batch_id + 1)
        wm = plus_seconds(F.lit(now).cast("timestamp"), -delay_seconds)
        orders = batch.where("_side = 'o'").select("o.*")
        waiting = orders.unionByName(ledger.read_batch("pending", batch_id - 1, ORDER_SCHEMA)).persist()
        due = wm.isNotNull() & (F.col("order_time") <= wm)
        ledger.write(_value(ledger, waiting.where(due), batch_id), "out", batch_id)
        ledger.write(waiting.where(~due), "pending", batch_id)
        waiting.unpersist()
        batch.unpersist()

    return (feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def current_rates_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the current rate table up to date with the change log.

    Each micro-batch merges its changes into the table the batch before it left: one row per
    currency, its last change in arrival order. Deletes stay in it as rows of their own, so
    an older change that comes in late cannot bring a currency back. ``read_current_rates``
    leaves them out. Redelivered records cannot change a maximum.
    """
    ledger = BatchLedger(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_rate_changelog(batch)
        ledger.write(decoded.quarantine, "quarantine", batch_id)
        before = ledger.read_batch("current", batch_id - 1, CHANGE_SCHEMA)
        changes = last_changes(decoded.rows.select(*CHANGE_SCHEMA.fieldNames()).unionByName(before))
        ledger.write(changes.select(*CHANGE_SCHEMA.fieldNames()), "current", batch_id)

    return (read_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_current_rates(spark: SparkSession, root: str) -> DataFrame:
    ledger = BatchLedger(spark, root)
    return live_rates(ledger.read_batch("current", ledger.last_batch("current"), CHANGE_SCHEMA))


def rate_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "rate_current_table")
    await_done(current_rates_stream(spark, table_source(data_dir, "rate_changelog"),
                                    table_schema(spark, data_dir, "rate_changelog"), root))
    return read_current_rates(spark, root)


def _value(ledger: BatchLedger, orders: DataFrame, upto: int | None) -> DataFrame:
    changes = ledger.read_all("changes", CHANGE_SCHEMA, upto)
    return value_orders(first_orders(orders), version_intervals(changes), "left")


def finish_order_values(spark: SparkSession, root: str) -> None:
    ledger = BatchLedger(spark, root)
    last = ledger.last_batch("pending")
    ledger.write(_value(ledger, ledger.read_batch("pending", last, ORDER_SCHEMA), None), "out", "final")


def stream_order_value_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_order_value_asof")
    await_done(order_value_stream(spark, table_source(data_dir, "currency_orders"),
                                  table_schema(spark, data_dir, "currency_orders"),
                                  table_source(data_dir, "rate_changelog"),
                                  table_schema(spark, data_dir, "rate_changelog"), root))
    finish_order_values(spark, root)
    return BatchLedger(spark, root).read_all("out", VALUED_SCHEMA)


# ---- per-batch watermark and buffered export ----------------------------------------------

SPLIT_SCHEMA = T.StructType([T.StructField("action_id", T.LongType()), T.StructField("user_id", T.LongType()),
                             T.StructField("event_time", T.TimestampType()),
                             T.StructField("window_start", T.TimestampType()),
                             T.StructField("window_end", T.TimestampType())])


def late_split_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, delay_seconds: float = 3.0,
                      window_seconds: float = 10.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Split the activity stream into on-time rows and rows whose window had closed.

    The watermark advances per batch: rows of a batch are judged against the greatest
    event time of all earlier batches minus the delay, as Spark's own watermark would be.
    On-time and late rows go to separate targets.
    """
    ledger = BatchLedger(spark, root)
    raw = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select("action_id", "user_id", "event_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ledger.write_new(batch, "rows", batch_id, "action_id").select("*", *window_bounds(F.col("event_time"), window_seconds))
        prev = carried_max(ledger, batch_id)
        wm = plus_seconds(F.lit(prev).cast("timestamp"), -delay_seconds)
        late = wm.isNotNull() & (F.col("window_end") <= wm)
        ledger.write(rows.where(~late), "main", batch_id)
        ledger.write(rows.where(late), "late", batch_id)
        write_max(ledger, spark, batch_id, rows, "event_time", prev)

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_late_action_split(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_late_action_split")
    await_done(late_split_stream(spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"),
                                 root, max_files_per_trigger=None))
    ledger = BatchLedger(spark, root)
    main = ledger.read_all("main", SPLIT_SCHEMA).select("action_id", F.lit("main").alias("route"),
                                                        F.col("user_id").cast("string").alias("key"),
                                                        "window_start", "window_end")
    late = ledger.read_all("late", SPLIT_SCHEMA).select("action_id", F.lit("late").alias("route"),
                                                        F.lit("late").alias("key"), "window_start", "window_end")
    return main.unionByName(late)


EXPORT_SCHEMA = T.StructType([T.StructField("action_id", T.LongType()), T.StructField("user_id", T.LongType()),
                              T.StructField("action", T.StringType()), T.StructField("event_time", T.TimestampType()),
                              T.StructField("value", T.LongType())])


CHUNK_SCHEMA = T.StructType(EXPORT_SCHEMA.fields + [T.StructField("chunk", T.StringType())])


def buffered_export_stream(spark: SparkSession, source: str, schema: T.StructType, root: str, chunk_rows: int,
                           send: Callable[[str, list], None] | None = None,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Export cleaned actions to a receiver in chunks of exactly ``chunk_rows`` rows.

    Rows are numbered in action_id order across batches (the count sent so far is carried in
    the ledger). All complete chunks of a batch go out in one distributed step: without
    ``send`` they are written to the batch's folder of ``<root>/chunks``, many chunks to a
    file, with their id in the column ``chunk``; with ``send``, each executor calls
    ``send(chunk_id, rows)`` for the chunks it holds. Chunk ids are stable, so a retried batch re-sends the same
    chunks and an idempotent receiver keeps one copy. The incomplete tail waits in the
    ledger for the next batch; ``flush_export`` sends it when the input has ended.
    """
    ledger = BatchLedger(spark, root)
    raw = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select(*EXPORT_SCHEMA.fieldNames())
    count_schema = T.StructType([T.StructField("sent", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ledger.write_new(batch, "rows", batch_id, "action_id")
        waiting = ledger.read_batch("remainder", batch_id - 1, EXPORT_SCHEMA)
        sent_rows = ledger.read_batch("sent", batch_id - 1, count_schema).collect()
        sent = sent_rows[0]["sent"] if sent_rows else 0
        numbered = running_position(rows.unionByName(waiting)).withColumn(
            "chunk", F.floor((F.col("_pos") - 1 + sent) / chunk_rows).cast("bigint")).drop("_pos").persist()
        total = numbered.count()
        full = (sent + total) // chunk_rows
        deliver_chunks(ledger, numbered.where(F.col("chunk") < full), batch_id, send)
        ledger.write(numbered.where(F.col("chunk") >= full).drop("chunk"), "remainder", batch_id)
        ledger.write(spark.createDataFrame([(full * chunk_rows,)], count_schema), "sent", batch_id)
        numbered.unpersist()

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def deliver_chunks(ledger: BatchLedger, chunks: DataFrame, batch_id: int | str,
                   send: Callable[[str, list], None] | None) -> None:
    """Hand every chunk (rows carrying a ``chunk`` id) to the receiver in one distributed step."""
    if send is None:
        ledger.write(chunks.withColumn("chunk", F.col("chunk").cast("string")), "chunks", batch_id)
        return

    def send_partition(rows) -> None:
        current, buffer = None, []
        for row in rows:
            if row["chunk"] != current and buffer:
                send(str(current), buffer)
                buffer = []
            current = row["chunk"]
            buffer.append(row)
        if buffer:
            send(str(current), buffer)

    chunks.repartition("chunk").sortWithinPartitions("chunk", "action_id").foreachPartition(send_partition)


def running_position(df: DataFrame) -> DataFrame:
    """1-based position of each row in action_id order, computed per id range."""
    return keyed_scan(df, [], ["action_id"], seq_bucket("action_id", SEQ_BUCKET), [Scan("_pos", "count", F.lit(1))])


def flush_export(spark: SparkSession, root: str, send: Callable[[str, list], None] | None = None) -> None:
    """Send the incomplete last chunk, as chunk ``final``, once the input has ended."""
    ledger = BatchLedger(spark, root)
    tail = ledger.read_batch("remainder", ledger.last_batch("remainder"), EXPORT_SCHEMA)
    deliver_chunks(ledger, tail.withColumn("chunk", F.lit("final")), "final", send)


def buffered_action_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the cleaned actions in chunks of 1,000 rows and return what the receiver got."""
    root = job_folder(spark, "buffered_action_export")
    await_done(buffered_export_stream(spark, table_source(data_dir, "user_actions"),
                                      table_schema(spark, data_dir, "user_actions"), root, 1000))
    flush_export(spark, root)
    return BatchLedger(spark, root).read_all("chunks", CHUNK_SCHEMA)


# ---- lookup, window join and routing on streams -------------------------------------------

LOOKUP_SCHEMA = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("currency", T.StringType()),
                              T.StructField("amount", T.IntegerType()), T.StructField("order_time", T.TimestampType()),
                              T.StructField("conversion_rate", T.FloatType()),
                              T.StructField("update_time", T.TimestampType()), T.StructField("value", T.DoubleType())])


def rate_lookup_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, rates_path: str,
                       root: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Enrich each order, once per order id, with the rate table as it stands when its batch runs.

    The rate table is read again in every micro-batch, so updates to it apply to later
    orders.
    """
    ledger = BatchLedger(spark, root)
    orders = read_stream(spark, orders_source, orders_schema, max_files_per_trigger).dropDuplicates(["order_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rates_now = spark.read.parquet(rates_path)
        ledger.write(current_rate_lookup(batch, rates_now), "out", batch_id)

    return (orders.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_order_current_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_order_current_rate_lookup")
    await_done(rate_lookup_stream(spark, table_source(data_dir, "currency_orders"),
                                  table_schema(spark, data_dir, "currency_orders"),
                                  f"{data_dir.rstrip('/')}/latest_rates.parquet", root))
    return BatchLedger(spark, root).read_all("out", LOOKUP_SCHEMA)


def click_search_window_stream(spark: SparkSession, actions_source: str, actions_schema: T.StructType,
                               searches_source: str, searches_schema: T.StructType, out: str, checkpoint: str,
                               window_seconds: float = 10.0) -> StreamingQuery:
    """Pair each user's clicks and searches in the same tumbling event-time window, as they arrive.

    Activity can arrive days late, so there is no watermark: both sides stay in the join
    state on disk, spread by user and window, and every pair is found.
    """
    clicks = (usable_actions(read_stream(spark, actions_source, actions_schema))
              .where(F.col("action") == "click")
              .select("user_id", "action_id", F.col("event_time").alias("click_time"))
              .dropDuplicates(["action_id"])
              .select("*", *window_bounds(F.col("click_time"), window_seconds)))
    searches = (parse_search_log(read_stream(spark, searches_source, searches_schema)).rows
                .select(F.col("user_id").alias("_search_user"), "kafka_partition", "kafka_offset", "search_time",
                        "word", floor_time(F.col("search_time"), window_seconds).alias("_search_window")))
    cond = (F.col("user_id") == F.col("_search_user")) & (F.col("window_start") == F.col("_search_window"))
    joined = clicks.join(searches, cond, "inner").select(
        "user_id", "window_start", "window_end", "action_id", "click_time", "kafka_partition", "kafka_offset",
        "search_time", "word")
    return append_to_parquet(joined, out, checkpoint)


def stream_click_search_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_click_search_window_join", lambda out, ck: click_search_window_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"),
        table_source(data_dir, "search_log"), table_schema(spark, data_dir, "search_log"), out, ck))
    return spark.read.parquet(f"{folder}/out")


ROUTED_SCHEMA = T.StructType([T.StructField("route", T.StringType()), T.StructField("action_id", T.LongType()),
                              T.StructField("user_id", T.LongType()), T.StructField("action", T.StringType()),
                              T.StructField("label", T.StringType())])


def routing_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route every cleaned action to the main output and errors also to a labelled side output.

    The new rows of a micro-batch are stored once and both outputs are written from it, each replacing only
    its own batch folder, so a retried batch does not duplicate either output.
    """
    ledger = BatchLedger(spark, root)
    raw = usable_actions(read_stream(spark, source, schema, max_files_per_trigger)).select("action_id", "user_id", "action")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = ledger.write_new(batch, "rows", batch_id, "action_id")
        label = F.concat(F.lit("sideout-"), F.col("action_id").cast("string"))
        routed = route(rows, [("main", F.lit(True), F.lit(None)), ("side", F.col("action") == "error", label)])
        for name in ("main", "side"):
            ledger.write(routed.where(F.col("route") == name).select(*ROUTED_SCHEMA.fieldNames()), name, batch_id)

    return (raw.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_action_side_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_action_side_routing")
    await_done(routing_stream(spark, table_source(data_dir, "user_actions"),
                              table_schema(spark, data_dir, "user_actions"), root))
    ledger = BatchLedger(spark, root)
    return ledger.read_all("main", ROUTED_SCHEMA).unionByName(ledger.read_all("side", ROUTED_SCHEMA))


# ---- control feeds and first-source enrichment --------------------------------------------

def _tag(df: DataFrame, seq: str, control: F.Column) -> DataFrame:
    """Shape rows of either feed alike: key, shared sequence, control flag and payload."""
    payload = {"action_id": F.col(seq), "action": F.lit(None).cast("string"),
               "event_time": F.lit(None).cast("timestamp"), "value": F.lit(None).cast("bigint"),
               "city": F.lit(None).cast("string")}
    cols = {c: (F.col(c) if c in df.columns and c != "action_id" else v) for c, v in payload.items()}
    return df.select(F.col("user_id"), F.col(seq).alias("seq"), control.alias("is_control"),
                     *[cols[c].alias(c) for c in ["action_id", "action", "event_time", "value", "city"]])


def _rule_stream(spark: SparkSession, source: str, schema: T.StructType, kind: str) -> DataFrame:
    rules = read_stream(spark, source, schema).where((F.lower(F.col("kind")) == kind) & F.col("user_id").isNotNull())
    return _tag(rules, "rule_seq", F.lit(True))


def control_stream(spark: SparkSession, actions_source: str, actions_schema: T.StructType, rules_source: str,
                   rules_schema: T.StructType, kind: str, out: str, checkpoint: str) -> StreamingQuery:
    """Apply ``block`` or ``watch`` rules to the activity stream.

    Rules and actions share one arrival sequence. Each user's first rule (plus, for watching,
    the previous action) is carried on.
    """
    tagged = _rule_stream(spark, rules_source, rules_schema, kind).unionByName(
        _tag(usable_actions(read_stream(spark, actions_source, actions_schema)), "action_id", F.lit(False)))
    once = "seq", "is_control"
    if kind == "block":
        return carry_on(tagged, out, checkpoint, "user_id bigint, seq bigint", unblocked, lambda new, before, written: _rules(new, before, "seq"), once)
    if kind == "watch":
        return carry_on(tagged, out, checkpoint, "user_id bigint, seq bigint, action_id bigint, action string", watched_pairs, last_watched, once)
    raise ValueError(f"unknown rule kind {kind}")


def _rules(new: DataFrame, before: DataFrame, name: str) -> DataFrame:
    """The first rule of each user so far."""
    return first_rule(new.where("is_control").select("user_id", "seq").unionByName(before.select("user_id", "seq")), "user_id", "seq", name)


def unblocked(new: DataFrame, before: DataFrame) -> DataFrame:
    """The actions that came before their user's first rule, if there is one."""
    marked = new.where("NOT is_control").join(_rules(new, before, "_since"), "user_id", "left")
    return marked.where("_since IS NULL OR seq <= _since").select("action_id", "user_id", "action", "event_time", "value")


def _watched(new: DataFrame, before: DataFrame) -> DataFrame:
    """The actions after their user's first rule, behind the last one of earlier batches."""
    after = new.where("NOT is_control").join(_rules(new, before, "_since"), "user_id").where("seq > _since")
    return behind(after.select("user_id", "action_id", "action"), before.where("action_id IS NOT NULL").select("user_id", "action_id", "action"))


def watched_pairs(new: DataFrame, before: DataFrame) -> DataFrame:
    """Each action after its user's first rule with the one before it."""
    paired = keyed_scan(_watched(new, before), ["user_id"], IN_TURN, turn_bucket(), [Scan("prev", "last_before", F.struct("action_id", "action"))])
    return paired.where("is_new AND prev IS NOT NULL").select(
        "user_id", F.col("prev.action_id").alias("prev_action_id"), F.col("prev.action").alias("prev_action"), "action_id", "action")


def last_watched(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
    """The first rule of each user, with the last action after it."""
    return _rules(new, before, "seq").join(last_in_turn(_watched(new, before), "action_id", "action"), "user_id", "left")


def stream_blocked_user_actions_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_blocked_user_actions_filter", lambda out, ck: control_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"),
        table_source(data_dir, "control_rules"), table_schema(spark, data_dir, "control_rules"), "block", out, ck))
    return read_results(spark, f"{folder}/out")


def stream_watched_user_action_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_watched_user_action_pairs", lambda out, ck: control_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"),
        table_source(data_dir, "control_rules"), table_schema(spark, data_dir, "control_rules"), "watch", out, ck))
    return read_results(spark, f"{folder}/out")


def first_signup_stream(spark: SparkSession, source: str, schema: T.StructType, out: str,
                        checkpoint: str) -> StreamingQuery:
    """Enrich purchases with the user's first signup, which is carried on, for purchases after it."""
    rows = usable_actions(read_stream(spark, source, schema)).where(F.col("action").isin("signup", "purchase")).select(
        "action_id", "user_id", "action", "event_time", "value", "city")

    def signups(new: DataFrame, before: DataFrame) -> DataFrame:
        return new.where("action = 'signup'").select("user_id", "action_id", "city").unionByName(before)

    def make(new: DataFrame, before: DataFrame) -> DataFrame:
        purchases = new.where("action = 'purchase'").select(
            "user_id", F.col("action_id").alias("purchase_id"), F.col("event_time").alias("purchase_time"), "value")
        enriched = enrich_first(purchases, signups(new, before), "user_id", "action_id", "purchase_id", {"action_id": "signup_id", "city": "signup_city"})
        return enriched.select("user_id", "signup_id", "signup_city", "purchase_id", "purchase_time", "value")

    def keep(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        return signups(new, before).groupBy("user_id").agg(F.min("action_id").alias("action_id"), F.min_by("city", "action_id").alias("city"))

    return carry_on(rows, out, checkpoint, "user_id bigint, action_id bigint, city string", make, keep)


def stream_purchase_first_signup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_purchase_first_signup_enrich", lambda out, ck: first_signup_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck))
    return read_results(spark, f"{folder}/out")


# ---- running folds per key ----------------------------------------------------------------

def running_sum_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                       ttl_seconds: float | None = None) -> StreamingQuery:
    """Per-user running value sum in action_id order; with ``ttl_seconds``, a sum expires when
    the user's next valued action arrives (by received_at) that long after the previous one."""
    rows = usable_actions(read_stream(spark, source, schema))
    if ttl_seconds is not None:
        rows = rows.where(F.col("value").isNotNull())
    rows = rows.select("action_id", "user_id", "value", "received_at")
    name = "running_sum" if ttl_seconds is None else "expiring_sum"

    def make(new: DataFrame, before: DataFrame) -> DataFrame:
        both = behind(new, before)
        sums = (running_sum(both, ["user_id"], "value", IN_TURN, turn_bucket(), name) if ttl_seconds is None else
                expiring_sum(both, ["user_id"], "value", "received_at", ttl_seconds, IN_TURN, turn_bucket(), name))
        return sums.where("is_new").select("action_id", "user_id", "value", name, "received_at")

    def keep(new: DataFrame, before: DataFrame, written: DataFrame) -> DataFrame:
        sums = written.select("action_id", "user_id", F.col(name).alias("value"), "received_at")
        return last_in_turn(behind(sums, before), "value", "received_at")

    return carry_on(rows, out, checkpoint, "user_id bigint, value bigint, received_at timestamp", make, keep)


def stream_user_running_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_user_running_value_sum", lambda out, ck: running_sum_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck))
    return read_results(spark, f"{folder}/out").drop("received_at")


def stream_user_expiring_value_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_user_expiring_value_sum", lambda out, ck: running_sum_stream(
        spark, table_source(data_dir, "user_actions"), table_schema(spark, data_dir, "user_actions"), out, ck,
        ttl_seconds=10.0))
    return read_results(spark, f"{folder}/out").drop("received_at")


def score_totals_stream(spark: SparkSession, source: str, schema: T.StructType, out: str,
                        checkpoint: str) -> StreamingQuery:
    """Per-player score totals as an updating changelog while score lines arrive; bad lines are
    set aside by the parser and never reach the totals."""
    changes = parse_score_changes(read_stream(spark, source, schema)).rows.select("line_no", "op", "name", "score").dropDuplicates(["line_no"])
    log = changes.groupBy("name").transformWithStateInPandas(
        statefulProcessor=TotalsChangelog("line_no", "score"),
        outputStructType="line_no long, sub long, op string, name string, total long",
        outputMode="Append", timeMode="None")
    return append_to_parquet(log.withColumn("sub", F.col("sub").cast("int")), out, checkpoint)


def stream_score_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = _run(spark, "stream_score_totals_changelog", lambda out, ck: score_totals_stream(
        spark, table_source(data_dir, "score_changes"), table_schema(spark, data_dir, "score_changes"), out, ck))
    return spark.read.parquet(f"{folder}/out")


# ---- windows that late rows still reach ---------------------------------------------------

def tumbling_amount_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                           window_seconds: float = 10.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Order amount per currency and tumbling window of order time, whenever the orders arrive.

    Each micro-batch appends what its own orders add to their windows; ``read_amounts`` adds
    these parts up. So no window has to close, and an order counts however late it is.
    """
    ledger = BatchLedger(spark, root)
    orders = read_stream(spark, source, schema, max_files_per_trigger).dropDuplicates(["order_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.write(amount_per_window(batch, window_seconds), "parts", batch_id)

    return (orders.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


AMOUNT_SCHEMA = T.StructType([T.StructField("currency", T.StringType()), T.StructField("window_start", T.TimestampType()),
                              T.StructField("window_end", T.TimestampType()), T.StructField("total_amount", T.LongType()),
                              T.StructField("n_orders", T.LongType())])


def read_amounts(spark: SparkSession, root: str) -> DataFrame:
    """The windows as they stand after all batches so far."""
    parts = BatchLedger(spark, root).read_all("parts", AMOUNT_SCHEMA)
    return parts.groupBy("currency", "window_start", "window_end").agg(
        F.sum("total_amount").alias("total_amount"), F.sum("n_orders").alias("n_orders"))


def stream_currency_amount_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_currency_amount_tumbling_sum")
    await_done(tumbling_amount_stream(spark, table_source(data_dir, "currency_orders"),
                                      table_schema(spark, data_dir, "currency_orders"), root))
    return read_amounts(spark, root)


LATEST_ACTION_SCHEMA = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
                                     T.StructField("window_end", T.TimestampType()), T.StructField("action_id", T.LongType()),
                                     T.StructField("action", T.StringType()), T.StructField("event_time", T.TimestampType())])


def _latest_action(rows: DataFrame) -> DataFrame:
    """Per user and window, the action with the latest event time (ties: the earlier arrival)."""
    best = rows.groupBy("user_id", "window_start", "window_end").agg(F.max_by(
        F.struct("action_id", "action", "event_time"), F.struct("event_time", -F.col("action_id"))).alias("a"))
    return best.select("user_id", "window_start", "window_end", "a.*")


def latest_action_window_stream(spark: SparkSession, source: str, schema: T.StructType, root: str,
                                window_seconds: float = 14.0, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Latest action per user and tumbling event-time window, whenever the actions arrive.

    Each micro-batch appends the latest of its own actions, and ``read_latest_actions`` takes
    the latest of these. Redelivered copies cannot change a maximum, so no state is kept.
    """
    ledger = BatchLedger(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = usable_actions(batch).select("*", *window_bounds(F.col("event_time"), window_seconds))
        ledger.write(_latest_action(rows), "parts", batch_id)

    return (read_stream(spark, source, schema, max_files_per_trigger).writeStream.foreachBatch(handle)
            .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())


def read_latest_actions(spark: SparkSession, root: str) -> DataFrame:
    """The windows as they stand after all batches so far."""
    return _latest_action(BatchLedger(spark, root).read_all("parts", LATEST_ACTION_SCHEMA))


def stream_user_latest_action_window(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_user_latest_action_window")
    await_done(latest_action_window_stream(spark, table_source(data_dir, "user_actions"),
                                           table_schema(spark, data_dir, "user_actions"), root))
    return read_latest_actions(spark, root)
