"""Currency rates and the shop orders priced by them.

Rates arrive three ways: a change-data-capture topic of the upstream ``currency_rates``
table (``rate_changelog``), an append-only tick history (``rate_ticks``) and an external
current-value table (``latest_rates``). Orders (``currency_orders``) are redelivered at
times, so every job counts each ``order_id`` once, by its first arrival.

Each job is a function over DataFrames plus a ``(spark, data_dir)`` entry point that reads
the stored tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.changelog import ADDING, DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE
from eventide.functions.times import floor_time, time_bucket, utc_day, window_bounds
from eventide.operators.joins import asof_join, interval_join, lookup_join
from eventide.operators.scan import Scan, keyed_scan, seq_bucket
from eventide.session import job_folder
from eventide.sources.cdc import decode_rate_changelog
from eventide.sources.orders import first_arrival
from eventide.sources.tables import Parsed, read_table, replace_hours, store_parsed, stored

# Width of the time buckets that spread a hot currency over tasks in ordered scans.
RATE_BUCKET_SECONDS = 600.0
# Width of the tick_id ranges that spread a hot currency over tasks in tick-order scans.
TICK_ID_BUCKET = 1 << 20

CHANGE_ORDER = ["received_at", "kafka_partition", "kafka_offset", "sub"]
DECODED_COLUMNS = ["kafka_partition", "kafka_offset", "sub", "op", "currency", "conversion_rate",
                   "update_time", "version_time"]
VALUED_COLUMNS = ["order_id", "user_id", "currency", "amount", "order_time", "conversion_rate",
                  "version_time", "value"]


# ---- decoding and folding the change log -------------------------------------------------

def decoded_changes(spark: SparkSession, data_dir: str) -> Parsed:
    """The change log as typed tables, decoded once: the changes, and the payloads set aside."""
    return store_parsed(spark, decode_rate_changelog(read_table(spark, data_dir, "rate_changelog")), "rate-changes")


def rate_cdc_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed changelog of the rate envelopes (invalid payloads go to the quarantine)."""
    return decoded_changes(spark, data_dir).rows.select(*DECODED_COLUMNS)


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each currency in arrival order, deletes included."""
    last = changes.groupBy("currency").agg(F.max_by(
        F.struct(*CHANGE_ORDER, "op", "conversion_rate", "update_time", "version_time"), F.struct(*CHANGE_ORDER)).alias("c"))
    return last.select("currency", "c.*")


def live_rates(last: DataFrame) -> DataFrame:
    """The currencies whose last change left a row; a delete removes the currency."""
    return last.where(F.col("op").isin(*ADDING)).select("currency", "conversion_rate", "update_time", "version_time")


SNAPSHOT_TIME = datetime(2025, 3, 16, tzinfo=timezone.utc)


def rate_changelog_snapshot_at(spark: SparkSession, data_dir: str, at: datetime = SNAPSHOT_TIME) -> DataFrame:
    """The rate table as it stood at an instant: only changes that had arrived by then count."""
    return live_rates(last_changes(decoded_changes(spark, data_dir).rows.where(F.col("received_at") <= F.lit(at))))


def version_intervals(changes: DataFrame, bucket_seconds: float = RATE_BUCKET_SECONDS) -> DataFrame:
    """Each currency version with the event-time interval [valid_from, valid_to) it held.

    Changes are ordered by version time, then arrival. Of several changes at one version
    time only the last survives; an insert or update-after opens a version that the next
    surviving change of the currency closes; deletes and update-befores only close.
    """
    at_time = changes.groupBy("currency", "version_time").agg(F.max_by(
        F.struct("op", "conversion_rate", "update_time"), F.struct(*CHANGE_ORDER)).alias("c"))
    flat = at_time.select("currency", "version_time", "c.op", "c.conversion_rate", "c.update_time")
    closed = keyed_scan(flat, ["currency"], ["version_time"], time_bucket(F.col("version_time"), bucket_seconds),
                        [Scan("valid_to", "next", F.col("version_time"))])
    return closed.where(F.col("op").isin(*ADDING)).select(
        "currency", "conversion_rate", "update_time", F.col("version_time").alias("valid_from"), "valid_to")


def rate_version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return version_intervals(decoded_changes(spark, data_dir).rows)


def lateness_report(changes: DataFrame, bucket_seconds: float = RATE_BUCKET_SECONDS) -> DataFrame:
    """Per currency: records, records behind an earlier-arrived version time, worst lag (ms)."""
    records = changes.where(F.col("sub") == 0).select(
        "currency", "kafka_partition", "kafka_offset", "received_at", "version_time")
    scanned = keyed_scan(records, ["currency"], ["received_at", "kafka_partition", "kafka_offset"],
                         time_bucket(F.col("received_at"), bucket_seconds),
                         [Scan("_max_before", "max_before", F.col("version_time"))])
    lag_ms = F.floor((F.unix_micros("received_at") - F.unix_micros("version_time")) / 1000).cast("bigint")
    return scanned.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(F.when(F.col("version_time") < F.col("_max_before"), 1)).alias("n_out_of_order"),
        F.max(lag_ms).alias("max_lag_ms"))


def rate_cdc_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_report(decoded_changes(spark, data_dir).rows)


# ---- orders -------------------------------------------------------------------------------

def first_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id, its first arrival by received_at."""
    return first_arrival(raw_orders, ["order_id"], ["received_at"])


def currency_orders_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_orders(read_table(spark, data_dir, "currency_orders"))


def amount_per_window(orders: DataFrame, seconds: float = 10.0) -> DataFrame:
    """Order amount per currency and epoch-aligned tumbling window of order time."""
    keyed = orders.where(F.col("currency").isNotNull()).select(
        "currency", "amount", *window_bounds(F.col("order_time"), seconds))
    return keyed.groupBy("currency", "window_start", "window_end").agg(
        F.sum(F.col("amount").cast("bigint")).alias("total_amount"), F.count(F.lit(1)).alias("n_orders"))


def currency_amount_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_per_window(currency_orders_first_arrival(spark, data_dir))


# ---- valuations ---------------------------------------------------------------------------

def value_orders(orders: DataFrame, intervals: DataFrame, how: str = "inner",
                 bucket_seconds: float = RATE_BUCKET_SECONDS) -> DataFrame:
    """Value orders at the rate version valid at their order time (valid_from <= t < valid_to)."""
    probe = orders.select("order_id", "user_id", "currency", "amount", "order_time")
    joined = asof_join(probe, intervals, ["currency"], "order_time", "valid_from",
                       {"conversion_rate": "conversion_rate", "valid_from": "version_time"},
                       valid_to="valid_to", how=how, bucket_seconds=bucket_seconds)
    value = (F.col("amount").cast("decimal(10,0)") * F.col("conversion_rate")).cast("decimal(38,2)")
    return joined.withColumn("value", value).select(*VALUED_COLUMNS)


def valued_orders(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """The shop's orders at the rate valid when they were placed; with ``how="left"``, also those without one."""
    return value_orders(currency_orders_first_arrival(spark, data_dir), rate_version_intervals(spark, data_dir), how)


def order_value_asof_cdc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of orders that had a rate when they were placed, with their value."""
    return stored(valued_orders(spark, data_dir), job_folder(spark, "valued-orders"))


def order_value_asof_cdc_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of all orders, with their value where a rate was valid."""
    return stored(valued_orders(spark, data_dir, "left"), job_folder(spark, "valued-orders"))


#: Whole seconds since the epoch have at most this many bits until the year 2242.
SECOND_BITS = 33


def _by_arrival_order(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The changes in two parts: those that no later version of their currency came before, and the late ones.

    In the first part, later versions never arrive earlier. Changes without an arrival time are left out.
    """
    back = [-F.unix_micros("version_time"), -F.unix_micros("received_at")]
    marked = keyed_scan(changes.where("received_at IS NOT NULL"), ["currency"], back, -time_bucket(F.col("version_time"), RATE_BUCKET_SECONDS),
                        [Scan("_later_from", "min_before", F.col("received_at"))])
    marked = marked.select("currency", "version_time", *CHANGE_ORDER, "op", "conversion_rate",
                           F.coalesce(F.col("received_at") > F.col("_later_from"), F.lit(False)).alias("late"))
    marked = stored(marked, job_folder(marked.sparkSession, "rate-arrivals"))  # read four times
    return marked.where("NOT late"), marked.where("late")


def _arrived_by(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """order_id and booked, the last change of its currency at or before each order's time that had arrived with it.

    Most changes arrive in the order of their versions. Of these, the last one before the order's
    time and the last one that had arrived are found apart, and the earlier of the two is both.

    For late changes this asks for the latest version time under a bound on the arrival time. Arrival
    seconds are cut into blocks of 1, 2, 4, ... seconds; all seconds before an order's own make up at
    most one block of each length. In each of these an as-of join finds the latest version,
    and the order's own second is searched by itself.
    """
    change = F.struct("version_time", *CHANGE_ORDER, "op", "conversion_rate")
    in_order, late = _by_arrival_order(changes)
    in_order = in_order.select("currency", "version_time", *CHANGE_ORDER, change.alias("change"))
    placed = asof_join(orders.select("order_id", "currency", "order_time", "received_at"), in_order, ["currency"], "order_time", "version_time",
                       {"change": "placed"}, version_order=CHANGE_ORDER, bucket_seconds=RATE_BUCKET_SECONDS)
    timely = asof_join(placed, in_order, ["currency"], "received_at", "received_at", {"change": "change"},
                       version_order=["version_time", *CHANGE_ORDER], bucket_seconds=RATE_BUCKET_SECONDS)

    versions = late.select("currency", "version_time", *CHANGE_ORDER, change.alias("change"),
                           F.floor(F.unix_micros("received_at") / 1_000_000).cast("bigint").alias("second"))
    probes = orders.select("order_id", "currency", "order_time", "received_at",
                           F.floor(F.unix_micros("received_at") / 1_000_000).cast("bigint").alias("second"))

    def blocks(rows: DataFrame, bit: int) -> DataFrame:
        """A row for each block length for which the second has ``bit``, with the place of the even block there."""
        length = F.explode(F.expr(f"filter(sequence(0, {SECOND_BITS - 1}), k -> (shiftright(second, k) & 1) = {bit})"))
        return rows.withColumn("length", length).withColumn("place", F.expr(f"shiftright(second, length) - {bit}"))

    before = asof_join(blocks(probes, 1).select("order_id", "currency", "order_time", "length", "place"), blocks(versions, 0),
                       ["currency", "length", "place"],
                       "order_time", "version_time", {"change": "change"}, version_order=CHANGE_ORDER)
    now = probes.join(versions.select(F.col("currency").alias("_currency"), F.col("second").alias("_second"), "change"),
                      (F.col("currency") == F.col("_currency")) & (F.col("second") == F.col("_second"))
                      & (F.col("change.version_time") <= F.col("order_time")) & (F.col("change.received_at") <= F.col("received_at")))
    found = timely.select("order_id", F.least("placed", "change").alias("change"))
    return found.unionByName(before.select("order_id", "change")).unionByName(now.select("order_id", "change")).groupBy("order_id").agg(
        F.max("change").alias("booked"))


def restated_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order at the rate known when it arrived, and at the rate known in the end.

    The two differ only where the order's final version arrived after the order, so only
    these orders are looked up again.
    """
    final = asof_join(orders.select("order_id", "user_id", "currency", "amount", "order_time", "received_at"), changes, ["currency"],
                      "order_time", "version_time", {"op": "final_op", "conversion_rate": "final", "received_at": "known_from"},
                      version_order=CHANGE_ORDER, how="left", bucket_seconds=RATE_BUCKET_SECONDS)
    final = stored(final, job_folder(final.sparkSession, "order-rates"))  # read twice below
    overtaken = F.coalesce(F.col("known_from") > F.col("received_at"), F.lit(False))
    early = _arrived_by(final.where(overtaken), changes).withColumnRenamed("order_id", "_order_id")
    final_rate = F.when(F.col("final_op").isin(*ADDING), F.col("final"))
    both = final.join(early, F.col("order_id") == F.col("_order_id"), "left").select(
        "order_id", "user_id", "currency", "amount", "order_time", "received_at",
        F.when(overtaken, F.when(F.col("booked.op").isin(*ADDING), F.col("booked.conversion_rate"))).otherwise(final_rate).alias("booked_rate"),
        final_rate.alias("final_rate"))

    def value(rate: str) -> Column:
        return (F.col("amount").cast("decimal(10,0)") * F.col(rate)).cast("decimal(38,2)")

    return both.select("*", value("booked_rate").alias("booked_value"), value("final_rate").alias("final_value"),
                       (~F.col("booked_rate").eqNullSafe(F.col("final_rate"))).alias("restated"))


def order_value_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders booked at a rate that late rate records have since corrected, beside all others."""
    return restated_orders(currency_orders_first_arrival(spark, data_dir), decoded_changes(spark, data_dir).rows)


def value_orders_at_ticks(orders: DataFrame, ticks: DataFrame, bucket_seconds: float = RATE_BUCKET_SECONDS) -> DataFrame:
    """Value orders at the latest tick at or before order time (ties: greatest tick_id)."""
    probe = orders.select("order_id", "currency", "amount", "order_time")
    versions = ticks.select(F.col("currency"), "tick_id", F.col("conversion_rate").alias("tick_rate"),
                            F.col("update_time").alias("tick_time"))
    joined = asof_join(probe, versions, ["currency"], "order_time", "tick_time",
                       {"tick_id": "tick_id", "tick_rate": "conversion_rate", "tick_time": "update_time"},
                       version_order=["tick_id"], how="inner", bucket_seconds=bucket_seconds)
    value = (F.col("amount").cast("decimal(10,0)") * F.col("conversion_rate")).cast("decimal(38,2)")
    return joined.withColumn("value", value).select(
        "order_id", "currency", "amount", "order_time", "tick_id", "conversion_rate", "update_time", "value")


def order_value_asof_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_orders_at_ticks(currency_orders_first_arrival(spark, data_dir),
                                 read_table(spark, data_dir, "rate_ticks"))


def hourly_revenue(valued: DataFrame) -> DataFrame:
    """Matched orders per currency and UTC hour: count, amount and exact value."""
    return valued.groupBy("currency", floor_time(F.col("order_time"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum(F.col("amount").cast("bigint")).alias("total_amount"),
        F.sum("value").cast("decimal(38,2)").alias("total_value"))


def hourly_currency_revenue(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Bring the hourly revenue table up to date and return it.

    ``table`` is its folder, which a scheduled job passes each time; without it the job starts a new table.
    """
    return replace_hours(hourly_revenue(valued_orders(spark, data_dir)), table or job_folder(spark, "hourly-revenue"))


def daily_spend(valued: DataFrame) -> DataFrame:
    """Per user and UTC day: orders with a value, and the exact sum of their values."""
    return valued.where(F.col("value").isNotNull()).groupBy("user_id", utc_day(F.col("order_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.sum("value").cast("decimal(38,2)").alias("spend"))


def daily_user_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_spend(valued_orders(spark, data_dir))


# ---- ticks --------------------------------------------------------------------------------

def latest_tick_snapshot(ticks: DataFrame) -> DataFrame:
    """Per currency, the tick with the greatest update_time (ties: greatest tick_id)."""
    best = ticks.groupBy("currency").agg(F.max_by(
        F.struct("tick_id", "conversion_rate", "update_time"), F.struct("update_time", "tick_id")).alias("t"))
    return best.select("currency", "t.tick_id", "t.conversion_rate", "t.update_time")


def summary_by_day(ticks: DataFrame, bucket_seconds: float = RATE_BUCKET_SECONDS) -> DataFrame:
    """Opening, highest, lowest, closing and time-weighted mean rate of each currency and UTC day.

    A tick holds until the next one of its currency, the last one to the end of the last day in
    the table; of ticks at one time, the last published holds. A tick counts on each day it holds.
    """
    day_micros = 86_400_000_000
    last = ticks.agg(F.max(F.unix_date(utc_day(F.col("update_time"))))).first()[0] or 0
    at_time = ticks.dropna(subset=["currency", "update_time"]).groupBy("currency", "update_time").agg(
        F.max_by(F.struct("conversion_rate"), "tick_id").alias("tick"))
    held = keyed_scan(at_time, ["currency"], ["update_time"], time_bucket(F.col("update_time"), bucket_seconds),
                      [Scan("next_time", "next", F.col("update_time"))]).select(
        "currency", F.col("tick.conversion_rate").alias("rate"), F.unix_micros("update_time").alias("start"),
        F.coalesce(F.unix_micros("next_time"), F.lit((last + 1) * day_micros)).alias("end"))
    day_of = lambda micros: F.floor(micros / F.lit(day_micros)).cast("int")
    by_day = held.withColumn("day", F.explode(F.sequence(day_of(F.col("start")), day_of(F.col("end") - 1))))
    midnight = F.col("day").cast("bigint") * day_micros
    seconds = (F.least("end", midnight + day_micros) - F.greatest("start", midnight)) / 1e6
    known = F.when(F.col("rate").isNotNull(), seconds)
    return by_day.groupBy("currency", F.date_from_unix_date("day").alias("day")).agg(
        F.min_by(F.struct("rate"), "start")["rate"].alias("open_rate"), F.max("rate").alias("high_rate"), F.min("rate").alias("low_rate"),
        F.max_by(F.struct("rate"), "start")["rate"].alias("close_rate"),
        (F.sum(F.col("rate").cast("double") * known) / F.sum(known)).alias("avg_rate"))


def daily_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_by_day(read_table(spark, data_dir, "rate_ticks"))


def rate_ticks_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_tick_snapshot(read_table(spark, data_dir, "rate_ticks"))


def latest_tick_changelog(ticks: DataFrame, id_bucket: int = TICK_ID_BUCKET) -> DataFrame:
    """Changelog of the per-currency latest tick, processing ticks in tick_id order.

    The latest tick before a given tick is the running maximum of (update_time, tick_id)
    over earlier ticks, because a later tick with an equal or greater update_time replaces
    the current one. So one ordered scan replaces the per-tick state machine.
    """
    cur = F.struct("update_time", "tick_id", "conversion_rate")
    scanned = keyed_scan(ticks, ["currency"], ["tick_id"], seq_bucket("tick_id", id_bucket),
                         [Scan("_prev", "max_before", cur)])
    first = F.col("_prev").isNull()
    newer = F.col("update_time") >= F.col("_prev.update_time")
    this = F.struct(F.col("tick_id"), F.col("conversion_rate"), F.col("update_time"))
    prev = F.struct(F.col("_prev.tick_id").alias("tick_id"), F.col("_prev.conversion_rate").alias("conversion_rate"),
                    F.col("_prev.update_time").alias("update_time"))

    def change(op: str, row):
        return F.struct(F.lit(op).alias("op"), row.alias("r"))

    emits = (F.when(first, F.array(change(INSERT, this)))
             .when(newer, F.array(change(UPDATE_BEFORE, prev), change(UPDATE_AFTER, this))))
    out = scanned.where(emits.isNotNull()).select(
        F.col("tick_id").alias("trigger_id"), "currency", F.explode(emits).alias("e"))
    return out.select("trigger_id", "e.op", "e.r.tick_id", "currency", "e.r.conversion_rate", "e.r.update_time")


def rate_ticks_latest_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_tick_changelog(read_table(spark, data_dir, "rate_ticks"))


# ---- dimension lookup and interval join ---------------------------------------------------

def current_rate_lookup(orders: DataFrame, latest_rates: DataFrame) -> DataFrame:
    """Inner join of orders with the current rate table on exact currency."""
    dim = latest_rates.select(F.col("currency").alias("_dim_currency"), "conversion_rate", "update_time")
    probe = orders.select("order_id", "currency", "amount", "order_time")
    joined = lookup_join(probe, dim, [("currency", "_dim_currency")], "inner")
    value = F.col("amount").cast("double") * F.col("conversion_rate").cast("double")
    return joined.select("order_id", "currency", "amount", "order_time", "conversion_rate", "update_time",
                         value.alias("value"))


def order_current_rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rate_lookup(currency_orders_first_arrival(spark, data_dir),
                               read_table(spark, data_dir, "latest_rates"))


def ticks_after_orders(orders: DataFrame, ticks: DataFrame, minutes: float = 45.0) -> DataFrame:
    """Pair each order with every tick of its currency in [order_time, order_time + minutes].

    The currency is a hot key, so the band join runs on (currency, time bucket) with each
    tick copied into the two buckets whose orders it can reach.
    """
    probe = orders.select("order_id", "currency", "amount", "order_time")
    right = ticks.select(F.col("currency").alias("_tick_currency"), "tick_id", "conversion_rate", "update_time")
    span = minutes * 60.0
    joined = interval_join(probe, right, [("currency", "_tick_currency")], "order_time", "update_time",
                           0.0, span, "inner", bucket_seconds=span)
    return joined.select("order_id", "currency", "amount", "order_time", "tick_id", "conversion_rate", "update_time")


def order_rate_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticks_after_orders(currency_orders_first_arrival(spark, data_dir), read_table(spark, data_dir, "rate_ticks"))

