"""Streaming joins that take late rows up, correcting written results where they must.

No job here waits for late rows or drops them. Each micro-batch appends new results under its
own batch id, and the read functions leave out what later batches have replaced, so the table
does not depend on the order of arrival or on how the input is split into runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import plus_seconds, time_bucket
from eventide.operators.joins import session_ids
from eventide.plans.rates import latest_tick_snapshot, ticks_after_orders, value_orders_at_ticks
from eventide.session import job_folder
from eventide.streaming.jobs import two_feeds
from eventide.streaming.runtime import BatchLedger, await_done, table_schema, table_source


LONG, TIME, TEXT, MONEY = T.LongType(), T.TimestampType(), T.StringType(), T.DecimalType(32, 2)


def _schema(**columns: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in columns.items()])


# ---- session join -------------------------------------------------------------------------

VISIT_SCHEMA = _schema(user_id=LONG, is_purchase=T.BooleanType(), id=LONG, seen_at=TIME, value=LONG, version=LONG,
                       replaces=TIME, session_start=TIME, last_seen=TIME)
SESSION_PAIR_SCHEMA = _schema(user_id=LONG, session_start=TIME, session_end=TIME, view_id=LONG, view_time=TIME,
                              purchase_id=LONG, purchase_time=TIME, purchase_value=LONG, version=LONG)


def _standing(rows: DataFrame, visits: DataFrame) -> DataFrame:
    """The rows whose session no later batch has extended or merged."""
    replaced = visits.where("replaces IS NOT NULL").groupBy(F.col("user_id").alias("_user"), F.col("replaces").alias("_start")).agg(
        F.max("version").alias("_replaced"))
    joined = rows.join(replaced, (F.col("user_id") == F.col("_user")) & (F.col("session_start") == F.col("_start")), "left")
    return joined.where("_replaced IS NULL OR version >= _replaced").select(*rows.columns)


def _gained_sessions(rows: DataFrame, gap_seconds: float) -> DataFrame:
    """The rows of sessions that hold a new row (``replaces`` is null), with their session's first and last time."""
    formed = session_ids(rows, ["user_id"], "seen_at", gap_seconds, ["is_purchase", "id"])
    session = Window.partitionBy("user_id", "session_start")
    return formed.select("*", F.max("seen_at").over(session).alias("last_seen"),
                         F.max(F.col("replaces").isNull()).over(session).alias("_gained")).where("_gained").drop("_gained")


def session_join_stream(spark: SparkSession, views_source: str, views_schema: T.StructType, purchases_source: str,
                        purchases_schema: T.StructType, root: str, gap_seconds: float = 5.0) -> StreamingQuery:
    """Pair each user's views and purchases of one session, sessions formed over both feeds.

    A micro-batch takes up the sessions that overlap its own time span, forms sessions anew
    over these and its own rows, and writes those that gained a row. Each row notes the
    session it was in before, which is thereby replaced.
    """
    ledger = BatchLedger(spark, root)
    feed = two_feeds(spark, ("v", views_source, views_schema, F.col("view_id")),
                     ("p", purchases_source, purchases_schema, F.col("purchase_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        bought = F.col("_side") == "p"
        new = batch.select(
            F.coalesce("v.user_id", "p.user_id").alias("user_id"), bought.alias("is_purchase"),
            F.coalesce("v.view_id", "p.purchase_id").alias("id"), F.coalesce("v.view_time", "p.purchase_time").alias("seen_at"),
            F.col("p.value").alias("value"), F.lit(None).cast("timestamp").alias("replaces"),
        ).where("user_id IS NOT NULL AND seen_at IS NOT NULL").persist()
        first, last = new.agg(F.min("seen_at"), F.max("seen_at")).first()
        earlier = ledger.read_all("visits", VISIT_SCHEMA, batch_id - 1)
        near = _standing(earlier.where((F.col("last_seen") >= plus_seconds(F.lit(first).cast("timestamp"), -gap_seconds))
                                       & (F.col("session_start") <= plus_seconds(F.lit(last).cast("timestamp"), gap_seconds))), earlier)
        rows = new.unionByName(near.select("user_id", "is_purchase", "id", "seen_at", "value", F.col("session_start").alias("replaces")))
        visits = _gained_sessions(rows, gap_seconds).withColumn("version", F.lit(batch_id).cast("bigint"))
        ledger.write(visits.select(*VISIT_SCHEMA.fieldNames()), "visits", batch_id)
        written = ledger.read_batch("visits", batch_id, VISIT_SCHEMA)
        session = ["user_id", "session_start"]
        views = written.where("NOT is_purchase").select(
            *session, plus_seconds(F.col("last_seen"), gap_seconds).alias("session_end"), F.col("id").alias("view_id"),
            F.col("seen_at").alias("view_time"), "version")
        purchases = written.where("is_purchase").select(
            *session, F.col("id").alias("purchase_id"), F.col("seen_at").alias("purchase_time"), F.col("value").alias("purchase_value"))
        ledger.write(views.join(purchases, session).select(*SESSION_PAIR_SCHEMA.fieldNames()), "pairs", batch_id)
        new.unpersist()

    return (feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def read_session_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The pairs as they stand after all batches so far."""
    ledger = BatchLedger(spark, root)
    return _standing(ledger.read_all("pairs", SESSION_PAIR_SCHEMA), ledger.read_all("visits", VISIT_SCHEMA)).drop("version")


def stream_view_purchase_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_view_purchase_session_join")
    await_done(session_join_stream(
        spark, table_source(data_dir, "shop_views"), table_schema(spark, data_dir, "shop_views"),
        table_source(data_dir, "shop_purchases"), table_schema(spark, data_dir, "shop_purchases"), root))
    return read_session_pairs(spark, root)


# ---- valuation at the latest tick ---------------------------------------------------------

TICK_SCHEMA = _schema(tick_id=LONG, currency=TEXT, conversion_rate=MONEY, update_time=TIME)
PRICED_ORDER_SCHEMA = _schema(order_id=LONG, currency=TEXT, amount=T.IntegerType(), order_time=TIME, tick_id=LONG,
                              conversion_rate=MONEY, update_time=TIME, value=T.DecimalType(38, 2))


def order_tick_value_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, ticks_source: str,
                            ticks_schema: T.StructType, root: str) -> StreamingQuery:
    """Value each order at the latest tick of its currency at or before its order time.

    New orders are valued at all ticks so far. Earlier orders are valued again at the new
    ticks alone, from the first of their times on; the later of an order's ticks counts.
    """
    ledger = BatchLedger(spark, root)
    feed = two_feeds(spark, ("o", orders_source, orders_schema, F.col("order_id")), ("t", ticks_source, ticks_schema, F.col("tick_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        order_schema = T.StructType(PRICED_ORDER_SCHEMA.fields[:4])
        batch = batch.persist()
        ledger.write(batch.where("_side = 'o' AND o.currency IS NOT NULL").select(*[f"o.{c}" for c in order_schema.fieldNames()]), "orders", batch_id)
        ledger.write(batch.where("_side = 't'").select(*[f"t.{c}" for c in TICK_SCHEMA.fieldNames()]), "ticks", batch_id)
        batch.unpersist()
        orders, ticks = ledger.read_batch("orders", batch_id, order_schema), ledger.read_batch("ticks", batch_id, TICK_SCHEMA)
        known = ledger.read_all("ticks", TICK_SCHEMA, batch_id)
        since = F.lit(orders.agg(F.min("order_time")).first()[0]).cast("timestamp")
        # Of the ticks before all these orders, only the latest of each currency can count.
        known = known.where(F.col("update_time") >= since).unionByName(latest_tick_snapshot(known.where(F.col("update_time") < since)))
        valued = value_orders_at_ticks(orders, known)
        start = F.lit(ticks.agg(F.min("update_time")).first()[0]).cast("timestamp")
        earlier = ledger.read_all("orders", order_schema, batch_id - 1).where(F.col("order_time") >= start)
        ledger.write(valued.unionByName(value_orders_at_ticks(earlier, ticks)), "valued", batch_id)

    return (feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def read_tick_values(spark: SparkSession, root: str) -> DataFrame:
    """The valued orders as they stand after all batches so far."""
    valued = BatchLedger(spark, root).read_all("valued", PRICED_ORDER_SCHEMA)
    return valued.groupBy("order_id").agg(F.max_by(
        F.struct(*PRICED_ORDER_SCHEMA.fieldNames()[1:]), F.struct("update_time", "tick_id")).alias("o")).select("order_id", "o.*")


def stream_order_value_asof_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_folder(spark, "stream_order_value_asof_ticks")
    await_done(order_tick_value_stream(
        spark, table_source(data_dir, "currency_orders"), table_schema(spark, data_dir, "currency_orders"),
        table_source(data_dir, "rate_ticks"), table_schema(spark, data_dir, "rate_ticks"), root))
    return read_tick_values(spark, root)


# ---- interval join ------------------------------------------------------------------------

DAY_SECONDS = 86400.0
DATED_ORDER_SCHEMA = _schema(order_id=LONG, currency=TEXT, amount=T.IntegerType(), order_time=TIME, day=LONG)
DATED_TICK_SCHEMA = T.StructType([*TICK_SCHEMA.fields, T.StructField("day", LONG)])
ORDER_TICK_SCHEMA = T.StructType([*DATED_ORDER_SCHEMA.fields[:4], *[f for f in TICK_SCHEMA.fields if f.name != "currency"]])


def _days(df: DataFrame, time: str, before: float, after: float) -> list[int]:
    """The days that the rows' times reach with a margin in seconds; as many as the feed spans at most."""
    near = F.sequence(time_bucket(plus_seconds(F.col(time), -before), DAY_SECONDS), time_bucket(plus_seconds(F.col(time), after), DAY_SECONDS))
    return [r[0] for r in df.where(F.col(time).isNotNull()).select(F.explode(near)).distinct().collect()]


def order_tick_interval_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, ticks_source: str,
                               ticks_schema: T.StructType, root: str, minutes: float = 45.0) -> StreamingQuery:
    """Pair each order with the ticks of its currency in the ``minutes`` after it, whenever either arrives.

    Both feeds are kept by day. A micro-batch joins its orders with the ticks, and its ticks with
    the earlier orders, of those days only that its own rows reach. Pairs never change, so each
    is appended once, and the kept days are not read again while no row for them arrives.
    """
    ledger = BatchLedger(spark, root)
    feed = two_feeds(spark, ("o", orders_source, orders_schema, F.col("order_id")), ("t", ticks_source, ticks_schema, F.col("tick_id")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, side, schema, time in (("orders", "o", DATED_ORDER_SCHEMA, "order_time"), ("ticks", "t", DATED_TICK_SCHEMA, "update_time")):
            rows = batch.where((F.col("_side") == side) & F.col(f"{side}.currency").isNotNull()).select(f"{side}.*")
            ledger.write(rows.withColumn("day", time_bucket(F.col(time), DAY_SECONDS)).select(*schema.fieldNames()), name, batch_id, by="day")
        batch.unpersist()
        orders, ticks = ledger.read_batch("orders", batch_id, DATED_ORDER_SCHEMA), ledger.read_batch("ticks", batch_id, DATED_TICK_SCHEMA)
        all_ticks = ledger.read_all("ticks", DATED_TICK_SCHEMA, batch_id).where(F.col("day").isin(_days(orders, "order_time", 0, minutes * 60)))
        earlier = ledger.read_all("orders", DATED_ORDER_SCHEMA, batch_id - 1).where(F.col("day").isin(_days(ticks, "update_time", minutes * 60, 0)))
        pairs = ticks_after_orders(orders.drop("day"), all_ticks.drop("day"), minutes).unionByName(
            ticks_after_orders(earlier.drop("day"), ticks.drop("day"), minutes))
        ledger.write(pairs.select(*ORDER_TICK_SCHEMA.fieldNames()), "pairs", batch_id)

    return (feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_order_rate_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop order with every rate tick of its currency published within 45 minutes after it."""
    root = job_folder(spark, "stream_order_rate_interval_join")
    await_done(order_tick_interval_stream(
        spark, table_source(data_dir, "currency_orders"), table_schema(spark, data_dir, "currency_orders"),
        table_source(data_dir, "rate_ticks"), table_schema(spark, data_dir, "rate_ticks"), root))
    return BatchLedger(spark, root).read_all("pairs", ORDER_TICK_SCHEMA)
