"""Streaming outer joins of ticket orders and price records.

A row without a partner so far is padded with nulls, and a partner that comes later makes that
padding wrong. So the rows of both feeds are kept. A micro-batch makes the result of its own order
ids again, over all their rows, and compares it with the one before: what is new is appended. If
an earlier row no longer holds and the result has no way to retract it, the whole result of that
id is written again, and readers leave out what was written for the id before.

Results depend on the rows and their recorded arrival times alone, not on the order in which the
feeds are read or on how they are split into runs. Redelivered rows change nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import MICROS_PER_SECOND
from eventide.plans.tickets import QUOTE_AFTER_SECONDS, QUOTE_BEFORE_SECONDS, price_records
from eventide.session import job_folder
from eventide.sources.changelog_csv import parse_seat_price_log
from eventide.streaming.runtime import BatchLedger, append_to_parquet, await_done, read_stream, table_schema, table_source

#: A row of either feed, where id is the movie or the line number. Times are microseconds.
ROW_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("is_price", T.BooleanType()), T.StructField("arrival", T.LongType()),
    T.StructField("id", T.LongType()), T.StructField("time", T.LongType()), T.StructField("price", T.IntegerType())])
ORDER, PRICE = ("movie_id", "order_us"), ("line_no", "seat_price", "price_us")
#: A row of a result, with the arrival of the row that caused it.
CHANGE = ("key", "op", "changed", *ORDER, *PRICE)
CHANGE_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("op", T.StringType()), T.StructField("changed", T.LongType()),
    T.StructField("movie_id", T.LongType()), T.StructField("order_us", T.LongType()), T.StructField("line_no", T.LongType()),
    T.StructField("seat_price", T.IntegerType()), T.StructField("price_us", T.LongType()),
    T.StructField("version", T.LongType()), T.StructField("replaces", T.BooleanType())])


def _sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    orders = rows.where("NOT is_price").select("key", F.col("arrival").alias("ordered"), F.col("id").alias("movie_id"), F.col("time").alias("order_us"))
    prices = rows.where("is_price").select("key", F.col("arrival").alias("quoted"), F.col("id").alias("line_no"), F.col("price").alias("seat_price"),
                                           F.col("time").alias("price_us"))
    return orders, prices


def _change(df: DataFrame, op: str | Column, changed: Column) -> DataFrame:
    """Rows of either or both sides as rows of a result; a side that is missing is null."""
    kinds = {f.name: f.dataType for f in CHANGE_SCHEMA}
    sides = [F.col(c) if c in df.columns else F.lit(None).cast(kinds[c]).alias(c) for c in (*ORDER, *PRICE)]
    return df.select("key", (F.lit(op) if isinstance(op, str) else op).alias("op"), changed.cast("bigint").alias("changed"), *sides)


def _padding(own: DataFrame, arrival: str, other: DataFrame, other_arrival: str, tie_first: bool) -> DataFrame:
    """The rows of one side that came before any partner: added padded, and retracted when the first partner came."""
    first = other.groupBy("key").agg(F.min(other_arrival).alias("_first"))
    own_time, partner = F.col(arrival), F.col("_first")
    lonely = own.join(first, "key", "left").where(partner.isNull() | ((own_time <= partner) if tie_first else (own_time < partner)))
    both = F.array(F.struct(F.lit("+I").alias("op"), own_time.alias("at")), F.struct(F.lit("-D").alias("op"), partner.alias("at")))
    logged = lonely.withColumn("_change", F.explode(both)).where("_change.at IS NOT NULL")
    return _change(logged, F.col("_change.op"), F.col("_change.at"))


def changes(rows: DataFrame, pad_prices: bool) -> DataFrame:
    """The changelog of an outer join of orders and prices, taken in their order of arrival.

    A row that finds no partner is added padded, and the first partner that arrives retracts the
    padding. Of rows that arrive at the same time, the order comes first. Prices are padded only
    on request (full join).
    """
    orders, prices = _sides(rows)
    parts = [_change(orders.join(prices, "key"), "+I", F.greatest("ordered", "quoted")),
             _padding(orders, "ordered", prices, "quoted", tie_first=True)]
    if pad_prices:
        parts.append(_padding(prices, "quoted", orders, "ordered", tie_first=False))
    return reduce(DataFrame.unionByName, parts)


def left_changes(rows: DataFrame) -> DataFrame:
    return changes(rows, pad_prices=False)


def full_changes(rows: DataFrame) -> DataFrame:
    return changes(rows, pad_prices=True)


def quoted_around(rows: DataFrame) -> DataFrame:
    """Orders and the prices quoted around their times, with both sides' lonely rows padded."""
    orders, prices = _sides(rows)
    before, after = (int(s * MICROS_PER_SECOND) for s in (QUOTE_BEFORE_SECONDS, QUOTE_AFTER_SECONDS))
    o, p = orders.alias("o"), prices.alias("p")
    near = (F.col("o.key") == F.col("p.key")) & F.col("p.price_us").between(F.col("o.order_us") - before, F.col("o.order_us") + after)
    pairs = o.join(p, near).select("o.*", *[f"p.{c}" for c in PRICE])
    parts = [pairs, o.join(p, near, "left_anti"), p.join(o, near, "left_anti")]
    return reduce(DataFrame.unionByName, [_change(part, "+I", F.lit(None)) for part in parts])


def _without(rows: DataFrame, others: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """The rows that ``others`` does not hold; nulls are equal to each other."""
    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])
    return rows.alias("a").join(others.alias("b"), same, "left_anti")


def price_join_stream(spark: SparkSession, orders_source: str, orders_schema: T.StructType, lines_source: str,
                      lines_schema: T.StructType, out: str, checkpoint: str, result: Callable[[DataFrame], DataFrame]) -> StreamingQuery:
    """Join the two feeds by order id and append ``result`` to the table at ``out``.

    An order arrives at its order time, a price record when it was received. The rows are kept
    below ``out`` too. Of those of earlier batches, only the range of ids that a batch reaches is
    read again.
    """
    ledger = BatchLedger(spark, out)
    orders = read_stream(spark, orders_source, orders_schema).select(
        F.col("order_id").alias("key"), F.lit(False).alias("is_price"), F.unix_micros("order_time").alias("arrival"),
        F.col("movie_id").alias("id"), F.unix_micros("order_time").alias("time"), F.lit(None).cast("int").alias("price"))
    lines = parse_seat_price_log(read_stream(spark, lines_source, lines_schema), keep=("line_no", "received_at")).rows
    prices = price_records(lines, ["received_at"]).select(
        F.col("price_order_id").alias("key"), F.lit(True).alias("is_price"), F.unix_micros("received_at").alias("arrival"),
        F.col("line_no").alias("id"), F.unix_micros("price_time").alias("time"), F.col("seat_price").alias("price"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        ledger.write(batch.distinct(), "delivered", batch_id)
        delivered = ledger.read_batch("delivered", batch_id, ROW_SCHEMA)
        low, high = delivered.agg(F.min("key"), F.max("key")).first()
        near = ledger.read_all("rows", ROW_SCHEMA, batch_id - 1).where(F.col("key").between(F.lit(low), F.lit(high)))
        ledger.write(_without(delivered, near, ROW_SCHEMA.fieldNames()), "rows", batch_id)
        new = ledger.read_batch("rows", batch_id, ROW_SCHEMA)
        kept = near.join(new.select("key").distinct(), "key", "left_semi").select(*ROW_SCHEMA.fieldNames())
        if kept.isEmpty():
            made = result(new).withColumn("replaces", F.lit(False))
        else:
            before, now = result(kept), result(kept.unionByName(new))
            wrong = _without(before, now, CHANGE).select("key").distinct().withColumn("replaces", F.lit(True))
            marked = now.join(wrong, "key", "left").withColumn("replaces", F.col("replaces").isNotNull())
            made = marked.where("replaces").unionByName(_without(marked.where("NOT replaces"), before, CHANGE))
        ledger.write(made.withColumn("version", F.lit(batch_id).cast("bigint")).select(*CHANGE_SCHEMA.fieldNames()), "changes", batch_id)

    return (orders.unionByName(prices).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def bad_lines_stream(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str) -> StreamingQuery:
    """Append price lines that cannot be read, with the reason, to the table at ``out``."""
    return append_to_parquet(parse_seat_price_log(read_stream(spark, source, schema)).quarantine, out, checkpoint)


def read_last_revisions(spark: SparkSession, out: str) -> DataFrame:
    """The result as it stands: each id's rows since its whole result was last written."""
    rows = BatchLedger(spark, out).read_all("changes", CHANGE_SCHEMA)
    since = rows.where("replaces").groupBy(F.col("key").alias("_key")).agg(F.max("version").alias("_since"))
    standing = rows.join(since, F.col("key") == F.col("_key"), "left").where("_since IS NULL OR version >= _since")
    return standing.select(
        "op", F.timestamp_micros("changed").alias("changed_at"),
        F.when(F.col("order_us").isNotNull(), F.col("key")).alias("order_id"), "movie_id", F.timestamp_micros("order_us").alias("order_time"),
        F.when(F.col("line_no").isNotNull(), F.col("key")).alias("price_order_id"), "line_no", "seat_price",
        F.timestamp_micros("price_us").alias("price_time"))


def _over_tables(spark: SparkSession, data_dir: str, job: str, result: Callable[[DataFrame], DataFrame]) -> DataFrame:
    folder = job_folder(spark, job)
    lines = table_source(data_dir, "seat_price_log"), table_schema(spark, data_dir, "seat_price_log")
    bad = bad_lines_stream(spark, *lines, f"{folder}/quarantine", f"{folder}/quarantine-checkpoint")
    await_done(price_join_stream(spark, table_source(data_dir, "ticket_orders"), table_schema(spark, data_dir, "ticket_orders"), *lines,
                                 f"{folder}/out", f"{folder}/checkpoint", result))
    await_done(bad)
    return read_last_revisions(spark, f"{folder}/out")


def stream_ticket_price_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of ticket orders with all their price records; orders without one are padded until it comes."""
    return _over_tables(spark, data_dir, "stream_ticket_price_left_join", left_changes).drop("price_order_id")


def stream_ticket_price_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog of ticket orders and price records in which rows of either side are padded until a partner comes."""
    return _over_tables(spark, data_dir, "stream_ticket_price_full_join", full_changes)


def stream_ticket_price_interval_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket orders and the prices quoted around their order times, rows of either side without a partner padded."""
    return _over_tables(spark, data_dir, "stream_ticket_price_interval_full", quoted_around).drop("op", "changed_at")
