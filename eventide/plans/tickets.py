"""Cinema ticket orders and their seat prices.

Seat prices arrive as a pipe-delimited changelog file (``seat_price_log``): an order may be
priced before or after it is placed, re-priced, deleted and priced again. The jobs parse it
once, then join it to ``ticket_orders`` by order id: as of the order time, with no time
bound, or within an interval around the order time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.changelog import ADDING, DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE, weight
from eventide.functions.times import utc_day
from eventide.operators.joins import asof_join, interval_join, regular_join
from eventide.operators.scan import Scan, keyed_scan
from eventide.session import job_folder
from eventide.sources.changelog_csv import parse_seat_price_log
from eventide.sources.tables import Parsed, read_table, store_parsed, stored

ORDER_COLUMNS = ["order_id", "movie_id", "order_time"]
PRICE_COLUMNS = ["line_no", "seat_price", "price_time"]
# Interval around the order time in which a quoted price belongs to the order.
QUOTE_BEFORE_SECONDS = 1.0
QUOTE_AFTER_SECONDS = 10.0


def parsed_prices(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_seat_price_log(read_table(spark, data_dir, "seat_price_log"))


def seat_price_changelog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed seat price changes and the bad lines, each written as a table; returns the changes."""
    return store_parsed(spark, parsed_prices(spark, data_dir), "seat-prices").rows.select("line_no", "op", "order_id", "seat_price", "price_time")


def changelog_contradictions(changes: DataFrame) -> DataFrame:
    """Changes that do not fit the change before them for the same order, with that change.

    An insert opens an order or follows a delete; a retraction follows an insert or update-after
    and repeats its price; an update-after follows an update-before. ``problem`` is ``order`` if
    the change may not stand there, and ``price`` if only the price differs.
    """
    own = changes.select("line_no", "order_id", "op", "seat_price")
    before = F.struct(F.col("line_no").alias("previous_line_no"), F.col("op").alias("previous_op"), F.col("seat_price").alias("previous_seat_price"))
    lines = keyed_scan(own, ["order_id"], ["line_no"], None, [Scan("_before", "last_before", before)]).select(*own.columns, "_before.*")
    op, last = F.col("op"), F.coalesce("previous_op", F.lit(DELETE))  # an order without lines is as one deleted
    fits = F.when(op == INSERT, last == DELETE).when(op == UPDATE_AFTER, last == UPDATE_BEFORE).otherwise(last.isin(*ADDING))
    retracts = op.isin(UPDATE_BEFORE, DELETE)
    problem = F.when(~fits, "order").when(retracts & (F.col("seat_price") != F.col("previous_seat_price")), "price")
    return lines.withColumn("problem", problem).where("problem IS NOT NULL")


def seat_price_changelog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid seat price lines that contradict the line before them for the same order."""
    return changelog_contradictions(parsed_prices(spark, data_dir).rows)


def price_records(changes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Insert and update-after lines as plain appended price records, with the columns in ``keep``."""
    return changes.where(F.col("op").isin(*ADDING)).select(
        F.col("order_id").alias("price_order_id"), *PRICE_COLUMNS, *(keep or []))


def price_at_order_time(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each ticket order with the seat price valid at its order time, or nulls.

    The last change of the order id at or before the order time (by price time, then line
    number) decides: an insert or update-after gives its price, anything else nulls. Order
    ids hold a handful of changes each, so the scan runs per key without time buckets.
    """
    versions = changes.select("order_id", "line_no", "op", "seat_price", "price_time")
    return asof_join(orders.select("order_id", "movie_id", "user_id", "order_time"), versions, ["order_id"],
                     "order_time", "price_time", {"seat_price": "seat_price", "price_time": "price_time"},
                     version_order=["line_no"], live=F.col("_v.op").isin(*ADDING), how="left",
                     bucket_seconds=None, carry_cols=["op"])


def priced_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_at_order_time(read_table(spark, data_dir, "ticket_orders"), parsed_prices(spark, data_dir).rows)


def ticket_price_asof_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the priced orders and the bad price lines as tables; returns the priced orders."""
    prices = store_parsed(spark, parsed_prices(spark, data_dir), "seat-prices").rows
    return stored(price_at_order_time(read_table(spark, data_dir, "ticket_orders"), prices), job_folder(spark, "priced-tickets"))


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    orders = read_table(spark, data_dir, "ticket_orders").select(*ORDER_COLUMNS)
    return orders, price_records(parsed_prices(spark, data_dir).rows)


def ticket_price_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, prices = _sides(spark, data_dir)
    return regular_join(orders, prices, [("order_id", "price_order_id")], "inner").select(*ORDER_COLUMNS, *PRICE_COLUMNS)


def ticket_price_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, prices = _sides(spark, data_dir)
    return regular_join(orders, prices, [("order_id", "price_order_id")], "left").select(*ORDER_COLUMNS, *PRICE_COLUMNS)


def ticket_price_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, prices = _sides(spark, data_dir)
    return regular_join(orders, prices, [("order_id", "price_order_id")], "full").select(
        *ORDER_COLUMNS, "price_order_id", *PRICE_COLUMNS)


def quoted_prices(orders: DataFrame, prices: DataFrame, how: str) -> DataFrame:
    """Orders and price records of the same order id with price_time in [t - 1 s, t + 10 s]."""
    return interval_join(orders, prices, [("order_id", "price_order_id")], "order_time", "price_time",
                         -QUOTE_BEFORE_SECONDS, QUOTE_AFTER_SECONDS, how)


def ticket_price_interval_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoted_prices(*_sides(spark, data_dir), "inner").select(*ORDER_COLUMNS, *PRICE_COLUMNS)


def ticket_price_interval_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoted_prices(*_sides(spark, data_dir), "left").select(*ORDER_COLUMNS, *PRICE_COLUMNS)


def ticket_price_interval_right(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoted_prices(*_sides(spark, data_dir), "right").select(*ORDER_COLUMNS, "price_order_id", *PRICE_COLUMNS)


def ticket_price_interval_full(spark: SparkSession, data_dir: str) -> DataFrame:
    return quoted_prices(*_sides(spark, data_dir), "full").select(*ORDER_COLUMNS, "price_order_id", *PRICE_COLUMNS)


def movie_revenue(changes: DataFrame, orders: DataFrame) -> DataFrame:
    """Fold price changes into live seat revenue per movie (lines of unknown orders ignored).

    Weights (+1 for inserts and update-afters, -1 for retractions) make the fold a plain
    grouped sum, which combines before the shuffle however hot a movie is.
    """
    w = weight(F.col("op"))
    priced = changes.join(orders.select("order_id", "movie_id"), "order_id", "inner")
    agg = priced.groupBy("movie_id").agg(
        F.sum(w).cast("bigint").alias("live"), F.sum(w.cast("bigint") * F.col("seat_price")).alias("revenue"))
    return agg.where(F.col("live") > 0)


def live_movie_seat_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_revenue(parsed_prices(spark, data_dir).rows, read_table(spark, data_dir, "ticket_orders"))


def top_movies_per_day(priced: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC day, the n movies with the highest seat revenue (ties: smaller movie_id)."""
    daily = priced.where(F.col("seat_price").isNotNull()).groupBy(
        utc_day(F.col("order_time")).alias("day"), "movie_id").agg(
        F.sum(F.col("seat_price").cast("bigint")).alias("revenue"), F.count(F.lit(1)).alias("n_orders"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("revenue"), "movie_id"))
    return daily.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "day", "rank", "movie_id", "revenue", "n_orders")


def top_movies_by_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movies_per_day(priced_orders(spark, data_dir))
