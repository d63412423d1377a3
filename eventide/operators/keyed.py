"""Keyed control: block lists, watch rules, first-source enrichment and inactivity alerts.

Control rows (rules) and data rows share one arrival sequence. Each operator reduces the
control side to one row per key first (a grouped minimum), so a key with many rules costs no
more than a key with one, and joins that to the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import plus_seconds
from eventide.operators.scan import Scan, keyed_scan


def first_rule(rules: DataFrame, key: str, seq: str, name: str) -> DataFrame:
    """Earliest rule sequence per key."""
    return rules.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(seq).alias(name))


def block_by_control(data: DataFrame, rules: DataFrame, key: str, data_seq: str, rule_seq: str) -> DataFrame:
    """Drop data rows whose key got a rule earlier in the shared arrival sequence."""
    first = first_rule(rules, key, rule_seq, "_blocked_from")
    joined = data.join(first, key, "left")
    return joined.where(F.col("_blocked_from").isNull() | (F.col(data_seq) < F.col("_blocked_from"))).select(*data.columns)


def pairs_after_rule(data: DataFrame, rules: DataFrame, key: str, data_seq: str, rule_seq: str,
                     carried: list[str], bucket: Column) -> DataFrame:
    """Once a key has a rule, pair each later data row with the data row before it.

    Rows before the key's first rule are never paired; rows a, b, c after it give (a, b) and
    (b, c). ``carried`` columns of the previous row come out with a ``prev_`` prefix.
    """
    first = first_rule(rules, key, rule_seq, "_watch_from")
    after = data.join(first, key, "inner").where(F.col(data_seq) > F.col("_watch_from")).drop("_watch_from")
    prev = F.struct(*[F.col(c) for c in carried])
    scanned = keyed_scan(after, [key], [data_seq], bucket, [Scan("_prev", "last_before", prev)])
    return scanned.where(F.col("_prev").isNotNull()).select(
        "*", *[F.col(f"_prev.{c}").alias(f"prev_{c}") for c in carried]).drop("_prev")


def idle_ends(df: DataFrame, key: str, time: str, timeout_seconds: float, tie: str, bucket: Column) -> DataFrame:
    """``inactivity_alerts`` with a column ``is_last`` that marks the alert after each key's last row."""
    scanned = keyed_scan(df, [key], [time, tie], bucket, [Scan("count", "count", F.lit(1)),
                                                          Scan("_next", "next", F.col(time))])
    due = plus_seconds(F.col(time), timeout_seconds)
    return scanned.where(F.col("_next").isNull() | (F.col("_next") > due)).select(
        key, due.alias("alert_time"), F.col("count").cast("bigint").alias("count"), F.col("_next").isNull().alias("is_last"))


def inactivity_alerts(df: DataFrame, key: str, time: str, timeout_seconds: float, tie: str, bucket: Column) -> DataFrame:
    """Alert when a key has no row for more than ``timeout_seconds`` of event time.

    A row whose next row (by time, then ``tie``) is more than the timeout later, or that has
    no next row, alerts at its time plus the timeout, with the key's row count so far.
    """
    return idle_ends(df, key, time, timeout_seconds, tie, bucket).drop("is_last")


def route(df: DataFrame, routes: list[tuple[str, Column, Column]], route_col: str = "route",
          label_col: str = "label") -> DataFrame:
    """Send each row to every route whose condition holds, in one pass over the input.

    ``routes`` are (name, condition, label). A row may go to several routes; the output has
    one row per (row, route) with the route name and its label.
    """
    tagged = F.array(*[F.when(cond, F.struct(F.lit(name).alias("r"), label.cast("string").alias("l")))
                       for name, cond, label in routes])
    out = df.withColumn("_routes", F.filter(tagged, lambda x: x.isNotNull()))
    out = out.withColumn("_route", F.explode("_routes")).drop("_routes")
    return out.withColumn(route_col, F.col("_route.r")).withColumn(label_col, F.col("_route.l")).drop("_route")
