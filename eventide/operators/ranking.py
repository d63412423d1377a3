"""Top-N per group and first/latest row per key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: list[str], order: list[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows per key by ``order`` (which must break ties), with their rank.

    A ``row_number`` filter plans as a partial per-partition limit before the shuffle and a
    final one after it, so each task sends at most ``n`` rows per key.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_name, rank).where(F.col(rank_name) <= n)


def top_n_by_day(df: DataFrame, first: str, last: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` of the rows that hold on each day, with their day (as a number) and rank.

    A row holds on all days (numbers) from ``first`` to ``last``. Rows that hold for a whole block
    of 32 days compete for that block once, so that long-lived rows aren't copied to every day.
    """
    block = lambda day: F.floor(day / 32).cast("int") * 32
    held = F.transform(F.sequence(first, last), lambda day: F.when(
        (block(day) >= F.col(first)) & (block(day) + 31 <= F.col(last)), F.struct(block(day).alias("start"), F.lit(32).alias("days"))).otherwise(
        F.struct(day.alias("start"), F.lit(1).alias("days"))))
    spans = top_n(df.withColumn("_span", F.explode(F.array_distinct(held))), ["_span"], order, n).drop("rank")
    days = F.sequence(F.col("_span.start"), F.col("_span.start") + F.col("_span.days") - 1)
    return top_n(spans.withColumn("day", F.explode(days)).drop("_span"), ["day"], order, n)


def keep_first(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first by ``order``; a grouped ``min_by`` combined before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def keep_latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the last by ``order``."""
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)
