"""Jobs over the player score changelog (``score_changes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.changelog import weight
from eventide.functions.times import utc_day
from eventide.operators.aggregates import changelog_totals, totals_changelog
from eventide.operators.changelog import snapshot
from eventide.operators.ranking import top_n_by_day
from eventide.operators.scan import seq_bucket
from eventide.sources.changelog_csv import parse_score_changes
from eventide.sources.tables import Parsed, read_table, store_parsed

# Ranges of line_no scanned as one unit when totals are replayed line by line.
LINE_NO_BUCKET = 1 << 20


def parsed_scores(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_score_changes(read_table(spark, data_dir, "score_changes"))


def score_changelog_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed score changes and the bad lines, each written as a table; returns the changes."""
    return store_parsed(spark, parsed_scores(spark, data_dir), "scores").rows.select("line_no", "op", "name", "score")


def score_changelog_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog_totals(parsed_scores(spark, data_dir).rows, ["name"], "score").select("name", "total", "live")


def score_totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_scores(spark, data_dir).rows
    out = totals_changelog(rows, ["name"], "score", ["line_no"], seq_bucket("line_no", LINE_NO_BUCKET), "line_no")
    return out.select("line_no", F.col("sub").cast("int").alias("sub"), "op", "name", "total")


def score_changelog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (name, score) rows the changelog leaves live, as a keyless table.

    Each distinct row counts +1 per insert or update-after and -1 per delete or
    update-before; it appears as many times as its count is positive.
    """
    rows = parsed_scores(spark, data_dir).rows.select("line_no", "op", "name", "score")
    return snapshot(rows, None, ["line_no"])


def leaders_by_day(changes: DataFrame, last_day: int, n: int = 5) -> DataFrame:
    """The n best totals at the end of each UTC day up to ``last_day``, and each one's rank the day before.

    ``changes`` has received_at, op, name and score. Changes are summed by player and day first;
    a player's running total then holds from one day with changes to the next.
    """
    w = weight(F.col("op")).cast("bigint")
    daily = changes.groupBy("name", F.unix_date(utc_day(F.col("received_at"))).alias("first")).agg(
        F.sum(w * F.col("score")).alias("won"), F.sum(w).alias("rows"))
    player = Window.partitionBy("name").orderBy("first")  # at most a row for each day
    standing = daily.select("name", "first", F.sum("won").over(player).alias("total"), F.sum("rows").over(player).alias("live"),
                            F.coalesce(F.lead("first").over(player) - 1, F.lit(last_day)).alias("last")).where("live > 0")
    ranked = top_n_by_day(standing, "first", "last", [F.desc("total"), F.asc("name")], n)
    seen = Window.partitionBy("name").orderBy("day")
    before = F.when(F.lag("day").over(seen) == F.col("day") - 1, F.lag("rank").over(seen))
    return ranked.select(F.date_from_unix_date("day").alias("day"), "rank", "name", "total", before.alias("previous_rank"))


def daily_player_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five leading players at the end of each day, quiet days included."""
    raw = read_table(spark, data_dir, "score_changes")
    last_day = raw.agg(F.max(F.unix_date(utc_day(F.col("received_at"))))).first()[0]
    return leaders_by_day(parse_score_changes(raw, keep=("received_at",)).rows, last_day or 0)
