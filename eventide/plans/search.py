"""Jobs over the search records read from the message topic (``search_log``).

Records are identified by (kafka_partition, kafka_offset); redeliveries count once. Lines
are ``<+08:00 local time>,<user id>,<word>``; malformed lines go to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import floor_time, utc_day, window_bounds
from eventide.operators.aggregates import approx_distinct, idle_count_changelog
from eventide.operators.overlap import most_overlapping
from eventide.operators.ranking import top_n
from eventide.sources.search_log import parse_search_log
from eventide.sources.tables import Parsed, read_table, store_parsed

# Width of the processing-time buckets for per-user scans in arrival order.
ARRIVAL_BUCKET_SECONDS = 600.0
# Session conf key holding the label prefix of ``search_word_labels``.
LABEL_PREFIX_CONF = "eventide.search.labelPrefix"


def parsed_searches(spark: SparkSession, data_dir: str) -> Parsed:
    return parse_search_log(read_table(spark, data_dir, "search_log"))


def search_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed searches, one per record, and the bad lines, each written as a table; returns the searches."""
    return store_parsed(spark, parsed_searches(spark, data_dir), "searches").rows.select(
        "kafka_partition", "kafka_offset", "search_time", "user_id", "word")


def label_words(searches: DataFrame, prefix: str) -> DataFrame:
    """Label each search as ``prefix-word``."""
    if prefix is None:
        raise ValueError("the label prefix is a required job parameter")
    return searches.select("kafka_partition", "kafka_offset", "word",
                           F.concat(F.lit(prefix), F.lit("-"), F.col("word")).alias("label"))


def search_word_labels(spark: SparkSession, data_dir: str, prefix: str | None = None) -> DataFrame:
    """Label searches with a prefix given as a job parameter.

    The prefix comes from the argument or else from the session conf key
    ``eventide.search.labelPrefix`` (``--conf`` at submit time); the job fails without it.
    """
    prefix = prefix if prefix is not None else spark.conf.get(LABEL_PREFIX_CONF, None)
    return label_words(parsed_searches(spark, data_dir).rows, prefix)


def search_word_tumbling_count(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_searches(spark, data_dir).rows.select("user_id", *window_bounds(F.col("search_time"), 10.0))
    return rows.groupBy("user_id", "window_end").agg(F.count(F.lit(1)).alias("cnt"))


def trending_words(searches: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC hour, the n most searched words (ties: ascending code point order)."""
    counts = searches.groupBy(floor_time(F.col("search_time"), 3600).alias("hour_start"), "word").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    ranked = top_n(counts, ["hour_start"], [F.desc("searches"), F.asc("word")], n)
    return ranked.select("hour_start", F.col("rank").cast("int").alias("rank"), "word", "searches", "users")


def trending_search_words_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_words(parsed_searches(spark, data_dir).rows)


def related_search_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each word, the five others whose searchers overlap most with its own."""
    return most_overlapping(parsed_searches(spark, data_dir).rows, "word", "user_id", 5).select(
        "word", "rank", F.col("related").alias("related_word"), F.col("common").alias("common_users"), "similarity")


def search_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_searches(spark, data_dir).rows.select(utc_day(F.col("search_time")).alias("day"), "word", "user_id")
    out = approx_distinct(rows, ["day", "word"], "user_id", "approx_users")
    return out.withColumnRenamed("_rows", "searches")


def search_count_changelog_idle(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = parsed_searches(spark, data_dir).rows.select("kafka_partition", "kafka_offset", "received_at", "user_id")
    return idle_count_changelog(
        rows, ["user_id"], "received_at", 10.0, ["received_at", "kafka_partition", "kafka_offset"],
        ARRIVAL_BUCKET_SECONDS, [("kafka_partition", "trigger_partition"), ("kafka_offset", "trigger_offset")])
