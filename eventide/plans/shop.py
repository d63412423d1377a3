"""Jobs over the shop's page views and purchases, which come as two feeds of the same visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import plus_seconds
from eventide.operators.joins import session_ids
from eventide.session import job_folder
from eventide.sources.tables import read_table, stored

VISIT_GAP_SECONDS = 5.0
# Width of the time buckets that spread a shared account's rows over tasks.
VISIT_BUCKET_SECONDS = 600.0


def visits(rows: DataFrame) -> DataFrame:
    """One row per visit, from rows that carry their visit's start: user_id, session_start, seen_at, purchase and value."""
    visit = ["user_id", "session_start"]
    bought = F.when(F.col("purchase"), F.col("seen_at"))
    summary = rows.groupBy(*visit).agg(
        plus_seconds(F.max("seen_at"), VISIT_GAP_SECONDS).alias("session_end"), F.count_if(~F.col("purchase")).alias("views"),
        F.count_if("purchase").alias("purchases"), F.coalesce(F.sum("value"), F.lit(0)).alias("revenue"), F.min(bought).alias("first_purchase_at"))
    # Views are counted by the shuffled visit, so a long one costs no more than its rows.
    ahead = rows.where("NOT purchase").join(summary.where("purchases > 0").select(*visit, "first_purchase_at"), visit).where(
        "seen_at <= first_purchase_at").groupBy(*visit).agg(F.count("*").alias("ahead"))
    before = F.when(F.col("purchases") > 0, F.coalesce("ahead", F.lit(0)))
    return summary.join(ahead, visit, "left").withColumn("views_before_purchase", before).drop("ahead")


def shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each visit was, what it viewed and bought, and how many pages came before its first purchase."""
    views = read_table(spark, data_dir, "shop_views").dropDuplicates(["view_id"]).select(
        "user_id", F.col("view_time").alias("seen_at"), F.lit(False).alias("purchase"), F.lit(None).cast("bigint").alias("value"))
    purchases = read_table(spark, data_dir, "shop_purchases").dropDuplicates(["purchase_id"]).select(
        "user_id", F.col("purchase_time").alias("seen_at"), F.lit(True).alias("purchase"), "value")
    rows = views.unionByName(purchases).where("user_id IS NOT NULL")
    formed = session_ids(rows, ["user_id"], "seen_at", VISIT_GAP_SECONDS, bucket_seconds=VISIT_BUCKET_SECONDS)
    return visits(stored(formed, job_folder(spark, "shop-visits")))
