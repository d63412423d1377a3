"""Live hourly report over the shop's view and purchase feeds, asked in SQL over named streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.times import time_bucket
from eventide.session import job_folder
from eventide.sources.readers import register_view
from eventide.sources.tables import replace_hours
from eventide.streaming.runtime import BatchLedger, await_done, read_stream, table_schema, table_source

#: What both feeds say about the hours. Hours are UTC, whatever the session's time zone.
TRAFFIC_SQL = """
SELECT timestamp_seconds(unix_seconds(view_time) - pmod(unix_seconds(view_time), 3600)) AS hour_start,
       user_id, 1L AS views, 0L AS purchases, 0L AS revenue
FROM {views}
UNION ALL
SELECT timestamp_seconds(unix_seconds(purchase_time) - pmod(unix_seconds(purchase_time), 3600)),
       user_id, 0L, 1L, coalesce(value, 0L)
FROM {purchases}
"""
#: The report of some hours, from the parts that all batches added to them.
REPORT_SQL = """
SELECT hour_start, sum(views) AS views, sum(purchases) AS purchases, sum(visitors) AS visitors, sum(revenue) AS revenue
FROM {parts}
GROUP BY hour_start
"""

PART_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()), *[T.StructField(n, T.LongType()) for n in ("views", "purchases", "visitors", "revenue")],
                            T.StructField("day", T.LongType())])
VISITOR_SCHEMA = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("user_id", T.LongType()), T.StructField("day", T.LongType())])


def shop_traffic_stream(spark: SparkSession, views_source: str, views_schema: T.StructType, purchases_source: str,
                        purchases_schema: T.StructType, root: str, table: str) -> StreamingQuery:
    """Keep the hourly report at ``table`` up to date with both feeds.

    Each micro-batch adds its part to its hours, with the visitors that no earlier batch had seen
    in them, and replaces these hours in the report. So a late row corrects its hour. Redelivered
    rows count once.
    """
    ledger = BatchLedger(spark, root)
    register_view(read_stream(spark, views_source, views_schema).dropDuplicates(["view_id"]), "shop_view_feed", "view_time", "5 hours")
    register_view(read_stream(spark, purchases_source, purchases_schema).dropDuplicates(["purchase_id"]), "shop_purchase_feed", "purchase_time", "5 hours")
    traffic = spark.sql(TRAFFIC_SQL.format(views="shop_view_feed", purchases="shop_purchase_feed"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("day", time_bucket(F.col("hour_start"), 86400.0)).persist()
        days = [r[0] for r in batch.select("day").distinct().collect()]  # as many as the batch spans
        known = ledger.read_all("visitors", VISITOR_SCHEMA, batch_id - 1).where(F.col("day").isin(days))
        seen = batch.where("user_id IS NOT NULL").select(*VISITOR_SCHEMA.fieldNames()).distinct()
        ledger.write(seen.join(known, ["hour_start", "user_id"], "left_anti").select(*VISITOR_SCHEMA.fieldNames()), "visitors", batch_id, by="day")
        new = ledger.read_batch("visitors", batch_id, VISITOR_SCHEMA).withColumn("visitors", F.lit(1).cast("bigint"))
        rows = batch.drop("user_id").unionByName(new.drop("user_id"), allowMissingColumns=True)
        parts = rows.groupBy("hour_start", "day").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ("views", "purchases", "visitors", "revenue")])
        ledger.write(parts.select(*PART_SCHEMA.fieldNames()), "parts", batch_id, by="day")
        batch.unpersist()
        hours = ledger.read_batch("parts", batch_id, PART_SCHEMA).select("hour_start")
        all_parts = ledger.read_all("parts", PART_SCHEMA, batch_id).where(F.col("day").isin(days)).join(hours, "hour_start", "left_semi")
        replace_hours(spark.sql(REPORT_SQL, parts=all_parts), table)

    return (traffic.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True).start())


def stream_shop_traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, purchases, visitors and revenue of each hour."""
    root = job_folder(spark, "stream_shop_traffic_report")
    await_done(shop_traffic_stream(
        spark, table_source(data_dir, "shop_views"), table_schema(spark, data_dir, "shop_views"),
        table_source(data_dir, "shop_purchases"), table_schema(spark, data_dir, "shop_purchases"), root, f"{root}/report"))
    return spark.read.parquet(f"{root}/report").drop("day")
