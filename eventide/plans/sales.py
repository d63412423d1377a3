"""Jobs over the product sales reports (``product_sales``), grouped by category.

Categories are few, so each is a hot key: every job here either aggregates with partial
combination before the shuffle, or ranks with a per-partition limit first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.aggregates import approx_distinct, distinct_set, sums_with_metric
from eventide.operators.ranking import top_n
from eventide.operators.scan import seq_bucket
from eventide.session import job_folder
from eventide.sources.tables import read_table, stored

# Ranges of report_id scanned as one unit in per-category running totals.
REPORT_ID_BUCKET = 1 << 20


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_sales")


def category_product_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct product ids per category (null category is its own group)."""
    out = distinct_set(sales(spark, data_dir), ["category"], "product_id", "products", "n_products")
    return out.select("category", "n_products", "products")


def category_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales(spark, data_dir).groupBy("category").agg(
        F.sum("sales").alias("total_sales"), F.count(F.lit(1)).alias("n_reports"))


def category_distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    out = approx_distinct(sales(spark, data_dir), ["category"], "product_id", "approx_products")
    return out.withColumnRenamed("_rows", "n_reports")


def top_reports(reports: DataFrame, n: int = 5) -> DataFrame:
    """The n largest sales reports per category (ties: smaller report_id first)."""
    valid = reports.where(F.col("category").isNotNull() & F.col("sales").isNotNull())
    ranked = top_n(valid, ["category"], [F.desc("sales"), F.asc("report_id")], n)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "report_id", "product_id",
                         "product_name", "sales")


def category_top5_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_reports(sales(spark, data_dir))


def sales_running_sum_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales per category, and return the job metric reported with them: the sum of all
    intermediate running totals in report order, beside the plain total."""
    sums, metric = sums_with_metric(sales(spark, data_dir), ["category"], "sales", ["report_id"],
                                    seq_bucket("report_id", REPORT_ID_BUCKET))
    stored(sums, job_folder(spark, "category-sums"))
    return spark.createDataFrame([(metric.get["metric"], metric.get["total"])], "metric bigint, total bigint")
