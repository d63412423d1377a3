"""What jobs write: hours replaced in place, and quarantines beside the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.operators.aggregates import sums_with_metric
from eventide.operators.scan import seq_bucket
from eventide.plans.rates import hourly_revenue
from eventide.sources.search_log import parse_search_log
from eventide.sources.tables import replace_hours, store_parsed, stored_routes


def test_only_hours_with_orders_are_replaced(spark, tmp_path):
    def hours(rows):
        orders = spark.createDataFrame(rows, "currency string, at string, amount int, value string")
        return hourly_revenue(orders.select("currency", F.to_timestamp("at").alias("order_time"), "amount", F.col("value").cast("decimal(38,2)")))

    replace_hours(hours([("EUR", "2025-03-01 10:05:00", 1, "1.50"), ("USD", "2025-03-01 10:59:59", 2, "2.00"), ("EUR", "2025-03-01 11:00:00", 3, None)]),
                  f"{tmp_path}/hours")
    table = replace_hours(hours([("EUR", "2025-03-01 11:00:00", 3, None), ("EUR", "2025-03-01 11:30:00", 4, "4.25")]), f"{tmp_path}/hours")
    got = sorted((r.currency, r.hour_start.hour, r.n_orders, r.total_amount, str(r.total_value)) for r in table.collect())
    assert got == [("EUR", 10, 1, 1, "1.50"), ("EUR", 11, 2, 7, "4.25"), ("USD", 10, 1, 2, "2.00")]
    table = replace_hours(hours([("EUR", "2025-03-02 00:00:00", 5, None)]), f"{tmp_path}/hours")
    assert sorted(r.total_amount for r in table.collect()) == [1, 2, 5, 7]
    assert sorted(p.name for p in (tmp_path / "hours").glob("day=*")) == ["day=20148", "day=20149"]
    assert replace_hours(hours([]), f"{tmp_path}/none").count() == 0


def test_rows_and_quarantine_are_written(spark):
    # The lines below are made up for the test.
    lines = [(0, 0, "2025-03-01 10:00:00.5,7,word"), (0, 1, "2025-03-01 10:00:00.5,7\n,word"), (0, 2, None), (0, 3, "2025-03-01 10:00:00,8,")]
    raw = spark.createDataFrame(lines, "kafka_partition int, kafka_offset bigint, line string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))
    parsed = store_parsed(spark, parse_search_log(raw), "parse-test")
    assert sorted((r.kafka_offset, r.word) for r in parsed.rows.collect()) == [(0, "word"), (3, "")]
    assert sorted(r.kafka_offset for r in parsed.quarantine.collect()) == [1, 2]


def test_each_route_has_its_table(spark, tmp_path):
    rows = spark.createDataFrame([("main", 1), ("side", 1), ("main", 2)], "route string, id bigint")
    assert sorted(map(tuple, stored_routes(rows, f"{tmp_path}/out").collect())) == [("main", 1), ("main", 2), ("side", 1)]
    assert [r.id for r in spark.read.parquet(f"{tmp_path}/out/route=side").collect()] == [1]


def test_metric_is_reported_beside_the_sums(spark):
    rows = spark.createDataFrame([(1, "a", 1), (3, "a", 3), (2, "a", 2), (4, None, 5), (5, None, 7), (6, "b", None)], "id bigint, key string, value bigint")
    sums, metric = sums_with_metric(rows, ["key"], "value", ["id"], seq_bucket("id", 2), "running")
    assert sorted(map(tuple, sums.collect()), key=str) == [("a", 6), (None, 12)]
    assert metric.get == {"metric": 3 + 6 + 12, "total": 18}
