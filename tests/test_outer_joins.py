"""Streaming outer joins: equal to the batch joins however the feeds are split and ordered."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventide.plans import tickets
from eventide.streaming import outer_joins
from eventide.streaming.runtime import await_done
from tests.compare import rows_of
from tests.test_corrections import over_runs
from tests.test_streaming import data_dir, land, same  # data_dir is a fixture

PAIR = ["order_id", "movie_id", "order_time", "line_no", "seat_price", "price_time"]


def left(rows: Counter) -> Counter:
    """What a changelog leaves: its additions less its retractions (op comes first)."""
    net = Counter()
    for row, n in rows.items():
        net[row[1:]] += n if row[0] == "+I" else -n
    assert min(net.values(), default=0) >= 0
    return +net


@pytest.mark.parametrize("kind", ["left", "full"])
def test_changelog_leaves_the_batch_join(spark, data_dir, kind):
    log = getattr(outer_joins, f"stream_ticket_price_{kind}_join")(spark, data_dir)
    want = getattr(tickets, f"ticket_price_{kind}_join")(spark, data_dir)
    assert left(rows_of(log.select("op", *want.columns))) == rows_of(want)
    assert log.where("changed_at IS NULL").count() == 0


def joined(result):
    return lambda spark, o, os, p, ps, job: outer_joins.price_join_stream(spark, o, os, p, ps, f"{job}/out", f"{job}/checkpoint", result)


@pytest.mark.parametrize("result", [outer_joins.left_changes, outer_joins.full_changes, outer_joins.quoted_around])
def test_three_runs_give_what_one_gives(spark, data_dir, result):
    one = outer_joins._over_tables(spark, data_dir, "one-run", result)
    root = over_runs(spark, data_dir, [("ticket_orders", "order_id"), ("seat_price_log", "line_no")], joined(result))
    same(outer_joins.read_last_revisions(spark, f"{root}/out"), one, one.columns)


def test_interval_join_equals_batch(spark, data_dir):
    want = tickets.ticket_price_interval_full(spark, data_dir)
    same(outer_joins.stream_ticket_price_interval_full(spark, data_dir), want, want.columns)


def test_padding_is_retracted_once(spark, tmp_path):
    at = lambda s: dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    orders = spark.createDataFrame([(1, 5, 0, at(10)), (2, 5, 0, at(10)), (3, 5, 0, at(10))], "order_id bigint, movie_id bigint, user_id bigint, order_time timestamp")
    # Lines made up for the test: order 1 is priced twice after it, order 2 before it, order 3 never, order 9 is unknown.
    lines = [(1, at(20), "INSERT|1|30|2025-03-01 08:00:15"), (2, at(30), "UPDATE_AFTER|1|40|2025-03-01 08:00:16"), (3, at(5), "INSERT|2|50|2025-03-01 08:00:01"),
             (4, at(40), "INSERT|9|60|2025-03-01 08:00:01"), (5, at(41), "INSERT|1"), (6, at(42), "DELETE|1|40|2025-03-01 08:00:20")]
    prices = spark.createDataFrame(lines, "line_no bigint, received_at timestamp, line string")
    logs = {}
    for kind, result in (("left", outer_joins.left_changes), ("full", outer_joins.full_changes)):
        root = f"{tmp_path}/{kind}"
        for i, part in enumerate((prices.where("line_no > 1"), prices)):  # the first price of order 1 comes in late, the others again
            land(spark, orders, f"{root}/staging/o{i}", f"{root}/o")
            land(spark, part, f"{root}/staging/p{i}", f"{root}/p")
            await_done(outer_joins.price_join_stream(spark, f"{root}/o", orders.schema, f"{root}/p", prices.schema, f"{root}/out", f"{root}/checkpoint", result))
        log = outer_joins.read_last_revisions(spark, f"{root}/out").select("op", (F.unix_timestamp("changed_at") - int(at(0).timestamp())).alias("s"), "order_id", "line_no")
        logs[kind] = sorted((tuple(r) for r in log.collect()), key=str)
    left_log = [("+I", 10, 1, None), ("-D", 20, 1, None), ("+I", 20, 1, 1), ("+I", 30, 1, 2), ("+I", 10, 2, 3), ("+I", 10, 3, None)]
    assert logs["left"] == sorted(left_log, key=str)
    assert logs["full"] == sorted([*left_log, ("+I", 5, None, 3), ("-D", 10, None, 3), ("+I", 40, None, 4)], key=str)


@pytest.mark.parametrize("result, rows", [(outer_joins.left_changes, 400_000), (outer_joins.full_changes, 500_000), (outer_joins.quoted_around, 300_000)])
def test_many_order_ids_are_joined_as_tables(spark, result, rows):
    """Orders 0 to 199,999 and prices of 100,000 to 299,999, each a second after its order."""
    ids = spark.range(200_000).withColumn("second", F.lit(10_000_000).cast("bigint"))
    orders = ids.selectExpr("id AS key", "false AS is_price", "second AS arrival", "id", "second AS time", "cast(null AS int) AS price")
    prices = ids.selectExpr("id + 100000 AS key", "true AS is_price", "second + 1000000 AS arrival", "id", "second + 1000000 AS time", "5 AS price")
    made = result(orders.unionByName(prices))
    assert made.count() == rows
    assert made.where("op = '+I' AND order_us IS NOT NULL AND price_us IS NOT NULL").count() == 100_000
