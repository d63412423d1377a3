"""Booked and final rates of orders when rate changes arrive late, on small tables built here."""

from __future__ import annotations

import datetime as dt
import random

from eventide.plans import rates

ORDERS = "order_id bigint, user_id bigint, currency string, amount int, order_time timestamp, received_at timestamp"


def at(seconds):
    return dt.datetime(2025, 3, 1) + dt.timedelta(seconds=seconds)


def changes(spark, lags):
    """One change every ten seconds, which arrives after its lag (None: without an arrival time)."""
    rows = [(0, i, None if lag is None else at(i * 10 + lag), i % 2, ["+I", "+U", "-D"][i % 7 % 3], "EUR" if i % 3 else "YEN", i, at(0), at(i // 2 * 20))
            for i, lag in enumerate(lags)]
    return spark.createDataFrame(rows, "kafka_partition int, kafka_offset bigint, received_at timestamp, sub int, op string, currency string, n int, "
                                 "update_time timestamp, version_time timestamp").selectExpr(
        "kafka_partition", "kafka_offset", "received_at", "sub", "op", "currency", "CAST(n AS decimal(32,2)) AS conversion_rate", "update_time", "version_time")


def test_booked_rate_is_the_last_that_had_arrived(spark):
    rng = random.Random(11)
    log = changes(spark, [rng.choice([0, 0, 0, 1, 25, 25.5, 300, 2000]) for _ in range(200)])
    orders = [(i, i, rng.choice(["EUR", "EUR", "YEN", None]), 2, at(t := rng.randrange(2100)), rng.choice([at(t), at(t + 0.5), at(t + 400), None]))
              for i in range(300)]
    known = log.collect()

    def rate(currency, time, arrived):
        seen = [r for r in known if r.currency == currency and r.version_time <= time and arrived(r)]
        last = max(seen, key=lambda r: (r.version_time, r.received_at, r.kafka_offset), default=None)
        return last.conversion_rate if last and last.op != "-D" else None

    got = {r.order_id: (r.booked_rate, r.final_rate) for r in rates.restated_orders(spark.createDataFrame(orders, ORDERS), log).collect()}
    assert len(got) == len(orders) and any(booked != final for booked, final in got.values())
    for order_id, _, currency, _, time, received in orders:
        final = rate(currency, time, lambda r: True)
        booked = final if received is None else rate(currency, time, lambda r: r.received_at <= received)
        assert got[order_id] == (booked, final)

    without = changes(spark, [None] * 5)
    assert all(r.booked_rate == r.final_rate for r in rates.restated_orders(spark.createDataFrame(orders, ORDERS), without).collect())


def test_only_changes_overtaken_by_later_versions_are_late(spark):
    in_order, late = rates._by_arrival_order(changes(spark, [1] * 50))
    assert (in_order.count(), late.count()) == (50, 0)
    in_order, late = rates._by_arrival_order(changes(spark, [1] * 20 + [100] + [1] * 29))
    assert [r.kafka_offset for r in late.collect()] == [20] and in_order.count() == 49
