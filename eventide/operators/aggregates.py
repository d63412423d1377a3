"""Running, pairwise, expiring and changelog aggregates per key.

Every ordered computation goes through ``keyed_scan``, so a key that holds a large share of
the rows is still processed by many tasks, bucket by bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from eventide.functions.changelog import DELETE, INSERT, UPDATE_AFTER, UPDATE_BEFORE, weight
from eventide.functions.times import plus_seconds, time_bucket
from eventide.operators.scan import Scan, keyed_scan


def running_sum(df: DataFrame, keys: list[str], value: str, order: list[str], bucket: Column,
                name: str = "running_sum") -> DataFrame:
    """Cumulative sum of non-null ``value`` per key in ``order``; null until a value is seen."""
    return keyed_scan(df, keys, order, bucket, [Scan(name, "sum", F.col(value).cast("bigint"))])


def running_count(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  name: str = "running_count") -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return keyed_scan(df, keys, order, bucket, [Scan(name, "count", F.lit(1))])


def pair_means(df: DataFrame, keys: list[str], value: str, order: list[str], bucket: Column,
               end_name: str = "pair_end_id", end_col: str | None = None) -> DataFrame:
    """Group each key's rows in consecutive pairs and emit the integer mean of every full pair.

    The mean truncates toward zero, and a trailing unpaired row gives nothing. Row positions
    come from one ordered scan; the pairs are then an ordinary grouping of two rows each.
    """
    end_col = end_col or order[0]
    pos = keyed_scan(df, keys, order, bucket, [Scan("_pos", "count", F.lit(1))])
    pairs = pos.groupBy(*keys, F.floor((F.col("_pos") - 1) / 2).alias("_pair")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(value).cast("bigint")).alias("_sum"),
        F.max(end_col).alias(end_name))
    return pairs.where(F.col("_n") == 2).select(*keys, end_name, F.expr("_sum div 2").alias("mean"))


def pending_pairs(df: DataFrame, keys: list[str], value: str, order: str) -> DataFrame:
    """Keys holding an unpaired row after all input: count 1 and the last row's value."""
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max_by(F.col(value).cast("bigint"), F.col(order)).alias("_last"))
    return agg.where(F.col("_n") % 2 == 1).select(*keys, F.lit(1).cast("bigint").alias("pending_count"),
                                                 F.col("_last").alias("pending_sum"))


def expiring_sum(df: DataFrame, keys: list[str], value: str, clock: str, ttl_seconds: float, order: list[str],
                 bucket: Column, name: str = "expiring_sum") -> DataFrame:
    """Running sum per key that restarts when ``clock`` moved ``ttl_seconds`` or more since the last row.

    The sum since the last restart is the key's cumulative sum minus the cumulative sum just
    before that restart; both are ordered scans, so no per-key state machine is needed.
    """
    v = F.col(value).cast("bigint")
    first = keyed_scan(df, keys, order, bucket, [Scan("_prev_clock", "last_before", F.col(clock)),
                                                  Scan("_cum", "sum", v)])
    ttl = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))
    restart = F.col("_prev_clock").isNull() | (F.col(clock) >= F.col("_prev_clock") + ttl)
    base = F.when(restart, F.coalesce(F.col("_cum"), F.lit(0)) - F.coalesce(v, F.lit(0)))
    second = keyed_scan(first.withColumn("_base", base), keys, order, bucket, [Scan("_base_last", "last", F.col("_base"))])
    return second.withColumn(name, F.col("_cum") - F.col("_base_last")).drop("_prev_clock", "_cum", "_base", "_base_last")


def idle_count_changelog(df: DataFrame, keys: list[str], clock: str, idle_seconds: float, order: list[str],
                         bucket_seconds: float, trigger: list[tuple[str, str]], weight: str | None = None) -> DataFrame:
    """Per-key row count as a changelog that restarts after ``idle_seconds`` without rows.

    A row that opens a count emits ``+I`` of 1 (no retraction of the old count); any other
    row emits ``-U`` of the previous count (sub 0) and ``+U`` of the new one (sub 1).
    ``trigger`` maps input columns to the output columns naming the causing row. ``weight`` names
    a column with the rows that a row stands for, such as a count carried over. ``order`` begins
    with ``clock``.

    Rows are counted per key and time bucket, so they are shuffled once and hot keys stay spread.
    A count goes on into a later bucket only across less than ``idle_seconds``, so only buckets
    with rows that near to an edge are compared with each other.
    """
    rows = F.col(weight) if weight else F.lit(1).cast("bigint")
    part = ["_key", "_bucket"]
    staged = df.withColumn("_key", F.struct(*keys)).withColumn("_bucket", time_bucket(F.col(clock), bucket_seconds))
    counted = keyed_scan(staged, part, order, None, [Scan("_prev_clock", "last_before", F.col(clock)), Scan("_n", "sum", rows)])
    # Null for the first row of a bucket: whether that one opens a count depends on earlier buckets.
    opens = F.col(clock).isNull() | (F.col(clock) >= plus_seconds(F.col("_prev_clock"), idle_seconds))
    counted = keyed_scan(counted.withColumn("_open", opens), part, order, None,
                         [Scan("_base", "last", F.when(F.col("_open"), F.col("_n") - rows))])

    carried = _counts_carried(counted.groupBy(*part).agg(
        F.min(clock).alias("_first"), F.max(clock).alias("_last"), F.max("_n").alias("_rows"), F.max("_base").alias("_base")),
        idle_seconds, bucket_seconds)
    joined = counted.join(carried, part, "left")
    opened = F.coalesce("_open", F.col("_carried").isNull())
    cnt = F.col("_n") - F.coalesce("_base", -F.col("_carried"), F.lit(0))

    def change(sub: int, op: str, value: Column) -> Column:
        return F.struct(F.lit(sub).alias("sub"), F.lit(op).alias("op"), value.cast("bigint").alias("cnt"))

    emits = F.when(opened, F.array(change(0, INSERT, cnt))).otherwise(
        F.array(change(0, UPDATE_BEFORE, cnt - 1), change(1, UPDATE_AFTER, cnt)))
    out = joined.select(*[F.col(src).alias(dst) for src, dst in trigger], *[F.col(f"_key.{k}").alias(k) for k in keys],
                        F.explode(emits).alias("e"))
    return out.select(*[dst for _, dst in trigger], "e.sub", *keys, "e.op", "e.cnt")


def _counts_carried(buckets: DataFrame, idle_seconds: float, bucket_seconds: float) -> DataFrame:
    """The buckets whose first row goes on with an earlier count, and that count (``_carried``).

    ``buckets`` has for each key and bucket the first and last time, the rows, and the rows before
    the last opening within the bucket (``_base``, null without one).
    """
    reaches = lambda time, seconds: time_bucket(plus_seconds(F.col(time), seconds), bucket_seconds) != F.col("_bucket")
    near = buckets.where(reaches("_first", -idle_seconds) | reaches("_last", idle_seconds))
    tail = F.col("_rows") - F.coalesce("_base", F.lit(0))
    scanned = keyed_scan(near, ["_key"], ["_bucket"], None, [Scan("_prev_last", "last_before", F.col("_last")), Scan("_total", "sum", tail)])
    goes_on = F.coalesce(F.col("_first") < plus_seconds(F.col("_prev_last"), idle_seconds), F.lit(False))
    restart = F.when(~goes_on | F.col("_base").isNotNull(), F.col("_total") - tail)
    scanned = keyed_scan(scanned, ["_key"], ["_bucket"], None, [Scan("_restart", "last", restart)])
    scanned = keyed_scan(scanned, ["_key"], ["_bucket"], None, [Scan("_carried", "last_before", F.col("_total") - F.col("_restart"))])
    return scanned.where(goes_on).select("_key", "_bucket", "_carried")


def changelog_totals(changes: DataFrame, keys: list[str], value: str, op: str = "op") -> DataFrame:
    """Fold a changelog of (key, value) rows into live count and total per key.

    Keys whose rows are all retracted (live <= 0) disappear. Order does not matter, so this
    is one grouped sum.
    """
    w = weight(F.col(op))
    agg = changes.groupBy(*keys).agg(F.sum(w.cast("bigint") * F.col(value).cast("bigint")).alias("total"),
                                     F.sum(w).cast("bigint").alias("live"))
    return agg.where(F.col("live") > 0)


def totals_changelog(changes: DataFrame, keys: list[str], value: str, order: list[str], bucket: Column,
                     trigger: str, op: str = "op") -> DataFrame:
    """The updating changelog of per-key totals as each change arrives.

    Live count and total before and after each change come from one ordered scan; the change
    emits ``+I`` when the key comes alive, ``-U``/``+U`` while it stays alive, and ``-D``
    when it dies.
    """
    w = weight(F.col(op))
    scanned = keyed_scan(changes, keys, order, bucket, [
        Scan("_live", "sum", w.cast("bigint")), Scan("_total", "sum", w.cast("bigint") * F.col(value).cast("bigint"))])
    live_after = F.coalesce(F.col("_live"), F.lit(0))
    total_after = F.coalesce(F.col("_total"), F.lit(0))
    live_before = live_after - w
    total_before = total_after - w.cast("bigint") * F.col(value).cast("bigint")

    def change(sub: int, kind: str, total: Column) -> Column:
        return F.struct(F.lit(sub).alias("sub"), F.lit(kind).alias("op"), total.alias("total"))

    emits = (F.when((live_before <= 0) & (live_after > 0), F.array(change(0, INSERT, total_after)))
             .when((live_before > 0) & (live_after > 0),
                   F.array(change(0, UPDATE_BEFORE, total_before), change(1, UPDATE_AFTER, total_after)))
             .when((live_before > 0) & (live_after <= 0), F.array(change(0, DELETE, total_before))))
    out = scanned.where(emits.isNotNull()).select(trigger, *keys, F.explode(emits).alias("e"))
    return out.select(trigger, "e.sub", "e.op", *keys, "e.total")


def distinct_set(df: DataFrame, keys: list[str], value: str, list_name: str, count_name: str) -> DataFrame:
    """Sorted list of distinct values per key and its length.

    Values are made distinct per key first (a distributed grouping), so only one copy of each
    value reaches the final list.
    """
    distinct = df.select(*keys, value).where(F.col(value).isNotNull()).distinct()
    agg = distinct.groupBy(*keys).agg(F.sort_array(F.collect_list(value)).alias(list_name))
    return agg.select(*keys, F.size(list_name).cast("bigint").alias(count_name), list_name)


def approx_distinct(df: DataFrame, keys: list[str], value: str, name: str, lg_config_k: int = 12) -> DataFrame:
    """Mergeable HLL sketch estimate of distinct values per key, plus the exact row count.

    Sketches in list mode are exact for small groups; at lg_config_k=12 the relative
    standard error for large groups is about 1.6%.
    """
    agg = df.groupBy(*keys).agg(F.hll_sketch_agg(F.col(value), lg_config_k).alias("_sketch"),
                                F.count(F.lit(1)).alias("_rows"))
    return agg.select(*keys, F.hll_sketch_estimate("_sketch").cast("bigint").alias(name), "_rows")


def sums_with_metric(df: DataFrame, keys: list[str], value: str, order: list[str], bucket: Column,
                     name: str = "running_sum_metric") -> tuple[DataFrame, Observation]:
    """Per-key sums, and a named job metric: the sum of all intermediate running totals but each key's first.

    Values 1, 2, 3 under one key give 3 + 6 = 9 against a total of 6. The observation holds both,
    as ``metric`` and ``total``, once an action on the sums has run. They are observed on the
    finished sums, so a task that runs again is not counted twice.
    """
    scanned = keyed_scan(df.where(F.col(value).isNotNull()), keys, order, bucket,
                         [Scan("_rs", "sum", F.col(value).cast("bigint")), Scan("_pos", "count", F.lit(1))])
    sums = scanned.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias("sum"), F.sum(F.when(F.col("_pos") > 1, F.col("_rs"))).alias("_metric"))
    observation = Observation(name)
    observed = sums.observe(observation, F.coalesce(F.sum("_metric"), F.lit(0)).alias("metric"), F.sum("sum").alias("total"))
    return observed.select(*keys, "sum"), observation
