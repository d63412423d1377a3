"""Ordered running computations per key that stay parallel on hot keys.

A running sum, count, maximum or "last value seen" per key in some order is a window
function over ``PARTITION BY key ORDER BY ...``. Spark runs each window partition in one
task, so a key that holds a third of the rows becomes a third of the job in one task, and a
keyless running value (such as a watermark over all rows) runs in one task outright.

``keyed_scan`` splits the order into buckets (ranges of a sequence number or of time):

1. one window pass per (key, bucket) computes each row's value *within* its bucket;
2. one row per (key, bucket) summarises the bucket (its total, maximum, last value);
3. a window over those summaries gives what every bucket inherits from the buckets before
   it (or after it, for look-ahead values) - one row per bucket, so this stays small;
4. a join on (key, bucket) adds the inherited part to each row.

The big input is shuffled once, by (key, bucket), for the windows; the summaries are a
partial aggregation of the same input, so their shuffle carries one row per key, bucket
and task. Keys are packed in one struct column, so null key values form
their own group as they would in ``GROUP BY``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BASE_KINDS = ("sum", "count", "max", "min", "last", "next")

KEY = "_scan_key"
BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Scan:
    """One running value to compute.

    kind is one of
      ``sum``, ``count``, ``max``, ``min``, ``last`` - over this row and all earlier rows;
      the same with suffix ``_before`` - over earlier rows only;
      ``next`` - the first non-null value over later rows.
    ``sum`` ignores nulls and stays null until a non-null value is seen; ``count`` counts
    non-null values; ``last`` and ``next`` skip nulls.
    """

    name: str
    kind: str
    expr: Column

    @property
    def base(self) -> str:
        return self.kind.removesuffix("_before")

    @property
    def frame(self) -> str:
        if self.kind == "next":
            return "after"
        return "before" if self.kind.endswith("_before") else "upto"


def _local(scan: Scan, value: Column, window) -> Column:
    start, end = {"upto": (Window.unboundedPreceding, Window.currentRow),
                  "before": (Window.unboundedPreceding, -1),
                  "after": (1, Window.unboundedFollowing)}[scan.frame]
    w = window.rowsBetween(start, end)
    base = scan.base
    if base == "sum":
        return F.sum(value).over(w)
    if base == "count":
        return F.count(value).over(w)
    if base == "max":
        return F.max(value).over(w)
    if base == "min":
        return F.min(value).over(w)
    if base == "last":
        return F.last(value, ignorenulls=True).over(w)
    return F.first(value, ignorenulls=True).over(w)


def _bucket_total(scan: Scan, value: Column, order: Column) -> Column:
    base = scan.base
    if base == "sum":
        return F.sum(value)
    if base == "count":
        return F.count(value)
    if base == "max":
        return F.max(value)
    if base == "min":
        return F.min(value)
    ranked = F.when(value.isNotNull(), order)
    return F.max_by(value, ranked) if base == "last" else F.min_by(value, ranked)


def _carry(scan: Scan, total: Column, window) -> Column:
    base = scan.base
    if base == "next":
        return F.first(total, ignorenulls=True).over(window.rowsBetween(1, Window.unboundedFollowing))
    w = window.rowsBetween(Window.unboundedPreceding, -1)
    if base in ("sum", "count"):
        return F.sum(total).over(w)
    if base == "max":
        return F.max(total).over(w)
    if base == "min":
        return F.min(total).over(w)
    return F.last(total, ignorenulls=True).over(w)


def _combine(scan: Scan, local: Column, carried: Column) -> Column:
    base = scan.base
    if base == "sum":
        return F.when(local.isNull() & carried.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0)))
    if base == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carried, F.lit(0))
    if base == "max":
        return F.greatest(local, carried)
    if base == "min":
        return F.least(local, carried)
    return F.coalesce(local, carried)


def keyed_scan(df: DataFrame, keys: list[str], order: list[Column | str], bucket: Column | None,
               scans: list[Scan]) -> DataFrame:
    """Add one column per ``Scan``, computed per key in ``order``.

    ``order`` must be a total order within a key. ``bucket`` is an integer column that never
    decreases along ``order`` within a key (for example ``seq div width`` or a time bucket);
    it bounds how many rows one window task holds. ``keys=[]`` scans all rows as one key.
    ``bucket=None`` runs a plain window per key, for keys known to hold few rows each.
    """
    for s in scans:
        if s.base not in _BASE_KINDS or (s.kind == "next") != (s.base == "next") or s.kind == "next_before":
            raise ValueError(f"unknown scan kind {s.kind}")
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    if bucket is None:
        if not keys:
            raise ValueError("a keyless scan needs a bucket column")
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.select("*", *[_local(s, s.expr, w).alias(s.name) for s in scans])
    key = F.struct(*[F.col(k) for k in keys]) if keys else F.struct(F.lit(0).alias("all"))
    staged = df.withColumn(KEY, key).withColumn(BUCKET, bucket)
    values = []
    for i, s in enumerate(scans):
        name = f"_scan_v{i}"
        staged = staged.withColumn(name, s.expr)
        values.append(name)
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])

    local_w = Window.partitionBy(KEY, BUCKET).orderBy(*order_cols)
    local = staged.select("*", *[_local(s, F.col(v), local_w).alias(f"{v}_local")
                                 for s, v in zip(scans, values)])

    # Bucket summaries come from the staged rows, not the windowed ones: the grouping then
    # combines map-side, and only one row per (key, bucket) and task crosses the network.
    summary = staged.groupBy(KEY, BUCKET).agg(
        *[_bucket_total(s, F.col(v), order_struct).alias(f"{v}_total") for s, v in zip(scans, values)])
    carry_w = Window.partitionBy(KEY).orderBy(BUCKET)
    carry = summary.select(KEY, BUCKET, *[_carry(s, F.col(f"{v}_total"), carry_w).alias(f"{v}_carry")
                                          for s, v in zip(scans, values)])

    joined = local.join(carry, [KEY, BUCKET], "left")
    out = joined.select(*df.columns, *[
        _combine(s, F.col(f"{v}_local"), F.col(f"{v}_carry")).alias(s.name) for s, v in zip(scans, values)])
    return out


def seq_bucket(seq: Column | str, width: int) -> Column:
    """Bucket of a sequence number: ranges of ``width`` consecutive values."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor(col / F.lit(width)).cast("bigint")
