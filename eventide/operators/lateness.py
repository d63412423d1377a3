"""Watermarks, late rows and window firings computed exactly on bounded input.

The watermark before a row is the greatest event time among rows that arrived before it
(across all keys), minus the allowed delay. It is a running maximum over the whole input in
arrival order; ``keyed_scan`` computes it over ranges of the arrival sequence, so no single
task sees every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import plus_seconds, window_bounds
from eventide.operators.scan import Scan, keyed_scan


def watermark_audit(df: DataFrame, event_time: str, arrival: list[str], bucket: Column, delay_seconds: float,
                    window_seconds: float) -> DataFrame:
    """Add max_before, watermark_before/after, window_start/end, behind and window_closed.

    ``behind``: event_time < watermark_before. ``window_closed``: window_end <= watermark_before.
    Both are false for the first row, which has no watermark yet.
    """
    scanned = keyed_scan(df, [], arrival, bucket, [Scan("max_before", "max_before", F.col(event_time))])
    wm_before = plus_seconds(F.col("max_before"), -delay_seconds)
    wm_after = plus_seconds(F.greatest(F.col("max_before"), F.col(event_time)), -delay_seconds)
    out = scanned.select("*", wm_before.alias("watermark_before"), wm_after.alias("watermark_after"),
                         *window_bounds(F.col(event_time), window_seconds))
    return out.withColumn("behind", F.coalesce(F.col(event_time) < F.col("watermark_before"), F.lit(False))) \
              .withColumn("window_closed", F.coalesce(F.col("window_end") <= F.col("watermark_before"), F.lit(False)))


def on_time_window_sums(audited: DataFrame, keys: list[str], value: str, window_seconds: float) -> DataFrame:
    """Per key and window, the sum (as double) of rows that were not behind the watermark.

    Rows already behind on arrival are dropped even if their window is still open. Windows
    are labelled by their end minus one millisecond.
    """
    kept = audited.where(~F.col("behind"))
    sums = kept.groupBy(*keys, "window_end").agg(F.sum(F.col(value).cast("double")).alias("total"))
    label = F.col("window_end") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(0.001))
    return sums.select(*keys, label.alias("label"), "total")


def window_firings(audited: DataFrame, keys: list[str], arrival: str, lateness_seconds: float) -> DataFrame:
    """Window firings with allowed lateness, one row per (firing, member row).

    A row is on time if its window had not closed on arrival. A late row re-fires its window
    if the watermark is still inside [window_end, window_end + lateness); later rows are
    dropped. Firing 1 holds the window's on-time rows; each re-firing row, in arrival order,
    adds a firing that holds every on-time and earlier re-firing row plus itself. ``fired_by``
    names that row, and is null for firing 1 on the watermark.
    """
    wm = F.col("watermark_before")
    on_time = wm.isNull() | (F.col("window_end") > wm)
    refire = ~on_time & (wm < plus_seconds(F.col("window_end"), lateness_seconds))
    rows = audited.select(*keys, "window_start", arrival, on_time.alias("_on_time"), refire.alias("_refire"))
    rows = rows.where(F.col("_on_time") | F.col("_refire"))
    win = keys + ["window_start"]
    has_on_time = rows.groupBy(*win).agg(F.max(F.col("_on_time").cast("int")).alias("_base"))
    # Re-firing rows are numbered in arrival order within the window; they are few per
    # window (only rows within the lateness bound), so a per-window rank is cheap.
    refires = rows.where("_refire").select(*win, F.col(arrival).alias("_fire_by"))
    rank = F.row_number().over(Window.partitionBy(*win).orderBy("_fire_by"))
    refires = refires.withColumn("_k", rank).join(has_on_time, win).withColumn("firing", F.col("_k") + F.col("_base"))
    first = rows.where("_on_time").select(*win, F.lit(1).alias("firing"), arrival, F.lit(None).cast("bigint").alias("fired_by"))
    members = rows.select(*win, arrival, "_on_time")
    later = refires.join(members, win).where(F.col("_on_time") | (F.col(arrival) <= F.col("_fire_by")))
    return first.unionByName(later.select(*win, "firing", arrival, F.col("_fire_by").alias("fired_by")))
