"""Time-aware joins.

Every join here has an equality key. Where the key can be hot (a handful of currencies, one
crawler account), the time dimension is bucketed so that no key's rows end up compared
all-against-all or processed in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.times import floor_time, plus_seconds, time_bucket
from eventide.operators.scan import Scan, keyed_scan

DEFAULT_BUCKET_SECONDS = 3600.0


def _cond(left: DataFrame, right: DataFrame, on: list[tuple[str, str]]) -> Column:
    cond = F.lit(True)
    for lcol, rcol in on:
        cond = cond & (left[lcol] == right[rcol])
    return cond


def regular_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Equi-join with no time bound; keys are not coalesced in outer joins.

    The two sides' column names must be distinct; callers rename clashing columns first.
    """
    return left.join(right, _cond(left, right, on), how)


def asof_join(probe: DataFrame, versions: DataFrame, on: list[str], probe_time: str, version_time: str,
              version_cols: dict[str, str], version_order: list[str] | None = None,
              valid_to: str | None = None, live: Column | None = None, how: str = "inner",
              bucket_seconds: float | None = DEFAULT_BUCKET_SECONDS,
              carry_cols: list[str] | None = None) -> DataFrame:
    """Attach to each probe row the latest version of its key at or before its time.

    A version with ``version_time <= probe_time`` qualifies (inclusive); among those the one
    latest by (``version_time``, ``version_order``) wins. If ``valid_to`` names a version
    column, the version must also satisfy ``probe_time < valid_to`` (null: open). ``live`` is
    a condition on the version's columns (referenced as ``F.col("_v.<name>")``) that must
    hold, such as "the last change is not a delete"; otherwise the probe is unmatched.

    ``version_cols`` maps version columns to output names. ``how`` is ``inner`` (drop
    unmatched probes) or ``left`` (keep them with nulls). ``carry_cols`` are further version
    columns that ``live`` may test. ``bucket_seconds=None`` skips time bucketing, for keys
    that hold few rows each.

    Plan: probes and versions are unioned and scanned per key in time order, carrying the
    last version forward. There is no probe-version pairing, so the cost is one shuffle and
    a sort however many versions a key has; time buckets keep hot keys spread over tasks.
    """
    if how not in ("inner", "left"):
        raise ValueError("asof_join supports how='inner' or 'left'")
    version_order = version_order or []
    keep = list(dict.fromkeys(list(version_cols) + ([valid_to] if valid_to else []) + list(carry_cols or [])))
    p_struct = F.struct(*[F.col(c) for c in probe.columns])
    v_struct = F.struct(*[F.col(c) for c in keep])
    v_type = versions.select(v_struct.alias("v")).schema["v"].dataType
    p_type = probe.select(p_struct.alias("p")).schema["p"].dataType
    tie_cols = [F.col(c) for c in version_order]
    tie = F.struct(*tie_cols) if tie_cols else F.lit(None).cast("int")
    tie_type = versions.select(tie.alias("t")).schema["t"].dataType

    probes = probe.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)],
                          F.col(probe_time).alias("_t"), F.lit(1).alias("_side"),
                          F.lit(None).cast(tie_type).alias("_tie"),
                          p_struct.alias("_p"), F.lit(None).cast(v_type).alias("_v"))
    vers = versions.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(on)],
                           F.col(version_time).alias("_t"), F.lit(0).alias("_side"), tie.alias("_tie"),
                           F.lit(None).cast(p_type).alias("_p"), v_struct.alias("_v"))
    union = probes.unionByName(vers)
    scanned = keyed_scan(union, [f"_k{i}" for i in range(len(on))], ["_t", "_side", "_tie"],
                         time_bucket(F.col("_t"), bucket_seconds) if bucket_seconds else None,
                         [Scan("_m", "last", F.col("_v"))])
    rows = scanned.where(F.col("_side") == 1).select("_p", F.col("_m").alias("_v"))
    matched = F.col("_v").isNotNull()
    if valid_to:
        bound = F.col(f"_v.{valid_to}")
        matched = matched & (bound.isNull() | (F.col(f"_p.{probe_time}") < bound))
    if live is not None:
        matched = matched & F.coalesce(live, F.lit(False))
    rows = rows.withColumn("_matched", matched)
    if how == "inner":
        rows = rows.where("_matched")
    out = [F.col(f"_p.{c}").alias(c) for c in probe.columns]
    out += [F.when(F.col("_matched"), F.col(f"_v.{src}")).alias(dst) for src, dst in version_cols.items()]
    return rows.select(*out)


def interval_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_time: str, right_time: str,
                  lower_seconds: float, upper_seconds: float, how: str = "inner",
                  bucket_seconds: float | None = None) -> DataFrame:
    """Pairs with ``left_time + lower <= right_time <= left_time + upper`` (both inclusive).

    ``how`` is inner, left, right or full; padding appears once per unmatched row. Without
    ``bucket_seconds`` the key alone drives the shuffle, which suits near-unique keys. With
    it, the time axis is cut into buckets and the non-preserved side is copied into every
    bucket its range can reach, so a hot key's rows are compared only within nearby buckets.
    """
    def lo(ts: Column) -> Column:
        return plus_seconds(ts, lower_seconds)

    def hi(ts: Column) -> Column:
        return plus_seconds(ts, upper_seconds)

    if bucket_seconds is None:
        cond = _cond(left, right, on) & right[right_time].between(lo(left[left_time]), hi(left[left_time]))
        return left.join(right, cond, how)

    def copy_right(r: DataFrame) -> DataFrame:
        # a right row at t can match left rows with left_time in [t - upper, t - lower]
        first = time_bucket(plus_seconds(F.col(right_time), -upper_seconds), bucket_seconds)
        last = time_bucket(plus_seconds(F.col(right_time), -lower_seconds), bucket_seconds)
        return r.withColumn("_rb", F.explode(F.sequence(first, last)))

    def copy_left(lf: DataFrame) -> DataFrame:
        first = time_bucket(lo(F.col(left_time)), bucket_seconds)
        last = time_bucket(hi(F.col(left_time)), bucket_seconds)
        return lf.withColumn("_lb", F.explode(F.sequence(first, last)))

    def band(lf: DataFrame, r: DataFrame, lb: str, rb: str, kind: str) -> DataFrame:
        cond = (_cond(lf, r, on) & (lf[lb] == r[rb])
                & r[right_time].between(lo(lf[left_time]), hi(lf[left_time])))
        return lf.join(r, cond, kind)

    lb = left.withColumn("_lb", time_bucket(F.col(left_time), bucket_seconds))
    rb = right.withColumn("_rb", time_bucket(F.col(right_time), bucket_seconds))
    if how in ("inner", "left"):
        return band(lb, copy_right(right), "_lb", "_rb", how).drop("_lb", "_rb")
    if how == "right":
        return band(copy_left(left), rb, "_lb", "_rb", "right").drop("_lb", "_rb")
    if how != "full":
        raise ValueError(f"unsupported join type {how}")
    pairs = band(lb, copy_right(right), "_lb", "_rb", "inner").drop("_lb", "_rb")
    left_only = band(lb, copy_right(right), "_lb", "_rb", "left_anti").drop("_lb")
    right_only = band(copy_left(left), rb, "_lb", "_rb", "right")
    right_only = right_only.where(F.col("_lb").isNull()).select(*right.columns)
    return pairs.unionByName(left_only, allowMissingColumns=True).unionByName(right_only, allowMissingColumns=True)


def window_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_time: str, right_time: str,
                size_seconds: float) -> DataFrame:
    """All pairs sharing a key and an epoch-aligned tumbling window of ``size_seconds``.

    Adds ``window_start`` and ``window_end``. The window is part of the join key, so the
    shuffle spreads a hot key over its windows.
    """
    lw = left.withColumn("_lw", floor_time(F.col(left_time), size_seconds))
    rw = right.withColumn("_rw", floor_time(F.col(right_time), size_seconds))
    joined = lw.join(rw, _cond(lw, rw, on) & (lw["_lw"] == rw["_rw"]), "inner")
    return joined.withColumn("window_start", F.col("_lw")).withColumn(
        "window_end", plus_seconds(F.col("_lw"), size_seconds)).drop("_lw", "_rw")


def session_ids(df: DataFrame, keys: list[str], time: str, gap_seconds: float, order: list[str] | None = None,
                bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``session_start``: rows of a key no more than ``gap_seconds`` apart share a session.

    A gap larger than ``gap_seconds`` between consecutive rows (by time) starts a new
    session; ``session_start`` is the session's first time, which identifies it per key.

    One window pass per (key, time bucket) finds the starts inside each bucket. A summary
    row per bucket (first and last time, last inner start) then tells, over the buckets of a
    key in order, whether a bucket's first row starts a session and which start is carried
    into it; joined back, that completes every row. Hot keys stay spread over their buckets.
    """
    order_cols = [F.col(c) for c in [time] + list(order or [])]
    key = F.struct(*[F.col(k) for k in keys])
    staged = df.withColumn("_skey", key).withColumn("_sbucket", time_bucket(F.col(time), bucket_seconds))
    w = Window.partitionBy("_skey", "_sbucket").orderBy(*order_cols)
    prev = F.lag(time).over(w)
    local = staged.withColumn("_prev", prev).withColumn(
        "_inner_start", F.when(F.col("_prev").isNotNull() & (F.col(time) > plus_seconds(F.col("_prev"), gap_seconds)),
                               F.col(time)))
    local = local.withColumn("_local_start", F.last("_inner_start", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    summary = local.groupBy("_skey", "_sbucket").agg(
        F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_inner_start").alias("_last_inner"))
    kw = Window.partitionBy("_skey").orderBy("_sbucket")
    prev_last = F.lag("_last").over(kw)
    edge = F.when(prev_last.isNull() | (F.col("_first") > plus_seconds(prev_last, gap_seconds)), F.col("_first"))
    summary = summary.withColumn("_edge", edge).withColumn("_bucket_last_start", F.coalesce("_last_inner", "_edge"))
    summary = summary.withColumn("_carry", F.last("_bucket_last_start", ignorenulls=True).over(
        kw.rowsBetween(Window.unboundedPreceding, -1)))
    entry = summary.select("_skey", "_sbucket", F.coalesce("_edge", "_carry").alias("_entry_start"))

    joined = local.join(entry, ["_skey", "_sbucket"], "left")
    return joined.select(*df.columns, F.coalesce("_local_start", "_entry_start").alias("session_start"))


def session_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 gap_seconds: float, left_cols: dict[str, str], right_cols: dict[str, str],
                 bucket_seconds: float = DEFAULT_BUCKET_SECONDS, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Pair left and right rows of a key that fall in one session formed over both inputs.

    Sessions are found on the union of both sides (a gap over ``gap_seconds`` splits
    them); every left row pairs with every right row of its session, and one-sided
    sessions give nothing. Output: key, session_start, session_end (last time + gap), then
    the renamed columns of each side. The sessions are read three times; ``keep`` may write them
    and return them as read back, so that they are formed once.
    """
    lt = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_t"), F.lit(0).alias("_side"),
                     F.struct(*[F.col(c).alias(n) for c, n in left_cols.items()]).alias("_l"))
    rt = right.select(F.col(key).alias("_key"), F.col(right_time).alias("_t"), F.lit(1).alias("_side"),
                      F.struct(*[F.col(c).alias(n) for c, n in right_cols.items()]).alias("_r"))
    both = lt.unionByName(rt, allowMissingColumns=True)
    sess = session_ids(both, ["_key"], "_t", gap_seconds, ["_side"], bucket_seconds)
    sess = keep(sess) if keep else sess
    bounds = sess.groupBy("_key", "session_start").agg(
        plus_seconds(F.max("_t"), gap_seconds).alias("session_end"),
        F.max(F.col("_side") == 0).alias("_has_l"), F.max(F.col("_side") == 1).alias("_has_r"))
    bounds = bounds.where("_has_l and _has_r").drop("_has_l", "_has_r")
    ls = sess.where("_side = 0").select("_key", "session_start", "_l")
    rs = sess.where("_side = 1").select("_key", "session_start", "_r")
    pairs = ls.join(bounds, ["_key", "session_start"]).join(rs, ["_key", "session_start"])
    return pairs.select(F.col("_key").alias(key), "session_start", "session_end",
                        *[F.col(f"_l.{n}") for n in left_cols.values()],
                        *[F.col(f"_r.{n}") for n in right_cols.values()])


def lookup_join(df: DataFrame, dim: DataFrame, on: list[tuple[str, str]], how: str = "inner") -> DataFrame:
    """Join rows to a dimension table as it stands when the job runs.

    Spark broadcasts the dimension if its measured size in bytes allows
    (``spark.sql.autoBroadcastJoinThreshold``), and shuffles both sides otherwise.
    """
    return df.join(dim, _cond(df, dim, on), how)


def enrich_first(probe: DataFrame, source: DataFrame, key: str, source_order: str, probe_order: str,
                 source_cols: dict[str, str]) -> DataFrame:
    """Join each probe to the first source row of its key, if that row came earlier.

    The first source row per key is a grouped ``min_by`` (combined before the shuffle), so
    repeated source rows of a hot key cost nothing extra; the probe side is then joined to
    one row per key.
    """
    first = source.groupBy(F.col(key).alias("_fk")).agg(
        F.min_by(F.struct(*[F.col(c).alias(n) for c, n in source_cols.items()]), F.col(source_order)).alias("_f"),
        F.min(source_order).alias("_first_order"))
    joined = probe.join(first, probe[key] == first["_fk"], "inner").where(F.col(probe_order) > F.col("_first_order"))
    return joined.select(*probe.columns, *[F.col(f"_f.{n}") for n in source_cols.values()])
