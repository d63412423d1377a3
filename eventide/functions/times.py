"""Time conversions and window bounds, independent of the session time zone.

Feeds carry wall-clock text at a fixed offset (the shop and cinema feeds use +08:00), while
tables store instants. Parsing appends the offset to the text and parses it with an offset
pattern, and rendering goes through a zone-free timestamp, so neither depends on the
session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Strict shapes of the wall-clock text the feeds send.
LOCAL_SECONDS_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
LOCAL_FRACTION_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"


def offset_seconds(offset: str) -> int:
    """'+08:00' -> 28800."""
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def local_text_to_instant(text: Column, offset: str = "+08:00", fraction: bool = False) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.f]' wall-clock text at ``offset`` into a TIMESTAMP.

    Text of any other shape (ISO 'T', spaces, impossible dates) gives null.
    """
    shape = LOCAL_FRACTION_RE if fraction else LOCAL_SECONDS_RE
    pattern = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]XXX" if fraction else "yyyy-MM-dd HH:mm:ssXXX"
    parsed = F.try_to_timestamp(F.concat(text, F.lit(offset)), F.lit(pattern))
    return F.when(text.rlike(shape), parsed)


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, microseconds floored."""
    return F.floor(F.unix_micros(ts) / 1000).cast("bigint")


def millis_to_instant(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def instant_to_local_text(ts: Column, offset: str = "+08:00", fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant as wall-clock text at a fixed offset, whatever the session zone."""
    shifted = (F.unix_micros(ts) + F.lit(offset_seconds(offset) * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)
    local = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), shifted.cast("decimal(18,6)"))
    return F.date_format(local, fmt)


def floor_time(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned tumbling window of ``seconds`` that holds ``ts``."""
    size = int(seconds * MICROS_PER_SECOND)
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(size)))


def window_bounds(ts: Column, seconds: float, start: str = "window_start", end: str = "window_end") -> list[Column]:
    """[start, end) of the epoch-aligned tumbling window of ``seconds`` holding ``ts``."""
    begin = floor_time(ts, seconds)
    return [begin.alias(start), (begin + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))).alias(end)]


def plus_seconds(ts: Column, seconds: float) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def time_bucket(ts: Column, seconds: float) -> Column:
    """Integer index of the ``seconds``-wide epoch-aligned bucket holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(int(seconds * MICROS_PER_SECOND))).cast("bigint")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86400 * MICROS_PER_SECOND)).cast("int"))
