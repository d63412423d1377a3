"""Parsing delimiter-separated changelog lines.

A line is ``<KIND><d><field><d><field>...`` with a literal delimiter (default ``|``) and no
quoting. KIND is one of INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE, case-sensitive. Fields
after the declared ones are ignored; missing fields, unknown kinds and values that do not
parse exactly make the line invalid. Nothing is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.changelog import kind_to_op
from eventide.functions.times import local_text_to_instant
from eventide.sources.tables import Parsed, split_on_reason

INTEGER_RE = r"^[+-]?[0-9]+\z"


def _typed(text: Column, kind: str, offset: str) -> Column:
    if kind in ("int", "bigint"):
        return F.when(text.rlike(INTEGER_RE), text.try_cast(kind))
    if kind == "string":
        return text
    if kind == "timestamp":
        return local_text_to_instant(text, offset)
    raise ValueError(f"unsupported field type {kind}")


def parse_changelog_lines(raw: DataFrame, fields: list[tuple[str, str]], keep: list[str],
                          line_col: str = "line", delimiter: str = "|", offset: str = "+08:00") -> Parsed:
    """Split changelog lines into ``op`` plus typed ``fields`` (name, type) after the kind.

    ``keep`` names input columns carried to both outputs (such as the line number).
    """
    parts = F.split(F.col(line_col), re.escape(delimiter), -1)
    n = F.size(parts)
    op = kind_to_op(F.try_element_at(parts, F.lit(1)))
    cols = [F.col(c) for c in keep] + [n.alias("_n"), op.alias("op")]
    checks = [(F.col("_n") < len(fields) + 1, F.lit(f"fewer than {len(fields) + 1} fields")),
              (F.col("op").isNull(), F.lit("unknown kind"))]
    for i, (name, kind) in enumerate(fields, start=1):
        cols.append(_typed(F.try_element_at(parts, F.lit(i + 1)), kind, offset).alias(name))
        checks.append((F.col(name).isNull(), F.lit(f"bad {name}")))
    typed = raw.select(*cols, F.col(line_col).alias("_line"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(cond, why).otherwise(reason)
    return split_on_reason(typed, reason, [*keep, "op", *[name for name, _ in fields]],
                           [*keep, F.col("_line").alias("line")])


def parse_seat_price_log(raw: DataFrame, offset: str = "+08:00", keep: tuple[str, ...] = ("line_no",)) -> Parsed:
    """Seat price changes: the columns in keep, op, order_id, seat_price, price_time."""
    return parse_changelog_lines(
        raw, [("order_id", "bigint"), ("seat_price", "int"), ("price_time", "timestamp")],
        keep=list(keep), offset=offset)


def parse_score_changes(raw: DataFrame, keep: tuple[str, ...] = ("line_no",)) -> Parsed:
    """Player score changes: the columns in keep, op, name, score."""
    return parse_changelog_lines(raw, [("name", "string"), ("score", "int")], keep=list(keep))
