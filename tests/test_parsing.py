"""Fields must match to their very end: a number before a line terminator is not a number."""

from __future__ import annotations

from eventide.sources.changelog_csv import parse_score_changes


def test_score_before_a_line_terminator_is_bad(spark):
    lines = [(1, None, "INSERT|a|12"), (2, None, "INSERT|a|12\n"), (3, None, "INSERT|a|12\r"), (4, None, "INSERT|a|12 ")]
    parsed = parse_score_changes(spark.createDataFrame(lines, "line_no bigint, received_at timestamp, line string"))
    assert [r["line_no"] for r in parsed.rows.collect()] == [1]
