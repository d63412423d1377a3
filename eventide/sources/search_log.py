"""Parsing search records read from a message topic.

Each record's line is ``<local time>,<user id>,<word>``: wall-clock time at +08:00 with an
optional fraction, a 64-bit user id and the word exactly as typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.times import LOCAL_FRACTION_RE, local_text_to_instant
from eventide.sources.tables import Parsed, split_on_reason

INTEGER_RE = r"^[+-]?[0-9]+\z"


def parse_search_log(raw: DataFrame, offset: str = "+08:00") -> Parsed:
    """Typed search rows, one per (kafka_partition, kafka_offset), and the invalid lines."""
    once = raw.dropDuplicates(["kafka_partition", "kafka_offset"])
    parts = F.split(F.col("line"), ",", -1)
    t_text, id_text, word = (F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3))
    search_time = local_text_to_instant(t_text, offset, fraction=True)
    user_id = F.when(id_text.rlike(INTEGER_RE), id_text.try_cast("bigint"))
    typed = once.select(
        "kafka_partition", "kafka_offset", "received_at", "line",
        F.size(parts).alias("_n"), search_time.alias("search_time"), user_id.alias("user_id"),
        word.alias("word"), t_text.alias("_t"))
    reason = (F.when(F.col("_n") != 3, F.concat(F.lit("expected 3 fields, got "), F.col("_n").cast("string")))
              .when(~F.col("_t").rlike(LOCAL_FRACTION_RE), F.lit("bad time text"))
              .when(F.col("search_time").isNull(), F.lit("impossible time"))
              .when(F.col("user_id").isNull(), F.lit("bad user id")))
    return split_on_reason(typed, reason,
                           ["kafka_partition", "kafka_offset", "received_at", "search_time", "user_id", "word"],
                           ["kafka_partition", "kafka_offset", "received_at", "line"])
