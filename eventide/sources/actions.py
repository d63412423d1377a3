"""Cleaning the user activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import Parsed

ACTION_COLUMNS = ["action_id", "user_id", "action", "event_time", "received_at", "value", "city", "context"]


def normalise_action(action):
    """Trim surrounding white space and lower-case an action name."""
    return F.lower(F.regexp_replace(action, r"^\s+|\s+$", ""))


def clean_actions(raw: DataFrame) -> Parsed:
    """One row per ``action_id`` with the action name normalised.

    Redelivered records share ``action_id`` and are identical, so one copy is kept. Rows
    without ``user_id``, ``action`` or ``event_time`` cannot be keyed, placed in time or
    classified, and go to the quarantine with the name of the missing field.
    """
    once = raw.dropDuplicates(["action_id"])
    usable = F.col("user_id").isNotNull() & F.col("action").isNotNull() & F.col("event_time").isNotNull()
    rows = once.where(usable).withColumn("action", normalise_action(F.col("action")))
    reason = (F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
              .when(F.col("action").isNull(), F.lit("missing action"))
              .otherwise(F.lit("missing event_time")))
    quarantine = once.where(~usable).select("action_id", "received_at", reason.alias("reason"))
    return Parsed(rows.select(*ACTION_COLUMNS), quarantine)
