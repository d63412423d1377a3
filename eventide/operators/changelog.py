"""Folding a stored changelog into the table it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.functions.changelog import is_adding, weight


def snapshot(log: DataFrame, keys: list[str] | None, order: list[str], op: str = "op") -> DataFrame:
    """The table a changelog leaves behind.

    With ``keys``, the last change of each key by ``order`` decides: an adding change leaves
    its row, a retracting one removes the key (one grouped ``max_by``, combined map-side).
    Without keys, rows are counted with their change weights and each distinct row is kept
    as many times as its count is positive.
    """
    cols = [c for c in log.columns if c != op and c not in order]
    if keys:
        others = [c for c in cols if c not in keys]
        last = log.groupBy(*keys).agg(F.max_by(F.struct(F.col(op).alias("_op"), *others),
                                               F.struct(*order)).alias("_last"))
        return last.where(is_adding(F.col("_last._op"))).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
    counted = log.groupBy(*cols).agg(F.sum(weight(F.col(op))).alias("_n"))
    return counted.where(F.col("_n") > 0).select(
        *cols, F.explode(F.array_repeat(F.lit(0), F.col("_n").cast("int"))).alias("_copy")).drop("_copy")
