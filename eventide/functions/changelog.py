"""Change kinds of a changelog carried as data in an ``op`` column.

``+I`` (insert) and ``+U`` (update-after) add a row; ``-U`` (update-before) and ``-D``
(delete) retract one. Changelogs are stored append-only; folding them gives tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INSERT, UPDATE_BEFORE, UPDATE_AFTER, DELETE = "+I", "-U", "+U", "-D"
ADDING = (INSERT, UPDATE_AFTER)
RETRACTING = (UPDATE_BEFORE, DELETE)

# Row-kind names written in changelog text files, and the change kind each one stands for.
KIND_NAMES = {
    "INSERT": INSERT,
    "UPDATE_BEFORE": UPDATE_BEFORE,
    "UPDATE_AFTER": UPDATE_AFTER,
    "DELETE": DELETE,
}


def weight(op: Column) -> Column:
    """+1 for rows a change adds, -1 for rows it retracts."""
    return F.when(op.isin(*ADDING), F.lit(1)).when(op.isin(*RETRACTING), F.lit(-1))


def is_adding(op: Column) -> Column:
    return op.isin(*ADDING)


def kind_to_op(kind: Column) -> Column:
    """Map a row-kind name (case-sensitive) to its op; other text gives null."""
    expr = F.lit(None).cast("string")
    for name, op in reversed(list(KIND_NAMES.items())):
        expr = F.when(kind == F.lit(name), F.lit(op)).otherwise(expr)
    return expr
