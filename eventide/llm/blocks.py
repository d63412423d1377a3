"""Compare all members of a group in blocks of bounded size, as jobs of many small tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def pair_tasks(block: Column, blocks: Column) -> Column:
    """Tasks (first * blocks + second) that a member of ``block`` takes part in, so that it meets every block once."""
    others = F.sequence(F.lit(0).cast("bigint"), blocks.cast("bigint") - 1)
    return F.transform(others, lambda other: F.least(block, other) * blocks + F.greatest(block, other))


def lowest_reachable(linked: np.ndarray) -> np.ndarray:
    """For each node of a symmetric boolean matrix, the lowest index that its links lead to."""
    label = np.arange(len(linked))
    while True:
        near = np.minimum(label, np.where(linked, label, len(label)).min(axis=1, initial=len(label)))
        near = near[near]
        if (near == label).all():
            return label
        label = near
