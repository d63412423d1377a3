"""Mine hard negatives: rows of other labels that score almost as high as an anchor's positives.

Scores are inner products. One more component gives all candidates of a block the same length, so
that their angles to an anchor alone decide the score. A cover tree holds them in nested balls of
shrinking angle, each around one of its own vectors. The angle between an anchor and a ball's
centre, with the ball's radius, bounds all scores inside it. A search opens the most promising
ball first, skips balls outside the wanted scores, and scores the rows of those left exactly.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.staging import staged

#: Candidates of one tree, anchors that search it in one task, and rows of a ball that is not split.
BLOCK, ANCHORS, LEAF = 4096, 4096, 256
#: By how much the angle of the balls shrinks from level to level.
SHRINK = 1.25
LONG = 1 << 63


def products(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers; beyond the range of a long, its limits."""
    if len(rows) == 0 or np.abs(rows).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2 ** 53:
        return (rows @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([min(max(sum(int(x) * y for x, y in zip(row, whole)), -LONG), LONG - 1) for row in rows], np.int64)


class CoverTree:
    """Nested balls over the rows of a matrix. A ball is (centre, radius, rows or None, balls inside it)."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.scale = max(np.abs(rows).max(initial=0), 1.0)
        scaled = rows / self.scale
        lengths = np.sqrt((scaled * scaled).sum(axis=1))
        self.longest = max(lengths.max(initial=0), 1e-300)
        level = np.column_stack((scaled, np.sqrt(np.maximum(self.longest ** 2 - lengths ** 2, 0)))) / self.longest
        self.directions = level[:, :-1]
        angles = np.arccos(np.clip(level @ level.T, -1, 1).astype(np.float32))
        self.top = self._ball(angles, 0, np.arange(len(rows)), np.pi / SHRINK)

    def _ball(self, angles: np.ndarray, centre: int, inside: np.ndarray, reach: float) -> tuple:
        radius = float(angles[centre, inside].max()) + 1e-3  # more than single precision can hide
        if len(inside) <= LEAF or radius < 2e-3:
            return centre, radius, inside, []
        while reach > radius:
            reach /= SHRINK
        # Centres lie farther than the reach from one another, and every row within it of its own.
        centres, left = [], inside
        while len(left) and len(centres) * LEAF < 8 * len(inside):
            centres.append(left[0])
            left = left[angles[left[0], left] > reach]
        if len(left):  # rows so far apart that smaller balls would hold little but their centres
            return centre, radius, inside, []
        nearest = angles[np.ix_(centres, inside)].argmin(axis=0)
        return centre, radius, None, [self._ball(angles, c, inside[nearest == i], reach / SHRINK) for i, c in enumerate(centres)]

    def search(self, query: np.ndarray, windows: list[tuple[int, int]], count: int, wanted: np.ndarray, ids: np.ndarray) -> list[list[tuple[int, int]]]:
        """For each window of scores (both ends included), its best wanted rows as (-score, id), in order."""
        length = float(np.sqrt(((query / self.scale) ** 2).sum())) if len(query) else 0.0
        unit = query / self.scale / length if length else query * 0.0
        reach = length * self.longest * self.scale ** 2
        scores: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def bounds(ball: tuple) -> tuple[float, float]:
            angle = float(np.arccos(np.clip(self.directions[ball[0]] @ unit, -1, 1)))
            slack = 1e-9 * reach + 1
            return reach * np.cos(min(angle + ball[1], np.pi)) - slack, reach * np.cos(max(angle - ball[1], 0)) + slack

        known = {id(self.top): bounds(self.top)}
        results = []
        for low, high in windows:
            best: list[tuple[int, int]] = []
            waiting = [(-known[id(self.top)][1], 0, self.top)]
            order = 0
            while waiting and low <= high:
                most, _, ball = heappop(waiting)
                if len(best) == count and -most < -best[-1][0]:
                    break
                for inner in ball[3]:
                    if id(inner) not in known:
                        known[id(inner)] = bounds(inner)
                    least, most = known[id(inner)]
                    if most >= low and least <= high:
                        order += 1
                        heappush(waiting, (-min(most, high), order, inner))
                if ball[2] is not None:
                    if id(ball) not in scores:
                        rows = ball[2][wanted[ball[2]]]
                        scores[id(ball)] = products(self.rows[rows], query), ids[rows]
                    found, found_ids = scores[id(ball)]
                    floor = -best[-1][0] if len(best) == count else low
                    fit = (found >= max(floor, low)) & (found <= high)
                    best = sorted([*best, *zip((-found[fit]).tolist(), found_ids[fit].tolist())])[:count]
            results.append(best)
        return results


def usable() -> Column:
    """Whether a row has an id, a label, and a vector of finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))


def search_blocks(rows: DataFrame, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
    """Let every block of anchors search every block of rows of its vectors' length.

    ``anchors`` has the columns of ``rows`` and windows, an array of score ranges (name, low, high).
    Returns anchor_id, name, found_id and score: from each block the best ``count`` of each window.
    """
    sizes = rows.groupBy("space").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))  # a row for each length of vectors
    asking = anchors.groupBy("space").agg(F.ceil(F.count("*") / ANCHORS).alias("parts"))
    sizes = sizes.join(asking, "space")

    def upto(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    held = rows.join(sizes, "space").select(*rows.columns, F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), upto("parts").alias("part"))
    asked = anchors.join(sizes, "space").select(*[F.col(c).alias(c) for c in anchors.columns], F.pmod(F.xxhash64("vec_id"), "parts").alias("part"), upto("blocks").alias("block"))
    keys = ["space", "block", "part"]

    def searched(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            tree = CoverTree(np.stack(held["embedding"].to_numpy()).astype(np.float64))
            ids, labels = held["vec_id"].to_numpy(), held["label"].to_numpy()
            for anchor, label, vector, windows in zip(asked["vec_id"], asked["label"], asked["embedding"], asked["windows"]):
                wanted = (labels == label) & (ids != anchor) if same_label else labels != label
                ranges = [(w["low"], w["high"]) for w in windows]
                for window, best in zip(windows, tree.search(np.asarray(vector, np.float64), ranges, count, wanted, ids)):
                    out += [(anchor, window["name"], found, -score) for score, found in best]
        return pd.DataFrame(out, columns=["anchor_id", "name", "found_id", "score"])

    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(searched, "anchor_id bigint, name bigint, found_id bigint, score bigint")


def best_of(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of each anchor and window over all blocks, with their rank."""
    order = Window.partitionBy("anchor_id", "name").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    Each component x counts as floor(scale * x), so that scores are whole numbers and ties are
    real; ties go to the smaller id. An anchor's positives are its best other rows of its label.
    Of the rows of other labels whose score is within ``percent`` of a positive's, the best are its
    negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score. All rows
    are candidates of all anchors. Positives without any such row, all those with a score below
    zero among them, give no rows.

    Rows without an id or label, and those whose vector is null or holds a component that is null
    or not finite, take no part; vectors of different lengths are not compared. Of rows with one
    id, the least (by label, then vector) counts. Other columns are ignored; an empty table gives
    no rows.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    picked = vectors.where(usable()).groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(F.min(F.struct("label", whole.alias("embedding"))).alias("row"))
    rows = staged(picked.select("vec_id", "row.*", F.size("row.embedding").alias("space")), "negatives-vectors")
    anchors = rows.where(is_anchor)
    everything = F.array(F.struct(F.lit(0).cast("bigint").alias("name"), F.lit(-LONG).cast("bigint").alias("low"), F.lit(LONG - 1).cast("bigint").alias("high")))
    first = best_of(search_blocks(rows, anchors.withColumn("windows", everything), positives, True), positives)
    first = staged(first.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")
    least, most = (F.col("positive_score").cast("decimal(38,0)") * p / 100 for p in percent)
    windows = first.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("positive_id").alias("name"), F.ceil(least).cast("bigint").alias("low"), F.floor(most).cast("bigint").alias("high"))).alias("windows"))
    found = best_of(search_blocks(rows, anchors.join(windows, "vec_id").select(*rows.columns, "windows"), negatives, False), negatives)
    return found.withColumnRenamed("name", "positive_id").join(first, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
