"""Link vectors that point the same way, by an exact range join in metric space.

On the unit sphere, a cosine of at least t is a distance of at most sqrt(2 - 2t). Some vectors
of each label serve as pivots, and every vector's home is the cell of its nearest pivot. By the
triangle inequality a vector can have a partner in another cell only if it is not much farther
from that cell's pivot than from its own; there it is a guest as well. So each cell holds all
partners of the vectors at home in it, and cells are joined independently.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.blocks import lowest_reachable
from eventide.llm.staging import connected_components, staged

#: Vectors for which one pivot is drawn, and the most pivots in all: they are sent to every task.
PER_PIVOT, MOST_PIVOTS = 2000, 4000
BLOCK = 1024
#: What rounding can hide in the distance of a vector that is very near a pivot.
SLACK = 1e-6


def usable() -> Column:
    """Whether a row has an id, a label, and a vector of finite numbers that are not all zero."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    some = F.exists("embedding", lambda x: x != 0)
    return F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite & some, F.lit(False))


def unit(rows: pd.Series) -> np.ndarray:
    matrix = np.stack(rows.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def with_cells(vectors: DataFrame, reach: float) -> DataFrame:
    """Each vector once in its home cell, and once in each cell where it may have partners."""
    share = min(1 / PER_PIVOT, MOST_PIVOTS / max(vectors.count(), 1))
    drawn = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < share * (1 << 30)
    pivots = vectors.where(drawn).select("space", "embedding").toPandas()
    by_space = {space: unit(group["embedding"]) for space, group in pivots.groupby("space")}
    shared = vectors.sparkSession.sparkContext.broadcast(by_space)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, part in batch.groupby("space"):
                points = shared.value.get(space)
                if points is None:
                    yield part.assign(cell=0, home=True)
                    continue
                far = np.sqrt(np.maximum(2 - 2 * unit(part["embedding"]) @ points.T, 0))
                home = far.argmin(axis=1)
                near = far <= far.min(axis=1, keepdims=True) + 2 * reach + SLACK
                row, cell = np.nonzero(near)
                yield part.iloc[row].assign(cell=cell, home=cell == home[row])

    return vectors.mapInPandas(placed, "space string, node bigint, weight bigint, embedding array<float>, cell int, home boolean")


def join_cells(cells: DataFrame, cosine: float) -> DataFrame:
    """node, links (other vectors linked with it) and near (a node that it is joined with, or itself)."""
    sizes = cells.groupBy("space", "cell").agg(F.sum(F.col("home").cast("int")).alias("homes"), F.count("*").alias("members"))
    dealt = cells.join(sizes, ["space", "cell"])
    home_blocks, all_blocks = F.ceil(F.col("homes") / BLOCK), F.ceil(F.col("members") / BLOCK)
    home_block, block = F.pmod(F.xxhash64("node"), home_blocks), F.pmod(F.xxhash64("node", F.lit(1)), all_blocks)

    def upto(n):
        return F.sequence(F.lit(0).cast("bigint"), n - 1)

    # A task for each block of vectors at home with each block of all members.
    asks = F.when(F.col("home"), F.transform(upto(all_blocks), lambda b: F.struct(home_block.alias("i"), b.alias("j"), F.lit(True).alias("asks"))))
    answers = F.transform(upto(home_blocks), lambda h: F.struct(h.alias("i"), block.alias("j"), F.lit(False).alias("asks")))
    tasks = dealt.where("homes > 0").select("space", "cell", "node", "weight", "embedding", F.explode(
        F.concat(F.coalesce(asks, F.array().cast("array<struct<i:bigint,j:bigint,asks:boolean>>")), answers)).alias("task"))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        asking, told = rows[rows["asks"]], rows[~rows["asks"]]
        if asking.empty or told.empty:
            return pd.DataFrame({"node": [], "links": [], "near": []})
        alike = unit(asking["embedding"]) @ unit(told["embedding"]).T >= cosine
        a, b = asking["node"].to_numpy(), told["node"].to_numpy()
        links = (alike & (a[:, None] != b[None, :])) @ told["weight"].to_numpy()
        nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
        joined = np.zeros((len(nodes), len(nodes)), bool)
        i, j = np.nonzero(alike)
        joined[at[i], at[len(a) + j]] = joined[at[len(a) + j], at[i]] = True
        low = nodes[lowest_reachable(joined)]
        count = np.zeros(len(nodes), np.int64)
        count[at[:len(a)]] = links
        keep = (count > 0) | (low != nodes)
        return pd.DataFrame({"node": nodes, "links": count, "near": low})[keep]

    return tasks.select("space", "cell", "node", "weight", "embedding", "task.*").groupBy("space", "cell", "i", "j").applyInPandas(
        linked, "node bigint, links bigint, near bigint")


def link_embeddings(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Links between vectors of one label: vec_id, n_links, component_id and kept, for every row.

    Two vectors link if their cosine, in double precision, is at least ``cosine``. Groups are
    closed over links, and the smallest id of each is kept. Vectors without a label, of another
    length, null, zero or with a component that is null or not finite link with nothing. Equal
    vectors link with one another; rows with one id count as one where links are followed.
    Other columns are ignored; an empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<float>").alias("embedding"))
    space = F.concat_ws(":", F.size("embedding"), "label")
    same = ["space", "hash_a", "hash_b"]
    keys = [space.alias("space"), F.xxhash64("embedding").alias("hash_a"), F.xxhash64(F.lit(1), "embedding").alias("hash_b")]
    # Equal vectors count once from here on, with their number as weight.
    distinct = staged(rows.where(usable()).select("vec_id", "embedding", *keys).groupBy(*same).agg(
        F.min("vec_id").alias("node"), F.count("*").alias("weight"), F.first("embedding").alias("embedding")), "vectors")
    found = staged(join_cells(with_cells(distinct.select("space", "node", "weight", "embedding"), float(np.sqrt(2 - 2 * cosine))), cosine),
                   "vector-links")
    groups = connected_components(found.select("node", "near"), "vector-groups")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = distinct.select(*same, "node", "weight").join(counts, "node", "left").join(groups, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    good = rows.where(usable()).select("vec_id", *keys).join(known, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable()).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return good.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of each embedding."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
