"""Group documents that share most of their word shingles.

Each document's set of shingles gets a fast similarity sketch: in every round each shingle
falls into a random bin with a random value, smaller in earlier rounds, and rounds go on until
no bin is empty; from a fixed round on, each round fills a bin for certain. Two sketches agree
in a bin as often as the sets overlap. Documents that agree in a whole band of bins are
candidates. Candidates are compared on their full sets, so every link is exact.

With 64 bands of 8 bins, two sets at a similarity of 0.8 share no band once in 130,000 cases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.blocks import lowest_reachable, pair_tasks
from eventide.llm.staging import connected_components, staged
from eventide.llm.text_arrays import mixed, shingle_sets, slices

BANDS, BAND = 64, 8
BINS = BANDS * BAND
#: Documents of one group that are compared with one another at a time.
BLOCK = 128
_ROUND = 0xD1342543DE82EF95
_LOW = np.uint64((1 << 48) - 1)


def sketches(shingles: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """A row of BINS values for each text, from the distinct shingles of all."""
    sketch = np.full(texts * BINS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(2 * BINS):
        if not len(shingles):
            break
        hashed = mixed(shingles + np.uint64(_ROUND * (i + 1) % (1 << 64)))
        fall = (hashed >> np.uint64(55)).astype(np.int64) if i < BINS else i - BINS
        np.minimum.at(sketch, owner * BINS + fall, np.uint64(i << 48) | hashed & _LOW)
        unfilled = (sketch.reshape(texts, BINS) == np.iinfo(np.uint64).max).any(axis=1)[owner]
        shingles, owner = shingles[unfilled], owner[unfilled]
    return sketch.reshape(texts, BINS)


def bands(sketch: np.ndarray) -> np.ndarray:
    """One hash for each band of a sketch."""
    parts = sketch.reshape(len(sketch), BANDS, BAND)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2])
    for j in range(BAND):
        total = mixed(total + parts[:, :, j])
    return total.view(np.int64)


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set and the bands (null for an empty set)."""
    def sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                shingles, owner = shingle_sets(part["text"], length)
                sizes = np.bincount(owner, minlength=len(part))
                sums = []
                for salt in (1, 2):  # sums do not depend on the order
                    upto = np.concatenate(([np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(salt)), dtype=np.uint64)))
                    ends = np.cumsum(sizes)
                    sums.append((upto[ends] - upto[ends - sizes]).view(np.int64))
                rows = bands(sketches(shingles, owner, len(part)))
                yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": sizes, "set_a": sums[0], "set_b": sums[1],
                                    "bands": [row if n else None for row, n in zip(rows, sizes)]})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInPandas(
        sketched, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")


def links_of(shingles: np.ndarray, owner: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of some sets are alike: 100 times the intersection is at least percent times the union."""
    shared = np.zeros((len(sizes), len(sizes)), np.float32)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    several = times > 1
    column, owner = (np.cumsum(several) - 1)[column][several[column]], owner[several[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sizes), 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        shared += has @ has.T
    return 100 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared)


def compared_together(groups: DataFrame, alike: DataFrame) -> DataFrame:
    """Sets of documents (node, unit, members) whose texts have to be compared with one another.

    A candidate group is one unit as a rule. Chance matches can chain many unlike documents into
    a large group, though, while few of them share any one band. Such a group is cut into a unit
    for each band value, if that sends fewer texts: every candidate pair still shares a unit.
    """
    def sent(members: str) -> Column:
        return F.col(members) * F.ceil(F.col(members) / BLOCK)

    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("members")), "component")
    banded = sized.where(F.col("members") > BLOCK).join(alike.select(F.col("doc_id").alias("node"), "bands"), "node").select(
        "node", "component", "members", F.explode("bands").alias("band")).distinct()
    shared = staged(banded.groupBy("component", "members", "band").agg(F.count("*").alias("in_band")).where("in_band > 1"), "near-buckets")
    chained = shared.groupBy("component", "members").agg(F.sum(sent("in_band")).alias("cut")).where(F.col("cut") < sent("members"))
    cut = banded.join(shared.join(chained, "component", "leftsemi").select("band", "in_band"), "band").select(
        "node", F.col("band").alias("unit"), F.col("in_band").alias("members"))
    whole = sized.join(chained, "component", "leftanti").select("node", F.col("component").alias("unit"), "members")
    return staged(whole.unionByName(cut), "near-units")


def exact_links(units: DataFrame, docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Links a, b that join all alike documents of each unit (node, unit, members)."""
    packs = F.greatest(F.ceil(F.lit(units.count()) / BLOCK), F.lit(1))
    blocks = F.ceil(F.col("members") / BLOCK)
    # Small units share tasks; a large one is dealt to a task for each pair of its blocks.
    task = F.when(F.col("members") <= BLOCK, F.array(F.pmod(F.xxhash64("unit"), packs))).otherwise(
        F.transform(pair_tasks(F.pmod(F.xxhash64("node"), blocks), blocks), lambda t: F.xxhash64("unit", t)))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("node"), "text")
    # A merge join at every size: the units grow with the corpus, so they are never sent to all tasks.
    dealt = units.hint("merge").join(texts, "node").select("node", "unit", "text", F.explode(task).alias("task"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        # Of rows that share an id, the least text stands for the document in every task.
        rows = rows.sort_values(["unit", "node", "text"], ignore_index=True).drop_duplicates(["unit", "node"])
        for _, group in rows.groupby("unit"):
            shingles, owner = shingle_sets(group["text"], length)
            low = lowest_reachable(links_of(shingles, owner, np.bincount(owner, minlength=len(group)), percent))
            nodes = group["node"].to_numpy()
            found.append(pd.DataFrame({"a": nodes, "b": nodes[low]})[nodes != nodes[low]])
        return pd.concat(found)

    return dealt.groupBy("task").applyInPandas(compared, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, length: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike: doc_id, n_shingles, component_id, kept.

    Texts are compared as lower-case (A-Z) words between ASCII whitespace, by the distinct runs
    of ``length`` words; a shorter text is one run. Groups are closed over links, and the
    smallest id of each is kept. Texts without words, null ones included, link with nothing.
    Rows with one id count as one document where links are followed; a row without an id links
    with nothing, and is kept. Other columns are ignored; an empty table gives no rows.
    """
    rows = staged(sketch_documents(docs, length), "near-sketches")
    whole_set = ["set_a", "set_b"]
    # Equal sets first, so that exact copies count once from here on.
    alike = rows.where("bands IS NOT NULL AND doc_id IS NOT NULL").groupBy(*whole_set).agg(
        F.min(F.struct("doc_id", "bands")).alias("first"))
    alike = staged(alike.select(*whole_set, "first.*"), "near-sets")
    banded = alike.select("doc_id", F.explode("bands").alias("band"))
    lowest = F.min("doc_id").over(Window.partitionBy("band"))
    candidates = banded.select("doc_id", lowest.alias("lowest")).where("doc_id != lowest")
    groups = staged(connected_components(candidates, "near-candidates"), "near-groups")
    linked = connected_components(exact_links(compared_together(groups, alike), docs, length, percent), "near-links")
    sets = alike.join(linked, alike["doc_id"] == linked["node"], "left").select(
        *whole_set, F.coalesce("component", "doc_id").alias("component_id"))
    found = rows.where("doc_id IS NOT NULL AND bands IS NOT NULL").select("doc_id", "n_shingles", *whole_set).join(sets, whole_set)
    alone = rows.where("doc_id IS NULL OR bands IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "n_shingles", "component_id").unionByName(alone).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of each document, by runs of two words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), length=2)
