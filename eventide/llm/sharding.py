"""Deal documents to shards of nearly equal size, copies of a text together.

Karmarkar-Karp differencing: every group of equal texts starts as a partition of its own, all
its bytes in one slot and none in the others. Again and again the two partitions with the
largest spread are joined, the fullest slot of one with the emptiest of the other. Small groups
are tied into bundles first, so their number never grows with the corpus.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import staged, with_running_totals

#: Bundles for each shard: one holds at most about this part of a shard's bytes.
BUNDLES = 250
OVERHEAD = 8


def difference(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each size, by differencing."""
    heap = [(-int(size), i, np.array([size, *[0] * (shards - 1)], np.int64), i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for made in range(len(heap), 2 * len(heap) - 1):
        _, _, a, left = heapq.heappop(heap)
        _, _, b, right = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(-sums, kind="stable")
        place = np.argsort(order)
        heapq.heappush(heap, (-int(sums[order[0]] - sums[order[-1]]), made, sums[order], ((left, place), (right, place[::-1]))))
    shard = np.zeros(len(sizes), np.int32)
    unfold = [(heap[0][3], np.arange(shards))] if heap else []
    while unfold:
        node, slots = unfold.pop()
        if isinstance(node, tuple):
            unfold += [(child, slots[place]) for child, place in node]
        else:
            shard[node] = slots[0]
    return shard


def balanced(units: DataFrame, shards: int) -> DataFrame:
    """A shard for each unit: units has item and bytes; the result has item and shard."""
    n, total = units.agg(F.count("*"), F.sum("bytes")).first()
    alone = F.lit(True) if n <= shards * BUNDLES else F.col("bytes") * (shards * BUNDLES) > total
    tied = units.select("item", "bytes", F.when(alone, F.col("item")).otherwise(F.pmod("item", F.lit(shards * BUNDLES))).alias("bundle"))
    # At most two times shards times BUNDLES rows, however many units there are.
    bundles = tied.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).toPandas().sort_values("bundle", ignore_index=True)
    bundles["shard"] = difference(bundles["bytes"].to_numpy(np.int64), shards)
    dealt = units.sparkSession.createDataFrame(bundles[["bundle", "shard"]], "bundle bigint, shard int")
    return tied.join(F.broadcast(dealt), "bundle").select("item", "shard")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) for every row.

    A document's size is its text's UTF-8 bytes plus ``OVERHEAD``. Equal texts share a shard,
    unless together they outweigh a whole one; then they are split into as few parts as fit.
    A null text counts as an empty one; repeated rows each get a slot of their own; an empty
    table gives no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = staged(docs.select("doc_id", F.xxhash64(text).alias("text_hash"), F.crc32(text.cast("binary")).alias("text_crc32"),
                              (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size")), "shard-sizes")
    room = max(1, (rows.agg(F.sum("size")).first()[0] or 0) // shards)
    copies = ["text_hash", "text_crc32", "size"]
    # Fewer groups than shards can outweigh a shard.
    heavy = rows.groupBy(*copies).agg(F.count("*").alias("n")).where(F.col("n") * F.col("size") > room).select(
        *copies, F.ceil(F.col("n") * F.col("size") / room).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    rows = staged(rows.join(F.broadcast(heavy), copies, "left").select(
        "doc_id", "size", "text_crc32", F.xxhash64(*copies, part).alias("item")), "shard-items")
    placed = rows.join(balanced(rows.groupBy("item").agg(F.sum("size").alias("bytes")), shards), "item")
    ranked = staged(with_running_totals(placed.select("doc_id", "size", "text_crc32", "shard"),
                                        [F.col("shard"), F.col("doc_id"), F.col("text_crc32")], {"place": F.lit(1)}, "shard-slots"), "shard-places")
    first = ranked.groupBy("shard").agg(F.min("place").alias("first"))  # a row per shard
    return ranked.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("place") - F.col("first")).cast("bigint").alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
