"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue. Its documents are shuffled, and each gets a virtual finish time: the
words its source has handed out up to and including it, divided by the source's target. The
mix takes documents in order of finish time, over all sources at once, until the budget is
used up, so at any moment all sources have reached the same share of their targets. A source
whose target exceeds what it holds comes round again, in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import staged, with_running_totals

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of whitespace-separated words; null and blank texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """Target words of each source: ``share`` of all words, dealt by weight.

    Sources take the weights in turn, by name in code point order, null last. No source gets
    more than ``repeats`` times its words; what it cannot use goes to the others by weight.
    """
    by_name = with_running_totals(sizes, [F.col("source").asc_nulls_last()],
                                  {"place": F.lit(1), "upto": F.col("source_size")}, "mixing-sources")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.col("place") - 1) % len(weights) + 1).cast("int"))
    weighed = by_name.select("source", "source_size", (F.col("upto") - F.col("source_size")).alias("before"),
                             weight.alias("weight"), (F.col("source_size") * repeats).alias("most"))
    level = F.col("most") / F.col("weight")
    filling = with_running_totals(weighed, [level.asc(), F.col("source").asc_nulls_last()],
                                  {"full": F.col("most"), "full_weight": F.col("weight")}, "mixing-levels")
    filling = staged(filling, "mixing-targets")
    every = filling.agg(F.sum("source_size"), F.sum("weight")).first()
    words, all_weight = every[0] or 0, every[1] or 0.0
    # Sources fill up in order of size over weight; those that are full when the share is used up stay at their limit.
    used = F.col("full") + level * (F.lit(all_weight) - F.col("full_weight"))
    full = filling.where(used <= words * share).agg(F.max("full"), F.max("full_weight")).first()
    rest = all_weight - (full[1] or 0.0)
    water = (words * share - (full[0] or 0)) / rest if rest > 1e-9 else float("inf")
    return filling.select("source", "source_size", "before",
                          F.least(F.col("most").cast("double"), F.col("weight") * F.lit(water)).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2,
                seed: int = 17) -> DataFrame:
    """How often, and with how many words, each document enters the mix.

    Returns one row per input row: doc_id, source, size, source_size, target, copies and taken
    (size times copies). Whole documents are taken, at most ``repeats`` times each. Equal
    inputs give equal results. Null texts have size 0; a null source is a source of its own;
    an empty table gives no rows; columns beyond doc_id, text and source are not looked at.
    """
    rows = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("turn")), "mixing-sizes")
    sizes = staged(rows.groupBy("source").agg(F.sum("size").alias("source_size")), "mixing-source-sizes")
    targets = source_targets(sizes, weights, share, repeats)
    queued = with_running_totals(rows, [F.col("source").asc_nulls_last(), F.col("turn"), F.col("doc_id")],
                                 {"upto": F.col("size")}, "mixing-queues")
    handed = F.col("upto") - F.col("before")
    finish = [F.coalesce(F.try_divide(handed + F.col("source_size") * n, F.col("target")), F.lit(0.0))
              for n in range(repeats)]
    timed = queued.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", "turn", F.array(*finish).alias("finish"))
    timed = staged(timed, "mixing-times")
    budget = (timed.agg(F.sum("size")).first()[0] or 0) * share
    offers = timed.select("doc_id", "turn", "size", F.explode("finish").alias("finish"))
    order = ["finish", "turn", "doc_id"]
    served = with_running_totals(offers, [F.col(c) for c in order], {"served": F.col("size")}, "mixing-order")
    last = served.where(F.col("served") <= budget).agg(F.max(F.struct(*order)).alias("last")).first()["last"]
    copies = F.lit(0)
    if last is not None:  # the last document served; every copy up to it is in the mix
        end = F.struct(*[F.lit(last[c]).cast(offers.schema[c].dataType) for c in order])
        copies = F.size(F.filter("finish", lambda at: F.struct(at, F.col("turn"), F.col("doc_id")) <= end))
    return timed.withColumn("copies", copies.cast("bigint")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
