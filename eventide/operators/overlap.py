"""Related items: those whose members overlap most."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.ranking import top_n
from eventide.session import job_folder
from eventide.sources.tables import stored


def most_overlapping(df: DataFrame, item: str, member: str, n: int, busy: int = 100) -> DataFrame:
    """For each item, the ``n`` others with the most similar sets of members: item, rank, related, common, similarity.

    Similarity is the number of common members by that of members of either item; ties go to
    the lesser item. Null items and members take no part.

    Members of up to ``busy`` items are counted pair by pair. A member of very many items would
    give a pair for each two of them. These members are counted between kinds of items instead:
    a kind has the same busy members and the same size, so all its items are equally similar to
    an item they share busy members with only, and its first n + 1 are all that can be chosen.
    """
    folder = job_folder(df.sparkSession, "overlap")
    held = stored(df.select(F.col(item).alias("a"), F.col(member).alias("m")).dropna().distinct(), f"{folder}/held")
    many = held.groupBy("m").agg(F.count("*").alias("held")).where(F.col("held") > busy).select("m")
    heavy, light = held.join(many, "m", "left_semi"), held.join(many, "m", "left_anti")

    shared = heavy.groupBy("a").agg(F.bit_xor(F.xxhash64("m")).alias("x"), F.bit_xor(F.xxhash64(F.lit(1), "m")).alias("y"))
    items = held.groupBy("a").agg(F.count("*").alias("size")).join(shared, "a", "left").select(
        "a", "size", F.when(F.col("x").isNotNull(), F.struct("x", "y", "size")).alias("kind"))
    items = stored(items, f"{folder}/items")
    kinds = items.where("kind IS NOT NULL").groupBy("kind").agg(F.min("a").alias("a"))
    of_kind = heavy.join(kinds, "a").select("kind", "m")
    between = of_kind.join(of_kind.withColumnRenamed("kind", "other"), "m").groupBy("kind", "other").agg(F.count("*").alias("busy_common"))
    between = stored(between, f"{folder}/kinds")

    def similarity(common: str, size: str, other: str):
        return F.col(common) / (F.col(size) + F.col(other) - F.col(common))

    first = top_n(items.where("kind IS NOT NULL"), ["kind"], [F.col("a")], n + 1).select(F.col("kind").alias("other"), F.col("a").alias("b"))
    reach = between.join(first, "other").withColumn("near", similarity("busy_common", "kind.size", "other.size"))
    best = top_n(reach, ["kind"], [F.desc("near"), F.asc("b")], n + 1).select("kind", "b", F.col("busy_common").alias("common"))
    by_kind = items.join(best, "kind").where("a != b").select("a", "b", "common")

    pairs = light.join(light.withColumnRenamed("a", "b"), "m").where("a < b").groupBy("a", "b").agg(F.count("*").alias("common"))
    known = pairs.join(items.select("a", "kind"), "a").join(items.select(F.col("a").alias("b"), F.col("kind").alias("other")), "b")
    known = known.join(between, ["kind", "other"], "left").select("a", "b", (F.col("common") + F.coalesce("busy_common", F.lit(0))).alias("common"))
    both = known.select("a", "b", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way"), "common")
    # A pair found both ways has its full count from the first; the other leaves out light members.
    found = both.select("way.a", "way.b", "common").unionByName(by_kind).groupBy("a", "b").agg(F.max("common").alias("common"))
    sized = found.join(items.select("a", "size"), "a").join(items.select(F.col("a").alias("b"), F.col("size").alias("other")), "b")
    ranked = top_n(sized.withColumn("similarity", similarity("common", "size", "other")), ["a"], [F.desc("similarity"), F.asc("b")], n)
    return ranked.select(F.col("a").alias(item), "rank", F.col("b").alias("related"), "common", "similarity")
