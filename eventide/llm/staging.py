"""Building blocks that the corpus operators share: written intermediate tables, running
totals over a global order, and connected components. All of them work on Spark tables and
write to the shared folder, so a lost executor costs a retry of its tasks and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import job_folder


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    Later steps then read exact rows (a range partitioning, for one, is never drawn twice)
    and Spark knows the table's real size when it chooses how to join it.
    """
    path = job_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_totals(df: DataFrame, order: list[Column], totals: dict[str, Column], job: str) -> DataFrame:
    """Add running totals (the row itself included) over all rows in a global order.

    The rows are range-partitioned by ``order``; each range sums its own rows and adds what
    the ranges before it hold, so no task sees more than one range. ``order`` should end in
    a column that tells rows apart. Null values count as nothing.
    """
    ranged = df.repartitionByRange(*order)
    for name, value in totals.items():
        ranged = ranged.withColumn(f"_{name}", F.coalesce(value, F.lit(0)))
    ranged = staged(ranged.withColumn("_range", F.spark_partition_id()), job)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(*[F.sum(f"_{name}").alias(f"_{name}_sum") for name in totals])
    # One row per range, so neither the window nor the broadcast grows with the rows.
    before = sums.select("_range", *[F.coalesce(F.sum(f"_{name}_sum").over(earlier), F.lit(0)).alias(f"_{name}_before")
                                     for name in totals])
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = ranged.select("*", *[F.sum(f"_{name}").over(within).alias(f"_{name}_within") for name in totals])
    return out.join(F.broadcast(before), "_range").select(
        *df.columns, *[(F.col(f"_{name}_within") + F.col(f"_{name}_before")).alias(name) for name in totals])


def connected_components(edges: DataFrame, job: str) -> DataFrame:
    """Smallest reachable id for every node of an undirected graph.

    ``edges`` has two bigint columns, a and b. The result has one row per node that has an
    edge to another node: node, component. Alternating star contractions hang every node
    under the smallest neighbour it has, in a number of rounds that grows with the
    logarithm of the graph's size. Null ends and loops are ignored.
    """
    links = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = staged(links.distinct(), job)
    seen = None
    while True:
        # Large star: every neighbour above a node moves to the least id around that node.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small star: a node and its neighbours below it move to the least of them.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(small.unionByName(least.select("a", F.col("low").alias("b"))).distinct(), job)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            break
        seen = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
