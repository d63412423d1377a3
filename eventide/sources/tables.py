"""Loading the stored tables and the result type of every parser."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.times import time_bucket
from eventide.session import job_folder, path_exists


@dataclass(frozen=True)
class Parsed:
    """A parser's two outputs: typed rows, and the rows it set aside with a reason."""

    rows: DataFrame
    quarantine: DataFrame


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table to ``folder`` and return it as read back."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_routes(df: DataFrame, folder: str, route: str = "route") -> DataFrame:
    """Write each route's rows to a folder of its own, in one pass; returns all of them as read back."""
    df.write.mode("overwrite").partitionBy(route).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)


def replace_hours(rows: DataFrame, folder: str) -> DataFrame:
    """Put hourly rows (with ``hour_start``) into the table at ``folder`` and return the table.

    The hours in ``rows`` replace those in the table, and all other hours stay as they are. The
    table is kept by day, and only days with replaced hours are written again.
    """
    spark = rows.sparkSession
    new = stored(rows.withColumn("day", time_bucket(F.col("hour_start"), 86400.0)), f"{job_folder(spark, 'replaced-hours')}/new")
    if path_exists(spark, folder):
        days = [r[0] for r in new.select("day").distinct().collect()]  # as many as the rows span
        others = spark.read.schema(new.schema).parquet(folder).where(F.col("day").isin(days)).join(
            new.select("hour_start").distinct(), "hour_start", "left_anti").select(*new.columns)
        new = stored(new.unionByName(others), f"{job_folder(spark, 'replaced-hours')}/all")
    new.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
    return spark.read.schema(new.schema).parquet(folder).select(*rows.columns)


def store_parsed(spark: SparkSession, parsed: Parsed, job: str) -> Parsed:
    """Write a parser's rows and its quarantine as tables of a fresh run of ``job``."""
    folder = job_folder(spark, job)
    return Parsed(stored(parsed.rows, f"{folder}/rows"), stored(parsed.quarantine, f"{folder}/quarantine"))


def pick_rows(df: DataFrame, cond: Column, packed: Column) -> DataFrame:
    """The fields of struct ``packed`` for the rows of ``df`` where ``cond`` holds.

    A plain filter on a derived column is pushed below the projection that derives it, and
    the parsing expressions (JSON decoding, splitting, regex checks) are then inlined into
    the condition once per reference. Selecting with ``inline_outer`` and filtering on a
    generated marker keeps the filter above the projection, so each row is parsed once.
    """
    marked = F.struct(F.lit(True).alias("_picked"), packed.alias("_row"))
    return (df.select(F.inline_outer(F.when(cond, F.array(marked))))
            .where(F.col("_picked").isNotNull()).select("_row.*"))


def split_on_reason(typed: DataFrame, reason: Column, row_cols: list[Column | str],
                    bad_cols: list[Column | str]) -> Parsed:
    """Rows whose ``reason`` is null go to ``rows``; the others, with ``reason``, to quarantine."""
    def pack(cols: list[Column | str]) -> Column:
        return F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])

    staged = typed.withColumn("_reason", reason)
    rows = pick_rows(staged, F.col("_reason").isNull(), pack(row_cols))
    quarantine = pick_rows(staged, F.col("_reason").isNotNull(), pack([*bad_cols, F.col("_reason").alias("reason")]))
    return Parsed(rows, quarantine)
