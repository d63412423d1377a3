"""Readers for the feeds the jobs consume, in batch or as streams.

Feeds are kept apart from decoding: a reader returns raw records with the columns the
parsers expect (for topic records: ``kafka_partition``, ``kafka_offset``, ``received_at``,
``msg_key`` and the text value), and the parsers in this package type them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_records(spark: SparkSession, path: str, delimiter: str = "\n", streaming: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Text records separated by ``delimiter`` from files under ``path`` (a folder or glob).

    One row per record, column ``value``. As a stream, new files are picked up as they
    land, at most ``max_files_per_trigger`` per micro-batch when given.
    """
    if streaming:
        reader = spark.readStream.option("lineSep", delimiter)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.text(path)
    return spark.read.option("lineSep", delimiter).text(path)


def topic_records(raw: DataFrame, value_name: str = "payload") -> DataFrame:
    """Shape the source columns of a Kafka read like the stored topic tables."""
    return raw.select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("received_at"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias(value_name))


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               value_name: str = "payload") -> DataFrame:
    """Records of a Kafka topic, shaped like the stored topic tables.

    Needs the Spark Kafka connector on the cluster's class path. ``max_offsets_per_trigger``
    bounds a micro-batch when a stream starts far behind.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return topic_records(reader.load(), value_name)


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """A database table as it stands now, read in ``num_partitions`` ranges of a numeric column.

    Without a partition column the table is read by one task, which suits small dimension
    tables only.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound)).option("numPartitions", str(num_partitions)))
    return reader.load()


def register_view(df: DataFrame, name: str, event_time: str | None = None, delay: str | None = None) -> DataFrame:
    """Name a table (or stream) for SQL, with its event-time column watermarked on streams."""
    if event_time is not None and df.isStreaming:
        df = df.withWatermark(event_time, delay or "0 seconds")
    df.createOrReplaceTempView(name)
    return df


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by position, renaming and casting, as an insert by position does."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{len(df.columns)} columns do not match a schema of {len(schema.fields)}")
    return df.select(*[F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                       for src, field in zip(df.columns, schema.fields)])
