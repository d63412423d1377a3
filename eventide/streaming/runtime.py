"""Running Structured Streaming jobs over file feeds.

Feeds are folders (or glob patterns) that new parquet files land in. Each job keeps its
progress and state in a checkpoint folder and writes with exactly-once sinks: the parquet
file sink, or ``foreachBatch`` writing one folder per batch id with overwrite, so that a
batch retried after a failure replaces its own earlier attempt.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventide.session import path_exists

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_source(data_dir: str, name: str) -> str:
    """Glob path that streams the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet*"


def read_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream parquet files from a folder or glob with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def table_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema


def await_done(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has drained its input; its failure is raised here."""
    query.awaitTermination()


@contextmanager
def keyed_state(spark: SparkSession) -> Iterator[None]:
    """Start streams inside with the RocksDB state store, which keyed processors need.

    A stream copies the session's settings when it starts, so they are put back afterwards.
    """
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def append_to_parquet(df: DataFrame, out: str, checkpoint: str, name: str | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Append a stream to a parquet table through the exactly-once file sink."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    with keyed_state(df.sparkSession):
        return writer.start()


class BatchLedger:
    """Per-batch folders under one job folder, written idempotently from ``foreachBatch``.

    ``write(df, "out", n)`` replaces ``<root>/out/batch_id=n``; readers see the union of all
    batches of a name. Carried state (a running maximum, rows still pending) is written per
    batch too, and batch n reads what batch n - 1 left, so a retried batch recomputes the
    same result from the same inputs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str, batch_id: int | str) -> str:
        return f"{self.root}/{name}/batch_id={batch_id}"

    def write(self, df: DataFrame, name: str, batch_id: int | str, by: str | None = None) -> None:
        """Write a batch's rows, in one folder for each value of column ``by`` if that is given."""
        writer = df.write.mode("overwrite")
        (writer.partitionBy(by) if by else writer).parquet(self.path(name, batch_id))

    def write_new(self, df: DataFrame, name: str, batch_id: int, seq: str, *others: str) -> DataFrame:
        """Write and return the rows of a batch that were not delivered before, once each.

        Rows equal in ``seq`` and ``others``, which are never null, are copies. The rows written under
        ``name`` tell what has come, so a stream needs no state of ids; of earlier batches, only the
        range of ``seq`` that this one reaches is read.
        """
        new = df.dropDuplicates([seq, *others])
        if batch_id > 0:
            low, high = df.agg(F.min(seq), F.max(seq)).first()
            earlier = self.read_all(name, df.schema, batch_id - 1).where(F.col(seq).between(F.lit(low), F.lit(high)))
            new = new.join(earlier.select(seq, *others), [seq, *others], "left_anti").select(*df.columns)
        self.write(new, name, batch_id)
        return self.read_batch(name, batch_id, df.schema)

    def read_batch(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """What batch ``batch_id`` wrote under ``name`` (empty if it wrote nothing)."""
        path = self.path(name, batch_id)
        if batch_id < 0 or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def read_all(self, name: str, schema: T.StructType, upto: int | None = None) -> DataFrame:
        """Union of every batch written under ``name`` (up to ``upto`` when given)."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.StringType())])).parquet(path)
        if upto is not None:
            df = df.where((F.col("batch_id") == "final") | (F.col("batch_id").cast("bigint") <= upto))
        return df.drop("batch_id")

    def last_batch(self, name: str) -> int:
        """Highest numeric batch id written under ``name``, or -1."""
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return -1
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        ids = [s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(hadoop_path)
               if s.getPath().getName().startswith("batch_id=")]
        nums = [int(i) for i in ids if i.lstrip("-").isdigit()]
        return max(nums) if nums else -1
