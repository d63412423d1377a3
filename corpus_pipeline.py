"""From raw documents to balanced shards of training text.

Each stage takes (spark, docs, sf_dir), where docs is what the stage before it kept, and returns
a DataFrame, which is written and read again before the next. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.decontamination import contaminated, find_contamination
from eventide.llm.mixing import mix_sources
from eventide.llm.near_duplicates import near_duplicates
from eventide.llm.quality import resample, wanted_labels
from eventide.llm.sharding import shard_documents
from eventide.llm.staging import staged


def _with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of docs whose doc_id, null included, is in the one column of ids."""
    return docs.join(ids.toDF("chosen"), F.col("doc_id").eqNullSafe(F.col("chosen")), "leftsemi")


def keep_wanted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble those labelled good and not toxic."""
    labels = wanted_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _with_ids(docs, resample(docs, labels).where("kept").select("doc_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows that share an id are one document."""
    return _with_ids(docs, near_duplicates(docs).where("kept").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth comes from the benchmark."""
    found = find_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    bad = found.where(contaminated(F.col("n_hit"), F.col("n_words"))).select(F.col("doc_id").alias("bad"), "text_hash").distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad")) & (F.xxhash64("text") == F.col("text_hash")), "leftanti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the mix: as many copies of each as it takes."""
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("mixed")).agg(F.max("copies").alias("copies"))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed"))).select(
        *docs.columns, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")).alias("copy")).drop("copy")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The shard and the slot in it of every document of the mix."""
    return shard_documents(docs)


STAGES = [
    ("quality", keep_wanted),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under sf_dir."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
