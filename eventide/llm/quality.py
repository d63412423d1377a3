"""Keep the documents that resemble wanted text, by importance resampling.

Two generative models count hashed n-grams: one over all raw text, one over the documents
labelled as wanted. An n-gram's log ratio says how much rarer it is in wanted text than in the
corpus. A document's log weight is the sum over its n-grams that are clearly rarer, so ordinary
words cannot buy off a few that do not belong, however long the text is. Documents are then
drawn without replacement by Gumbel top-k on these weights.

N-grams are words (letters and digits in lower case, hashed), one word five times in a row, and
three characters in a row (as written, all beyond ASCII alike), which catch shouting
and symbol noise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import staged, with_running_totals
from eventide.llm.text_arrays import _LOWER, joined, slices, word_hashes

WORDS = 1 << 24
AGAIN = WORDS
TRIGRAMS = WORDS + 1
BUCKETS = TRIGRAMS + (1 << 21)
#: Count that the wanted model borrows from the raw one, so that rare n-grams prove little.
PRIOR = 5.0
#: Log ratios above this prove nothing.
RARER = -1.0
LOWEST = -64.0

_NO_WORD = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def once(gram: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once for each text that has it."""
    both = np.unique(owner * BUCKETS + gram)
    return both % BUCKETS, both // BUCKETS


def grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of some texts, and the text that each is in."""
    data, starts = joined(texts, lower=False)
    hashes, word_of = word_hashes(_LOWER[data], starts, _NO_WORD)
    same = (hashes[1:] == hashes[:-1]) & (word_of[1:] == word_of[:-1])
    again = np.flatnonzero(same[3:] & same[2:-1] & same[1:-2] & same[:-3])
    code = np.minimum(data, 127).astype(np.int64)
    three = code[:-2] << 14 | code[1:-1] << 7 | code[2:]
    text_of = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(data))))
    inside = text_of[:-2] == text_of[2:]
    return (np.concatenate(((hashes % np.uint64(WORDS)).astype(np.int64), np.full(len(again), AGAIN), three[inside] + TRIGRAMS)),
            np.concatenate((word_of, word_of[again], text_of[:-2][inside])))


def count_grams(docs: DataFrame) -> DataFrame:
    """gram, raw and wanted: the number of texts with each n-gram, of all and of those with wanted = true."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        raw, wanted = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for part in slices(batch):
                gram, owner = once(*grams(part["text"]))
                chosen = (part["wanted"] == True).to_numpy(dtype=bool)  # null means unlabelled
                for counts, some in ((raw, gram), (wanted, gram[chosen[owner]])):
                    found, n = np.unique(some, return_counts=True)
                    counts[found] += n.astype(np.int32)
        seen = np.flatnonzero(raw)
        for at in range(0, len(seen), 100_000):
            some = seen[at:at + 100_000]
            yield pd.DataFrame({"gram": some, "raw": raw[some], "wanted": wanted[some]})

    parts = docs.select("text", "wanted").mapInPandas(counted, "gram int, raw bigint, wanted bigint")
    return parts.groupBy("gram").agg(F.sum("raw").alias("raw"), F.sum("wanted").alias("wanted"))


def unwanted_grams(counts: DataFrame) -> pd.DataFrame:
    """gram and ratio of the n-grams that are clearly rarer in wanted text.

    The number of buckets bounds what the driver receives; in practice it is a few thousand rows.
    """
    counts = staged(counts.withColumn("kind", (F.col("gram") >= TRIGRAMS).cast("int")), "quality-counts")
    totals = counts.groupBy("kind").agg((F.sum("wanted") / F.sum("raw")).alias("share"))  # two rows
    expected = F.col("raw") * F.col("share")
    ratio = F.log((F.col("wanted") + PRIOR) / (expected + PRIOR))
    return counts.join(F.broadcast(totals), "kind").where(F.col("share") > 0).select("gram", ratio.alias("ratio")).where(
        F.col("ratio") < RARER).toPandas().sort_values("gram", ignore_index=True)


def log_weights(docs: DataFrame, model: pd.DataFrame) -> DataFrame:
    """doc_id, wanted and log_weight for every row."""
    shared = docs.sparkSession.sparkContext.broadcast((model["gram"].to_numpy(np.int64), model["ratio"].to_numpy(np.float64)))

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ratio = shared.value
        ratios = np.zeros(BUCKETS, np.float32)
        ratios[known] = ratio
        for batch in batches:
            for part in slices(batch):
                gram, owner = grams(part["text"])
                rarer = ratios[gram] < 0
                gram, owner = once(gram[rarer], owner[rarer])
                yield pd.DataFrame({"doc_id": part["doc_id"], "wanted": part["wanted"],
                                    "log_weight": np.bincount(owner, ratios[gram], minlength=len(part))})

    return docs.select("doc_id", "wanted", "text").mapInPandas(
        weighed, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, wanted boolean, log_weight double")


def dividing_weight(weights: DataFrame) -> float:
    """The log weight that best parts wanted from unwanted labelled documents; -inf if none parts them."""
    bins = F.round(F.greatest("log_weight", F.lit(LOWEST)) * 4) / 4
    seen = weights.where("wanted IS NOT NULL").groupBy(bins.alias("at")).agg(
        F.sum(F.col("wanted").cast("int")).alias("good"), F.sum((~F.col("wanted")).cast("int")).alias("bad")).toPandas().sort_values("at")
    if seen.empty or not seen["good"].sum() or not seen["bad"].sum():
        return float("-inf")
    lost = seen["good"].cumsum() / seen["good"].sum()
    caught = seen["bad"].cumsum() / seen["bad"].sum()
    gain = (caught - lost).to_numpy()
    return float(seen["at"].iloc[int(gain.argmax())]) + 0.125 if gain.max() > 0 else float("-inf")


def resample(docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, temperature: float = 0.01, seed: int = 5) -> DataFrame:
    """doc_id, log_weight and kept for every row; kept ones are the Gumbel top-k.

    labels has doc_id and wanted; of more than ``max_labels`` rows, about as many are drawn to
    train on. k is the number of documents on the wanted side of the weight that best parts
    the labels. ``temperature`` sets how much chance has a say: near 0 the weights decide, at 1
    it is plain importance resampling. Null and empty texts have log weight 0. Without labels of
    both kinds, or if no weight parts them, all documents are kept. Repeated rows each take part;
    an id labelled twice is wanted only if all its labels say so; other columns are ignored.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    labels = labels.where("doc_id IS NOT NULL AND wanted IS NOT NULL").groupBy("doc_id").agg(F.min("wanted").alias("wanted"))
    sample = labels.where(draw * labels.count() < max_labels)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left")
    weights = staged(log_weights(rows, unwanted_grams(count_grams(rows))), "quality-weights")
    k = weights.where(F.col("log_weight") >= dividing_weight(weights)).count()
    luck = (F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = weights.select("doc_id", "log_weight", (F.col("log_weight") / temperature - F.log(-F.log(luck))).alias("drawn"))
    ranked = with_running_totals(drawn, [F.col("drawn").desc(), F.col("doc_id")], {"place": F.lit(1)}, "quality-order")
    return ranked.select("doc_id", "log_weight", (F.col("place") <= k).alias("kept"))


def wanted_labels(labels: DataFrame) -> DataFrame:
    """Wanted documents are of good quality and not toxic."""
    return labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("wanted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log weight of each document and whether the sample keeps it."""
    return resample(spark.read.parquet(f"{data_dir}/documents.parquet"), wanted_labels(spark.read.parquet(f"{data_dir}/labels.parquet")))
