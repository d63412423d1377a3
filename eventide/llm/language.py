"""Tell a text's language with a string kernel.

Two texts are as alike as the share of character n-grams (1 to 3 bytes, blended) that occur in
both. A bounded set of labelled texts serves as landmarks (the Nyström approximation of the
kernel), and ridge regression fits one score per language on it. As the kernel is a product of
presence vectors, the landmarks fold into one matrix, and texts are scored in batches with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.text_arrays import joined, slices

BUCKETS = 1 << 13
UNKNOWN = "und"


def presence(texts: pd.Series) -> np.ndarray:
    """A row of 0 and 1 per text: which hashed n-grams of 1 to 3 bytes occur in it, in lower case."""
    data, starts = joined(texts)
    place = np.repeat(np.arange(len(texts)), np.diff(np.append(starts, len(data)))) * BUCKETS
    seen = np.zeros(len(texts) * BUCKETS, np.uint8)
    gram = data.astype(np.int64)
    for n in range(3):
        here = place[:len(gram)]
        same = here == place[n:]
        seen[here[same] + ((gram[same] + n) * 0x9E3779B1 >> 12) % BUCKETS] = 1
        gram = gram[:-1] * 257 + data[n + 1:]
    return seen.reshape(len(texts), BUCKETS)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows.astype(np.float32) / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit(rows: np.ndarray, langs: np.ndarray, landmarks: int = 256, ridge: float = 1e-2) -> tuple[list[str], np.ndarray]:
    """Languages in order and the matrix that scores unit presence rows for each of them."""
    names = sorted(set(langs))
    x = unit(rows)
    marks = x[np.linspace(0, len(x) - 1, min(landmarks, len(x))).astype(int)]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    use = values > 1e-6 * values.max()
    to_space = marks.T @ (vectors[:, use] / np.sqrt(values[use]))
    z = x @ to_space
    wanted = np.where(langs[:, None] == np.array(names), 1.0, -1.0)
    share = 1 / np.maximum((wanted > 0).sum(axis=0), 1)[(wanted > 0).argmax(axis=1)]  # every language weighs the same
    solved = np.linalg.solve(z.T @ (z * share[:, None]) + ridge * np.eye(z.shape[1]) * share.sum() / len(z), z.T @ (wanted * share[:, None]))
    return names, (to_space @ solved).astype(np.float32)


def train_model(labelled: DataFrame, per_language: int = 500) -> tuple[list[str], np.ndarray]:
    """Fit on about ``per_language`` whole texts of each language, drawn by a hash of the text.

    Copies of a text count and enter once. The driver gets one bit per n-gram bucket and text, a kilobyte each, however long the texts are.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    counts = rows.select("lang", F.xxhash64("text")).distinct().groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("text", F.lit(29)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    drawn = rows.join(F.broadcast(counts), "lang").where(  # a row for each language
        draw * F.col("n") < per_language).select("text", "lang")

    def bits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                packed = np.packbits(presence(part["text"]), axis=1)
                yield pd.DataFrame({"lang": part["lang"].to_numpy(), "bits": [row.tobytes() for row in packed]})

    sample = drawn.mapInPandas(bits, "lang string, bits binary").distinct().toPandas().sort_values(["lang", "bits"], ignore_index=True)
    if sample.empty:
        return [], np.zeros((BUCKETS, 0), np.float32)
    rows_seen = np.unpackbits(np.frombuffer(b"".join(bytes(b) for b in sample["bits"]), np.uint8).reshape(len(sample), -1), axis=1)
    return fit(rows_seen, sample["lang"].to_numpy(dtype=object))


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their ids, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predict_language(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row, from the whole text alone.

    Texts that are null or have no letter, and all texts under a model without languages, are
    ``und`` with score 0. Repeated rows come out alike; other columns are ignored.
    """
    names, matrix = model
    shared = docs.sparkSession.sparkContext.broadcast(matrix)  # buckets times languages, 32 kB for each language

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in slices(batch):
                lang, score = np.full(len(part), UNKNOWN, object), np.zeros(len(part))
                known = part["text"].str.contains(r"[^\W\d_]", regex=True, na=False).to_numpy(dtype=bool)
                if names and known.any():
                    fits = unit(presence(part["text"][known])) @ shared.value
                    lang[known] = np.array(names, object)[fits.argmax(axis=1)]
                    score[known] = np.clip((fits.max(axis=1) + 1) / 2, 0, 1)
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": lang, "score": score})

    return docs.select("doc_id", "text").mapInPandas(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_model(docs.where(~held_out(F.col("doc_id"))))
    return predict_language(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
