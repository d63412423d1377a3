"""Find passages of benchmark items in documents, by winnowing.

Texts become words, and each run of ``GRAM`` words a hash. Of every ``WINDOW - GRAM + 1``
neighbouring hashes the least is kept as a fingerprint, so two texts that share ``WINDOW``
words in a row always share a fingerprint. Documents and items meet on fingerprints; around
each hit the windows that could hold it are compared as words, which leaves exact matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.staging import staged

WINDOW, GRAM = 13, 6
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text: digits, letters and all characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), NO_WORD), "")


def _slide(df: DataFrame, name: str, length: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Combine each element of an array with the ``length - 1`` after it, doubling the reach."""
    reach = 1
    while reach < length:
        step = min(reach, length - reach)
        df = df.withColumn(name, F.zip_with(name, F.slice(name, step + 1, F.size(name)), combine))
        reach += step
    return df


def _marked(hashed: Column, place: Column) -> Column:
    """The upper half of a hash with a place in its lower half; the hash decides which is less."""
    return F.shiftleft(F.shiftright(hashed, 32), 32).bitwiseOR(place.cast("bigint"))


def fingerprints(df: DataFrame, keep: list[str]) -> DataFrame:
    """Winnowed fingerprints of ``words``: the columns in keep, hashed, and at, the word it starts from."""
    hashes = df.withColumn("grams", F.transform("words", lambda w: F.xxhash64(w)))
    hashes = _slide(hashes, "grams", GRAM, lambda a, b: F.xxhash64(a, b))
    whole = F.slice("grams", 1, F.greatest(F.size("words") - (GRAM - 1), F.lit(0)))
    hashes = hashes.select(*keep, F.transform(whole, _marked).alias("least"))
    hashes = _slide(hashes, "least", WINDOW - GRAM + 1, lambda a, b: F.least(a, b))
    return _unmarked(hashes.select(*keep, F.explode(F.array_distinct("least")).alias("mark")), keep, WINDOW)


def _unmarked(marks: DataFrame, keep: list[str], length: int) -> DataFrame:
    return marks.select(*keep, F.lit(length).alias("length"), F.shiftright("mark", 32).alias("hashed"),
                        F.col("mark").bitwiseAND(F.lit(0xFFFFFFFF)).cast("int").alias("at"))


def short_runs(df: DataFrame, keep: list[str], length: int) -> DataFrame:
    """Every run of ``length`` words, in the form of fingerprints: for items shorter than a window."""
    starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length)).otherwise(F.array().cast("array<int>"))
    marks = F.transform(starts, lambda s: _marked(F.xxhash64(F.slice("words", s + 1, length)), s))
    return _unmarked(df.select(*keep, F.explode(marks).alias("mark")), keep, length)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items that occur in each document.

    Of an item every ``WINDOW`` words in a row count, of a shorter item all its words. Returns
    one row per document row: doc_id, n_words, n_hit (words inside any occurrence), items (ids
    of the items found, as sorted strings) and spans (start and end word of the occurrences).
    Texts without words, null ones included, hit nothing. Rows equal in id and text get equal
    results; items without an id count as hits but are not named; other columns are ignored.
    """
    items = staged(benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words"))
                   .where(F.size("words") > 0), "benchmark-words")
    # At most WINDOW - 1 lengths, however many items there are.
    lengths = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW - 1), F.lit(1)))
    windows = items.select("item", F.explode(F.transform(starts, lambda s: F.array_join(F.slice("words", s, WINDOW), " "))).alias("window"))
    windows = windows.groupBy("window").agg(F.array_sort(F.collect_set("item")).alias("items"))

    key = ["doc_id", "text_hash"]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    prints, known = fingerprints(texts, key), fingerprints(items, [])
    for length in lengths:
        prints = prints.unionByName(short_runs(texts, key, length))
        known = known.unionByName(short_runs(items.where(F.size("words") == length), [], length))
    met = prints.join(known.select("length", "hashed").distinct(), ["length", "hashed"], "leftsemi")
    hits = staged(met.groupBy(*key).agg(F.collect_set(F.struct("length", "at")).alias("met")), "benchmark-hits")

    def around(hit: Column) -> Column:
        """Starts of the windows that hold the words of a fingerprint; a short run is its own window."""
        first = F.when(hit["length"] < WINDOW, hit["at"]).otherwise(F.greatest(hit["at"] - (WINDOW - GRAM), F.lit(0)))
        last = F.when(hit["length"] < WINDOW, hit["at"]).otherwise(F.least(hit["at"], F.size("words") - WINDOW))
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda s: F.struct(s.alias("start"), hit["length"].alias("length"))))

    def same(other: DataFrame) -> Column:
        return F.col("doc_id").eqNullSafe(other["id"]) & (F.col("text_hash") == other["hash"])

    found = hits.toDF("id", "hash", "met")
    near = texts.join(found, same(found)).select(
        *key, "words", F.explode(F.array_distinct(F.flatten(F.filter(F.transform("met", around), lambda x: x.isNotNull())))).alias("at"))
    spans = near.select(*key, F.struct(F.col("at.start"), (F.col("at.start") + F.col("at.length")).alias("end")).alias("span"),
                        F.array_join(F.slice("words", F.col("at.start") + 1, F.col("at.length")), " ").alias("window"))
    matches = spans.join(windows, "window").groupBy(*key).agg(
        F.array_sort(F.collect_set("span")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), lambda sofar, span: F.struct(
        (sofar["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["start"], sofar["upto"]))).alias("n"),
        F.greatest(span["end"], sofar["upto"]).alias("upto")), lambda sofar: sofar["n"])
    matches = matches.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), covered.cast("bigint").alias("n_hit"), "items", "spans")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    return counted.join(matches, same(matches), "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), "spans")


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """A document is contaminated if a twentieth of its words or more come from the benchmark."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of each document: words hit, items found and the verdict."""
    found = find_contamination(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
