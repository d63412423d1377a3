"""Remove passages that an earlier document holds too.

Each document is cut into runs of windows (``length`` consecutive words) that share an anchor: of
the short word sequences inside a window, the one with the least hash. Equal windows have equal
anchors, so they meet in one shard, and neighbouring windows mostly travel together. A shard
holds a compressed full-text index over its runs. The windows of its documents are searched
backward in it, word by word, and those found in an earlier document are reported.

Before anything is sent, equal runs of a batch of documents are reduced to the first one, as the
others repeat it whatever the rest of the corpus holds. So a passage that a third of all
documents share arrives once for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.full_text_index import FullTextIndex
from eventide.llm.text_arrays import joined, mixed, slices, word_hashes

#: Words of an anchor, characters of text for which there is one shard, and those cut at a time.
ANCHOR = 3
SHARD_CHARS = 1 << 24
CUT_CHARS = 1 << 24
#: Words searched at a time; more only if they all belong to one anchor.
INDEX_WORDS = 1 << 18
#: Odd, so that its powers have inverses among 64-bit numbers.
_BASE = 0x9E3779B97F4A7C15
_LAST = np.uint64(np.iinfo(np.uint64).max)


def packed(values: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes first, then all their second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes(), 1)


def unpacked(parts: pd.Series, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = [np.frombuffer(zstandard.decompress(part), np.uint8).reshape(size, -1) for part in parts]
    return np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(kind).ravel()


def ahead(values: np.ndarray, by: int) -> np.ndarray:
    """Each place's value ``by`` places on; the last value there is beyond the end."""
    return np.concatenate((values[by:], np.full(min(by, len(values)), _LAST)))[:len(values)]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of runs, one run after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def anchored_runs(hashes: np.ndarray, owner: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of one text with one anchor: first word, number of windows, anchor."""
    size = min(ANCHOR, length)
    grams = np.zeros(len(hashes), np.uint64)
    for j in range(size):
        grams = mixed(grams + ahead(hashes, j))
    anchors = grams.copy()
    for j in range(1, length - size + 1):
        np.minimum(anchors, ahead(grams, j), out=anchors)
    words = np.bincount(owner) if len(owner) else np.zeros(0, np.int64)
    places = np.flatnonzero(np.repeat(np.cumsum(words), words) - np.arange(len(hashes)) >= length)
    if not len(places):
        return places, places, np.zeros(0, np.uint64)
    new = np.ones(len(places), bool)
    new[1:] = (places[1:] != places[:-1] + 1) | (anchors[places[1:]] != anchors[places[:-1]]) | (owner[places[1:]] != owner[places[:-1]])
    first = np.flatnonzero(new)
    return places[first], np.diff(np.append(first, len(places))), anchors[places[first]]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A hash of the words of each run, from running sums over all words."""
    powers = np.multiply.accumulate(np.full(len(hashes), _BASE, np.uint64))
    upto = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers, dtype=np.uint64)))
    back = np.multiply.accumulate(np.full(len(hashes), pow(_BASE, -1, 1 << 64), np.uint64))
    return (upto[starts + lengths] - upto[starts]) * back[starts]


def cut_batch(batch: pd.DataFrame, length: int, shards: int) -> Iterator[dict]:
    """What a batch sends to each shard, and the repeats already plain from equal runs inside it (shard -1)."""
    batch = batch.sort_values("doc_id", ignore_index=True)
    parts, before = [], 0
    for part in slices(batch):  # a run lies in one text, so runs are found slice by slice
        words, owner = word_hashes(*joined(part["text"], lower=False))
        words >>= np.uint64(24)  # 40 bits tell the words of two alike windows apart
        starts, windows, anchors = anchored_runs(words, owner, length)
        at = (starts - np.searchsorted(owner, owner[starts])).astype(np.int32)
        parts.append((words, starts + before, windows, anchors, at, part["doc_id"].to_numpy(np.int64)[owner[starts]],
                      run_hashes(words, starts, windows + length - 1)))
        before += len(words)
    hashes, starts, windows, anchors, at, docs, whole = (np.concatenate(arrays) for arrays in zip(*parts))
    del parts
    if not len(starts):
        return
    words = windows + length - 1
    _, first, same = np.unique(whole, return_index=True, return_inverse=True)
    again = docs[first][same] < docs  # runs come by document, so the first one is the earliest
    yield {"shard": -1, "docs": packed(docs[again]), "at": packed(at[again]), "windows": packed(windows[again].astype(np.int32))}
    kept = np.flatnonzero(~again)
    shard = (anchors[kept] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        runs = kept[order[bounds[i]:bounds[i + 1]]]
        vocabulary, codes = np.unique(hashes[spread(starts[runs], words[runs])], return_inverse=True)
        yield {"shard": i, "docs": packed(docs[runs]), "at": packed(at[runs]), "windows": packed(windows[runs].astype(np.int32)),
               "anchors": packed((anchors[runs] >> np.uint64(40)).astype(np.uint32)), "codes": packed(codes.astype(np.uint32)),
               "vocabulary": packed(vocabulary)}


def groups_of(values: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row, the first row with its value by document, and the first and last document with it."""
    order = np.lexsort((docs, values))
    opens = np.flatnonzero(np.append(True, np.diff(values[order]) != 0))[:len(order)]
    sizes = np.diff(np.append(opens, len(order)))
    first, least, most = (np.empty(len(order), np.int64) for _ in range(3))
    for out, found in ((first, order[opens]), (least, docs[order[opens]]), (most, docs[order[opens + sizes - 1]])):
        out[order] = np.repeat(found, sizes)
    return first, least, most


def earliest_holders(hashes: np.ndarray, docs: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """The least document that holds each window of some runs, in their order."""
    words = windows + length - 1
    begin = np.cumsum(words + 1) - words - 1  # in the index, a 0 follows each run
    codes = np.zeros(int((words + 1).sum()), np.int64)
    codes[spread(begin, words)] = np.unique(hashes, return_inverse=True)[1] + 1
    index = FullTextIndex(codes, length)
    earliest = np.repeat(docs, windows)  # that of a window with one place, which the search leaves out
    found, low, high = index.find(codes, spread(begin, windows), length)
    if len(found):
        # The suffixes that begin with one window lie together, apart from those of all others.
        holder = np.append(np.repeat(docs, words + 1)[index.suffixes], 0)
        low, which = np.unique(low, return_inverse=True)
        ends = np.zeros(len(low), np.int64)
        ends[which] = high
        earliest[found] = np.minimum.reduceat(holder, np.column_stack((low, ends)).ravel())[::2][which]
    return earliest


def parts_by_anchor(anchors: np.ndarray, words: np.ndarray) -> list[np.ndarray]:
    """Runs in parts of about ``INDEX_WORDS`` words, with all runs of an anchor in one part."""
    order = np.argsort(anchors, kind="stable")
    opens = np.flatnonzero(np.append(True, np.diff(anchors[order]) != 0))
    part = (np.cumsum(words[order]) - words[order])[opens] // INDEX_WORDS
    return np.split(order, opens[np.flatnonzero(np.diff(part)) + 1])


def repeats_among(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray, windows: np.ndarray, length: int) -> pd.DataFrame:
    """Windows of some runs that a smaller doc_id among them holds too, as runs: doc_id, at, windows."""
    words = windows + length - 1
    begin = np.cumsum(words) - words
    # Equal runs are indexed and searched once, as the first of them.
    first, _, _ = groups_of(run_hashes(hashes, begin, words), docs)
    distinct, which = np.unique(first, return_inverse=True)
    earliest = earliest_holders(hashes[spread(begin[distinct], words[distinct])], docs[distinct], windows[distinct], length)
    opening = np.cumsum(windows[distinct]) - windows[distinct]
    run = np.repeat(np.arange(len(docs)), windows)
    late = np.flatnonzero(earliest[spread(opening[which], windows)] < docs[run])
    new = np.append(True, (np.diff(late) != 1) | (np.diff(run[late]) != 0))[:len(late)]
    opens = np.flatnonzero(new)
    place = at[run[late]] + late - (np.cumsum(windows) - windows)[run[late]]
    return pd.DataFrame({"doc_id": docs[run[late[opens]]], "at": place[opens], "windows": np.diff(np.append(opens, len(late)))})


def repeats_in_shard(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Windows of a shard that a smaller doc_id holds too, as runs: doc_id, at, windows."""
    docs, at, windows = unpacked(rows["docs"], "i8"), unpacked(rows["at"], "i4"), unpacked(rows["windows"], "i4").astype(np.int64)
    if rows["shard"].iloc[0] < 0:
        return pd.DataFrame({"doc_id": docs, "at": at, "windows": windows})
    words = windows + length - 1
    hashes, filled = np.empty(int(words.sum()), np.uint64), 0
    for i in range(len(rows)):
        codes = unpacked(rows["codes"].iloc[i:i + 1], "u4")
        hashes[filled:filled + len(codes)] = unpacked(rows["vocabulary"].iloc[i:i + 1], "u8")[codes]
        filled += len(codes)
    anchors, begin = unpacked(rows["anchors"], "u4"), np.cumsum(words) - words
    # Runs whose anchor no second document has cannot repeat anything.
    _, least, most = groups_of(anchors, docs)
    shared = np.flatnonzero(least != most)
    found = [pd.DataFrame({"doc_id": docs[:0], "at": at[:0], "windows": windows[:0]})]
    # Equal windows have equal anchors, so the runs of some anchors are searched without all others.
    for part in parts_by_anchor(anchors[shared], words[shared]):
        runs = shared[part]
        if len(runs):
            found.append(repeats_among(hashes[spread(begin[runs], words[runs])], docs[runs], at[runs], windows[runs], length))
    return pd.concat(found, ignore_index=True)


def repeated_windows(docs: DataFrame, length: int = 13) -> DataFrame:
    """Runs of windows that an earlier document holds too: doc_id, at (first word) and windows."""
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = chars // SHARD_CHARS + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["shard", "docs", "at", "windows", "anchors", "codes", "vocabulary"]
        for batch in batches:
            for part in slices(batch, chars=CUT_CHARS):
                for row in cut_batch(part, length, shards):
                    yield pd.DataFrame([row], columns=columns)

    usable = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    sent = usable.mapInPandas(cut, "shard bigint, docs binary, at binary, windows binary, anchors binary, codes binary, vocabulary binary")
    # Repeats found on the way need no index, so they are spread over all tasks.
    alone = F.when(F.col("shard") < 0, F.xxhash64("docs", "at"))
    return sent.groupBy("shard", alone.alias("alone")).applyInPandas(
        lambda rows: repeats_in_shard(rows, length), "doc_id bigint, at bigint, windows bigint")


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Documents without the passages of ``length`` or more words that an earlier document holds.

    Words are what lies between ASCII whitespace. A word goes if it lies in a window whose words
    also stand, in order, in a document with a smaller doc_id; windows are judged on the texts as
    given. Returns doc_id, text (the words left, joined by one space; empty for null), n_words and
    n_removed, a row per row. Rows with one id are one document where repeats are sought, and each
    loses the words at the places found in any of them, so ids should be unique. Rows without an id
    are kept whole. Other columns are ignored; an empty table gives no rows.
    """
    spans = repeated_windows(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("at", "windows")).alias("spans"))

    def removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, found in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = text.encode("utf-8", "replace").split() if isinstance(text, str) else []
                gone = np.zeros(len(words) + 1, np.int64)
                for span in found if found is not None else ():
                    gone[span["at"]] += 1
                    gone[min(span["at"] + span["windows"] + length - 1, len(words))] -= 1
                left = np.flatnonzero(np.cumsum(gone[:-1]) == 0)
                kept = words if len(left) == len(words) else [words[i] for i in left]
                out.append((doc_id, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield pd.DataFrame(out, columns=["doc_id", "text", "n_words", "n_removed"]).astype({"doc_id": "Int64"})

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(spans, "doc_id", "left")
    return rows.mapInPandas(removed, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier one, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet")).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
