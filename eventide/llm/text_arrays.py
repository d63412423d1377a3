"""Words and their hashes for many texts at once, as numpy arrays.

Functions here run inside tasks, on a bounded slice of a batch at a time, and know nothing of
Spark. Texts are UTF-8 bytes; words are runs of bytes other than ASCII whitespace.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SLICE_CHARS = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pd.DataFrame, column: str = "text", chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows of about ``chars`` characters; a longer text is a run of its own."""
    if len(batch):
        upto = batch[column].str.len().fillna(0).to_numpy().cumsum()
        for _, part in batch.groupby((upto // chars).astype("int64"), sort=True):
            yield part


def joined(texts: pd.Series, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each followed by a newline, and where each one starts. Null is empty."""
    encoded = [t.encode("utf-8", "replace") if isinstance(t, str) else b"" for t in texts]
    data = np.frombuffer(b"".join(x for t in encoded for x in (t, b"\n")), np.uint8)
    starts = np.cumsum([0, *(len(t) + 1 for t in encoded[:-1])])
    return (_LOWER[data] if lower else data), starts


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits given."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, drop: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and the text that it is in; ``drop`` marks the bytes between words."""
    kept = ~drop[data]
    first = np.flatnonzero(kept & np.concatenate(([True], ~kept[:-1])))
    if not len(first):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    letters = data[kept].astype(np.uint64) + np.uint64(1)
    ends = np.flatnonzero(kept & np.concatenate((~kept[1:], [True])))
    lengths = ends - first + 1
    begin = np.cumsum(lengths) - lengths
    powers = np.multiply.accumulate(np.full(lengths.max(), _MULTIPLIER))
    sums = np.add.reduceat(letters * powers[np.arange(len(letters)) - np.repeat(begin, lengths)], begin)
    return mixed(sums), np.searchsorted(starts, first, "right") - 1


def shingle_sets(texts: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``length`` words of each text: hashes and their texts' places, by place then hash.

    A text with fewer words, but not none, has its whole sequence as its one shingle.
    """
    hashes, owner = word_hashes(*joined(texts))
    words = np.bincount(owner, minlength=len(texts)) if len(owner) else np.zeros(len(texts), np.int64)
    left = np.repeat(np.cumsum(words), words) - np.arange(len(hashes))  # words from here to the text's end
    total = np.zeros(len(hashes), np.uint64)
    for j in range(length):
        ahead = np.concatenate((hashes[j:], np.zeros(min(j, len(hashes)), np.uint64)))[:len(hashes)]
        total = mixed(total + np.where(left > j, ahead, np.uint64(j + 1)))
    opening = left == np.repeat(words, words)
    use = (left >= length) | opening
    total, owner = total[use], owner[use]
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], owner[new]
