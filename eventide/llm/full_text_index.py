"""A compressed full-text index over numbered words, as numpy arrays.

The index is an FM-index: the words before each suffix, in the order of the suffixes, held in a
wavelet tree of packed bits. A backward search finds all places of a run of words from its last
word to its first, one step a word, and takes many runs at a time. It runs inside tasks and knows
nothing of Spark.
"""

from __future__ import annotations

import numpy as np


class RankedBits:
    """Packed bits that tell how many ones come before a place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1])).astype(np.uint32)
        self.zeros = len(bits) - int(bits.sum())

    def ones_before(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below).astype(np.int64)


def sorted_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """Places in the order of the suffixes that begin there, compared over at least ``depth`` codes."""
    rank, step = codes.astype(np.uint64), 1
    while step < depth:
        ahead = np.concatenate((rank[step:], np.zeros(min(step, len(rank)), np.uint64)))[:len(rank)]
        _, rank = np.unique(rank * (rank.max(initial=0) + np.uint64(1)) + ahead, return_inverse=True)
        rank, step = rank.astype(np.uint64), 2 * step
    return np.argsort(rank, kind="stable")


class FullTextIndex:
    """Index over codes from 1 on, in which a 0 ends each text. It finds runs of up to ``depth`` codes."""

    def __init__(self, codes: np.ndarray, depth: int):
        self.suffixes = sorted_suffixes(codes, depth)
        level = codes[self.suffixes - 1]
        top = int(codes.max(initial=0))
        self.levels: list[tuple[int, RankedBits]] = []
        for bit in reversed(range(max(top.bit_length(), 1))):
            ones = (level >> bit & 1).astype(bool)
            self.levels.append((bit, RankedBits(ones)))
            level = np.concatenate((level[~ones], level[ones]))
        every = np.arange(top + 1)
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=top + 1))))
        self.first = self.smaller[:-1] - self._follow(every, np.zeros(top + 1, np.int64))

    def _follow(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where places lead to in the wavelet tree on the path of each code."""
        for bit, bits in self.levels:
            ones = bits.ones_before(places)
            places = np.where(codes >> bit & 1, bits.zeros + ones, places - ones)
        return places

    def find(self, codes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The suffixes [low, high) that begin with each run ``codes[start:start + length]``, with the number of the run.

        A run that turns out to have one place only is left out there and then.
        """
        runs = np.arange(len(starts))
        last = codes[starts + length - 1]
        low, high = self.smaller[last], self.smaller[last + 1]
        for step in reversed(range(length - 1)):
            code = codes[starts[runs] + step]
            reached = self._follow(np.concatenate((code, code)), np.concatenate((low, high))) + np.tile(self.first[code], 2)
            low, high = reached[:len(runs)], reached[len(runs):]
            several = high - low > 1
            runs, low, high = runs[several], low[several], high[several]
        return runs, low, high
