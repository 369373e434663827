"""Words and shingles of texts, as column expressions and as numpy arrays.

A word is a maximal run of characters other than the ASCII white space
characters (space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

_MIX = np.uint64(0x9E3779B97F4A7C15)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body or its lambdas use it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def window_hashes(found: Column, length: int) -> Column:
    """A 64-bit hash of each run of ``length`` consecutive words; empty when there are fewer."""

    def runs(a: Column) -> Column:
        starts = F.slice(a, F.lit(1), F.greatest(F.size(a) - (length - 1), F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(a, i + j) for j in range(1, length)]))

    return let(F.transform(found, lambda w: F.xxhash64(w)), runs)


_rng = np.random.default_rng(5)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_BYTE = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_PLACE = _rng.integers(0, 1 << 64, 4096, dtype=np.uint64) | np.uint64(1)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of a text, in order: a sum of its bytes, each weighted by its place in the word."""
    data = np.frombuffer(text, np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    if not len(edges):
        return np.empty(0, np.uint64)
    lengths = edges[1::2] - edges[::2]
    first = np.cumsum(lengths) - lengths
    data = data[~space]
    place = np.arange(len(data)) - np.repeat(first, lengths)
    weight = _PLACE[place & 4095]
    if lengths.max() > 4096:
        weight = weight * (2 * (place >> 12) + 1).astype(np.uint64)
    return np.add.reduceat(_BYTE[data] * weight, first)


class WordHashes(dict):
    """64-bit hashes of words (as bytes), kept for words seen before; bounded in size."""

    def __init__(self, most: int = 500_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mixed(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit one-to-one scramble of each value; another seed gives another order."""
    with np.errstate(over="ignore"):
        h = h + np.uint64((seed * 0xD1B54A32D192ED03 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive word hashes."""
    n = len(hashes) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        out = hashes[:n].copy()
        for j in range(1, length):
            out *= _MIX
            out += hashes[j : j + n]
    return mixed(out, length)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """The sorted distinct shingles of a word sequence; a shorter sequence is one shingle, an empty one has none."""
    if not len(hashes):
        return np.empty(0, np.uint64)
    found = np.sort(rolling(hashes, min(length, len(hashes))))
    return found[np.append(True, found[1:] != found[:-1])]
