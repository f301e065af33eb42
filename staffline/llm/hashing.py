"""Vectorised hashing of words and word shingles inside Python tasks."""

from __future__ import annotations

import numpy as np
import xxhash

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """A memo of word hashes; it starts afresh when ``limit`` words are held."""

    def __init__(self, limit: int = 150_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes | str) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: a bijection whose output bits look independent."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words (one for the whole text if it is shorter)."""
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    count = len(word_hashes) - size + 1
    value = np.zeros(count, np.uint64)
    for i in range(size):
        value = (value + word_hashes[i:i + count]) * _GOLDEN
        value ^= value >> np.uint64(29)
    return mix(value)
