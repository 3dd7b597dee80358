"""Texts as arrays of 64-bit hashes, for operators that work on words and shingles in NumPy.

Two different words or shingles share a hash with a chance of 2**-64.
"""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
#: Words remembered by a Python worker: about 10 MB, which idle workers keep.
KNOWN_WORDS = 60_000
_STEP = 0x9E3779B97F4A7C15


class _WordHashes(dict):
    """Hashes of words already met, so that each is computed once per task; emptied when it gets large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_known = _WordHashes()


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text with A-Z lower-cased, in order; null has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash for every run of ``width`` words; fewer words make one shingle, none make none."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * np.uint64(_STEP) + words[k:len(words) - width + 1 + k]
    return scramble(total)


def member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    return ascending[np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)] == values


def scramble(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A one-to-one mix of 64-bit values; each salt gives another order of them."""
    values = (values ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(31)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(29)
    return values
