"""Sets of five-word shingles as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Hash of each word met, forgotten when too many are held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingles of a text; A-Z and a-z count as equal.

    Words are separated by ASCII white space.  A text of fewer than five words
    is one shingle, a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    ids = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(ids))
    if not size:
        return ids
    mixed = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ ids[i : i + len(mixed)]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)
