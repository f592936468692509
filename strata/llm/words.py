"""Words and word shingles of a text.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A-Z`` count as ``a-z`` and nothing else is changed.
"""

from __future__ import annotations

import numpy as np
import xxhash

from strata.llm.rolling import mix

SHINGLE_WORDS = 5


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word shingles of a whole text.

    A text of fewer words has one shingle, all its words; one without words, or null, has none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + hashed[at : at + len(shingles)])
    return np.unique(shingles)


def jaccard_parts(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted sets of distinct hashes."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared, len(both) - shared
