"""Sets of five-word shingles and their MinHash signatures, computed per text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

SHINGLE_WORDS = 5
SIGNATURE_HASHES = 160

# Hash functions compared against at most this many shingles at once, to bound memory.
_BLOCK = 4096

_random = np.random.default_rng(20240229)
_WORD_FACTORS = _random.integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTORS = _random.integers(0, 2**31, (SIGNATURE_HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, (SIGNATURE_HASHES, 1), dtype=np.uint32)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct shingles of a whole text as sorted 64-bit hashes.

    A-Z are lower-cased and words lie between ASCII white space. A text with fewer
    than five words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    sums = np.full(len(words) - width + 1, width, np.uint64)
    for place in range(width):
        sums += hashes[place:place + len(sums)] * _WORD_FACTORS[place]
    return np.unique(_mixed(sums))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a non-empty set of shingles."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SIGNATURE_HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), _BLOCK):
        values = short[start:start + _BLOCK] * _FACTORS + _OFFSETS
        np.minimum(least, values.min(axis=1), out=least)
    return least
