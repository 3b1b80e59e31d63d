"""Sets of five-word shingles of whole texts, as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Values scattered over 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, A to Z in lower case.

    Bytes are split at the space and the characters 0x09 to 0x0D alone, and
    only the letters A to Z change.
    """
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingles; a text of fewer words has all of them as one,
    and a text without words none."""
    words = word_hashes(text)
    width = min(WORDS, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += words[k:k + count] * _FACTORS[k]
    return np.unique(mix(total))
