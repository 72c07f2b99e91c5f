"""64-bit hashes of words and word n-grams, computed on NumPy arrays inside tasks."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator (Steele et al., 2014).
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Hash each word with 64-bit XXH3."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of `size` words."""
    grams = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
    for offset in range(size):
        grams = grams * GOLDEN_RATIO_64 + hashes[offset : offset + len(grams)]
    return mix64(grams)


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` hashes, leftmost on ties.

    The result depends only on the window's contents, so identical windows select the same offset.
    Indices replace the low 32 bits of the hashes, and the covered width doubles at each step.
    """
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)
