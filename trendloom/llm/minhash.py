"""MinHash signatures, LSH banding, and a sequential Bayesian test for pruning candidate pairs.

The test follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012).
"""

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256
from itertools import accumulate

import numpy as np

from trendloom.llm.hashing import GOLDEN_RATIO_64, gram_hashes, mix64, word_hashes
from trendloom.llm.texts import split_on_whitespace

SKETCH_TYPE = (
    "struct<n_shingles: long, digest: binary, signature: binary, buckets: array<long>>"
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Detect near-duplicates: texts whose shingle sets have Jaccard similarity `percent` or more.

    `miss_probability` bounds two false negative risks: that a near-duplicate pair shares no band,
    and, after each signature batch, that a pruned pair is actually a near-duplicate.
    """

    percent: int = 75
    shingle_words: int = 5
    miss_probability: float = 1e-6
    band_size: int = 5
    batch_size: int = 32

    def __post_init__(self):
        if not 0 < self.percent < 100 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "percent must lie between 0 and 100, miss_probability between 0 and 1"
            )

    @cached_property
    def n_bands(self) -> int:
        """The number of LSH bands needed to meet `miss_probability`."""
        collision_probability = (self.percent / 100) ** self.band_size
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    @cached_property
    def n_hashes(self) -> int:
        """The signature length: enough hashes for all bands, rounded up to whole batches."""
        return (
            math.ceil(self.n_bands * self.band_size / self.batch_size) * self.batch_size
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum cumulative hash matches after each batch for a pair to remain a candidate.

        After m matches in n hashes, a uniform prior on the similarity gives the posterior
        Beta(m + 1, n - m + 1), whose mass above a threshold t is P(Binomial(n + 1, t) <= m).
        """
        log_hit = math.log(self.percent / 100)
        log_miss = math.log1p(-self.percent / 100)

        def get_min_matches(trials: int) -> int:
            posteriors = accumulate(
                math.exp(
                    math.log(math.comb(trials, m))
                    + m * log_hit
                    + (trials - m) * log_miss
                )
                for m in range(trials)
            )
            return sum(posterior < self.miss_probability for posterior in posteriors)

        return [
            get_min_matches(n + 1)
            for n in range(self.batch_size, self.n_hashes + 1, self.batch_size)
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64)) | 1).astype(
            np.uint32
        )

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct shingles. Text shorter than `shingle_words` forms one shingle."""
        words = split_on_whitespace(text)
        size = min(self.shingle_words, len(words))
        return set(map(b" ".join, zip(*(words[start:] for start in range(size)))))

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """Return the distinct 64-bit shingle hashes. `words` must not be empty."""
        hashes = np.sort(
            gram_hashes(word_hashes(words), min(self.shingle_words, len(words)))
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])].view(np.int64)

    def sketch(self, text: bytes) -> tuple:
        """Compute a text's `SKETCH_TYPE`, with a digest of its words and one byte per MinHash.

        Byte collisions can only make the Bayesian test keep more pairs, never fewer.
        """
        words = split_on_whitespace(text)
        if not words:
            return 0, None, None, None
        hashes = self.shingle_hashes(words)
        minima = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = hashes[start : start + _SHINGLE_BATCH_SIZE, None].astype(np.uint32)
            np.minimum(minima, (batch * self._multipliers).min(axis=0), out=minima)
        buckets = np.arange(self.n_bands, dtype=np.uint64)
        for row in minima[: self.n_bands * self.band_size].reshape(self.band_size, -1):
            buckets = buckets * GOLDEN_RATIO_64 + row
        digest = sha256(b" ".join(words)).digest()
        return (
            len(hashes),
            digest,
            minima.astype(np.uint8).tobytes(),
            buckets.view(np.int64),
        )

    def surviving(
        self, signatures: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        """Return the indices of signature row pairs that pass the Bayesian test on every batch."""
        candidates = np.arange(len(a))
        matches = np.zeros(len(a), np.int64)
        for i, min_matches in enumerate(self.least_matches):
            batch = signatures[:, i * self.batch_size : (i + 1) * self.batch_size]
            matches += np.count_nonzero(
                batch[a[candidates]] == batch[b[candidates]], axis=1
            )
            keep_mask = matches >= min_matches
            candidates = candidates[keep_mask]
            matches = matches[keep_mask]
        return candidates

    def is_link(self, n_common, size_a, size_b):
        """Check whether the Jaccard similarity meets the threshold. Accepts scalars or arrays."""
        return 100 * n_common >= self.percent * (size_a + size_b - n_common)
