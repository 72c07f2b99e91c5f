"""A Bloom filter built with Spark from a column of hashes and probed in tasks with NumPy."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm.hashing import GOLDEN_RATIO_64, mix64

# Caps the filter at 32 MiB. Beyond that capacity, extra keys raise the false positive rate.
MAX_WORDS = 1 << 22


def _locate_bits(
    hashes: np.ndarray, probe: int, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask of each hash for the given probe."""
    mixed = mix64(hashes + probe * GOLDEN_RATIO_64 % 2**64)
    return ((mixed >> 6) % n_words).view(np.int64), np.uint64(1) << (mixed & 63)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives."""

    words: Broadcast
    n_probes: int

    @classmethod
    def build(cls, hashes: DataFrame, n_keys: int, error_rate: float) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about `n_keys` hashes of type long.

        Tasks set bits locally, Spark ORs them per word, and at most `MAX_WORDS` rows are collected.
        """
        n_keys = max(n_keys, 1)
        n_bits = -n_keys * math.log(error_rate) / math.log(2) ** 2
        n_words = min(math.ceil(n_bits / 64), MAX_WORDS)
        n_probes = max(round(min(n_bits, n_words * 64) / n_keys * math.log(2)), 1)

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bitset = np.zeros(n_words, np.uint64)
            for batch in batches:
                keys = batch[0].to_numpy().view(np.uint64)
                for probe in range(n_probes):
                    np.bitwise_or.at(bitset, *_locate_bits(keys, probe, n_words))
            nonzero = np.flatnonzero(bitset)
            yield pa.record_batch(
                {"word": nonzero, "bits": bitset[nonzero].view(np.int64)}
            )

        partition_bits = hashes.mapInArrow(set_bits, "word long, bits long")
        merged = (
            partition_bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(n_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(
            hashes.sparkSession.sparkContext.broadcast(words.view(np.uint64)), n_probes
        )

    def claimed(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        indices = np.arange(len(hashes))
        words = self.words.value
        for probe in range(self.n_probes):
            if not indices.size:
                break
            word_index, mask = _locate_bits(hashes[indices], probe, len(words))
            indices = indices[words[word_index] & mask != 0]
        return indices
