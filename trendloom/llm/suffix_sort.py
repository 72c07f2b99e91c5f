"""Per-group suffix array construction using mergesort with logarithmic-time comparisons.

Two suffixes are compared by finding their longest common prefix (LCP) with a binary search over
polynomial prefix hashes, then comparing the next byte. The comparisons of each merge step are
vectorized. The result is verified against the raw bytes, so a hash collision only causes a retry.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from trendloom.llm.hashing import mix64

# Odd bases, which are invertible modulo 2**64. The next base is tried only after a collision.
BASES = tuple((mix64(np.arange(1, 17, dtype=np.uint64)) | 1).tolist())


class PrefixHashes:
    """Computes the polynomial hash, modulo 2**64, of any range of a byte array in constant time."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        powers = np.cumprod(np.full(len(data) + 1, base, np.uint64))
        self._inverse_powers = powers[::-1] * pow(base, -len(data) - 2, 2**64)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[1:], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the half-open ranges from `starts` to `ends`."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def common_extension(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the hash-based LCP lengths at offsets `a` and `b`, capped at `limit` bytes."""
        lcp = np.zeros_like(limit)
        for bit in reversed(range(int(limit.max()).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), limit)
            lcp = np.where(
                self.of(a, a + candidate) == self.of(b, b + candidate), candidate, lcp
            )
        return lcp


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of strings packed into one byte array. Equal `groups` values must be contiguous."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    groups: np.ndarray

    def sort(self, bases: Iterable[int] = BASES) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array of each group and the corresponding LCP array.

        Each LCP is the number of leading bytes shared with the previous entry, or -1 for the first
        entry of a group.
        """
        is_group_start = np.append(True, self.groups[1:] != self.groups[:-1])
        indices = np.arange(len(is_group_start))
        index_in_group = indices - np.maximum.accumulate(indices * is_group_start)
        for base in bases:
            order = self._mergesort(PrefixHashes(self.data, base), index_in_group)
            previous, current = order[:-1], order[1:]
            lcp = self._true_extension(previous, current)
            if (is_group_start[1:] | self._in_order(previous, current, lcp)).all():
                return order, np.where(is_group_start, -1, np.append(0, lcp))
        raise ArithmeticError("the prefix hashes collide under every base")

    def _in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return whether suffix `a <= b`, given their LCP. End of string sorts before any byte."""

        def get_next_byte(suffix: np.ndarray) -> np.ndarray:
            byte = self.data.take(self.starts[suffix] + lcp, mode="clip").astype(
                np.int16
            )
            return np.where(lcp < self.lengths[suffix], byte, -1)

        return get_next_byte(a) <= get_next_byte(b)

    def _true_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        window_size = int(self.lengths.max()) + 1
        windows = sliding_window_view(np.pad(self.data, (0, window_size)), window_size)
        mismatches = windows[self.starts[a]] != windows[self.starts[b]]
        mismatches[np.arange(len(a)), np.minimum(self.lengths[a], self.lengths[b])] = (
            True
        )
        return mismatches.argmax(axis=1)

    def _mergesort(
        self, hashes: PrefixHashes, index_in_group: np.ndarray
    ) -> np.ndarray:
        """Merge runs bottom-up, inserting right-run suffixes into the left run by binary search."""
        order = np.arange(len(index_in_group))
        for width in (
            1 << level for level in range(int(index_in_group.max()).bit_length())
        ):
            is_right = index_in_group & width != 0
            right_suffixes = order[is_right]
            index_in_run = index_in_group[is_right] % width
            high = np.flatnonzero(is_right) - index_in_run
            low = high - width
            while (active := np.flatnonzero(low < high)).size:
                middle = (low[active] + high[active]) // 2
                a, b = order[middle], right_suffixes[active]
                limit = np.minimum(self.lengths[a], self.lengths[b])
                lcp = hashes.common_extension(self.starts[a], self.starts[b], limit)
                sorts_after = self._in_order(a, b, lcp)
                low[active[sorts_after]] = middle[sorts_after] + 1
                high[active[~sorts_after]] = middle[~sorts_after]
            merged = np.full(len(order), -1)
            # The running maximum keeps indices unique on a hash collision; otherwise it is a no-op.
            merged[np.maximum.accumulate(low) + index_in_run] = right_suffixes
            merged[merged < 0] = order[~is_right]
            order = merged
        return order
