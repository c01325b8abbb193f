"""A suffix array over the word ids of one shard of training text."""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Sentinel id that terminates a sequence of words. It never occurs in a query phrase.
SEPARATOR_ID = 0


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array over ``words``, which must end in ``SEPARATOR_ID``.

    ``order`` holds the start positions of the suffixes in lexicographic order.
    """

    words: np.ndarray
    order: np.ndarray

    @classmethod
    def build(cls, words: np.ndarray, depth: int) -> "SuffixArray":
        """Build the array, sorting suffixes by at least their first ``depth`` words."""
        order, _ = deque(_prefix_doubling(words, depth), maxlen=1).pop()
        return cls(words, order)

    def find(
        self, phrases: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each span of ``phrases``, return the range of ``order`` whose suffixes start with it.

        The binary searches are vectorized across phrases and narrow each range one word at a time.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            target_ids = phrases[starts[active] + depth]
            range_end = high[active]
            range_start = self._first_from(target_ids, depth, low[active], range_end)
            range_end = self._first_from(target_ids + 1, depth, range_start, range_end)
            low[active], high[active], depth = range_start, range_end, depth + 1
            active = active[(range_start < range_end) & (depth < lengths[active])]
        return low, high

    def _first_from(
        self, target_ids: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose word at ``depth`` is >= its target id."""
        while (active := low < high).any():
            mid = (low + high) // 2
            mid_words = self.words.take(
                self.order.take(mid, mode="clip") + depth, mode="clip"
            )
            below_target = active & (mid_words < target_ids)
            low = np.where(below_target, mid + 1, low)
            high = np.where(below_target, high, mid)
        return low


@dataclass(frozen=True)
class PrefixRanks:
    """Suffix ranks by the first 1, 2, 4, ... words, for longest common prefix (LCP) queries."""

    levels: list[np.ndarray]

    @classmethod
    def build(cls, words: np.ndarray, depth: int) -> "PrefixRanks":
        """Build enough levels to compare suffixes that share at most ``depth`` leading words."""
        return cls(
            [
                words,
                *(
                    ranks.astype(np.int32)
                    for _, ranks in _prefix_doubling(words, depth)
                ),
            ]
        )

    def common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length in words of each suffix pair, which must differ before the end."""
        lcp = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self.levels))):
            lcp += (ranks[left + lcp] == ranks[right + lcp]) << level
        return lcp


def _prefix_doubling(
    words: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix order and ranks by the first 2, 4, 8, ... words (Manber and Myers)."""
    ranks, prefix_length = words.astype(np.int64), 1
    while True:
        sort_keys = ranks << 32
        sort_keys[:-prefix_length] |= ranks[prefix_length:]
        order = np.argsort(sort_keys)
        ranks[order] = np.cumsum(np.diff(sort_keys[order], prepend=-1) > 0)
        prefix_length *= 2
        yield order, ranks
        if prefix_length >= depth or ranks[order[-1]] == len(words):
            return
