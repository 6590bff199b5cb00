"""Suffix array over a single shard of word ids."""

from collections.abc import Iterator

import numpy as np

from shelfcast.llm.arrays import run_offsets, sort_with_indices

NO_SYMBOL = -1


class SuffixArray:
    """Suffix array whose ``order`` holds the start positions of the suffixes of ``symbols`` in lexicographic order.

    Symbols are non-negative integers, and the last one must be a unique sentinel. The array is built by
    prefix doubling; each step sorts only the suffixes that are still tied (Larsson and Sadakane 2007).
    """

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols
        self.order = np.arange(len(symbols))
        rank = np.empty(len(symbols), np.int64)
        tied = np.arange(len(symbols))
        keys = symbols
        prefix_len = 1
        while len(tied):
            keys, sort_indices = sort_with_indices(keys)
            suffixes = self.order[tied[sort_indices]]
            self.order[tied] = suffixes
            group_offsets = run_offsets(keys)
            group_sizes = np.diff(group_offsets)
            new_ranks = np.repeat(tied[group_offsets[:-1]], group_sizes)
            rank[suffixes] = new_ranks
            unsorted = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
            tied = tied[unsorted]
            keys = (
                new_ranks[unsorted] * len(symbols)
                + rank[suffixes[unsorted] + prefix_len]
            )
            prefix_len *= 2

    def matches(
        self, pattern: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search for all suffixes of a ``NO_SYMBOL``-terminated pattern, extending matches by one symbol per step.

        Step ``n`` yields the pattern suffixes whose first ``n`` symbols match, and their match ranges in ``order``.
        """
        suffixes = np.flatnonzero(pattern != NO_SYMBOL)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        depth = 0
        while len(suffixes):
            targets = pattern[suffixes + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            has_match = low < high
            suffixes = suffixes[has_match]
            low = low[has_match]
            high = high[has_match]
            yield suffixes, low, high
            depth += 1

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search for lower bounds by the symbol at ``depth``, in ranges that share the preceding prefix."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
