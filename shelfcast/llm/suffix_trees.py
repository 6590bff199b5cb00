"""Executor-side operations for a prefix-partitioned suffix tree (Mansour et al. 2011).

The tree is built over word hashes and truncated at the minimum repeat length, since deeper nodes cannot change
which suffixes a node at that depth covers. A suffix's *path* is its sequence of words up to that depth.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import (
    extend_hash,
    mix64,
    parent_indices,
    run_offsets,
    sort_with_indices,
)


@dataclass(frozen=True)
class PrefixPlan:
    """Partitions suffixes into subtrees by their shortest prefix that is not in the sorted ``frequent`` hashes."""

    frequent: np.ndarray

    def prefixes(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's prefix hash and the indices of the suffixes whose entire path is frequent."""
        hashes = np.zeros(len(paths), np.uint64)
        active = np.arange(len(paths))
        for words in paths.T:
            hashes[active] = updated = extend_prefixes(hashes[active], words[active])
            active = active[
                np.searchsorted(self.frequent, updated)
                < np.searchsorted(self.frequent, updated, "right")
            ]
        return hashes, active


def extend_prefixes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each prefix hash by one word."""
    return mix64(extend_hash(prefix_hashes, word_hashes))


def deep_nodes(paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves under the internal nodes at full path depth, and the offsets that group them by node.

    Subtrees are built top-down, one word at a time. An edge is extended if all its suffixes share the next word
    and branches on that word otherwise. A branch with a single suffix is a leaf and is pruned.
    """
    suffixes = np.arange(len(paths))
    offsets = np.array([0, len(paths)])
    for depth in range(paths.shape[1]):
        if not len(suffixes):
            return suffixes, offsets[:1]
        words = paths[suffixes, depth]
        edge_ids = parent_indices(offsets)
        is_branching = np.zeros(len(offsets), bool)
        is_branching[edge_ids[words != words[offsets[:-1]][edge_ids]]] = True
        to_sort = np.flatnonzero(is_branching[edge_ids])
        encoded = pa.array(words[to_sort]).dictionary_encode()
        _, order = sort_with_indices(
            edge_ids[to_sort] * len(encoded.dictionary) + encoded.indices.to_numpy()
        )
        suffixes[to_sort], words[to_sort] = (
            suffixes[to_sort[order]],
            words[to_sort[order]],
        )

        sizes = np.diff(run_offsets(edge_ids, words))
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        offsets = np.append(0, np.cumsum(sizes[sizes > 1]))
    return suffixes, offsets
