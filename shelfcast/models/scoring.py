"""Executor-side batch scoring for large tree ensembles.

Row sets are stored as bitsets, so one instruction applies a split to many rows. The whole batch is scored one tree
at a time, which keeps that tree in the CPU cache.

This module is pickled by value for the executors, so it must not import anything from the package.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

# Per-level split arrays with rows (node, predicate ID, left child, right child), leaf IDs, and weighted leaf values.
Tree = tuple[list[np.ndarray], np.ndarray, np.ndarray]
# Each feature's distinct thresholds, and the trees. Predicate IDs index the concatenated thresholds.
Forest = tuple[list[np.ndarray], list[Tree]]


def build_forest(
    nodes: Mapping[str, np.ndarray], weights: Sequence[float], features: int
) -> Forest:
    """Group ``ensemble.node_table`` nodes by level. Splits with the same feature and threshold share a predicate."""
    thresholds = []
    predicate_ids = np.full(len(nodes["id"]), -1)
    trees = []
    for feature in range(features):
        uses_feature = nodes["feature"] == feature
        feature_thresholds, indices = np.unique(
            nodes["cut"][uses_feature], return_inverse=True
        )
        predicate_ids[uses_feature] = indices + sum(map(len, thresholds))
        thresholds.append(feature_thresholds)
    table = np.stack(
        [nodes["id"], predicate_ids, nodes["leftChild"], nodes["rightChild"]]
    )
    tree_bounds = pairwise([*np.flatnonzero(nodes["id"] == 0), len(predicate_ids)])
    for (start, end), weight in zip(tree_bounds, weights, strict=True):
        is_split = predicate_ids[start:end] >= 0
        levels = []
        frontier = np.zeros(1, int)
        while len(frontier := frontier[is_split[frontier]]):
            levels.append(table.take(start + frontier, axis=1))
            frontier = levels[-1][2:].ravel()
        leaves = np.flatnonzero(~is_split)
        trees.append((levels, leaves, nodes["prediction"][start + leaves] * weight))
    return thresholds, trees


def tree_values(forest: Forest, columns: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield each tree's weighted predictions for all rows."""
    (thresholds, trees), num_rows = forest, len(columns[0])
    predicate_bitsets = np.concatenate(
        [
            np.packbits(values <= edges[:, None], axis=1)
            for values, edges in zip(columns, thresholds, strict=True)
        ]
    )
    for levels, leaves, leaf_values in trees:
        node_bitsets = np.empty(
            (2 * len(leaves) - 1, predicate_bitsets.shape[1]), np.uint8
        )
        node_bitsets[0] = 0xFF
        for level in levels:
            remaining = node_bitsets.take(level[0], axis=0)
            left = predicate_bitsets.take(level[1], axis=0)
            left &= remaining
            remaining ^= left
            node_bitsets[level[2]], node_bitsets[level[3]] = left, remaining
        yield leaf_values.take(
            _encode_set_indices(node_bitsets.take(leaves, axis=0), num_rows)
        )


def _encode_set_indices(bitsets: np.ndarray, count: int) -> np.ndarray:
    """Return the index of the one bitset containing each row, built lowest bit first. Modifies ``bitsets`` in place."""
    indices = np.zeros(count, np.min_scalar_type(len(bitsets)))
    bit = 1
    while len(bitsets) > 1:
        bitsets, odd = bitsets[::2], bitsets[1::2]
        indices |= np.unpackbits(
            np.bitwise_or.reduce(odd), count=count
        ) * indices.dtype.type(bit)
        bitsets[: len(odd)] |= odd
        bit *= 2
    return indices.astype(np.intp)
