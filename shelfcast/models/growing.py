"""Histogram-based gradient boosting with squared error loss.

Rows are cached in bit-packed blocks, and their residuals are aggregated by node and bin once per tree level. Only
these histograms leave the executors. For each pair of siblings, only the smaller node is aggregated; the other
histogram is derived by subtraction from the parent's.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, log

import numpy as np
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import BoosterSettings
from shelfcast.models import histograms
from shelfcast.sources import filesystem

# Serialize the module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(histograms)

_TREES_PER_CHECKPOINT = 10
_SUMS_PER_MERGE = 64


@dataclass
class _PickledOnce:
    """Wrapper that pickles a function once for reuse across thousands of jobs. Unpickles as the plain function."""

    function: Callable[..., Iterator]

    def __call__(self, *args: object) -> Iterator:
        return self.function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._code,)

    @cached_property
    def _code(self) -> bytes:
        return cloudpickle.dumps(self.function)


_sum_by_bin = _PickledOnce(histograms.sum_by_bin)
_subtract = _PickledOnce(histograms.subtract)


@dataclass(eq=False)
class Node:
    """A tree node with its row count and mean residual. Rows whose ``feature`` bin exceeds ``cut`` go right."""

    slot: int
    rows: int = 0
    mean: float = 0.0
    feature: int = -1
    cut: int = -1
    gain: float = -1.0
    children: tuple["Node", ...] = ()

    def walk(self) -> list["Node"]:
        """Return this node and its descendants in depth-first pre-order."""
        return [self, *(node for child in self.children for node in child.walk())]


def bin_edges(values: np.ndarray, expected_count: float, num_bins: int) -> np.ndarray:
    """Compute equal-frequency bin edges for a sample of about ``expected_count`` values, matching Spark ML.

    The number of zeros is inferred as ``expected_count`` minus the number of non-zero values.
    """
    distinct, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := expected_count - counts.sum()) > 1e-6:
        zero_index = np.searchsorted(distinct, 0)
        distinct = np.insert(distinct, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < num_bins:
        return midpoints
    edges = []
    cum_counts = np.cumsum(counts).tolist()
    target_count = expected_count / num_bins
    for edge, current_count, next_count in zip(
        midpoints.tolist(), cum_counts[:-1], cum_counts[1:], strict=True
    ):
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(edge)
            target_count += expected_count / num_bins
    return np.array(edges)


def boost(
    packed_df: DataFrame,
    layout: histograms.Layout,
    unit: float,
    settings: BoosterSettings,
) -> list[Node]:
    """Train the trees on the output of ``histograms.pack`` and return their roots.

    Residuals are quantized to integer multiples of ``unit``, so their sums are exact and independent of row order.
    """
    spark = packed_df.sparkSession
    rng = np.random.default_rng(settings.seed % 2**64)
    blocks = _persist_blocks(
        packed_df.rdd.mapPartitions(
            partial(histograms.unpack, layout, settings.row_share < 1)
        )
    )
    roots, cached, checkpointed = [], [blocks], []
    try:
        for iteration in range(settings.trees):
            if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
                checkpointed.append(blocks)
            root, splits = _grow_tree(blocks, layout, settings, rng)
            roots.append(root)
            _release_storage(spark, cached[:-1], checkpointed[:-1])
            leaf_updates = np.zeros(len(splits) + 1)
            for leaf in (node for node in root.walk() if not node.children):
                leaf_updates[leaf.slot] = leaf.mean * (
                    2 * settings.learning_rate if iteration else 1
                )
            leaf_updates = np.rint(leaf_updates / unit) * unit
            blocks = _persist_blocks(
                blocks.mapPartitions(partial(_subtract, layout, splits, leaf_updates))
            )
            cached, checkpointed = [cached[-1], blocks], checkpointed[-1:]
    finally:
        _release_storage(spark, cached, checkpointed)
    return roots


def _grow_tree(
    blocks: RDD,
    layout: histograms.Layout,
    settings: BoosterSettings,
    rng: np.random.Generator,
) -> tuple[Node, list[histograms.Move]]:
    sample = (
        (int(rng.integers(2**32)) | 1, int(settings.row_share * 2**32))
        if settings.row_share < 1
        else None
    )
    splits = []
    reduce_depth = ceil(log(blocks.getNumPartitions(), _SUMS_PER_MERGE))

    def compute_histograms(slots: list[int]) -> np.ndarray:
        partial_hists = blocks.mapPartitions(
            partial(_sum_by_bin, layout, splits, slots, sample)
        )
        return (
            partial_hists.treeReduce(np.add, reduce_depth)
            if reduce_depth > 1
            else partial_hists.reduce(np.add)
        )

    (hist,) = compute_histograms([0])
    root = _make_node(0, hist[0].sum())
    level = {root: hist}
    for depth in range(1, settings.max_depth + 1):
        for node, hist in level.items():
            feature_subset = np.sort(
                rng.permutation(len(layout))[
                    : ceil(settings.feature_share * len(layout))
                ]
            )
            _apply_best_split(node, hist, feature_subset, len(splits) + 1)
            if node.children:
                splits.append(
                    (node.slot, node.feature, node.cut, node.children[1].slot)
                )
        siblings = [
            (hist, *sorted(n.children, key=lambda c: c.rows))
            for n, hist in level.items()
            if n.children
        ]
        if depth == settings.max_depth or not siblings:
            break
        level, smaller_hists = {}, compute_histograms(
            [smaller.slot for _, smaller, _ in siblings]
        )
        for (parent_hist, smaller, larger), smaller_hist in zip(
            siblings, smaller_hists, strict=True
        ):
            level |= {smaller: smaller_hist, larger: parent_hist - smaller_hist}
    return root, splits


def _apply_best_split(
    node: Node, hist: np.ndarray, feature_subset: np.ndarray, next_slot: int
) -> None:
    """Apply the split with the largest positive variance reduction, if any. Ties go to the first feature and bin."""
    left = hist[feature_subset].cumsum(axis=1)
    right = left[:, -1:] - left
    mean_diffs = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gains = left.imag * right.imag * mean_diffs**2
    best = divmod(int(gains.argmax()), gains.shape[1])
    if gains[best] > 0:
        node.feature, node.cut, node.gain = (
            int(feature_subset[best[0]]),
            best[1],
            float(gains[best]) / node.rows**2,
        )
        node.children = _make_node(node.slot, left[best]), _make_node(
            next_slot, right[best]
        )


def _make_node(slot: int, total: complex) -> Node:
    return Node(slot, int(total.imag), float(total.real / max(total.imag, 1)))


def _persist_blocks(blocks: RDD) -> RDD:
    # A serialized storage level would make Spark decompress every block again for each level of each tree.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _release_storage(
    spark: SparkSession, cached: Sequence[RDD], checkpointed: Sequence[RDD]
) -> None:
    """Unpersist the cached RDDs and delete the checkpoints that this fit no longer needs."""
    for rdd in cached:
        rdd.unpersist()
    for checkpoint_dir in filter(
        None, (rdd.getCheckpointFile() for rdd in checkpointed)
    ):
        fs, path = filesystem.resolve_path(spark, checkpoint_dir)
        fs.delete(path, True)
