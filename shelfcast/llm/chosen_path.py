"""Candidate generation for the chosen-path set similarity join (Christiani, Pagh and Sivertsen 2018).

All sets start at the root of each tree. A node samples ``1 / threshold`` MinHash tokens on average, and assigns
each of its sets to one child per sampled token, keyed by the set's value for that token. Two sets at the threshold
therefore share one node per level in expectation, while less similar sets quickly diverge. Small nodes are
compared exhaustively, and independent trees raise the collision probability to the target recall.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    extend_hash,
    flat_bytes,
    mix64,
    concat_ranges,
    iter_complete_groups,
)
from shelfcast.llm.shingles import label_components
from shelfcast.operators.lookup import join_lookup
from shelfcast.sources.scratch import (
    materialize,
    materialize_summary,
    stores_only_result,
)

_SKETCH_MISS = 1e-6
_SETS_PER_STEP = 1024

# Nodes with about 500 sets or more are hot keys. Hot-node tables are broadcast, so they are capped at 12 MB.
_SETS_PER_DRAW = 64
_DRAWS_OF_HOT_NODE = 8
_MAX_HOT_NODES = 500_000


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Each shingle has ``shingle_words`` words. ``recall`` is the probability of finding a worst-case pair: one exactly
    at the threshold, in a cluster that must be split for all ``rounds`` of ``levels_per_round`` levels. Other pairs
    have higher recall. Nodes with at most ``leaf_sets`` sets are compared exhaustively. A task verifies links on about
    ``block_bytes`` of text, or twice that, at a time.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.999
    tokens: int = 128
    levels_per_round: int = 4
    rounds: int = 3
    leaf_sets: int = 200
    block_bytes: int = 3_000_000
    seed: int = 42

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.recall < 1 - _SKETCH_MISS):
            raise ValueError(
                "min_percent must be from 1 to 100, and recall between 0 and 0.999999"
            )

    @property
    def min_agreement(self) -> int:
        """The number of matching signature tokens required for a full comparison (false negative rate: 1e-6)."""
        return int(np.searchsorted(np.cumsum(self._agreement_chances()), _SKETCH_MISS))

    @property
    def trees(self) -> int:
        """The minimum number of trees needed to reach the target recall."""
        min_branches, extra_branch_prob = divmod(100 / self.min_percent, 1)
        agreement = np.arange(self.tokens + 1)
        collision_prob = (agreement >= self.min_agreement).astype(float)
        for _ in range(self.rounds * self.levels_per_round):
            miss_prob = 1 - collision_prob * agreement / self.tokens
            collision_prob = 1 - miss_prob**min_branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        agreement_probs = self._agreement_chances()
        return next(
            n_trees
            for n_trees in count(1)
            if agreement_probs @ (1 - collision_prob) ** n_trees <= 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        threshold = self.min_percent / 100
        n_tokens = self.tokens
        return np.array(
            [
                comb(n_tokens, n) * threshold**n * (1 - threshold) ** (n_tokens - n)
                for n in range(n_tokens + 1)
            ]
        )


@stores_only_result
def candidate_groups(sets: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return ``group`` and ``vertex`` rows such that similar sets share a group. Most sets belong to no group.

    ``sets`` is a materialized table of ``vertex`` and ``signature``. A node that stays large, because it retained most
    of its parent's sets or no rounds remain, becomes a group as is: its sets are too similar to be worth splitting.
    """
    roots = [
        F.struct(F.xxhash64(F.lit(settings.seed), F.lit(tree)), F.lit(1 << 62))
        for tree in range(settings.trees)
    ]
    frontier = sets.select("vertex", "signature", F.array(*roots).alias("nodes"))
    leaves = []
    for rounds_left in reversed(range(settings.rounds)):
        assignments = _expand_tree_level(frontier, settings)
        should_split = F.lit(rounds_left > 0) & F.col("size").between(
            settings.leaf_sets + 1, F.col("parent_size") / 2
        )
        leaves.append(assignments.filter(~should_split))
        if assignments.filter(should_split).isEmpty():
            break
        nodes = (
            assignments.filter(should_split)
            .groupBy("vertex")
            .agg(F.collect_list(F.struct("node", "size")).alias("nodes"))
        )
        frontier = join_lookup(
            sets.select("vertex", "signature"), materialize_summary(nodes), ["vertex"]
        )

    assignments = reduce(DataFrame.union, leaves)
    is_small = F.col("size") <= settings.leaf_sets
    similar = _compare_leaves(assignments.filter(is_small), sets, settings)
    return _merge_groups(
        materialize_summary(
            similar.union(
                assignments.filter(~is_small).select("pivot", "vertex")
            ).distinct()
        )
    )


def _expand_tree_level(frontier: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Expand one round and return a row per ``vertex`` and shared ``node``, with the node's min vertex as ``pivot``.

    A single shuffle co-locates each node's sets. Hot nodes are salted to avoid skew and aggregated separately.
    """
    aggs = {"size": F.count("*"), "pivot": F.min("vertex")}
    paths = _extend_paths(frontier, settings).join(
        F.broadcast(_find_hot_nodes(frontier, settings)), "node", "left"
    )
    paths = paths.withColumn("salt", F.when(F.col("is_hot"), F.col("vertex"))).drop(
        "is_hot"
    )
    node_window = Window.partitionBy("node", "salt")
    is_hot = F.col("salt").isNotNull()
    with_stats = paths.withColumns(
        {name: agg.over(node_window) for name, agg in aggs.items()}
    )
    assignments = materialize(with_stats.filter(is_hot | (F.col("size") > 1)))

    salted = assignments.filter(is_hot).drop(*aggs)
    hot_stats = salted.groupBy("node").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    return assignments.filter(~is_hot).unionByName(
        salted.join(F.broadcast(materialize_summary(hot_stats)), "node")
    )


def _find_hot_nodes(frontier: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Find up to ``_MAX_HOT_NODES`` of the largest nodes by sampling. Affects only task balance, not results."""
    sampled = _extend_paths(
        frontier.filter(F.pmod(F.xxhash64("vertex"), _SETS_PER_DRAW) == 0), settings
    )
    hot_nodes = (
        sampled.groupBy("node").count().filter(F.col("count") >= _DRAWS_OF_HOT_NODE)
    )
    return materialize(
        hot_nodes.orderBy(F.desc("count"))
        .limit(_MAX_HOT_NODES)
        .select("node", F.lit(True).alias("is_hot"))
    )


def _extend_paths(frontier: DataFrame, settings: SimilaritySettings) -> DataFrame:
    return frontier.mapInArrow(
        partial(_emit_child_nodes, settings),
        "node bigint, vertex bigint, parent_size bigint",
    )


def _emit_child_nodes(
    settings: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes each set reaches after one round.

    A node's id is the hash of its path and seeds its token sampling, so the sample is the same in every task.
    """
    for batch in batches:
        for start in range(0, len(batch), _SETS_PER_STEP):
            sets = batch.slice(start, _SETS_PER_STEP)
            signatures = _decode_signatures(sets["signature"])
            nodes, sizes = (
                field.to_numpy() for field in sets["nodes"].flatten().flatten()
            )
            row_idx = np.repeat(np.arange(len(sets)), sets["nodes"].value_lengths())
            nodes, parent_idx = nodes.view(np.uint64), np.arange(len(nodes))
            for _ in range(settings.levels_per_round):
                n_branches = (
                    100 / settings.min_percent + (nodes >> 32) / 2.0**32
                ).astype(np.int64)
                draws = concat_ranges(np.ones_like(n_branches), n_branches).view(
                    np.uint64
                )
                draws = mix64(extend_hash(np.repeat(nodes, n_branches), draws))
                parent_idx = np.repeat(parent_idx, n_branches)
                nodes = mix64(
                    extend_hash(
                        draws,
                        signatures[
                            row_idx[parent_idx], (draws >> 32) * settings.tokens >> 32
                        ],
                    )
                )
            vertices = sets["vertex"].take(row_idx[parent_idx])
            yield pa.record_batch(
                {
                    "node": nodes.view(np.int64),
                    "vertex": vertices,
                    "parent_size": sizes[parent_idx],
                }
            )


def _compare_leaves(
    assignments: DataFrame, sets: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Deduplicate small nodes by membership, then split each into connected components by signature similarity."""
    unique_leaves = (
        assignments.groupBy("node")
        .agg(F.sort_array(F.collect_list("vertex")).alias("all"))
        .select("all")
        .distinct()
    )
    members = unique_leaves.select(
        F.col("all")[0], F.xxhash64("all"), F.explode("all")
    ).toDF("least", "leaf", "vertex")
    with_signatures = join_lookup(
        sets.select("vertex", "signature"), materialize_summary(members), ["vertex"]
    )
    by_leaf = with_signatures.repartition("leaf").sortWithinPartitions(
        "least", "leaf", "vertex"
    )
    return by_leaf.mapInArrow(
        partial(_split_leaves, settings.min_agreement), "pivot bigint, vertex bigint"
    )


def _split_leaves(
    min_agreement: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, leaf_offsets in iter_complete_groups(batches, ["least", "leaf"]):
        signatures = _decode_signatures(rows["signature"])
        pivot_idx = np.empty(len(rows), np.int64)
        for start, stop in pairwise(leaf_offsets):
            agreement = (signatures[start:stop, None] == signatures[start:stop]).sum(
                axis=2, dtype=np.uint16
            )
            pivot_idx[start:stop] = start + label_components(agreement >= min_agreement)
        vertices = rows["vertex"].to_numpy()
        has_match = np.bincount(pivot_idx)[pivot_idx] > 1
        yield pa.record_batch(
            {"pivot": vertices[pivot_idx[has_match]], "vertex": vertices[has_match]}
        )


def _merge_groups(members: DataFrame) -> DataFrame:
    """Merge each group into the lowest-numbered group that contains its pivot.

    Different trees can find the same cluster under different pivots, so merging avoids reading it repeatedly.
    """
    pivot_groups = materialize_summary(
        members.groupBy("vertex").agg(F.min("pivot")).toDF("pivot", "group")
    )
    merged = join_lookup(members, pivot_groups, ["pivot"], spread="vertex")
    return materialize_summary(merged.select("group", "vertex").distinct())


def _decode_signatures(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(flat_bytes(column)[0], np.uint16).reshape(len(column), -1)
