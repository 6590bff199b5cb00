"""Gradient-boosted classifiers trained with Spark ML and evaluated as column expressions.

As an expression, a model can score array elements in place, without a shuffle or a Python UDF.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.scratch import pin_partitions

_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<cut>\S+)\)|Predict: (?P<value>\S+)"
)
_PROBABILITY_STEPS = 100


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters. Training uses at most ``max_examples`` labelled rows, sampled by hash."""

    trees: int = 12
    depth: int = 4
    learning_rate: float = 0.3
    max_examples: int = 30_000
    seed: int = 42


@dataclass(frozen=True)
class Node:
    """A tree node. Rows with ``feature`` at most ``cut`` go ``left``. A leaf has a ``value`` and points to itself."""

    feature: int
    cut: float
    left: int
    right: int
    value: float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble stored as a flat list of nodes. An empty ensemble predicts probability 0 for every row."""

    nodes: tuple[Node, ...] = ()
    roots: tuple[int, ...] = ()
    depth: int = 0

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability. ``features`` is read repeatedly, so pass a column or bound value."""
        if not self.roots:
            return F.lit(0.0)
        feature, threshold, left, right, value = (
            F.expr(
                f"array({', '.join(f'{getattr(node, name)!r}{suffix}' for node in self.nodes)})"
            )
            for name, suffix in {
                "feature": "",
                "cut": "D",
                "left": "",
                "right": "",
                "value": "D",
            }.items()
        )

        def select_child(node: Column, _: Column) -> Column:
            return F.when(
                features[feature[node]] <= threshold[node], left[node]
            ).otherwise(right[node])

        levels = F.sequence(F.lit(1), F.lit(self.depth))
        leaves = F.transform(
            F.lit(list(self.roots)),
            lambda root: F.aggregate(levels, root, select_child),
        )
        return 1 / (
            1
            + F.exp(
                -2
                * F.aggregate(
                    leaves, F.lit(0.0), lambda margin, leaf: margin + value[leaf]
                )
            )
        )


def fit_trees(
    train_df: DataFrame, settings: TreeSettings, drawn_by: str = "features"
) -> BoostedTrees:
    """Train on ``features`` (an array of doubles) and a boolean ``label``. The result is independent of row order.

    ``drawn_by`` is the sampling key: rows with the same value are included or excluded together. If many rows
    have identical features, pass a column that distinguishes them.
    """
    sample_df = train_df.orderBy(
        F.xxhash64(F.lit(settings.seed), drawn_by), "label"
    ).limit(settings.max_examples)
    sample_df = sample_df.select("features", F.col("label").cast("double"))
    sample_df = pin_partitions(
        sample_df.withColumn("features", array_to_vector("features"))
    )
    if sample_df.isEmpty():
        return BoostedTrees()
    params = {
        "maxIter": settings.trees,
        "maxDepth": settings.depth,
        "stepSize": settings.learning_rate,
    }
    return read_ensemble(GBTClassifier(**params, seed=settings.seed).fit(sample_df))


def read_ensemble(model: GBTClassificationModel) -> BoostedTrees:
    """Parse the trees of a Spark ML model from their debug strings. Only continuous features are supported."""
    nodes: list[Node | None] = []

    def parse_node(matches: Iterator[re.Match], weight: float) -> int:
        index, node_match = len(nodes), next(matches)
        nodes.append(None)
        if node_match["value"]:
            nodes[index] = Node(
                0, 0.0, index, index, weight * float(node_match["value"])
            )
        else:
            children = parse_node(matches, weight), parse_node(matches, weight)
            nodes[index] = Node(
                int(node_match["feature"]), float(node_match["cut"]), *children, 0.0
            )
        return index

    weighted_trees = zip(model.trees, model.treeWeights, strict=True)
    roots = tuple(
        parse_node(_NODE.finditer(tree.toDebugString), weight)
        for tree, weight in weighted_trees
    )
    return BoostedTrees(tuple(nodes), roots, max(model.getMaxDepth(), 1))


def calibrate_thresholds(scored_df: DataFrame, miss_cost: float) -> dict[str, float]:
    """Return the ``probability`` threshold per ``kind`` that minimises misclassification cost against ``label``.

    Pass held-out rows with a low-cardinality ``kind``. ``miss_cost`` is the cost of a false negative relative to a
    false positive. Ties resolve to the median threshold. A kind that lacks either class defaults to 0.5.
    """
    bucket = F.least(
        F.floor(F.col("probability") * _PROBABILITY_STEPS),
        F.lit(_PROBABILITY_STEPS - 1),
    )
    counts = {
        tuple(key): count
        for *key, count in scored_df.groupBy("kind", "label", bucket).count().collect()
    }
    thresholds = {}
    for kind in {key[0] for key in counts}:
        positives, negatives = (
            [counts.get((kind, label, i), 0) for i in range(_PROBABILITY_STEPS)]
            for label in (True, False)
        )
        cost_deltas = (
            miss_cost * num_pos - num_neg
            for num_pos, num_neg in zip(positives, negatives, strict=True)
        )
        costs = list(accumulate(cost_deltas))
        best = [i + 1 for i, cost in enumerate(costs) if cost == min(costs)]
        thresholds[kind] = (
            best[len(best) // 2] / _PROBABILITY_STEPS
            if any(positives) and any(negatives)
            else 0.5
        )
    return thresholds
