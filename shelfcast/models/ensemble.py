"""Conversion of trained trees to a standard, persistable Spark ML model, and batch scoring with that model."""

import json
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models import scoring
from shelfcast.models.growing import Node
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import scratch_folder, scratch_scope
from shelfcast.sources.tables import create_small_table

# Serialize the module with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(scoring)

_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@scratch_scope()
def as_spark_model(
    spark: SparkSession,
    roots: Sequence[Node],
    edges: Sequence[np.ndarray],
    booster: GBTRegressor,
) -> GBTRegressionModel:
    """Build a model by writing the trees and booster parameters in Spark ML's persistence format and loading them."""

    def build_metadata(class_name: str, params: dict, **extra: int) -> str:
        base = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            {
                **base,
                "uid": booster.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra,
            }
        )

    folder = scratch_folder(spark)
    params = {key.name: value for key, value in booster.extractParamMap().items()}
    model_metadata = build_metadata(
        "GBTRegressionModel", params, numFeatures=len(edges), numTrees=len(roots)
    )
    filesystem.write_text(spark, f"{folder}/metadata/part-00000", model_metadata)
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": booster.getMaxDepth()}
    )
    trees = [
        (index, tree_metadata, booster.getStepSize() if index else 1.0)
        for index in range(len(roots))
    ]
    # Spark ML fits every tree after the first to the negative squared error gradient, which is twice the residual.
    nodes = [
        (index, node)
        for index, root in enumerate(roots)
        for node in _iter_node_records(root, edges, 2 if index else 1)
    ]
    tables = {
        "treesMetadata": (trees, "treeID int, metadata string, weights double"),
        "data": (nodes, _NODE_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        create_small_table(spark, rows, schema).coalesce(1).write.parquet(
            f"{folder}/{name}"
        )
    return GBTRegressionModel.load(folder)


@scratch_scope()
def node_table(spark: SparkSession, trees: GBTRegressionModel) -> dict[str, np.ndarray]:
    """Return all nodes, sorted by tree and node ID. Spark ML only exposes internal node values in the saved model."""
    folder = scratch_folder(spark)
    trees.save(folder)
    nodes_df = spark.read.parquet(f"{folder}/data").select(
        F.col("treeID").alias("tree"), "nodeData.*"
    )
    split = {
        "feature": F.col("split.featureIndex"),
        "cut": F.get("split.leftCategoriesOrThreshold", 0),
    }
    table = (
        nodes_df.withColumns(split)
        .select("tree", "id", "prediction", "leftChild", "rightChild", *split)
        .toArrow()
    )
    table = table.sort_by([("tree", "ascending"), ("id", "ascending")])
    return {name: table[name].to_numpy() for name in table.column_names}


def batch_prediction(feature_cols: Sequence[Column], forest: scoring.Forest) -> Column:
    """Return the prediction column, matching Spark ML up to floating-point rounding. Features must be non-null."""
    tree_values = scoring.tree_values

    @F.arrow_udf("double")
    def predict_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            sum(tree_values(forest, [column.to_numpy() for column in columns]))
        )

    return predict_batch(*feature_cols)


def errors_after_each_tree(
    df: DataFrame, forest: scoring.Forest
) -> tuple[int, list[float | None]]:
    """Return the row count and the MSE after each boosting iteration. ``df`` holds the features, then the label."""
    tree_values = scoring.tree_values
    num_trees = len(forest[1])

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count, sse = 0, np.zeros(num_trees)
        for batch in batches:
            *columns, labels = (column.to_numpy() for column in batch.columns)
            predictions = np.zeros(len(batch))
            count = count + len(batch)
            for index, values in enumerate(tree_values(forest, columns)):
                predictions += values
                sse[index] += np.square(labels - predictions).sum()
        yield pa.record_batch(
            {
                "tree": np.arange(num_trees),
                "n": np.full(num_trees, count),
                "squares": sse,
            }
        )

    totals = df.mapInArrow(
        sum_squared_errors, "tree long, n long, squares double"
    ).filter("n > 0")
    totals = sorted(totals.groupBy("tree").sum("n", "squares").collect())
    return (
        (totals[0][1], [sse / count for _, count, sse in totals])
        if totals
        else (0, [None] * num_trees)
    )


def _iter_node_records(
    root: Node, edges: Sequence[np.ndarray], scale: int
) -> Iterator[tuple]:
    """Yield a Spark ML record per node. Impurity is left as NaN because neither predictions nor importances use it."""
    node_ids = {node: node_id for node_id, node in enumerate(root.walk())}
    for node, node_id in node_ids.items():
        prediction = node.mean * scale
        common_fields = (
            node_id,
            prediction,
            np.nan,
            [float(node.rows), prediction * node.rows, np.nan],
            node.rows,
        )
        if node.children:
            split = node.feature, [float(edges[node.feature][node.cut])], -1
            yield *common_fields, node.gain * scale**2, *(
                node_ids[child] for child in node.children
            ), split
        else:
            yield *common_fields, -1.0, -1, -1, (-1, [], -1)
