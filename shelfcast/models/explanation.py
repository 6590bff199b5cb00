"""Per-prediction feature contributions, computed from each row's decision paths.

Every tree node stores the mean of its training rows. The change in that mean from parent to child is attributed to
the parent's split feature (Saabas 2014). The base value and the contributions sum exactly to the prediction.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.boosting import DemandModel, model_inputs
from shelfcast.models.ensemble import node_table
from shelfcast.operators.lookup import temp_column_name


def with_feature_contributions(df: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``base_units`` (the mean prediction on the training rows) and a ``<feature>_effect`` column per feature."""
    nodes = node_table(df.sparkSession, model.trees)
    tree = nodes["tree"]
    feature = nodes["feature"]
    threshold = nodes["cut"]
    roots = np.flatnonzero(nodes["id"] == 0)
    left, right = (nodes[side] + roots[tree] for side in ("leftChild", "rightChild"))
    node_values = nodes["prediction"] * np.array(model.trees.treeWeights)[tree]
    num_features = len(model.features)

    @F.arrow_udf("array<double>")
    def compute_contributions(inputs: pa.Array) -> pa.Array:
        feature_values = inputs.flatten().to_numpy().reshape(-1, num_features)
        contributions = np.zeros_like(feature_values)
        for root in roots:
            row = np.arange(len(feature_values))
            node = np.full(len(feature_values), root)
            while (is_split := feature[node] >= 0).any():
                row, node = row[is_split], node[is_split]
                child = np.where(
                    feature_values[row, feature[node]] <= threshold[node],
                    left[node],
                    right[node],
                )
                contributions[row, feature[node]] += (
                    node_values[child] - node_values[node]
                )
                node = child
        return pa.FixedSizeListArray.from_arrays(
            contributions.ravel(), num_features
        ).cast(pa.list_(pa.float64()))

    temp_col = temp_column_name()
    columns = {
        f"{name}_effect": F.col(temp_col)[index]
        for index, name in enumerate(model.features)
    }
    explained_df = df.withColumn(
        temp_col, compute_contributions(model_inputs(model.features))
    )
    return explained_df.withColumns(
        {"base_units": F.lit(float(node_values[roots].sum())), **columns}
    ).drop(temp_col)
