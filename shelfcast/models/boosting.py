"""The gradient-boosted demand model: fitting, scoring, inspecting, saving and loading."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil, frexp, isfinite, sqrt
from typing import Self

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.concurrency import MAX_CONCURRENT_JOBS
from shelfcast.config import BoosterSettings
from shelfcast.models import histograms, scoring
from shelfcast.models.ensemble import (
    as_spark_model,
    batch_prediction,
    errors_after_each_tree,
    node_table,
)
from shelfcast.models.growing import bin_edges, boost
from shelfcast.operators.cleaning import drop_null_rows, require_columns
from shelfcast.schema import ACTUAL, RECORD_KEY, PREDICTION, TARGET
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import pin_partitions
from shelfcast.sources.tables import create_small_table, write_parquet

# Spark ML trees do not accept nulls. A sentinel below every real value lets a split isolate missing values.
MISSING = -1e12

_MIN_ROWS_PER_TASK = 100_000
_MAX_ROWS_PER_TASK = 2_500_000
_MAX_ROWS_PER_SORT = 1_000_000
_MAX_ROWS_AT_ONCE = 40_000_000
_ROWS_FOR_EDGES = 10_000
_MAX_NODES_ROW_BY_ROW = 10_000
_SAVED_TREE_ENTRIES = "{data,metadata,treesMetadata}"

_VECTOR = "_features"
_LABEL = "_label"
_PLACE = "_place"
_WEATHER_COLUMNS = ("weather_condition", "weather_idx")


@dataclass(frozen=True)
class DemandModel:
    """Gradient-boosted trees with the feature order and training-time weather codes needed for scoring."""

    trees: GBTRegressionModel
    features: tuple[str, ...]
    weather: DataFrame

    @cached_property
    def scores_in_batches(self) -> bool:
        """Whether the ensemble is too large for Spark ML scoring, which rereads the trees from memory for every row."""
        return self.trees.totalNumNodes > _MAX_NODES_ROW_BY_ROW

    @cached_property
    def _forest(self) -> scoring.Forest:
        nodes = node_table(self.weather.sparkSession, self.trees)
        return scoring.build_forest(nodes, self.trees.treeWeights, len(self.features))

    def predict(self, rows: DataFrame, output: str = PREDICTION) -> DataFrame:
        """Add a prediction to every row, including rows with null features."""
        require_columns(rows, self.features, "The table to score")
        if self.scores_in_batches:
            return rows.withColumn(
                output, batch_prediction(_input_values(self.features), self._forest)
            )
        input_df = rows.withColumn(_VECTOR, _feature_vector(self.features))
        return (
            self.trees.transform(input_df)
            .withColumnRenamed(self.trees.getPredictionCol(), output)
            .drop(_VECTOR)
        )

    def pairs(self, rows: DataFrame, target: str = TARGET) -> DataFrame:
        """Add the prediction and actual columns that the accuracy reports expect."""
        return self.predict(rows).withColumn(ACTUAL, F.col(target))

    def error_curve(self, rows: DataFrame, target: str = TARGET) -> DataFrame:
        """Compute the RMSE after each boosting iteration (``tree_count``) in a single pass."""
        count, errors = errors_after_each_tree(
            _build_examples(rows, self.features, target).drop(_VECTOR), self._forest
        )
        mse_df = create_small_table(
            rows.sparkSession, enumerate(errors, 1), "tree_count int, mse double"
        )
        return mse_df.select(
            "tree_count",
            F.lit(count).cast("long").alias("test_rows"),
            F.sqrt("mse").alias("rmse"),
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return feature importances (fraction of total variance reduction) in descending order."""
        importances = zip(
            self.features, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        ranked = sorted(importances, key=lambda pair: (-pair[1], pair[0]))
        rows = [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, 1)
        ]
        return create_small_table(
            spark, rows, "feature string, importance double, position int"
        )

    def save(self, folder: str, **tables: DataFrame) -> None:
        """Save the model and any associated tables, overwriting an existing model in ``folder``."""
        spark = self.weather.sparkSession
        filesystem.require_replaceable(spark, f"{folder}/trees", _SAVED_TREE_ENTRIES)
        # The feature list is written last, so an interrupted save cannot leave new trees with stale features.
        filesystem.write_text(spark, f"{folder}/features.json", "")
        self.trees.write().overwrite().save(f"{folder}/trees")
        for name, table in {"weather_codes": self.weather, **tables}.items():
            write_parquet(table, f"{folder}/{name}")
        filesystem.write_text(
            spark, f"{folder}/features.json", json.dumps(self.features)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written to ``folder`` by ``save``."""
        features_json = filesystem.read_text(spark, f"{folder}/features.json")
        if not features_json:
            raise FileNotFoundError(f"There is no saved model in {folder}")
        trees = GBTRegressionModel.load(f"{folder}/trees")
        return cls(
            trees,
            tuple(json.loads(features_json)),
            spark.read.parquet(f"{folder}/weather_codes"),
        )


def fit_model(
    rows: DataFrame,
    features: Sequence[str],
    settings: BoosterSettings,
    target: str = TARGET,
) -> DemandModel:
    """Fit gradient-boosted regression trees with squared error loss on all rows with a non-null target.

    Training is deterministic for the same data and settings, regardless of partitioning or core count.
    The input is scanned several times, so pass a materialized table rather than a DataFrame with a long lineage.
    """
    require_columns(rows, [*features, target], "The training table")
    spark = rows.sparkSession
    labelled_df = drop_null_rows(rows, [target])
    label = F.col(target).cast("double")
    count, sum_squares = labelled_df.agg(F.count("*"), F.sum(label * label)).first()
    if not features or not count:
        raise ValueError(
            f"Cannot fit a model to {count} rows with {len(features)} features"
        )
    if not isfinite(sum_squares):
        raise ValueError(
            f"Cannot fit a model to values of {target} that are not finite"
        )
    row_hash = F.xxhash64(
        *(name for name in RECORD_KEY if name in rows.columns), *features, target
    )
    train_df = labelled_df.select(
        *_input_columns(features), label.alias(_LABEL), row_hash.alias(_PLACE)
    )

    edges = _compute_bin_edges(train_df, count, settings)
    layout = histograms.build_layout(edges)
    # sqrt(count * sum_squares) bounds any sum of labels, so sums of multiples of this power of two are exact in a
    # double, with bits to spare.
    unit = 2.0 ** (frexp(sqrt(count) * sqrt(sum_squares))[1] - 51)
    pack = partial(histograms.pack, edges, layout, unit, settings.row_share < 1)
    packed_df = train_df.mapInArrow(pack, histograms.PACKED_SCHEMA).repartition(
        _task_count(spark, count, settings)
    )
    packed_df = pin_partitions(packed_df)
    num_tasks = _core_aligned_task_count(spark, count)
    # Each tree level blocks on its last task, so a few tasks beyond a full wave would double the runtime.
    if packed_df.rdd.getNumPartitions() > num_tasks:
        packed_df = packed_df.repartition(num_tasks)
    roots = boost(packed_df, layout, unit, settings)
    return DemandModel(
        as_spark_model(spark, roots, edges, _build_regressor(settings)),
        tuple(features),
        _weather_codes(rows),
    )


def max_concurrent_fits(rows: int) -> int:
    """Return how many fits of this row count to run concurrently. Large fits would only contend for memory and disk."""
    return max(1, min(MAX_CONCURRENT_JOBS, _MAX_ROWS_AT_ONCE // max(rows, 1)))


def model_inputs(features: Sequence[str]) -> Column:
    """Return the features as an array of doubles, with nulls and NaNs replaced by ``MISSING``."""
    return F.array(*_input_values(features))


def _input_values(features: Sequence[str]) -> list[Column]:
    return [
        F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(MISSING)), F.lit(MISSING))
        for name in features
    ]


def _input_columns(features: Sequence[str]) -> list[Column]:
    return [
        value.alias(f"_{index}") for index, value in enumerate(_input_values(features))
    ]


def _task_count(spark: SparkSession, rows: int, settings: BoosterSettings) -> int:
    """Return at least the configured task count, scaling up to full waves of bounded-size tasks for large inputs."""
    return max(
        settings.tasks,
        min(_core_aligned_task_count(spark, rows), rows // _MIN_ROWS_PER_TASK),
    )


def _core_aligned_task_count(spark: SparkSession, rows: int) -> int:
    """Return the smallest multiple of the core count that keeps tasks within ``_MAX_ROWS_PER_TASK``."""
    num_cores = spark.sparkContext.defaultParallelism
    return ceil(rows / _MAX_ROWS_PER_TASK / num_cores) * num_cores


def _compute_bin_edges(
    df: DataFrame, count: int, settings: BoosterSettings
) -> list[np.ndarray]:
    """Compute each feature's bin edges from the same sample Spark ML would draw, so the splits match."""
    spark = df.sparkSession
    cols = df.columns[:-2]
    num_bins = min(settings.max_bins, count)
    fraction = min(1.0, max(num_bins**2, _ROWS_FOR_EDGES) / count)
    if fraction < 1:
        # Sampling is positional, so partition and sort by row hash to make it independent of the input layout.
        num_partitions = max(settings.tasks, ceil(count / _MAX_ROWS_PER_SORT))
        hashes = (
            df.select(_PLACE)
            .repartition(num_partitions, _PLACE)
            .sortWithinPartitions(_PLACE)
            ._jdf
        )
        seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            settings.seed
        ).nextInt()
        sample = spark._jsparkSession.createDataFrame(
            hashes.javaRDD().sample(False, fraction, seed), hashes.schema()
        )
        sample = F.broadcast(spark.createDataFrame(DataFrame(sample, spark).toArrow()))
        matched_df = (
            df.join(sample, _PLACE, "left_semi")
            .groupBy(_PLACE)
            .agg(*(F.min(c).alias(c) for c in cols))
        )
        df = matched_df.join(sample, _PLACE)
    return [
        bin_edges(column.to_numpy(), fraction * count, num_bins)
        for column in df.select(*cols).toArrow().columns
    ]


def _build_regressor(settings: BoosterSettings) -> GBTRegressor:
    return GBTRegressor(
        featuresCol=_VECTOR,
        labelCol=_LABEL,
        predictionCol="_prediction",
        lossType="squared",
        maxIter=settings.trees,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=(
            str(float(settings.feature_share)) if settings.feature_share < 1 else "all"
        ),
        maxBins=settings.max_bins,
        seed=settings.seed,
    )


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(model_inputs(features))


def _build_examples(rows: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Select the feature vector, individual feature columns and label, in that order, from the labelled rows."""
    labelled_df = drop_null_rows(rows, [target])
    label = F.col(target).cast("double")
    return labelled_df.select(
        _feature_vector(features).alias(_VECTOR),
        *_input_columns(features),
        label.alias(_LABEL),
    )


def _weather_codes(rows: DataFrame) -> DataFrame:
    if set(_WEATHER_COLUMNS) <= set(rows.columns):
        return rows.select(*_WEATHER_COLUMNS).distinct()
    return create_small_table(
        rows.sparkSession, [], "weather_condition string, weather_idx int"
    )
