"""Batch scoring of large models matches Spark ML's row-by-row predictions."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import BoosterSettings
from shelfcast.models import boosting
from shelfcast.models.boosting import fit_model
from shelfcast.sources.tables import read_table

FEATURES = ("price", "stock", "weekday", "unused")


@pytest.fixture(scope="module")
def sales(spark):
    columns = {
        "price": F.rand(10),
        "stock": F.when(F.rand(20) < 0.9, F.rand(30)),
        "weekday": F.col("id") % 7,
    }
    units = F.expr("100 * price * coalesce(stock, 2) + 9 * weekday")
    return (
        spark.range(0, 30_003, 1, 2)
        .withColumns(columns)
        .withColumns({"unused": F.lit(1), "units": units})
    )


def test_large_model_predictions_match_spark_ml_without_calling_transform(
    sales, monkeypatch
):
    model = fit_model(
        sales, FEATURES, BoosterSettings(trees=4, max_depth=12, tasks=2), "units"
    )
    first_threshold = float(
        model.trees.trees[0].toDebugString.split("feature 0 <= ")[1].split(")")[0]
    )
    prices = F.lit([first_threshold, float("nan"), float("inf"), float("-inf")])
    edge_case_df = sales.withColumn(
        "price", F.coalesce(F.get(prices, (F.col("id") % 50).cast("int")), "price")
    )
    expected = (
        model.trees.transform(boosting._build_examples(edge_case_df, FEATURES, "units"))
        .select("_prediction")
        .toArrow()[0]
    )
    monkeypatch.setattr(type(model.trees), "transform", None)
    scored_df = model.predict(edge_case_df, "guess")
    assert scored_df.columns == [*edge_case_df.columns, "guess"]
    np.testing.assert_allclose(scored_df.toArrow()["guess"], expected, rtol=1e-12)
    assert model.predict(edge_case_df.filter("id < 0")).collect() == []
