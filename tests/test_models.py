"""Models are evaluated on held-out days against a constant baseline, and their output rows are checked against SQL."""

import json
import threading
from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from shelfcast.queries.features import (
    BUILD_FEATURE_TABLE_SQL,
    FORECAST_TRAINING_ROWS_SQL,
    LAST_KNOWN_STATE_SQL,
    WEEKLY_FEATURES_SQL,
)
from shelfcast.queries.feed import stream_next_day_scores
from shelfcast.queries.shared_sql import DAILY_CTE
from shelfcast.schema import RECORD_KEY, PREDICTION, TARGET
from shelfcast.sources.tables import read_csv, read_table
from tests.support import SMALL_BOOSTER, SMALL_CONFIG, assert_same_rows, rows, run_sql

SUBSAMPLED_TRAINING_CONFIG = replace(
    SMALL_CONFIG.training,
    booster=replace(SMALL_BOOSTER, row_share=0.9, feature_share=0.8),
)

TEST_ROWS_SQL = f"""
SELECT date, store_id, product_id, {TARGET} FROM ({BUILD_FEATURE_TABLE_SQL})
WHERE date BETWEEN DATE '2023-10-01' AND DATE '2024-01-01'"""


def rmse(actual, predicted):
    return float(np.sqrt(np.mean((np.asarray(actual) - np.asarray(predicted)) ** 2)))


def assert_beats_mean_baseline(scored, target_col=TARGET, prediction_col=PREDICTION):
    """Assert that RMSE is below 60% of the mean baseline's RMSE, which equals the target's standard deviation."""
    assert rmse(scored[target_col], scored[prediction_col]) < 0.6 * np.std(
        np.asarray(scored[target_col])
    )


def assert_scores_test_rows(scored, data_dir):
    assert_same_rows(
        scored.select([*RECORD_KEY, TARGET]), run_sql(TEST_ROWS_SQL, data_dir)
    )
    assert_beats_mean_baseline(scored)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("training")


@pytest.fixture(scope="module")
def history(spark, seasonal_dir):
    return read_table(spark, seasonal_dir, "daily_facts")


def test_stream_scoring_handles_unseen_weather_and_null_features(spark, seasonal_dir):
    scored = stream_next_day_scores(spark, seasonal_dir).toArrow()
    assert rows(scored, "store_id", "report_id") == [("S001", 5), ("S002", 9)]
    assert np.isfinite(scored[PREDICTION]).all()
