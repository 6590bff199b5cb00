"""Tests for error metrics and data quality checks against hand-computed results."""

import pytest

from shelfcast.config import ForecastConfig
from shelfcast.operators import accuracy, quality
from shelfcast.schema import ACTUAL, RECORD_KEY, PREDICTION
from shelfcast.sources.tables import create_small_table
from tests.support import day, make_facts_df, forecast, make_pairs_df, make_record, rows


@pytest.fixture
def lists(spark):
    stores_df = create_small_table(spark, [("S001",), ("S002",)], "store_id string")
    return stores_df, create_small_table(spark, [("P0001",)], "product_id string")


@pytest.fixture
def full_panel(spark):
    return make_facts_df(
        spark,
        [
            make_record(day_number, 100, store)
            for day_number in (1, 2)
            for store in ("S001", "S002")
        ],
    )


def get_failed_checks(checks_df):
    return {
        check.check_name: check.observed
        for check in checks_df.collect()
        if not check.passed
    }


def test_overall_metrics(spark):
    metrics = accuracy.overall_metrics(
        make_pairs_df(spark, [(0, 5.0), (20, 30.0), (5, 5.0), (40, 30.0)])
    ).first()
    assert metrics.asDict() == {
        "rmse": 7.5,
        "mae": 6.25,
        "mape_all": 25.0,
        "mape_filtered_gt10": 37.5,
        "mape_epsilon": pytest.approx(125 * 2**52),
        "test_samples": 4,
        "zero_sale_samples": 1,
        "low_sale_samples": 2,
    }


@pytest.mark.parametrize(("actual", "expected"), [(20, 0.0), (10, None)])
def test_filtered_mape_distinguishes_zero_error_from_no_eligible_rows(
    spark, actual, expected
):
    assert (
        accuracy.overall_metrics(make_pairs_df(spark, [(actual, 20.0)]))
        .first()
        .mape_filtered_gt10
        == expected
    )


def test_joins_prediction_to_max_next_day_actual(spark):
    actuals_df = make_facts_df(
        spark,
        [
            make_record(1, 999),
            make_record(2, 7),
            make_record(2, 12),
            make_record(3, 1, None),
        ],
    )
    predictions_df = forecast(
        spark, [(day(1), "S001", "P0001", 10.0), (day(2), None, "P0001", 1.0)]
    )
    joined_df = accuracy.with_next_day_actuals(predictions_df, actuals_df)
    assert rows(joined_df, "date", ACTUAL, "abs_error") == [
        (day(1), 12, 2.0),
        (day(2), None, None),
    ]


def test_complete_panel_passes_integrity_checks(full_panel, lists):
    assert get_failed_checks(quality.run_integrity_checks(full_panel, *lists)) == {}


def test_reports_all_failed_integrity_checks(spark, lists):
    facts_df = make_facts_df(
        spark, [make_record(1, 5), make_record(1, 6), make_record(1, 7, None)]
    )
    expected = {
        "duplicate_keys": 1,
        "row_count": 3,
        "missing_stores": 1,
        "unexpected_stores": 1,
    }
    assert get_failed_checks(quality.run_integrity_checks(facts_df, *lists)) == expected


@pytest.mark.parametrize(
    ("last_row", "expected"),
    [
        ((day(2), "S002", "P0001", 120.0), {}),
        ((day(2), "S002", "P0001", 500.0), {"max_prediction": 500}),
        (
            (day(2), "S002", "P0001", -1.0),
            {"negative_predictions": 1, "min_prediction": -1},
        ),
        (
            (day(2), "S002", "P0001", None),
            {"null_predictions": 1, "prediction_stddev": None},
        ),
        (
            (day(5), "s002", "P0001", 120.0),
            {"store_mismatches": 2, "last_date_offset": 3},
        ),
    ],
)
def test_forecast_checks(spark, full_panel, lists, last_row, expected):
    forecast_df = forecast(spark, [(day(1), "S001", "P0001", 110.0), last_row])
    assert (
        get_failed_checks(
            quality.run_forecast_checks(
                forecast_df, full_panel, *lists, ForecastConfig(day(1), day(2))
            )
        )
        == expected
    )


@pytest.mark.parametrize("column", [*RECORD_KEY, PREDICTION])
def test_forecast_checks_raise_on_missing_required_column(
    spark, full_panel, lists, column
):
    with pytest.raises(ValueError, match=rf"lacks the columns \['{column}'\]"):
        quality.run_forecast_checks(
            forecast(spark, []).drop(column), full_panel, *lists
        )


def test_constant_predictions_have_zero_spread(spark):
    constant_df = make_pairs_df(
        spark, [(actual, 0.1) for actual in (0, 10, 20)]
    ).selectExpr("*", "'S001' AS store_id")
    assert rows(accuracy.prediction_spread(constant_df)) == [
        ("S001", 3, 10.0, 0.0, None, 0.0)
    ]


def test_horizon_is_measured_in_weeks_from_forecast_start(spark):
    predictions_df = forecast(
        spark,
        [(day(day_number), "S001", "P0001", 10.0) for day_number in (2, 3, 9, 10)],
    )
    actuals_df = make_facts_df(
        spark,
        [
            make_record(3, 500),
            make_record(4, 7),
            make_record(10, 13),
            make_record(11, 14),
        ],
    )
    errors_df = accuracy.errors_by_horizon(
        accuracy.next_day_pairs(predictions_df, actuals_df), day(3)
    )
    assert rows(errors_df) == [(1, 2, 3.0, 3.0, 0.0), (2, 1, 4.0, 4.0, -4.0)]
