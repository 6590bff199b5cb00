"""Tests for feature engineering against hand-computed results."""

import logging

import pytest

from shelfcast.operators import series
from shelfcast.operators.encoding import ordinal_codes, with_ordinal_codes
from shelfcast.operators.features import (
    EXPLORATORY,
    STRICT,
    build_features,
    build_forecast_history,
    build_latest_features,
)
from shelfcast.schema import LAG_COLUMNS, ROLLING_MEAN, TARGET
from shelfcast.sources.tables import read_csv, create_small_table
from tests.support import assert_same_rows, day, make_facts_df, make_record, rows


@pytest.fixture
def two_stores(spark):
    sales = {"S001": [10, 40, 70, 10, 100], "S002": [500, 700]}
    records = [
        make_record(day_number, units, store)
        for store in sales
        for day_number, units in enumerate(sales[store], 1)
    ]
    return make_facts_df(spark, records[::-1])


def test_lags_rolling_mean_and_target_are_partitioned_by_series(two_stores):
    assert rows(
        build_features(two_stores),
        "store_id",
        "date",
        *LAG_COLUMNS,
        ROLLING_MEAN,
        TARGET,
    ) == [
        ("S001", day(1), None, None, None, 10.0, 40),
        ("S001", day(2), 10, None, None, 25.0, 70),
        ("S001", day(3), 40, 10, None, 40.0, 10),
        ("S001", day(4), 70, 40, 10, 40.0, 100),
        ("S002", day(1), None, None, None, 500.0, 700),
    ]


def test_keeps_null_target_rows_when_enabled(two_stores):
    null_target_df = build_features(two_stores, keep_null_targets=True).filter(
        f"{TARGET} IS NULL"
    )
    assert rows(null_target_df, "store_id", "date") == [
        ("S001", day(5)),
        ("S002", day(2)),
    ]


def test_strict_features_require_three_lags_and_target(two_stores):
    assert rows(build_features(two_stores, STRICT), "date", ROLLING_MEAN, TARGET) == [
        (day(4), 40.0, 100)
    ]


def test_exploratory_features_keep_duplicates_and_exclude_current_row_from_rolling_mean(
    spark,
):
    facts_df = make_facts_df(
        spark, [make_record(1, 10), make_record(1, 10), make_record(2, 40, price=8.0)]
    )
    assert rows(
        build_features(facts_df, EXPLORATORY),
        "date",
        ROLLING_MEAN,
        "day_of_week",
        "price_gap",
    ) == [
        (day(1), None, 6, 1.0),
        (day(1), 10.0, 6, 1.0),
        (day(2), 10.0, 0, -1.0),
    ]


def test_conflicting_same_day_records_are_ordered_by_value(spark):
    facts_df = make_facts_df(
        spark,
        [
            make_record(1, 9),
            make_record(1, 2),
            make_record(1, 2),
            make_record(None, 50),
            make_record(2, 7),
        ],
    )
    assert rows(build_features(facts_df), "units_sold", TARGET) == [
        (2, 9),
        (9, 7),
        (50, 2),
    ]


@pytest.mark.parametrize(("first_day", "anchor"), [(6, 5), (20, 7)])
def test_anchor_is_last_strict_row_before_forecast_start(spark, first_day, anchor):
    history_df = build_forecast_history(
        make_facts_df(
            spark, [make_record(day_number, day_number) for day_number in range(1, 9)]
        ),
        day(first_day),
    )
    assert rows(history_df.filter("is_anchor"), "date") == [(day(anchor),)]


def test_latest_features_match_last_rows_of_feature_table(two_stores):
    duplicated_df = two_stores.unionByName(two_stores)
    latest_df = build_latest_features(
        duplicated_df, ordinal_codes(duplicated_df, "weather_condition", "weather_idx")
    )
    expected_df = (
        build_features(duplicated_df, keep_null_targets=True)
        .filter(f"{TARGET} IS NULL")
        .drop(TARGET)
    )
    assert_same_rows(latest_df.select(expected_df.columns), expected_df)


@pytest.mark.parametrize("broadcast_limit", [1, 100])
@pytest.mark.parametrize(
    ("rank_null", "codes"), [(True, [0, 1, 2, 2]), (False, [-1, 0, 1, 1])]
)
def test_ordinal_codes_with_and_without_broadcast(
    spark, rank_null, codes, broadcast_limit
):
    values = [None, "B", "a", "a"]
    df = create_small_table(spark, [(value,) for value in values], "x string")
    lookup_df = ordinal_codes(
        df, "x", "code", rank_null=rank_null, broadcast_limit=broadcast_limit
    )
    assert rows(with_ordinal_codes(df, lookup_df)) == list(
        zip(values, codes, strict=True)
    )


def test_calendar_lags_treat_missing_days_as_null(spark):
    daily_df = series.aggregate_daily_units(
        make_facts_df(spark, [make_record(1, 4), make_record(1, 6), make_record(3, 10)])
    )
    assert rows(
        series.calendar_day_features(daily_df),
        "date",
        "is_filled",
        *LAG_COLUMNS[:2],
        ROLLING_MEAN,
        TARGET,
    ) == [
        (day(1), False, None, None, 6.0, None),
        (day(2), True, 6, None, 6.0, 10),
        (day(3), False, None, 6, 8.0, None),
    ]


def test_volatility_terciles_assign_remainder_to_lower_buckets(spark):
    sales = {
        "a": [10, 11],
        "b": [10, 12],
        "c": [10, 13],
        "d": [10, 14],
        "one day": [10],
        "returns": [-1, -2],
    }
    records = [
        make_record(day_number, units, product=product)
        for product in sales
        for day_number, units in enumerate(sales[product])
    ]
    segments_df = series.volatility_segments(
        series.aggregate_daily_units(make_facts_df(spark, records))
    )
    expected = ["low", "low", "medium", "high", "unrated", "unrated"]
    assert rows(segments_df, "product_id", "segment") == list(
        zip(sales, expected, strict=True)
    )


def test_autocorrelation_uses_calendar_lags_and_is_scale_invariant(spark):
    base_levels = {"S001": 10, "S002": 1000}
    alternating_records = [
        make_record(day_number, base_levels[store] * (1 + day_number % 2), store)
        for store in base_levels
        for day_number in (1, 2, 5, 6)
    ]
    constant_records = [
        make_record(day_number, 7, "S003") for day_number in range(1, 7)
    ]
    daily_df = series.aggregate_daily_units(
        make_facts_df(spark, alternating_records + constant_records)
    )
    expected = [
        (1, 4, pytest.approx(-1)),
        (3, 2, pytest.approx(-1)),
        (4, 4, pytest.approx(1)),
    ]
    assert rows(series.autocorrelation(daily_df, max_lag=4)) == expected


@pytest.mark.parametrize("others", [["Sunny"], [None, "Sunny"]])
def test_encodes_long_values_without_collecting_to_driver(spark, others):
    long_prefix = "Hail" * 1000
    df = create_small_table(
        spark,
        [(value,) for value in (long_prefix + "b", long_prefix + "a", *others)],
        "weather string",
    )
    codes_df = ordinal_codes(df, "weather", "code", rank_null=False)
    assert rows(codes_df.dropna()) == [
        (long_prefix + "a", 0),
        (long_prefix + "b", 1),
        ("Sunny", 2),
    ]
    assert codes_df.inputFiles()
