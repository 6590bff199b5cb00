"""Tests for the physical plan properties that determine whether a job scales."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from shelfcast.operators.features import EXPLORATORY, build_features
from shelfcast.operators.series import get_latest_per_series
from shelfcast.queries import all_queries
from shelfcast.sources.tables import read_table

QUERIES = all_queries()


@pytest.fixture(autouse=True)
def whole_scan_details(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def test_feature_table_uses_one_shuffle_and_one_sort(spark, sample_dir):
    plan = get_physical_plan(
        build_features(read_table(spark, sample_dir, "daily_facts"))
    )
    assert re.findall(r"- Exchange (\w+\(store_id)?", plan) == [
        "hashpartitioning(store_id"
    ]
    assert (plan.count("- Sort "), plan.count("- Window ")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "forecast_training_rows",
        "calendar_day_features",
        "wide_lag_features",
        "weekly_features",
        "series_outliers",
        "positional_split",
        "missing_day_runs",
        "forecast_coverage",
        "next_day_comparison",
        "scatter_summary",
        "demand_autocorrelation",
        "feature_drift",
        "point_in_time_features",
    ],
)
def test_large_queries_avoid_single_partitions_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "last_known_state",
        "largest_errors_per_store",
        "top_products_per_store",
        "scatter_sample",
    ],
)
def test_top_n_queries_apply_group_limit_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_physical_plan(QUERIES[name](spark, sample_dir)),
    )


@pytest.mark.parametrize(
    ("name", "pushed", "scans"),
    [
        ("actuals_in_range", "LessThan(date,2024-02-01)", 1),
        ("same_day_comparison", "EqualTo(date,2024-01-01)", 2),
        ("top_products_per_store", "EqualTo(date,2024-01-01)", 2),
        ("next_day_comparison", "GreaterThanOrEqual(date,2024-01-01)", 1),
        ("store_mean_gap", "GreaterThanOrEqual(date,2024-01-01)", 1),
        ("chain_mean_gap", "GreaterThanOrEqual(date,2024-01-01)", 1),
        ("forecast_training_rows", "IsNotNull(competitor_pricing)", 1),
    ],
)
def test_filters_are_pushed_down_to_scans(spark, sample_dir, name, pushed, scans):
    assert get_physical_plan(QUERIES[name](spark, sample_dir)).count(pushed) == scans


@pytest.mark.parametrize("name", ["daily_total_units", "daily_demand_trend"])
def test_scans_prune_unused_columns(spark, sample_dir, name):
    assert "ReadSchema: struct<date:date,units_sold:int>" in get_physical_plan(
        QUERIES[name](spark, sample_dir)
    )


def test_jobs_that_keep_duplicates_read_only_ten_required_columns(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "daily_facts")
    for df in (
        get_latest_per_series(history_df),
        build_features(history_df, EXPLORATORY),
    ):
        assert [
            columns.count(":")
            for columns in re.findall("ReadSchema: struct<(.*)>", get_physical_plan(df))
        ] == [10]
