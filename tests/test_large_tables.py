"""Query plans for large tables limit the data per task and return the same results."""

import re

import pytest
from pyspark.sql import functions as F

from shelfcast.concurrency import TASK_BYTES_SETTING, estimate_source_bytes
from shelfcast.models.segmented import with_segments
from shelfcast.operators import promotions
from shelfcast.operators.cleaning import select_valid_records
from shelfcast.operators.features import build_features
from shelfcast.operators.lookup import join_lookup
from shelfcast.queries import features, quality
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture(params=[25, 10_000], ids=["hot", "even"])
def large_dir(request, spark, awkward_dir, configure, as_if_large):
    source_bytes = estimate_source_bytes(read_table(spark, awkward_dir, "daily_facts"))
    configure(
        {
            TASK_BYTES_SETTING: str(source_bytes // 7 + 1),
            "spark.shelfcast.hotSeriesRows": str(request.param),
        }
    )
    return awkward_dir


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_partitioned_by_size(df):
    assert re.search(
        r"hashpartitioning\(store_id#\d+, product_id#\d+, 7\)", get_executed_plan(df)
    )


def test_last_known_state_sorts_only_latest_dates(spark, large_dir):
    state_df = features.last_known_state(spark, large_dir)
    assert "LeftSemi" in get_executed_plan(state_df)
    assert_same_rows(state_df, run_sql(features.LAST_KNOWN_STATE_SQL, large_dir))


def test_deduplication_is_partitioned_by_size(spark, large_dir):
    cleaned_df = select_valid_records(read_table(spark, large_dir, "daily_facts"))
    assert_partitioned_by_size(cleaned_df)
    assert_same_rows(cleaned_df, run_sql(features.CLEAN_ESSENTIAL_ROWS_SQL, large_dir))


def test_chain_prices_need_no_lookup_join(spark, large_dir, monkeypatch):
    recorded_join_keys = []

    def join_lookup_spy(df, lookup_df, keys, **options):
        recorded_join_keys.append(keys)
        return join_lookup(df, lookup_df, keys, **options)

    monkeypatch.setattr(promotions, "join_lookup", join_lookup_spy)
    result = features.promo_price_features(spark, large_dir)
    assert recorded_join_keys == [["date", "store_id"]]
    assert_same_rows(result, run_sql(features.PROMO_PRICE_FEATURES_SQL, large_dir))


def test_date_gap_detection_is_partitioned_by_size(spark, large_dir):
    gaps_df = quality.missing_day_runs(spark, large_dir)
    assert_partitioned_by_size(gaps_df)
    assert_same_rows(gaps_df, run_sql(quality.MISSING_DAY_RUNS_SQL, large_dir))


def test_feature_build_is_partitioned_by_size(spark, large_dir):
    features_df = build_features(read_table(spark, large_dir, "daily_facts"))
    # The facts alone fill seven partitions; the joined weather codes also count towards the size estimate.
    assert re.search(
        r"hashpartitioning\(store_id#\d+, product_id#\d+, 8\)",
        get_executed_plan(features_df),
    )
    assert_same_rows(features_df, run_sql(features.BUILD_FEATURE_TABLE_SQL, large_dir))


def test_segment_join_is_partitioned_by_size(spark, large_dir):
    segments_df = materialize(features.volatility_segments(spark, large_dir))
    joined_df = with_segments(
        build_features(read_table(spark, large_dir, "daily_facts")), segments_df
    )
    joined_df = materialize(joined_df.withColumn("task", F.spark_partition_id()))
    assert joined_df.select("task").distinct().count() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    expected_sql = f"""
        SELECT built.*, coalesce(segment, 'unrated') AS segment
        FROM ({features.BUILD_FEATURE_TABLE_SQL}) built
        LEFT JOIN ({features.VOLATILITY_SEGMENTS_SQL}) USING (store_id, product_id)"""
    assert_same_rows(joined_df.drop("task"), run_sql(expected_sql, large_dir))
