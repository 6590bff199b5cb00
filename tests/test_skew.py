"""Skew-safe operators match their plain equivalents and distribute hot series across partitions."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions.lags import MeanFrame, rolling_mean
from shelfcast.operators.features import history_columns
from shelfcast.operators.ordering import with_global_row_number, with_running_total
from shelfcast.operators.skew import (
    find_hot_series,
    skew_safe_join,
    with_series_window_columns,
    salted_join,
)
from shelfcast.schema import RECORD_KEY, SERIES_KEY
from shelfcast.sources.tables import create_small_table
from tests.support import (
    assert_same_rows,
    day,
    make_facts_df,
    forecast,
    make_record,
    rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

ORDER_COLUMNS = ["date", "units_sold"]


@pytest.fixture
def skewed(spark):
    """Return facts with many small series and two hot series, one of which has a null store ID."""
    rng = Random(1)
    records = [make_record(rng.randrange(3), rng.randrange(300)) for _ in range(600)]
    records += [
        make_record(rng.randrange(40), rng.choice([None, 1, 2]), None)
        for _ in range(150)
    ]
    records += [
        make_record(day_number, day_number, f"S1{store}")
        for store in range(30)
        for day_number in range(8)
    ]
    rng.shuffle(records)
    return make_facts_df(spark, records).select(*RECORD_KEY, "units_sold")


@pytest.fixture
def predictions(spark):
    keys = (
        [(day(1), "S001")] * 2
        + [(day(50), "S001"), (day(1), None), (day(1), "S11")]
        + [(day(2), "S12")] * 60
    )
    return forecast(
        spark,
        [(date, store, "P0001", float(n)) for n, (date, store) in enumerate(keys)],
    )


def offsets_and_frame(window):
    return {
        **history_columns(window),
        "mean": rolling_mean(window, 3, MeanFrame.TRAILING),
    }


def get_max_partition_share(df):
    """Return the largest fraction of store S001's rows in any one partition."""
    counts_df = (
        df.withColumn("task", F.spark_partition_id())
        .filter("store_id = 'S001'")
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in counts_df.collect()]
    return max(sizes) / sum(sizes)


def test_find_hot_series_flags_only_oversized_series(skewed):
    assert len(find_hot_series(skewed)) == 2
    assert find_hot_series(skewed.filter("store_id > 'S001'")) == {}


@pytest.mark.parametrize("block_rows", [2, 25])
@pytest.mark.parametrize("distinct", [False, True])
def test_blockwise_window_matches_plain_window(skewed, configure, distinct, block_rows):
    configure({"spark.shelfcast.hotSeriesRows": str(block_rows)})
    window = Window.partitionBy(*SERIES_KEY).orderBy(*ORDER_COLUMNS)
    expected = (skewed.distinct() if distinct else skewed).withColumns(
        offsets_and_frame(window)
    )
    assert_same_rows(
        with_series_window_columns(
            skewed,
            ORDER_COLUMNS,
            offsets_and_frame,
            before=3,
            after=1,
            distinct=distinct,
        ),
        expected,
    )


def test_window_distributes_hot_series_across_partitions(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    assert (
        get_max_partition_share(
            with_series_window_columns(
                skewed, ORDER_COLUMNS, history_columns, before=3, after=1
            )
        )
        < 0.6
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, predictions, how):
    assert_same_rows(
        salted_join(skewed, predictions, RECORD_KEY, how),
        skewed.join(predictions, list(RECORD_KEY), how),
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    assert (
        get_max_partition_share(
            salted_join(skewed, skewed.select(*SERIES_KEY).distinct(), SERIES_KEY)
        )
        < 0.6
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_safe_join_matches_plain_join_with_skew_on_either_side(
    skewed, predictions, how
):
    for left, right in [(skewed, predictions), (predictions, skewed)]:
        assert_same_rows(
            skew_safe_join(left, right, RECORD_KEY, how),
            left.join(right, list(RECORD_KEY), how),
        )


def test_global_row_number_follows_sort_order_with_ties_and_nulls(skewed):
    numbered_rows = rows(
        with_global_row_number(skewed, ["units_sold"]), "position", "units_sold"
    )
    assert numbered_rows == [
        (position, units)
        for position, (units,) in enumerate(rows(skewed, "units_sold"), 1)
    ]


def test_running_total_accumulates_across_partitions(spark):
    amounts = [n * n % 17 for n in range(200)]
    df = create_small_table(spark, list(enumerate(amounts))[::-1], "n int, amount int")
    assert rows(with_running_total(df, ["n"], "amount", "total"), "n", "total") == [
        *enumerate(accumulate(amounts))
    ]
