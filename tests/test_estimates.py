"""Tests for sketches and sampling against exact results."""

from collections import Counter, defaultdict
from statistics import mean, pstdev

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import sketches
from shelfcast.operators.charts import scatter_sample
from shelfcast.operators.distributions import PLOT_MEASURES
from shelfcast.queries import dashboards, profiling
from shelfcast.schema import ACTUAL, RECORD_KEY, PREDICTION
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    day,
    make_facts_df,
    forecast,
    make_record,
    rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize(
    "query",
    [
        profiling.approx_key_counts,
        profiling.approx_store_quartiles,
        profiling.approx_frequent_values,
        dashboards.scatter_sample,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert rows(query(spark, empty_dir)) == []


def test_all_null_column_has_no_frequent_values(spark):
    facts_df = make_facts_df(spark, [make_record(1, 1, weather_condition=None)])
    assert rows(
        sketches.frequent_values(facts_df, ["store_id", "weather_condition"])
    ) == [("store_id", "S001", 1)]


def test_low_cardinality_key_counts_are_exact(spark, awkward_dir):
    keys_by_period = defaultdict(list)
    for sale_date, *series_key in rows(
        read_table(spark, awkward_dir, "daily_facts").dropna(subset=RECORD_KEY),
        *RECORD_KEY,
    ):
        for period in ("all", f"{sale_date:%Y-%m}"):
            keys_by_period[period].append(tuple(series_key))
    expected = [
        (
            period,
            len(keys),
            len({store for store, _ in keys}),
            len({product for _, product in keys}),
            len(set(keys)),
        )
        for period, keys in keys_by_period.items()
    ]
    assert rows(profiling.approx_key_counts(spark, awkward_dir)) == sorted(expected)


def test_high_cardinality_key_counts_are_within_tolerance_and_ignore_duplicates(spark):
    df = spark.range(200_000).select(
        F.date_add(F.lit(day(1)), (F.col("id") % 59).cast("int")).alias("date"),
        (F.col("id") % 40).cast("string").alias("store_id"),
        F.floor(F.col("id") / 4).cast("string").alias("product_id"),
    )
    baseline_counts = rows(sketches.approx_monthly_key_counts(df).drop("row_count"))
    assert baseline_counts[-1][1:] == pytest.approx((40, 50_000, 200_000), rel=0.05)
    assert (
        rows(
            sketches.approx_monthly_key_counts(df.union(df).repartition(3)).drop(
                "row_count"
            )
        )
        == baseline_counts
    )


def test_quantiles_are_input_values_within_rank_tolerance(spark, awkward_dir):
    non_null_rows = (
        read_table(spark, awkward_dir, "daily_facts")
        .select("store_id", *PLOT_MEASURES)
        .dropna()
        .collect()
    )
    quantile_rows = profiling.approx_store_quartiles(spark, awkward_dir).collect()
    assert len(quantile_rows) == len(PLOT_MEASURES) * len(
        {row.store_id for row in non_null_rows}
    )
    for store, measure, n, *quantiles in quantile_rows:
        values = sorted(row[measure] for row in non_null_rows if row.store_id == store)
        assert n == len(values)
        for probability, quantile in zip(
            (0.25, 0.5, 0.75, 0.99), quantiles, strict=True
        ):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert any(abs(rank - probability * n) <= 0.001 * n + 1 for rank in ranks)


def test_large_group_quantiles_are_within_rank_tolerance(spark):
    df = spark.range(300_000).select(
        F.lit("S001").alias("store"), (F.col("id") * 7919 % 300_000).alias("x")
    )
    quantiles = sketches.approx_quantiles_by_group(df, "store", ["x"]).first()[3:]
    assert quantiles == pytest.approx((75_000, 150_000, 225_000, 297_000), abs=300)


def test_frequent_values_match_exact_counts(spark, awkward_dir):
    facts_df = read_table(spark, awkward_dir, "daily_facts").select(
        "store_id", "product_id", "weather_condition"
    )
    records = facts_df.collect()
    exact_counts = Counter(
        item for row in records for item in row.asDict().items() if item[1] is not None
    )
    approx_counts = {
        (name, value): n
        for name, value, n in profiling.approx_frequent_values(
            spark, awkward_dir
        ).collect()
    }
    assert {
        item for item, n in exact_counts.items() if n >= 0.01 * len(records)
    } <= approx_counts.keys()
    assert all(
        n == exact_counts[item] >= 0.005 * len(records)
        for item, n in approx_counts.items()
    )


def test_finds_frequent_value_in_high_cardinality_column(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id % 100 == 0, "1%")
        .when(row_id % 250 == 1, "0.4%")
        .when(row_id % 3 > 0, row_id.cast("string"))
    )
    frequent_df = sketches.frequent_values(
        spark.range(200_000).select(value.alias("x")), ["x"]
    )
    assert rows(frequent_df) == [("x", "1%", pytest.approx(2000, abs=200))]


def test_scatter_sample_keeps_all_points_for_stores_below_sample_size(
    spark, awkward_dir
):
    all_points_sql = f"""
        SELECT date, store_id, product_id, max(d.units_sold) AS {ACTUAL}, max({PREDICTION}) AS {PREDICTION},
            count(*) OVER (PARTITION BY store_id) AS store_points
        FROM year_forecasts f JOIN daily_facts d USING (date, store_id, product_id)
        WHERE d.units_sold IS NOT NULL AND f.{PREDICTION} IS NOT NULL GROUP BY date, store_id, product_id"""
    assert_same_rows(
        dashboards.scatter_sample(spark, awkward_dir),
        run_sql(all_points_sql, awkward_dir),
    )


def test_scatter_sample_is_fixed_size_unbiased_and_deterministic(spark):
    days = range(1500)
    actuals_df = make_facts_df(
        spark, [make_record(day_number, day_number) for day_number in days]
    )
    predictions_df = forecast(
        spark, [(day(day_number), "S001", "P0001", 1.0) for day_number in days]
    )
    sample = rows(scatter_sample(predictions_df, actuals_df), ACTUAL, "store_points")

    assert len(set(sample)) == len(sample) == 200
    assert {store_points for _, store_points in sample} == {len(days)}
    assert mean(units for units, _ in sample) == pytest.approx(
        mean(days), abs=4 * pstdev(days) / 200**0.5
    )
    assert (
        rows(
            scatter_sample(predictions_df, actuals_df.union(actuals_df).repartition(3)),
            ACTUAL,
            "store_points",
        )
        == sample
    )
    assert (
        rows(scatter_sample(predictions_df, actuals_df, seed=1), ACTUAL, "store_points")
        != sample
    )
