"""Queries that evaluate a model's test predictions against the next day's actual sales."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import ForecastConfig, SplitDates
from shelfcast.operators import accuracy
from shelfcast.operators.series import aggregate_daily_units, volatility_segments
from shelfcast.operators.splits import split_by_date
from shelfcast.queries.shared_sql import DAILY_CTE, volatility_segments_sql
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_tables, write_json

_PAIRS = f"""{DAILY_CTE},
pairs AS (
    SELECT h.date, h.store_id, h.product_id, predicted_next_day_units_sold AS predicted, units_sold AS actual,
        abs(actual - predicted) AS error
    FROM holdout_predictions h
    JOIN daily d ON d.store_id = h.store_id AND d.product_id = h.product_id AND d.date = h.date + 1
    WHERE predicted_next_day_units_sold IS NOT NULL)"""


def _ranking_sql(group: str) -> str:
    return f"""
WITH {_PAIRS}
SELECT {group}, count(*) AS n, round_even(sqrt(avg(error * error)), 2) AS rmse, round_even(avg(error), 2) AS mae,
    row_number() OVER (ORDER BY rmse, {group})::INT AS position
FROM pairs GROUP BY {group}"""


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overall RMSE, MAE, MAPE and low-demand counts, and write them as JSON."""
    return write_json(
        accuracy.overall_metrics(_read_next_day_pairs(spark, data_dir)),
        unique_folder_path(spark, "metrics"),
    )


HOLDOUT_METRICS_SQL = f"""
WITH {_PAIRS}
SELECT round_even(sqrt(avg(error * error)), 4) AS rmse, round_even(avg(error), 4) AS mae,
    round_even(100 * avg(error / abs(actual::DOUBLE)) FILTER (actual <> 0), 4) AS mape_all,
    round_even(100 * avg(error / actual) FILTER (actual > 10), 4) AS mape_filtered_gt10,
    100 * avg(error / greatest(abs(actual::DOUBLE), 2.220446049250313e-16)) AS mape_epsilon,
    count(*) AS test_samples, count(*) FILTER (actual = 0) AS zero_sale_samples,
    count(*) FILTER (actual < 10) AS low_sale_samples
FROM pairs"""


def errors_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE per store, ranked by ascending RMSE."""
    return accuracy.error_ranking(_read_next_day_pairs(spark, data_dir), "store_id")


ERRORS_BY_STORE_SQL = _ranking_sql("store_id")


def errors_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAE per product, ranked by ascending RMSE."""
    return accuracy.error_ranking(_read_next_day_pairs(spark, data_dir), "product_id")


ERRORS_BY_PRODUCT_SQL = _ranking_sql("product_id")


def errors_by_demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE and under- and over-prediction counts per 50-unit bin of actual sales."""
    return accuracy.errors_by_demand_level(_read_next_day_pairs(spark, data_dir))


ERRORS_BY_DEMAND_LEVEL_SQL = f"""
WITH {_PAIRS}
SELECT floor(actual / 50)::BIGINT * 50 AS band_start, count(*) AS n, avg(actual) AS mean_actual,
    avg(predicted) AS mean_predicted, avg(error) AS mae,
    count(*) FILTER (predicted < actual) AS under_count, count(*) FILTER (predicted > actual) AS over_count
FROM pairs GROUP BY band_start"""


def errors_by_aggregation_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics after aggregating to week, product, store and chain level."""
    return accuracy.errors_by_aggregation_level(_read_next_day_pairs(spark, data_dir))


ERRORS_BY_AGGREGATION_LEVEL_SQL = f"""
WITH {_PAIRS},
cells (level, actual, predicted) AS (
    SELECT 'series_day', sum(actual), sum(predicted) FROM pairs GROUP BY store_id, product_id, date
    UNION ALL SELECT 'series_week', sum(actual), sum(predicted) FROM pairs
        GROUP BY store_id, product_id, date_trunc('week', date + 1)
    UNION ALL SELECT 'product_day', sum(actual), sum(predicted) FROM pairs GROUP BY product_id, date
    UNION ALL SELECT 'store_day', sum(actual), sum(predicted) FROM pairs GROUP BY store_id, date
    UNION ALL SELECT 'chain_day', sum(actual), sum(predicted) FROM pairs GROUP BY date)
SELECT level, count(*) AS cell_count, sqrt(avg((actual - predicted) ^ 2)) AS rmse, avg(abs(actual - predicted)) AS mae,
    100 * avg(abs(actual - predicted) / actual) FILTER (actual > 10) AS mape_filtered
FROM cells GROUP BY level"""


def errors_by_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per volatility segment, with segments derived from the training period."""
    predictions, facts = read_tables(
        spark, data_dir, "holdout_predictions", "daily_facts"
    )
    training, _ = split_by_date(facts, SplitDates())
    segments = volatility_segments(aggregate_daily_units(training))
    return accuracy.errors_by_segment(
        accuracy.next_day_pairs(predictions, facts), segments
    )


ERRORS_BY_VOLATILITY_SQL = f"""
WITH {_PAIRS},
past AS (SELECT * FROM daily WHERE date <= DATE '2023-09-30'),
segments AS ({volatility_segments_sql("past")})
SELECT coalesce(segment, 'unrated') AS segment, count(DISTINCT (store_id, product_id)) AS series_count, count(*) AS n,
    sqrt(avg(error * error)) AS rmse, avg(error) AS mae
FROM pairs LEFT JOIN segments USING (store_id, product_id) GROUP BY 1"""


def naive_baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's error per store with a naive forecast that repeats the previous day's sales."""
    return accuracy.skill_against_naive(
        *read_tables(spark, data_dir, "holdout_predictions", "daily_facts")
    )


NAIVE_BASELINE_SKILL_SQL = f"""
WITH {_PAIRS}
SELECT store_id, count(*) AS n, sqrt(avg(error * error)) AS model_rmse, avg(error) AS model_mae,
    sqrt(avg((actual::DOUBLE - units_sold) ^ 2)) AS naive_rmse, avg(abs(actual::DOUBLE - units_sold)) AS naive_mae,
    model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM pairs JOIN daily USING (date, store_id, product_id) GROUP BY store_id"""


def largest_errors_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten predictions with the largest absolute error for each store."""
    return accuracy.largest_errors(_read_next_day_pairs(spark, data_dir))


LARGEST_ERRORS_PER_STORE_SQL = f"""
WITH {_PAIRS}
SELECT store_id,
    row_number() OVER (PARTITION BY store_id ORDER BY error DESC, date, product_id, predicted)::INT AS position,
    date, product_id, predicted AS predicted_next_day_units_sold, actual AS actual_units_sold, error AS abs_error
FROM pairs QUALIFY position <= 10"""


def error_against_typical_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' MAE relative to its mean and median sales."""
    return accuracy.errors_against_typical_demand(_read_next_day_pairs(spark, data_dir))


ERROR_AGAINST_TYPICAL_DEMAND_SQL = f"""
WITH {_PAIRS}
SELECT store_id, product_id, count(*) AS n, avg(error) AS mae,
    avg(actual) AS mean_actual, median(actual::DOUBLE) AS median_actual,
    CASE WHEN mean_actual > 0 THEN mae / mean_actual END AS mae_to_mean,
    CASE WHEN median_actual > 0 THEN mae / median_actual END AS mae_to_median
FROM pairs GROUP BY store_id, product_id"""


def next_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each row of the year forecast to the actual sales on its target date."""
    return accuracy.with_next_day_actuals(
        *read_tables(spark, data_dir, "year_forecasts", "daily_facts")
    )


NEXT_DAY_COMPARISON_SQL = f"""
WITH {DAILY_CTE}
SELECT f.date, f.store_id, f.product_id, f.date + 1 AS target_date, predicted_next_day_units_sold,
    d.units_sold AS actual_units_sold, abs(d.units_sold - predicted_next_day_units_sold) AS abs_error
FROM year_forecasts f
LEFT JOIN daily d ON d.store_id = f.store_id AND d.product_id = f.product_id AND d.date = f.date + 1"""


def errors_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year forecast's error metrics per horizon week, to show when it should be refreshed."""
    pairs = accuracy.next_day_pairs(
        *read_tables(spark, data_dir, "year_forecasts", "daily_facts")
    )
    return accuracy.errors_by_horizon(pairs, ForecastConfig.first_day)


ERRORS_BY_HORIZON_SQL = f"""
SELECT ((date - DATE '2024-01-01') // 7 + 1)::INT AS horizon_week, count(*) AS n,
    sqrt(avg(abs_error * abs_error)) AS rmse, avg(abs_error) AS mae,
    avg(predicted_next_day_units_sold - actual_units_sold) AS bias
FROM ({NEXT_DAY_COMPARISON_SQL}) WHERE date >= DATE '2024-01-01' AND abs_error IS NOT NULL GROUP BY horizon_week"""


def prediction_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual standard deviations per store, to detect predictions clustered around the mean."""
    return accuracy.prediction_spread(_read_next_day_pairs(spark, data_dir))


PREDICTION_SPREAD_SQL = f"""
WITH {_PAIRS}
SELECT store_id, count(*) AS n, stddev_samp(actual) AS actual_stddev, stddev_samp(predicted) AS predicted_stddev,
    nullif(corr(actual, predicted), 'NaN') AS correlation, predicted_stddev / nullif(actual_stddev, 0) AS spread_ratio
FROM pairs GROUP BY store_id"""


def _read_next_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return accuracy.next_day_pairs(
        *read_tables(spark, data_dir, "holdout_predictions", "daily_facts")
    )
