"""Queries that feed the dashboards."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import DashboardConfig
from shelfcast.operators import charts
from shelfcast.plans.dashboards import export_dashboards
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table, read_tables

_INPUTS = ("year_forecasts", "daily_facts")

_COMPARED = """compared AS (
    SELECT f.*, d.units_sold AS actual_units_sold, abs(d.units_sold - predicted_next_day_units_sold) AS abs_error
    FROM year_forecasts f LEFT JOIN daily_facts d USING (date, store_id, product_id))"""


def _mean_gap_sql(group_cols: str) -> str:
    return f"""
SELECT *, round(abs(mean_actual - mean_predicted), 6) < 20 AS is_close
FROM (SELECT {group_cols}, avg(units_sold) AS mean_actual FROM daily_facts GROUP BY ALL)
JOIN (SELECT {group_cols}, avg(predicted_next_day_units_sold) AS mean_predicted FROM year_forecasts GROUP BY ALL)
    USING ({group_cols})
WHERE is_close IS NOT NULL"""


def export_dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extracts and chart data as CSV, and return the comparison of forecast and actuals."""
    tables = export_dashboards(
        *read_tables(spark, data_dir, *_INPUTS), unique_folder_path(spark, "dashboards")
    )
    return tables["predictions_vs_actuals"]


EXPORT_DASHBOARD_TABLES_SQL = f"WITH {_COMPARED} SELECT * FROM compared"


def daily_store_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and mean units sold per day and store."""
    return charts.daily_store_actuals(read_table(spark, data_dir, "daily_facts"))


DAILY_STORE_ACTUALS_SQL = """
SELECT date, store_id, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold, avg(units_sold) AS avg_units_sold
FROM daily_facts WHERE date IS NOT NULL AND store_id IS NOT NULL GROUP BY date, store_id"""


def daily_product_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean predicted demand per day and product."""
    return charts.daily_product_predictions(
        read_table(spark, data_dir, "year_forecasts")
    )


DAILY_PRODUCT_PREDICTIONS_SQL = """
SELECT date, product_id, avg(predicted_next_day_units_sold) AS predicted_next_day_units_sold
FROM year_forecasts GROUP BY date, product_id"""


def daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean actual and predicted demand per day, labelling each day as train or test."""
    return charts.demand_trend(
        *read_tables(spark, data_dir, *_INPUTS), DashboardConfig.test_start
    )


DAILY_DEMAND_TREND_SQL = """
SELECT *, if(date < DATE '2023-10-01', 'train', 'test') AS split_side
FROM (SELECT date, avg(units_sold) AS avg_actual_units FROM daily_facts GROUP BY date)
FULL JOIN (SELECT date, avg(predicted_next_day_units_sold) AS avg_predicted_units FROM year_forecasts GROUP BY date)
    USING (date)
WHERE date IS NOT NULL"""


def same_day_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted units on the forecast's first day, for the scatter chart."""
    return charts.scatter_points(
        *read_tables(spark, data_dir, *_INPUTS), DashboardConfig.day
    )


SAME_DAY_COMPARISON_SQL = """
SELECT store_id, product_id, d.units_sold AS actual_units_sold, predicted_next_day_units_sold
FROM daily_facts d JOIN year_forecasts USING (date, store_id, product_id) WHERE date = DATE '2024-01-01'"""


def scatter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scatter chart's MAE and axis limit, for the forecast's first day and for all days."""
    return charts.scatter_summary(
        *read_tables(spark, data_dir, *_INPUTS), DashboardConfig.day
    )


SCATTER_SUMMARY_SQL = f"""
WITH {_COMPARED}
SELECT date_scope, count(*) AS row_count, count(abs_error) AS point_count, avg(abs_error) AS mae,
    1.05 * greatest(max(actual_units_sold), max(predicted_next_day_units_sold)) AS axis_limit
FROM (
    SELECT 'all' AS date_scope, * FROM compared
    UNION ALL SELECT '2024-01-01', * FROM compared WHERE date = DATE '2024-01-01')
GROUP BY date_scope"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 points per store, small enough to plot."""
    return charts.scatter_sample(*read_tables(spark, data_dir, *_INPUTS))


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top 20 products by sales on the forecast's first day, with actual and predicted units."""
    return charts.top_products(
        *read_tables(spark, data_dir, *_INPUTS), DashboardConfig.day
    )


TOP_PRODUCTS_PER_STORE_SQL = f"""
WITH {_COMPARED}
SELECT store_id, row_number() OVER (
        PARTITION BY store_id
        ORDER BY actual_units_sold DESC NULLS LAST, product_id, predicted_next_day_units_sold NULLS LAST
    )::INT AS position,
    product_id, actual_units_sold, predicted_next_day_units_sold
FROM compared WHERE date = DATE '2024-01-01' QUALIFY position <= 20"""


def store_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the mean prediction is within 20 units of the mean actual, per day and store."""
    return charts.compare_group_means(
        *read_tables(spark, data_dir, *_INPUTS), ["date", "store_id"]
    )


STORE_MEAN_GAP_SQL = _mean_gap_sql("date, store_id")


def chain_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the chain-wide mean prediction is within 20 units of the mean actual, per day."""
    return charts.compare_group_means(*read_tables(spark, data_dir, *_INPUTS), ["date"])


CHAIN_MEAN_GAP_SQL = _mean_gap_sql("date")
