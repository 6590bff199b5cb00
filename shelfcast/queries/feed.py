"""Batch and streaming queries on the feed of reports and corrections."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import COMPACT_TRAINING
from shelfcast.operators.as_of import compute_point_in_time_lags
from shelfcast.operators.reports import split_at_median_time, lateness_by_store
from shelfcast.plans.training import save_current_model
from shelfcast.plans.updates import DailyTable, RollingFeatureTable
from shelfcast.queries.shared_sql import (
    FACT_SELECT_LIST,
    KEY_NOT_NULL,
    ROW_LAGS,
    LATEST_REPORTS_CTE,
)
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table, read_tables
from shelfcast.streaming import feed


def upsert_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily table, upsert the feed into it and read it back."""
    table = DailyTable(spark, unique_folder_path(spark, "daily"))
    table.create(read_table(spark, data_dir, "daily_facts"))
    table.merge(read_table(spark, data_dir, "fact_feed"))
    return table.read()


UPSERT_DAILY_FACTS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT {FACT_SELECT_LIST}, 'kept' AS origin, NULL::BIGINT AS report_id
FROM daily_facts ANTI JOIN winners USING (date, store_id, product_id)
UNION ALL
SELECT {FACT_SELECT_LIST}, 'updated', report_id FROM winners SEMI JOIN daily_facts USING (date, store_id, product_id)
UNION ALL
SELECT {FACT_SELECT_LIST}, 'inserted', report_id FROM winners ANTI JOIN daily_facts USING (date, store_id, product_id)"""


def refresh_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rolling feature table from historical data, then merge the feed in two incremental batches."""
    table = RollingFeatureTable(spark, unique_folder_path(spark, "rolling"))
    table.create(read_table(spark, data_dir, "daily_facts"))
    for reports in split_at_median_time(read_table(spark, data_dir, "fact_feed")):
        table.merge(reports)
    return table.read()


REFRESH_FEATURE_TABLE_SQL = f"""
WITH {LATEST_REPORTS_CTE},
history AS (SELECT DISTINCT * FROM daily_facts WHERE {KEY_NOT_NULL}),
merged AS (
    SELECT date, store_id, product_id, units_sold FROM history ANTI JOIN winners USING (date, store_id, product_id)
    UNION ALL SELECT date, store_id, product_id, units_sold FROM winners)
SELECT *, {ROW_LAGS}, avg(units_sold) OVER (series ROWS 2 PRECEDING) AS rolling_3d_avg,
    lead(units_sold) OVER series AS next_day_units_sold
FROM merged WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date, units_sold NULLS FIRST)"""


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute report arrival delays and the number of restated keys per store."""
    return lateness_by_store(read_table(spark, data_dir, "fact_feed"))


FEED_LATENESS_SQL = f"""
WITH reports AS (
    SELECT *, (reported_at::DATE - date)::INT AS delay, count(*) OVER (PARTITION BY date, store_id, product_id) AS sent
    FROM (SELECT DISTINCT * FROM fact_feed WHERE {KEY_NOT_NULL}))
SELECT store_id, count(*) AS report_count, count(*) FILTER (delay > 1) AS late_count, max(delay) AS max_delay_days,
    list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_days,
    count(DISTINCT (date, product_id)) FILTER (sent > 1) AS restated_keys
FROM reports GROUP BY store_id"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' lags as of each feed date, to avoid look-ahead bias in backtests."""
    return compute_point_in_time_lags(
        *read_tables(spark, data_dir, "daily_facts", "fact_feed")
    )


POINT_IN_TIME_FEATURES_SQL = f"""
WITH versions AS (
    SELECT date, store_id, product_id, units_sold, reported_at, report_id FROM fact_feed WHERE {KEY_NOT_NULL}
    UNION ALL SELECT date, store_id, product_id, units_sold, NULL, NULL FROM daily_facts WHERE {KEY_NOT_NULL}),
known AS (
    SELECT as_of_date, store_id, product_id, date, units_sold
    FROM (SELECT DISTINCT reported_at::DATE AS as_of_date FROM versions)
    JOIN versions ON greatest(date, reported_at::DATE) <= as_of_date
    QUALIFY row_number() OVER (
        PARTITION BY as_of_date, store_id, product_id, date
        ORDER BY reported_at DESC NULLS LAST, report_id DESC, units_sold DESC NULLS LAST) = 1)
SELECT *, {ROW_LAGS}, avg(units_sold) OVER (series ROWS 2 PRECEDING) AS rolling_3d_avg
FROM known WINDOW series AS (PARTITION BY as_of_date, store_id, product_id ORDER BY date)
QUALIFY lead(date) OVER series IS NULL"""


def stream_feed_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest daily records from the report stream."""
    return _run_feed_stream(
        feed.current_records(spark, unique_folder_path(spark, "records")), data_dir
    )


STREAM_FEED_TO_TABLE_SQL = (
    f"WITH {LATEST_REPORTS_CTE} SELECT {FACT_SELECT_LIST}, report_id FROM winners"
)


def stream_daily_store_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily store totals from the report stream."""
    return _run_feed_stream(
        feed.daily_store_totals(spark, unique_folder_path(spark, "store-totals")),
        data_dir,
    )


STREAM_DAILY_STORE_ACTUALS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT date, store_id, count(*) AS product_count, coalesce(sum(units_sold), 0)::BIGINT AS total_units_sold,
    avg(units_sold) AS avg_units_sold
FROM winners GROUP BY date, store_id"""


def stream_series_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each series' latest lags from the report stream."""
    return _run_feed_stream(
        feed.series_lags(spark, unique_folder_path(spark, "series-lags")), data_dir
    )


STREAM_SERIES_LAGS_SQL = f"""
WITH {LATEST_REPORTS_CTE}
SELECT store_id, product_id, date, units_sold, {ROW_LAGS},
    avg(units_sold) OVER (series ROWS 2 PRECEDING) AS rolling_3d_avg
FROM winners WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)
QUALIFY lead(date) OVER series IS NULL"""


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the published forecast's error per day and store as sales stream in."""
    forecast = read_table(spark, data_dir, "year_forecasts")
    return _run_feed_stream(
        feed.forecast_errors_view(
            forecast, unique_folder_path(spark, "forecast-errors")
        ),
        data_dir,
    )


STREAM_FORECAST_ERRORS_SQL = f"""
WITH {LATEST_REPORTS_CTE},
expected AS (
    SELECT date + 1 AS date, store_id, product_id, avg(predicted_next_day_units_sold) AS predicted
    FROM year_forecasts GROUP BY ALL)
SELECT date, store_id, count(*) AS n, sqrt(avg((units_sold - predicted) ^ 2)) AS rmse,
    avg(abs(units_sold - predicted)) AS mae
FROM winners JOIN expected USING (date, store_id, product_id)
WHERE units_sold IS NOT NULL AND predicted IS NOT NULL GROUP BY date, store_id"""


def stream_next_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on the full history, then predict each series' next-day sales as reports stream in."""
    output_dir = unique_folder_path(spark, "live-scores")
    save_current_model(
        read_table(spark, data_dir, "daily_facts"),
        f"{output_dir}/model",
        COMPACT_TRAINING,
    )
    return _run_feed_stream(
        feed.next_day_scores_view(spark, f"{output_dir}/model", f"{output_dir}/scores"),
        data_dir,
    )


def _run_feed_stream(view: feed.FeedView, data_dir: str) -> DataFrame:
    # The file stream source requires a directory or a glob. Using a glob lets the path match a single file too.
    view.start(
        feed.read_feed(view.spark, data_dir + "/{fact_feed.parquet}")
    ).awaitTermination()
    return view.read()
