"""Data quality queries for the daily fact table and the forecast file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig
from shelfcast.operators import quality
from shelfcast.queries.shared_sql import KEY_NOT_NULL
from shelfcast.sources.tables import read_table, read_tables

_LISTS = ("expected_stores", "expected_products")


def check_raw_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the daily fact table for unique keys, a complete panel and the expected stores."""
    return quality.run_integrity_checks(
        *read_tables(spark, data_dir, "daily_facts", *_LISTS)
    )


CHECK_RAW_INTEGRITY_SQL = """
SELECT *, observed = expected AS passed FROM (
    SELECT 'duplicate_keys' AS check_name, count(*) - count(DISTINCT (date, store_id, product_id)) AS observed,
        0::BIGINT AS expected
    FROM daily_facts
    UNION ALL
    SELECT 'row_count', count(*), (SELECT count(*) FROM expected_stores) * (SELECT count(*) FROM expected_products)
        * coalesce(max(date) - min(date) + 1, 0)
    FROM daily_facts
    UNION ALL
    SELECT 'missing_stores', count(*), 0
    FROM (SELECT store_id FROM expected_stores EXCEPT SELECT store_id FROM daily_facts)
    UNION ALL
    SELECT 'unexpected_stores', count(*), 0
    FROM (SELECT store_id FROM daily_facts EXCEPT SELECT store_id FROM expected_stores))"""


def check_forecast_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast acceptance checks: value range, variability, agreement with actuals and coverage."""
    return quality.run_forecast_checks(
        *read_tables(spark, data_dir, "year_forecasts", "daily_facts", *_LISTS)
    )


CHECK_FORECAST_FILE_SQL = """
WITH forecast AS (SELECT *, predicted_next_day_units_sold AS p FROM year_forecasts),
checks (check_name, observed, passed) AS (
    SELECT 'not_empty', count(*) AS x, x > 0 FROM forecast
    UNION ALL SELECT 'null_predictions', count(*) - count(p) AS x, x = 0 FROM forecast
    UNION ALL SELECT 'negative_predictions', count(*) FILTER (p < 0) AS x, x = 0 FROM forecast
    UNION ALL SELECT 'min_prediction', min(p) AS x, x > 50 FROM forecast
    UNION ALL SELECT 'max_prediction', max(p) AS x, x < 500 FROM forecast
    UNION ALL SELECT 'prediction_stddev', stddev_samp(p) AS x, x > 1 FROM forecast
    UNION ALL SELECT 'mean_gap', x, x < 20 FROM (
        SELECT abs(avg(p) - (SELECT avg(units_sold) FROM daily_facts WHERE date = DATE '2024-01-01')) AS x
        FROM forecast WHERE date = DATE '2024-01-01')
    UNION ALL SELECT 'store_mismatches', count(DISTINCT store_id) AS x, x = 0
        FROM forecast f FULL JOIN expected_stores e USING (store_id) WHERE f.store_id IS NULL OR e.store_id IS NULL
    UNION ALL SELECT 'product_mismatches', count(DISTINCT product_id) AS x, x = 0
        FROM forecast f FULL JOIN expected_products e USING (product_id)
        WHERE f.product_id IS NULL OR e.product_id IS NULL
    UNION ALL SELECT 'first_date_offset', min(date) - DATE '2024-01-01' AS x, x = 0 FROM forecast
    UNION ALL SELECT 'last_date_offset', max(date) - DATE '2024-12-31' AS x, x = 0 FROM forecast)
SELECT check_name, observed::DOUBLE AS observed, coalesce(passed, false) AS passed FROM checks"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that occur more than once, either as exact duplicates or with conflicting values."""
    return quality.duplicate_keys(read_table(spark, data_dir, "daily_facts"))


DUPLICATE_KEYS_SQL = """
SELECT date, store_id, product_id, count(*) AS row_count, count(DISTINCT daily_facts) AS distinct_rows,
    min(units_sold) AS min_units, max(units_sold) AS max_units
FROM daily_facts GROUP BY date, store_id, product_id HAVING count(*) > 1"""


def series_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each series has a record for every day."""
    return quality.series_completeness(read_table(spark, data_dir, "daily_facts"))


SERIES_COMPLETENESS_SQL = f"""
SELECT store_id, product_id, min(date) AS first_date, max(date) AS last_date, count(*) AS row_count,
    count(DISTINCT date) AS days_present, last_date - first_date + 1 - days_present AS missing_days,
    days_present = max(last_date) OVER () - min(first_date) OVER () + 1 AS is_complete
FROM daily_facts WHERE {KEY_NOT_NULL} GROUP BY store_id, product_id"""


def missing_day_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gaps in each series."""
    return quality.missing_day_runs(read_table(spark, data_dir, "daily_facts"))


MISSING_DAY_RUNS_SQL = f"""
SELECT store_id, product_id, date + 1 AS gap_start,
    lead(date) OVER (PARTITION BY store_id, product_id ORDER BY date) - 1 AS gap_end, (gap_end - date)::INT AS gap_days
FROM daily_facts WHERE {KEY_NOT_NULL} QUALIFY gap_days > 0"""


def key_set_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or unexpected stores and products in the actuals and the forecast."""
    expected_stores, expected_products = read_tables(spark, data_dir, *_LISTS)

    def find_differences(table_name: str) -> DataFrame:
        diff_df = quality.store_and_product_differences(
            read_table(spark, data_dir, table_name), expected_stores, expected_products
        )
        return diff_df.select(F.lit(table_name).alias("source_table"), "*")

    return find_differences("daily_facts").unionByName(
        find_differences("year_forecasts")
    )


KEY_SET_DIFFERENCES_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS source_table, '{kind}' AS id_kind, {kind}_id AS id_value,
    if(count(t.{kind}_id) = 0, 'missing', 'unexpected') AS status, count(t.{kind}_id) AS row_count
FROM {table} t FULL JOIN expected_{kind}s e USING ({kind}_id)
WHERE (t.{kind}_id IS NULL) <> (e.{kind}_id IS NULL) GROUP BY id_value"""
    for table in ("daily_facts", "year_forecasts")
    for kind in ("store", "product")
)


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days in the forecast year that have a prediction, per series."""
    forecast, facts = read_tables(spark, data_dir, "year_forecasts", "daily_facts")
    return quality.forecast_coverage(
        forecast, facts, ForecastConfig.first_day, ForecastConfig.last_day
    )


FORECAST_COVERAGE_SQL = f"""
WITH series AS (
    SELECT store_id, product_id, bool_or(past) AS has_history FROM (
        SELECT store_id, product_id, false AS past FROM year_forecasts
        UNION ALL SELECT store_id, product_id, true FROM daily_facts WHERE {KEY_NOT_NULL} AND date < DATE '2024-01-01')
    GROUP BY ALL),
days AS (SELECT *, DATE '2024-01-01' + unnest(range(366))::INT AS date FROM series),
covered AS (
    SELECT DISTINCT date, store_id, product_id, true AS hit
    FROM year_forecasts WHERE predicted_next_day_units_sold IS NOT NULL)
SELECT store_id, product_id, has_history, count(hit)::INT AS days_covered, (366 - count(hit))::INT AS days_missing,
    min(date) FILTER (hit IS NULL) AS first_missing_date
FROM days LEFT JOIN covered USING (date, store_id, product_id) GROUP BY store_id, product_id, has_history"""
