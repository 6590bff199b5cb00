"""Queries that clean the daily table, derive features from it and split it into train and test sets."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import SplitDates
from shelfcast.operators import cleaning, features, promotions, series, splits
from shelfcast.plans.features import features_from_catalog, store_features
from shelfcast.queries import shared_sql as sql
from shelfcast.schema import RECORD_KEY
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table, register_view, write_parquet

logger = logging.getLogger(__name__)

_SALES = (*RECORD_KEY, "units_sold")


def build_feature_table(
    spark: SparkSession, data_dir: str, *, keep_null_targets: bool = False
) -> DataFrame:
    """Build and write the model-ready feature table."""
    facts = read_table(spark, data_dir, "daily_facts")
    return store_features(
        facts,
        unique_folder_path(spark, "features"),
        keep_null_targets=keep_null_targets,
    )


BUILD_FEATURE_TABLE_SQL = sql.standard_features_sql("daily_facts")


def catalog_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exploratory features from the catalog table, and write them as Parquet and CSV."""
    output_dir = unique_folder_path(spark, "catalog-features")
    view_name = register_view(spark, data_dir, "daily_facts")
    return features_from_catalog(
        spark, view_name, f"{output_dir}/parquet", f"{output_dir}/csv"
    )


CATALOG_FEATURE_TABLE_SQL = f"""
SELECT {sql.FACT_SELECT_LIST}, {sql.ROW_LAGS},
    avg(units_sold) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3d_avg,
    price - competitor_pricing AS price_gap,
    dayofweek(date)::INT AS day_of_week, month(date)::INT AS month, year(date)::INT AS year,
    coalesce(dayname(date) IN ('Friday', 'Saturday'), false)::INT AS is_weekend,
    {sql.PROMO_FROM_NUMBER} AS promo_flag, {sql.WEATHER_RANK} AS weather_idx,
    lead(units_sold) OVER series AS next_day_units_sold
FROM daily_facts {sql.SERIES_WINDOW}"""


def forecast_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the forecast job's training rows using the ``STRICT`` feature settings."""
    return features.build_features(
        read_table(spark, data_dir, "daily_facts"), features.STRICT
    )


FORECAST_TRAINING_ROWS_SQL = (
    f"WITH {sql.STRICT_ROWS_CTE} SELECT * EXCLUDE (place) FROM strict_rows"
)


def clean_essential_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily table, drop rows missing a required value and write the result as Parquet."""
    cleaned = cleaning.select_valid_records(read_table(spark, data_dir, "daily_facts"))
    return write_parquet(cleaned, unique_folder_path(spark, "cleaned"))


CLEAN_ESSENTIAL_ROWS_SQL = f"WITH {sql.ESSENTIAL_CTE} SELECT * FROM essential"


def actuals_in_range(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 2, 1),
) -> DataFrame:
    """Return sales from ``start`` (inclusive) to ``end`` (exclusive)."""
    return cleaning.filter_date_range(
        read_table(spark, data_dir, "daily_facts"), start, end
    ).select(*_SALES)


ACTUALS_IN_RANGE_SQL = """
SELECT date, store_id, product_id, units_sold FROM daily_facts WHERE year(date) = 2024 AND month(date) = 1"""


def calendar_conventions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features for each date under the three day-of-week numbering conventions."""
    return features.build_calendar_table(read_table(spark, data_dir, "daily_facts"))


CALENDAR_CONVENTIONS_SQL = """
SELECT DISTINCT date, month(date)::INT AS month, year(date)::INT AS year,
    (isodow(date) - 1)::INT AS day_of_week, (dayname(date) IN ('Saturday', 'Sunday'))::INT AS is_weekend,
    (dayofweek(date) - 1)::INT AS day_of_week_minus2, (dayname(date) = 'Saturday')::INT AS is_weekend_minus2,
    dayofweek(date)::INT AS day_of_week_minus1, (dayname(date) IN ('Friday', 'Saturday'))::INT AS is_weekend_minus1
FROM daily_facts WHERE date IS NOT NULL"""


def last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each series."""
    return series.get_latest_per_series(read_table(spark, data_dir, "daily_facts"))


LAST_KNOWN_STATE_SQL = f"""
SELECT {sql.FACT_SELECT_LIST} FROM daily_facts WHERE {sql.KEY_NOT_NULL} {sql.SERIES_WINDOW}
QUALIFY lead(date) OVER series IS NULL"""


def calendar_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and the target by calendar day, after filling in each series' missing dates."""
    return series.calendar_day_features(_read_daily_units(spark, data_dir))


CALENDAR_DAY_FEATURES_SQL = f"""
WITH {sql.DAILY_CTE},
days AS (
    SELECT store_id, product_id, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM daily GROUP BY store_id, product_id)
SELECT date, store_id, product_id, units_sold, units_sold IS NULL AS is_filled, {sql.ROW_LAGS},
    avg(units_sold) OVER (series ROWS 2 PRECEDING) AS rolling_3d_avg,
    lead(units_sold) OVER series AS next_day_units_sold
FROM days LEFT JOIN daily USING (date, store_id, product_id)
WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)"""


def wide_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means over 7 and 28 rows, and the target 7 rows ahead."""
    return series.wide_lag_features(_read_daily_units(spark, data_dir))


WIDE_LAG_FEATURES_SQL = f"""
WITH {sql.DAILY_CTE}
SELECT *, lag(units_sold, 7) OVER series AS lag7_units, lag(units_sold, 28) OVER series AS lag28_units,
    avg(units_sold) OVER (series ROWS 6 PRECEDING) AS trailing_7_avg,
    avg(units_sold) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS prior_7_avg,
    CASE WHEN row_number() OVER series > 28
        THEN avg(units_sold) OVER (series ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) END AS prior_full_28_avg,
    lead(units_sold, 7) OVER series AS target7_units
FROM daily WINDOW series AS (PARTITION BY store_id, product_id ORDER BY date)"""


def promo_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for promotion timing, store-wide holidays, and own and competitor price changes."""
    return promotions.promotion_and_price_features(
        read_table(spark, data_dir, "daily_facts")
    )


PROMO_PRICE_FEATURES_SQL = f"""
WITH days AS (
    SELECT *, {sql.PROMO_FROM_TEXT} AS promo_flag FROM daily_facts WHERE {sql.KEY_NOT_NULL}
    {sql.SERIES_WINDOW} QUALIFY lead(date) OVER series IS DISTINCT FROM date),
runs AS (
    SELECT *, date - (row_number() OVER (PARTITION BY store_id, product_id, promo_flag ORDER BY date))::INT AS run
    FROM days)
SELECT date, store_id, product_id, promo_flag,
    sum(promo_flag) OVER (PARTITION BY store_id, product_id, promo_flag, run ORDER BY date)::INT AS promo_run_days,
    date - max(date) FILTER (promo_flag = 1) OVER earlier AS days_since_promo,
    avg(promo_flag) OVER (PARTITION BY date, store_id) AS store_promo_share,
    price - arg_max(price, date) OVER earlier AS price_change,
    competitor_pricing - arg_max(competitor_pricing, date) OVER earlier AS competitor_change,
    avg(price) OVER (PARTITION BY date, product_id) AS chain_mean_price
FROM runs WINDOW earlier AS (
    PARTITION BY store_id, product_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly totals with weekly lags and next week's total."""
    return series.weekly_features(_read_daily_units(spark, data_dir))


WEEKLY_FEATURES_SQL = f"""
WITH {sql.DAILY_CTE},
weeks AS (
    SELECT store_id, product_id, date_trunc('week', date)::DATE AS week_start,
        count(*)::INT AS days_present, sum(units_sold)::BIGINT AS weekly_units
    FROM daily GROUP BY ALL)
SELECT w.*,
    max(o.weekly_units) FILTER (o.week_start = w.week_start - 7) AS lag1_units,
    max(o.weekly_units) FILTER (o.week_start = w.week_start - 14) AS lag2_units,
    max(o.weekly_units) FILTER (o.week_start = w.week_start - 21) AS lag3_units,
    max(o.weekly_units) FILTER (o.week_start = w.week_start + 7) AS next_week_units
FROM weeks w JOIN weeks o USING (store_id, product_id) GROUP BY ALL"""


def volatility_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment the series into low, medium and high volatility tertiles."""
    return series.volatility_segments(_read_daily_units(spark, data_dir))


VOLATILITY_SEGMENTS_SQL = f"WITH {sql.DAILY_CTE} {sql.volatility_segments_sql('daily')}"


def series_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' outlier days under the 1.5 * IQR rule, with units capped at the nearest fence."""
    return series.find_outlier_days(_read_daily_units(spark, data_dir))


SERIES_OUTLIERS_SQL = f"""
WITH {sql.DAILY_CTE},
fences AS (
    SELECT store_id, product_id,
        quantile_cont(units_sold::DOUBLE, 0.25) AS q1, quantile_cont(units_sold::DOUBLE, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM daily GROUP BY store_id, product_id)
SELECT daily.*, lower_fence, upper_fence, if(units_sold < lower_fence, lower_fence, upper_fence) AS capped_units
FROM daily JOIN fences USING (store_id, product_id) WHERE units_sold NOT BETWEEN lower_fence AND upper_fence"""


def date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each record with its split under the closed-range and cutoff-date rules, and log the split sizes."""
    labelled = splits.with_date_splits(
        read_table(spark, data_dir, "daily_facts"), SplitDates()
    )
    logger.info("Rows on each side: %s", splits.split_sizes(labelled))
    return labelled.select(*_SALES, "range_split", "cut_split")


DATE_SPLIT_SQL = """
SELECT date, store_id, product_id, units_sold,
    CASE WHEN date <= DATE '2023-09-30' THEN 'train' WHEN date <= DATE '2024-01-01' THEN 'test' ELSE 'unused'
    END AS range_split,
    CASE WHEN date IS NULL THEN 'unused' WHEN date < DATE '2023-10-01' THEN 'train' ELSE 'test' END AS cut_split
FROM daily_facts"""


def positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an exact 80/20 train/test split, with records ordered by date, store, product and units."""
    return splits.with_positional_split(
        read_table(spark, data_dir, "daily_facts").select(*_SALES), _SALES
    )


POSITIONAL_SPLIT_SQL = """
SELECT row_number() OVER (
        ORDER BY date NULLS FIRST, store_id NULLS FIRST, product_id NULLS FIRST, units_sold NULLS FIRST) AS position,
    date, store_id, product_id, units_sold, if(5 * position <= 4 * count(*) OVER (), 'train', 'test') AS split_name
FROM daily_facts"""


def _read_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.aggregate_daily_units(read_table(spark, data_dir, "daily_facts"))
