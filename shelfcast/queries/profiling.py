"""Queries that profile the daily table."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import TRAINING_FEATURES, SplitDates
from shelfcast.operators import distributions, profiling, series, sketches
from shelfcast.operators.cleaning import standardise_columns
from shelfcast.operators.features import build_features
from shelfcast.operators.splits import split_by_date
from shelfcast.plans.profile import profile_table, read_listings, store_profile
from shelfcast.queries import shared_sql as sql
from shelfcast.schema import MEASURES, RAW_SCHEMA
from shelfcast.sources.scratch import unique_folder_path
from shelfcast.sources.tables import read_table, register_view

_CORRELATED_FEATURES = ("units_sold", *TRAINING_FEATURES)

_PLOTTED = """plotted AS (
    SELECT price, discount, units_sold::DOUBLE AS units_sold FROM daily_facts
    WHERE price IS NOT NULL AND discount IS NOT NULL AND units_sold IS NOT NULL)"""


def profile_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog table's column types, null counts and summary statistics, and show five sample rows."""
    return profile_table(spark, register_view(spark, data_dir, "daily_facts"))


PROFILE_FACT_TABLE_SQL = " UNION ALL ".join(
    f"""
SELECT '{field.name}' AS column_name, {position} AS position, '{field.dataType.simpleString()}' AS data_type,
    count(*) - count({field.name}) AS null_count, count({field.name}) AS value_count,
    avg(x) AS mean_value, stddev_samp(x) AS stddev_value, min(x) AS min_value, max(x) AS max_value
FROM (SELECT *, {field.name if field.name in MEASURES else "NULL"}::DOUBLE AS x FROM daily_facts)"""
    for position, field in enumerate(RAW_SCHEMA, 1)
)


def export_profile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling reports for the catalog table, and read the four main ones back, preserving row order."""
    facts = standardise_columns(
        spark.table(register_view(spark, data_dir, "daily_facts"))
    )
    return read_listings(store_profile(facts, unique_folder_path(spark, "profile")))


EXPORT_PROFILE_REPORTS_SQL = """
WITH products AS (SELECT product_id AS item, count(*) AS amount FROM daily_facts GROUP BY ALL),
weather AS (SELECT weather_condition AS item, count(*) AS amount FROM daily_facts GROUP BY ALL),
days AS (SELECT date::TEXT AS item, sum(units_sold)::BIGINT AS amount FROM daily_facts GROUP BY ALL)
SELECT 'product_coverage' AS report_name, row_number() OVER (ORDER BY item NULLS FIRST) AS position, * FROM products
UNION ALL SELECT 'daily_totals', row_number() OVER (ORDER BY item NULLS FIRST), * FROM days
UNION ALL SELECT 'weather_counts', row_number() OVER (ORDER BY amount DESC, item NULLS FIRST), * FROM weather
UNION ALL SELECT 'top_products', row_number() OVER (ORDER BY amount DESC, item NULLS FIRST) AS place, * FROM products
    QUALIFY place <= 5"""


def key_and_date_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of stores, products and series, and the table's date range."""
    return profiling.extent(read_table(spark, data_dir, "daily_facts"), 2024)


KEY_AND_DATE_EXTENT_SQL = """
SELECT count(*) AS row_count, count(DISTINCT [store_id]) AS store_count, count(DISTINCT [product_id]) AS product_count,
    count(DISTINCT [store_id, product_id]) AS series_count, min(date) AS first_date, max(date) AS last_date,
    count(DISTINCT date) FILTER (year(date) = 2024) AS dates_in_2024
FROM daily_facts"""


def top_products_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by row count."""
    return profiling.most_frequent(
        read_table(spark, data_dir, "daily_facts"), "product_id", 5
    )


TOP_PRODUCTS_BY_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, product_id NULLS FIRST)::INT AS position,
    product_id, count(*) AS row_count
FROM daily_facts GROUP BY product_id QUALIFY position <= 5"""


def weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather condition's row count and its code under both encodings."""
    return profiling.weather_summary(read_table(spark, data_dir, "daily_facts"))


WEATHER_CODES_SQL = f"""
SELECT weather_condition, count(*) AS row_count, {sql.WEATHER_RANK} AS weather_idx, {sql.WEATHER_CODE} AS category_code
FROM daily_facts GROUP BY weather_condition"""


def promo_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the text and numeric flag rules parse each distinct value of ``holiday_promotion``."""
    return profiling.promotion_spellings(read_table(spark, data_dir, "daily_facts"))


PROMO_FLAG_AUDIT_SQL = f"""
SELECT holiday_promotion, count(*) AS row_count, {sql.PROMO_FROM_TEXT} AS text_flag,
    {sql.PROMO_FROM_NUMBER} AS number_flag, coalesce(number_flag = text_flag, false) AS rules_agree
FROM daily_facts GROUP BY holiday_promotion"""


def product_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's date range, row count and store count."""
    return profiling.product_coverage(read_table(spark, data_dir, "daily_facts"))


PRODUCT_COVERAGE_SQL = """
SELECT product_id, min(date) AS start_date, max(date) AS end_date, count(*) AS row_count,
    count(DISTINCT store_id) AS store_count
FROM daily_facts GROUP BY product_id"""


def daily_total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per day across the chain."""
    return profiling.daily_totals(read_table(spark, data_dir, "daily_facts"))


DAILY_TOTAL_UNITS_SQL = (
    "SELECT date, sum(units_sold)::BIGINT AS total_units FROM daily_facts GROUP BY date"
)


def zero_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of zero-sales and low-sales records per product."""
    return profiling.low_sales_by_product(read_table(spark, data_dir, "daily_facts"))


ZERO_SALES_PROFILE_SQL = """
SELECT product_id, count(*) AS row_count, count(*) FILTER (units_sold = 0) AS zero_count,
    count(*) FILTER (units_sold < 10) AS low_count,
    zero_count / row_count AS zero_share, low_count / row_count AS low_share
FROM daily_facts WHERE units_sold IS NOT NULL GROUP BY product_id"""


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for price, discount and units sold."""
    return distributions.box_plot(read_table(spark, data_dir, "daily_facts"))


BOX_PLOT_STATS_SQL = f"""
WITH {_PLOTTED},
long AS (UNPIVOT plotted ON price, discount, units_sold INTO NAME measure VALUE x),
quartiles AS (
    SELECT measure, count(*) AS n, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
    FROM long GROUP BY measure),
evaluated AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM long JOIN quartiles USING (measure))
SELECT measure, n, q1, median, q3, min(x) FILTER (inside) AS whisker_low, max(x) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS outlier_count
FROM evaluated GROUP BY ALL"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between price, discount and units sold."""
    return distributions.correlation_matrix(read_table(spark, data_dir, "daily_facts"))


CORRELATION_MATRIX_SQL = f"WITH {_PLOTTED}" + " UNION ALL ".join(
    f"""
SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n, nullif(corr({a}, {b}), 'NaN') AS correlation
FROM plotted"""
    for a in distributions.PLOT_MEASURES
    for b in distributions.PLOT_MEASURES
)


def demand_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of units sold with a bin width of ten."""
    return distributions.histogram(read_table(spark, data_dir, "daily_facts"))


DEMAND_HISTOGRAM_SQL = """
SELECT floor(units_sold / 10)::BIGINT * 10 AS bin_start, count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS row_share,
    sum(count(*)) OVER (ORDER BY bin_start) / sum(count(*)) OVER () AS cumulative_share
FROM daily_facts WHERE units_sold IS NOT NULL GROUP BY bin_start"""


def demand_by_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand by weekday, month, promotion, weather and price position, normalised by series mean."""
    return distributions.demand_by_driver(read_table(spark, data_dir, "daily_facts"))


DEMAND_BY_DRIVER_SQL = f"""
WITH used AS (
    SELECT units_sold, avg(units_sold) OVER (PARTITION BY store_id, product_id) AS series_mean,
        (isodow(date) - 1)::TEXT AS day_of_week, month(date)::TEXT AS month, {sql.PROMO_FROM_TEXT}::TEXT AS promo_flag,
        weather_condition AS weather,
        ['cheaper', 'equal', 'dearer'][2 + sign(price - competitor_pricing)] AS price_position
    FROM daily_facts WHERE {sql.KEY_NOT_NULL} AND units_sold IS NOT NULL)
SELECT driver, driver_value, count(*) AS row_count, avg(units_sold) AS mean_units,
    CASE WHEN sum(series_mean) > 0 THEN sum(units_sold) / sum(series_mean) END AS demand_index
FROM used UNPIVOT INCLUDE NULLS (driver_value FOR driver IN (day_of_week, month, promo_flag, weather, price_position))
GROUP BY driver, driver_value"""


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with next-day sales over the training period."""
    training, _ = split_by_date(
        build_features(read_table(spark, data_dir, "daily_facts")), SplitDates()
    )
    return distributions.target_correlations(training, _CORRELATED_FEATURES)


FEATURE_TARGET_CORRELATIONS_SQL = (
    f"WITH features AS ({sql.standard_features_sql('daily_facts')})"
    + " UNION ALL ".join(f"""
SELECT '{name}' AS feature, count({name}) AS n, count(*) - count({name}) AS null_count,
    nullif(corr({name}, next_day_units_sold), 'NaN') AS correlation
FROM features WHERE date <= DATE '2023-09-30'""" for name in _CORRELATED_FEATURES)
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training and test periods."""
    features = build_features(read_table(spark, data_dir, "daily_facts"))
    return distributions.feature_drift(features, _CORRELATED_FEATURES, SplitDates())


FEATURE_DRIFT_SQL = (
    f"WITH features AS ({sql.standard_features_sql('daily_facts')})"
    + " UNION ALL ".join(f"""
SELECT feature, count(train) AS train_values, count(test) AS test_values,
    avg(train) AS train_mean, avg(test) AS test_mean,
    (test_mean - train_mean) / nullif(stddev_samp(train), 0) AS mean_shift,
    min(test) < min(train) OR max(test) > max(train) AS leaves_range
FROM (
    SELECT '{name}' AS feature, CASE WHEN date <= DATE '2023-09-30' THEN {name} END AS train,
        CASE WHEN date >= DATE '2023-10-01' THEN {name} END AS test
    FROM features WHERE date <= DATE '2024-01-01')
GROUP BY feature""" for name in _CORRELATED_FEATURES)
)


def demand_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of sales at lags of 1 to 28 days, to guide lag feature selection."""
    return series.autocorrelation(
        series.aggregate_daily_units(read_table(spark, data_dir, "daily_facts"))
    )


DEMAND_AUTOCORRELATION_SQL = f"""
WITH {sql.DAILY_CTE},
scores AS (
    SELECT *, (units_sold - avg(units_sold) OVER series) / stddev_pop(units_sold) OVER series AS score
    FROM daily WINDOW series AS (PARTITION BY store_id, product_id)
    QUALIFY min(units_sold) OVER series < max(units_sold) OVER series)
SELECT lag_days, count(*) AS pair_count, avg(later.score * earlier.score) AS autocorrelation
FROM (SELECT *, unnest(range(1, 29))::INT AS lag_days FROM scores) later
JOIN scores earlier ON earlier.store_id = later.store_id AND earlier.product_id = later.product_id
    AND earlier.date = later.date - lag_days
GROUP BY lag_days"""


def sold_out_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's stockout rate, and count its zero-sales days with and without stock."""
    return profiling.sold_out_by_product(read_table(spark, data_dir, "daily_facts"))


SOLD_OUT_PROFILE_SQL = """
SELECT product_id, count(*) AS row_count, count(*) FILTER (units_sold >= inventory_level) AS sold_out_count,
    count(*) FILTER (units_sold = 0 AND inventory_level <= 0) AS zero_without_stock,
    count(*) FILTER (units_sold = 0 AND inventory_level > 0) AS zero_with_stock,
    sold_out_count / row_count AS sold_out_share
FROM daily_facts WHERE units_sold IS NOT NULL AND inventory_level IS NOT NULL GROUP BY product_id"""


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of stores, products and series, per month and overall."""
    return sketches.approx_monthly_key_counts(
        read_table(spark, data_dir, "daily_facts")
    )


def approx_store_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate quartiles and 99th percentile of price, discount and units sold per store."""
    return sketches.approx_quantiles_by_group(
        read_table(spark, data_dir, "daily_facts"), "store_id"
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores, products and weather conditions that appear in at least 1% of the records."""
    facts = read_table(spark, data_dir, "daily_facts")
    return sketches.frequent_values(
        facts, ["store_id", "product_id", "weather_condition"]
    )
