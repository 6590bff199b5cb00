"""Common table expressions and SQL fragments shared across queries."""

from shelfcast.schema import FACT_COLUMNS, RAW_SCHEMA, SERIES_KEY

FACT_SELECT_LIST = ", ".join(FACT_COLUMNS)
RECORD_ORDER = ", ".join(
    f"{name} NULLS FIRST" for name in RAW_SCHEMA.names if name not in SERIES_KEY
)
SERIES_WINDOW = (
    f"WINDOW series AS (PARTITION BY store_id, product_id ORDER BY {RECORD_ORDER})"
)
KEY_NOT_NULL = "date IS NOT NULL AND store_id IS NOT NULL AND product_id IS NOT NULL"
PROMO_FROM_TEXT = "coalesce(holiday_promotion IN ('1', 'yes', 'Yes', 'YES', 'true', 'True'), false)::INT"
PROMO_FROM_NUMBER = "CASE WHEN regexp_full_match(holiday_promotion, ' *[+-]?[0-9]+ *') THEN try_cast(holiday_promotion AS INT) END"
ROW_LAGS = ", ".join(
    f"lag(units_sold, {offset}) OVER series AS lag{offset}_units"
    for offset in (1, 2, 3)
)
ISO_CALENDAR = """(isodow(date) - 1)::INT AS day_of_week, month(date)::INT AS month, year(date)::INT AS year,
    (isodow(date) >= 6)::INT AS is_weekend"""
WEATHER_RANK = "(dense_rank() OVER (ORDER BY weather_condition NULLS FIRST) - 1)::INT"
WEATHER_CODE = """CASE WHEN weather_condition IS NULL THEN -1
    ELSE dense_rank() OVER (ORDER BY weather_condition NULLS LAST) - 1 END::INT"""

ESSENTIAL_CTE = f"""essential AS (
    SELECT DISTINCT * FROM daily_facts
    WHERE {KEY_NOT_NULL} AND units_sold IS NOT NULL AND price IS NOT NULL AND competitor_pricing IS NOT NULL)"""

STRICT_ROWS_CTE = f"""{ESSENTIAL_CTE},
strict_rows AS (
    SELECT {FACT_SELECT_LIST}, {ROW_LAGS},
        avg(units_sold) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_3d_avg,
        price - competitor_pricing AS price_gap, {ISO_CALENDAR}, {PROMO_FROM_TEXT} AS promo_flag,
        {WEATHER_CODE} AS weather_idx, lead(units_sold) OVER series AS next_day_units_sold,
        row_number() OVER series AS place
    FROM essential {SERIES_WINDOW}
    QUALIFY place > 3 AND next_day_units_sold IS NOT NULL)"""

DAILY_CTE = f"""daily AS (
    SELECT date, store_id, product_id, max(units_sold) AS units_sold
    FROM daily_facts WHERE {KEY_NOT_NULL} AND units_sold IS NOT NULL GROUP BY ALL)"""

LATEST_REPORTS_CTE = f"""winners AS (
    SELECT * FROM fact_feed WHERE {KEY_NOT_NULL}
    QUALIFY row_number() OVER (
        PARTITION BY date, store_id, product_id ORDER BY reported_at DESC, report_id DESC) = 1)"""


def standard_features_sql(source: str) -> str:
    """Build the SQL that computes the standard feature table from the ``source`` relation."""
    return f"""
    SELECT {FACT_SELECT_LIST}, {ROW_LAGS}, avg(units_sold) OVER (series ROWS 2 PRECEDING) AS rolling_3d_avg,
        price - competitor_pricing AS price_gap, {ISO_CALENDAR}, {PROMO_FROM_TEXT} AS promo_flag,
        {WEATHER_RANK} AS weather_idx, lead(units_sold) OVER series AS next_day_units_sold
    FROM (SELECT DISTINCT * FROM {source}) {SERIES_WINDOW}
    QUALIFY next_day_units_sold IS NOT NULL"""


def volatility_segments_sql(source: str) -> str:
    """Build the SQL that segments series by volatility. ``source`` must have one row per key."""
    return f"""
    SELECT *, CASE WHEN variation IS NULL THEN 'unrated' ELSE ['low', 'medium', 'high'][
        ntile(3) OVER (PARTITION BY variation IS NULL ORDER BY round(variation, 9), store_id, product_id)
    ] END AS segment
    FROM (
        SELECT store_id, product_id, count(*) AS day_count, avg(units_sold) AS mean_units,
            CASE WHEN avg(units_sold) > 0 THEN stddev_samp(units_sold) / avg(units_sold) END AS variation
        FROM {source} GROUP BY store_id, product_id)"""
