"""Column names and declared schemas.

A *series* is a store-product pair. A record *key* identifies a series on a given date.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ("store_id", "product_id")
RECORD_KEY = ("date", *SERIES_KEY)

LAG_COLUMNS = ("lag1_units", "lag2_units", "lag3_units")
ROLLING_MEAN = "rolling_3d_avg"
CALENDAR_COLUMNS = ("day_of_week", "month", "year", "is_weekend")
TARGET = "next_day_units_sold"
PREDICTION = "predicted_next_day_units_sold"
ACTUAL = "actual_units_sold"

# The columns that the jobs use in calculations.
FACT_SCHEMA = StructType(
    [
        StructField("date", DateType()),
        StructField("store_id", StringType()),
        StructField("product_id", StringType()),
        StructField("units_sold", IntegerType()),
        StructField("price", DoubleType()),
        StructField("discount", DoubleType()),
        StructField("inventory_level", IntegerType()),
        StructField("competitor_pricing", DoubleType()),
        StructField("holiday_promotion", StringType()),
        StructField("weather_condition", StringType()),
    ]
)

# A raw daily record, as uploaded by a store.
RAW_SCHEMA = StructType(
    [
        *FACT_SCHEMA,
        StructField("category", StringType()),
        StructField("sales_area", StringType()),
        StructField("units_ordered", IntegerType()),
        StructField("season", StringType()),
        StructField("remark", StringType()),
    ]
)

# A daily report or correction sent after the historical load.
FEED_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("reported_at", TimestampNTZType()),
        *FACT_SCHEMA,
    ]
)

# The model-ready feature table.
FEATURE_SCHEMA = StructType(
    [
        *FACT_SCHEMA,
        *(StructField(name, IntegerType()) for name in LAG_COLUMNS),
        StructField(ROLLING_MEAN, DoubleType()),
        StructField("price_gap", DoubleType()),
        *(
            StructField(name, IntegerType())
            for name in (*CALENDAR_COLUMNS, "promo_flag", "weather_idx", TARGET)
        ),
    ]
)

PREDICTION_FIELD = StructField(PREDICTION, DoubleType())

FACT_COLUMNS = tuple(FACT_SCHEMA.names)
FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.names)
MEASURES = ("units_sold", "price", "discount", "inventory_level", "competitor_pricing")
ESSENTIAL_COLUMNS = (*RECORD_KEY, "units_sold", "price", "competitor_pricing")
