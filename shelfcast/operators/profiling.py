"""Data profiling for the daily fact table: column statistics, key counts, date ranges and totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shelfcast.functions.measures import LOW_DEMAND_THRESHOLD
from shelfcast.functions.pricing import promo_from_number, promo_from_text
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.encoding import ordinal_codes, with_ordinal_codes
from shelfcast.schema import MEASURES, SERIES_KEY

_STATISTICS = {
    "mean_value": F.avg,
    "stddev_value": F.stddev_samp,
    "min_value": F.min,
    "max_value": F.max,
}


def column_profile(rows: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return one row per column with its type, null count and, for measures, summary statistics, in one pass."""

    def build_profile_struct(position: int, field: StructField) -> Column:
        statistics = (
            (agg_func(field.name) if field.name in measures else F.lit(None))
            .cast("double")
            .alias(name)
            for name, agg_func in _STATISTICS.items()
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            (F.count("*") - F.count(field.name)).alias("null_count"),
            F.count(field.name).alias("value_count"),
            *statistics,
        )

    profiles = F.array(
        *(
            build_profile_struct(position, field)
            for position, field in enumerate(rows.schema, 1)
        )
    )
    return rows.agg(profiles.alias("columns")).select(F.inline("columns"))


def extent(facts: DataFrame, year: int) -> DataFrame:
    """Return exact row, store, product and series counts, the date range, and the distinct date count for ``year``.

    A null id counts as a distinct value.
    """
    series_df = facts.groupBy(*SERIES_KEY).count()
    dates_df = facts.select("date").distinct()
    date_stats = F.struct(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.year("date") == year).alias(f"dates_in_{year}"),
    )
    counts_df = series_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("row_count"),
        F.count_distinct(F.struct("store_id")).alias("store_count"),
        F.count_distinct(F.struct("product_id")).alias("product_count"),
        F.count("*").alias("series_count"),
    )
    return counts_df.withColumn("span", dates_df.agg(date_stats).scalar()).select(
        *counts_df.columns, "span.*"
    )


def value_counts(rows: DataFrame, column: str) -> DataFrame:
    """Count the rows for each value of a column, including null."""
    return rows.groupBy(column).agg(F.count("*").alias("row_count"))


def most_frequent(rows: DataFrame, column: str, k: int) -> DataFrame:
    """Return the ``k`` most frequent values, breaking ties by ascending value."""
    order_by = [F.desc("row_count"), F.asc(column)]
    top_df = value_counts(rows, column).orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"),
        column,
        "row_count",
    )


def weather_summary(facts: DataFrame) -> DataFrame:
    """Count rows per weather condition and add two ordinal codes: one ranks null first, the other encodes it as -1."""
    codes_df = ordinal_codes(
        facts, "weather_condition", "category_code", rank_null=False
    )
    min_code = codes_df.agg(F.min("category_code")).scalar()
    return with_ordinal_codes(
        value_counts(facts, "weather_condition"), codes_df
    ).select(
        "weather_condition",
        "row_count",
        (F.col("category_code") - min_code).alias("weather_idx"),
        "category_code",
    )


def promotion_spellings(facts: DataFrame) -> DataFrame:
    """Count rows per raw promotion value, and compare the flags from the text and numeric parsing rules."""
    raw_promo = F.col("holiday_promotion")
    return (
        value_counts(facts, "holiday_promotion")
        .withColumns(
            {
                "text_flag": promo_from_text(raw_promo),
                "number_flag": promo_from_number(raw_promo),
            }
        )
        .withColumn("rules_agree", F.col("text_flag").eqNullSafe(F.col("number_flag")))
    )


def product_coverage(facts: DataFrame) -> DataFrame:
    """Return the date range, row count and distinct store count for each product."""
    return facts.groupBy("product_id").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("row_count"),
        F.count_distinct("store_id").alias("store_count"),
    )


def daily_totals(facts: DataFrame) -> DataFrame:
    """Return the total units sold per day across all stores."""
    return facts.groupBy("date").agg(F.sum("units_sold").alias("total_units"))


def low_sales_by_product(
    facts: DataFrame, low: int = LOW_DEMAND_THRESHOLD
) -> DataFrame:
    """Return each product's count and share of rows with zero sales and with sales below ``low``."""
    units = F.col("units_sold")
    row_count = F.col("row_count")
    return (
        drop_null_rows(facts, ["units_sold"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(units == 0).alias("zero_count"),
            F.count_if(units < low).alias("low_count"),
        )
        .withColumns(
            {
                "zero_share": F.col("zero_count") / row_count,
                "low_share": F.col("low_count") / row_count,
            }
        )
    )


def sold_out_by_product(facts: DataFrame) -> DataFrame:
    """Return each product's stockout frequency and its counts of zero-sales days with and without inventory.

    Sales understate demand on stockout days, so a model trained on them underestimates it too.
    """
    units = F.col("units_sold")
    inventory = F.col("inventory_level")
    return (
        drop_null_rows(facts, ["units_sold", "inventory_level"])
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(units >= inventory).alias("sold_out_count"),
            F.count_if((units == 0) & (inventory <= 0)).alias("zero_without_stock"),
            F.count_if((units == 0) & (inventory > 0)).alias("zero_with_stock"),
        )
        .withColumn("sold_out_share", F.col("sold_out_count") / F.col("row_count"))
    )
