"""Daily time series and the features and statistics derived from them.

``aggregate_daily_units`` deduplicates keys, pre-aggregating hot series before any shuffle. Its output has at most one
row per series and calendar day, so a plain window over a series is bounded regardless of input skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.concurrency import estimate_task_count
from shelfcast.functions.calendar import week_start
from shelfcast.functions.lags import MeanFrame, mean_of_lags, rolling_mean, unit_lags
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.features import history_columns, record_sort_columns
from shelfcast.operators.ordering import top_k_per_group, with_global_row_number
from shelfcast.operators.skew import reduce_by_series, salted_join
from shelfcast.schema import (
    FACT_COLUMNS,
    RECORD_KEY,
    LAG_COLUMNS,
    ROLLING_MEAN,
    SERIES_KEY,
    TARGET,
)
from shelfcast.sources.scratch import materialize

SEGMENTS = ("low", "medium", "high")
UNRATED = "unrated"


def series_date_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by date. Use only on tables with one row per key."""
    return Window.partitionBy(*SERIES_KEY).orderBy("date")


def aggregate_daily_units(facts: DataFrame) -> DataFrame:
    """Return one row per non-null key with its maximum ``units_sold``."""
    sales_df = drop_null_rows(facts, [*RECORD_KEY, "units_sold"])
    return reduce_by_series(
        sales_df,
        lambda df: df.groupBy(*RECORD_KEY).agg(F.max("units_sold").alias("units_sold")),
    )


def get_latest_per_series(facts: DataFrame) -> DataFrame:
    """Return the latest record for each series. All column values come from the same row."""
    records_df = drop_null_rows(facts.select(*FACT_COLUMNS), RECORD_KEY)
    if estimate_task_count(records_df) > 1:
        # Ranking sorts all candidate rows, so filter to each series' latest date first.
        latest_dates_df = materialize(
            records_df.groupBy(*SERIES_KEY).agg(F.max("date").alias("date"))
        )
        records_df = salted_join(records_df, latest_dates_df, RECORD_KEY, "left_semi")
    return get_latest_per_group(records_df, SERIES_KEY)


def get_latest_per_group(facts: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Return each group's latest record with a non-null key, ordered by date with the other columns as tiebreakers."""
    records_df = drop_null_rows(facts.select(*FACT_COLUMNS), RECORD_KEY)
    return top_k_per_group(
        records_df,
        group_by,
        [F.desc(column) for column in record_sort_columns(records_df)],
        1,
    ).drop("position")


def fill_calendar(daily_df: DataFrame, reach: int | None = None) -> DataFrame:
    """Add a row with null units for each missing day between a series' first and last date.

    If ``reach`` is given, fill at most that many days per gap. This is enough for window offsets of up to
    ``reach`` rows, and stops an outlier date from generating centuries of rows.
    """
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(series_date_window()), 1), "date"
    )
    if reach is not None:
        fill_end_date = F.least(fill_end_date, F.date_add("date", reach))
    return (
        daily_df.withColumn("_until", fill_end_date)
        .withColumn("_day", F.explode(F.sequence("date", "_until")))
        .select(
            F.col("_day").alias("date"),
            *SERIES_KEY,
            F.when(F.col("_day") == F.col("date"), F.col("units_sold")).alias(
                "units_sold"
            ),
        )
    )


def calendar_day_features(daily_df: DataFrame) -> DataFrame:
    """Compute the lags, trailing mean and target by calendar day. Missing days are treated as null, not zero."""
    feature_columns = {
        "is_filled": F.col("units_sold").isNull(),
        **history_columns(series_date_window()),
    }
    filled_df = fill_calendar(daily_df).withColumns(feature_columns)
    return filled_df.select(
        *RECORD_KEY,
        "units_sold",
        "is_filled",
        *LAG_COLUMNS,
        mean_of_lags().alias(ROLLING_MEAN),
        TARGET,
    )


def wide_lag_features(
    daily_df: DataFrame, short_period: int = 7, long_period: int = 28, horizon: int = 7
) -> DataFrame:
    """Add longer-range lags and rolling means, and a target at ``horizon``. Offsets are in rows, not calendar days."""
    return daily_df.withColumns(
        {
            **unit_lags(series_date_window(), (short_period, long_period)),
            f"trailing_{short_period}_avg": rolling_mean(
                series_date_window(), short_period, MeanFrame.TRAILING
            ),
            f"prior_{short_period}_avg": rolling_mean(
                series_date_window(), short_period, MeanFrame.PRIOR
            ),
            f"prior_full_{long_period}_avg": rolling_mean(
                series_date_window(), long_period, MeanFrame.PRIOR_FULL
            ),
            f"target{horizon}_units": F.lead("units_sold", horizon).over(
                series_date_window()
            ),
        }
    )


def autocorrelation(daily_df: DataFrame, max_lag: int = 28) -> DataFrame:
    """Compute the autocorrelation of sales at lags of 1 to ``max_lag`` calendar days, to guide lag selection.

    Each series is standardised first, so that differences in scale neither inflate the autocorrelation nor let
    high-volume series dominate. Constant series and missing days contribute no pairs.
    """
    series_window = series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    units = F.col("units_sold")
    z_score = F.try_divide(
        units - F.avg(units).over(series_window),
        F.stddev_pop(units).over(series_window),
    )
    lag_products = [
        F.col("score") * F.lag("score", lag).over(series_date_window())
        for lag in range(1, max_lag + 1)
    ]
    return (
        fill_calendar(daily_df, max_lag)
        .withColumn("score", z_score)
        .select(F.array(*lag_products).alias("products"))
        .select(F.posexplode("products"))
        .groupBy((F.col("pos") + 1).alias("lag_days"))
        .agg(F.count("col").alias("pair_count"), F.avg("col").alias("autocorrelation"))
        .filter(F.col("pair_count") > 0)
    )


def weekly_totals(daily_df: DataFrame) -> DataFrame:
    """Sum units per series and Monday-to-Sunday week. The result is partitioned by series for downstream windows."""
    return (
        daily_df.repartition(*SERIES_KEY)
        .groupBy(*SERIES_KEY, week_start("date").alias("week_start"))
        .agg(
            F.count("*").cast("int").alias("days_present"),
            F.sum("units_sold").alias("weekly_units"),
        )
    )


def week_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a range window over ``weekly_totals``, with offsets in calendar weeks from the current row's week."""
    return (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(7 * start_offset, 7 * end_offset)
    )


def value_at_week_offset(column: Column | str, weeks: int) -> Column:
    """Return the series' value ``weeks`` calendar weeks later (earlier if negative), or null if that week is missing."""
    return F.max(column).over(week_range_window(weeks, weeks))


def weekly_features(daily_df: DataFrame) -> DataFrame:
    """Return weekly totals with three weekly lags and next week's total. Partial weeks are not scaled."""
    lags = {
        name: value_at_week_offset("weekly_units", -lag)
        for lag, name in enumerate(LAG_COLUMNS, 1)
    }
    return weekly_totals(daily_df).withColumns(
        {**lags, "next_week_units": value_at_week_offset("weekly_units", 1)}
    )


def volatility_segments(daily_df: DataFrame) -> DataFrame:
    """Segment the series into tertiles by coefficient of variation.

    A series with a single day or a non-positive mean is unrated.
    """
    mean = F.avg("units_sold")
    stats_df = daily_df.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("day_count"),
        mean.alias("mean_units"),
        F.when(mean > 0, F.stddev_samp("units_sold") / mean).alias("variation"),
    )
    # Round so that floating-point summation order does not affect the ranking of equally volatile series.
    ranked_df = with_global_row_number(
        stats_df, [F.round("variation", 9).asc_nulls_last(), *SERIES_KEY]
    )
    rated_count = ranked_df.agg(F.count("variation")).scalar()
    rank = F.col("position")
    low, medium, high = SEGMENTS
    segment = (
        F.when(F.col("variation").isNull(), UNRATED)
        .when(rank <= F.ceil(rated_count / 3), low)
        .when(rank <= rated_count - F.floor(rated_count / 3), medium)
        .otherwise(high)
    )
    return ranked_df.withColumn("segment", segment).drop("position")


def find_outlier_days(daily_df: DataFrame, reach: float = 1.5) -> DataFrame:
    """Return days more than ``reach`` interquartile ranges outside their series' quartiles, with a capped value."""
    quartiles = F.percentile("units_sold", [0.25, 0.75]).over(
        Window.partitionBy(*SERIES_KEY)
    )
    q1 = F.col("_quartiles")[0]
    q3 = F.col("_quartiles")[1]
    units = F.col("units_sold")
    return (
        daily_df.withColumn("_quartiles", quartiles)
        .withColumns(
            {
                "lower_fence": q1 - reach * (q3 - q1),
                "upper_fence": q3 + reach * (q3 - q1),
            }
        )
        .filter(~units.between(F.col("lower_fence"), F.col("upper_fence")))
        .withColumn(
            "capped_units", F.least(F.greatest(units, "lower_fence"), "upper_fence")
        )
        .drop("_quartiles")
    )
