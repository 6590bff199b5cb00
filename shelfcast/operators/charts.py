"""Source tables for the dashboard charts.

Dashboards compare a forecast with the actual for the *same* date, although it predicts the next day.
``accuracy`` compares it with the actual for its target date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import train_test_label
from shelfcast.functions.measures import abs_error
from shelfcast.operators.cleaning import (
    drop_null_rows,
    filter_by_date,
    filter_to_date_range_of,
)
from shelfcast.operators.ordering import top_k_per_group
from shelfcast.operators.skew import skew_safe_join
from shelfcast.schema import ACTUAL, RECORD_KEY, PREDICTION, SERIES_KEY

_AXIS_MARGIN = 1.05


def daily_store_actuals(facts: DataFrame) -> DataFrame:
    """Compute total and mean units sold per day and store."""
    return (
        drop_null_rows(facts, ["date", "store_id"])
        .groupBy("date", "store_id")
        .agg(*units_sold_aggregates())
    )


def units_sold_aggregates() -> list[Column]:
    """Return sum and mean expressions for ``units_sold``. With no non-null values, the sum is 0 and the mean is null."""
    return [
        F.zeroifnull(F.sum("units_sold")).alias("total_units_sold"),
        F.avg("units_sold").alias("avg_units_sold"),
    ]


def daily_product_predictions(forecast: DataFrame) -> DataFrame:
    """Compute the mean prediction per day and product across stores."""
    return forecast.groupBy("date", "product_id").agg(
        F.avg(PREDICTION).alias(PREDICTION)
    )


def forecast_with_actuals(forecast: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join the forecast to all actuals with the same record key and add the absolute error."""
    joined = skew_safe_join(
        forecast,
        _select_actuals(filter_to_date_range_of(facts, forecast)),
        RECORD_KEY,
        "left",
    )
    return joined.select(*forecast.columns, ACTUAL, abs_error().alias("abs_error"))


def scatter_points(forecast: DataFrame, facts: DataFrame, day: date) -> DataFrame:
    """Return actual and predicted units for series present in both tables on ``day``."""
    joined = skew_safe_join(
        _select_predictions(filter_by_date(forecast, day)),
        _select_actuals(filter_by_date(facts, day)),
        RECORD_KEY,
    )
    return joined.select(*SERIES_KEY, ACTUAL, PREDICTION)


def scatter_summary(forecast: DataFrame, facts: DataFrame, day: date) -> DataFrame:
    """Compute the row count, MAE and axis limit of ``forecast_with_actuals``, for ``day`` and for ``all`` days."""
    scopes = F.when(F.col("date") == day, F.lit(["all", day.isoformat()])).otherwise(
        F.lit(["all"])
    )
    return (
        _aggregate_comparison_by_level(forecast, facts)
        .withColumn("date_scope", F.explode(scopes))
        .groupBy("date_scope")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("points").alias("point_count"),
            F.try_divide(F.sum("error"), F.sum("points")).alias("mae"),
            (_AXIS_MARGIN * F.max("largest")).alias("axis_limit"),
        )
    )


def scatter_sample(
    forecast: DataFrame, facts: DataFrame, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` points per store and add the store's total point count.

    Keys are selected in seeded hash order, so the sample does not depend on row order.
    """
    grouped = _union_forecast_and_actuals(
        forecast, filter_to_date_range_of(facts, forecast)
    ).groupBy(*RECORD_KEY)
    points = grouped.agg(
        F.max(ACTUAL).alias(ACTUAL), F.max(PREDICTION).alias(PREDICTION)
    )
    points = drop_null_rows(points, points.columns)
    sampled = top_k_per_group(
        points,
        ["store_id"],
        [F.xxhash64(F.lit(seed), *RECORD_KEY), *RECORD_KEY],
        sample_size,
    )
    store_counts = points.groupBy("store_id").agg(F.count("*").alias("store_points"))
    return sampled.join(store_counts, "store_id").select(
        *points.columns, "store_points"
    )


def demand_trend(forecast: DataFrame, facts: DataFrame, test_start: date) -> DataFrame:
    """Compute mean actual and predicted units per day, with a train/test split label."""
    return (
        drop_null_rows(_union_forecast_and_actuals(forecast, facts), ["date"])
        .groupBy("date")
        .agg(
            F.avg(ACTUAL).alias("avg_actual_units"),
            F.avg(PREDICTION).alias("avg_predicted_units"),
        )
        .withColumn("split_side", train_test_label(test_start))
    )


def compare_group_means(
    forecast: DataFrame,
    facts: DataFrame,
    group_columns: list[str],
    tolerance: float = 20,
) -> DataFrame:
    """Compare the mean actual and prediction for groups that have both, flagging differences below ``tolerance``."""
    actuals = (
        filter_to_date_range_of(facts, forecast) if "date" in group_columns else facts
    )
    means = _union_forecast_and_actuals(forecast, actuals).groupBy(*group_columns)
    means = means.agg(
        F.avg(ACTUAL).alias("mean_actual"), F.avg(PREDICTION).alias("mean_predicted")
    )
    is_close = F.round(abs_error("mean_actual", "mean_predicted"), 6) < tolerance
    return drop_null_rows(means, means.columns).withColumn("is_close", is_close)


def top_products(
    forecast: DataFrame, facts: DataFrame, day: date, k: int = 20
) -> DataFrame:
    """Return each store's top ``k`` forecast rows by actual sales on ``day``, with actual and predicted units.

    Only the first ``k`` rows per key on either side can appear in the result, so both sides are limited
    before the join. This bounds the fan-out from duplicate keys.
    """
    actual_desc = F.desc_nulls_last(ACTUAL)
    prediction_asc = F.asc_nulls_last(PREDICTION)
    predictions = top_k_per_group(
        _select_predictions(filter_by_date(forecast, day)),
        RECORD_KEY,
        [prediction_asc],
        k,
    ).drop("position")
    actuals = top_k_per_group(
        _select_actuals(filter_by_date(facts, day)), RECORD_KEY, [actual_desc], k
    ).drop("position")
    joined = predictions.join(actuals, list(RECORD_KEY), "left")
    top_k = top_k_per_group(
        joined, ["store_id"], [actual_desc, "product_id", prediction_asc], k
    )
    return top_k.select("store_id", "position", "product_id", ACTUAL, PREDICTION)


def product_bars(
    forecast: DataFrame, facts: DataFrame, store_id: str, day: date, k: int = 20
) -> DataFrame:
    """Unpivot one store's ``top_products`` to long format, with an ``actual`` and a ``predicted`` bar for each."""
    store_filter = F.col("store_id") == store_id
    top_k = top_products(
        forecast.filter(store_filter), facts.filter(store_filter), day, k
    )
    bars = top_k.withColumnsRenamed({ACTUAL: "actual", PREDICTION: "predicted"})
    return bars.unpivot(
        ["store_id", "position", "product_id"], ["actual", "predicted"], "bar", "units"
    )


def _select_actuals(facts: DataFrame) -> DataFrame:
    return facts.select(*RECORD_KEY, F.col("units_sold").alias(ACTUAL))


def _select_predictions(forecast: DataFrame) -> DataFrame:
    return forecast.select(*RECORD_KEY, PREDICTION)


def _union_forecast_and_actuals(forecast: DataFrame, facts: DataFrame) -> DataFrame:
    """Union predictions and actuals so that one aggregation can replace two aggregations and a join."""
    predictions = _select_predictions(forecast).withColumn("is_forecast", F.lit(True))
    return (
        _select_actuals(facts)
        .withColumn("is_forecast", F.lit(False))
        .unionByName(predictions, allowMissingColumns=True)
    )


def _aggregate_comparison_by_level(forecast: DataFrame, facts: DataFrame) -> DataFrame:
    """Aggregate over all prediction-actual pairs of each key without performing the many-to-many join.

    Actuals are integers, so all predictions with the same floor, their *level*, are at or above the
    same actuals and below all others. Their total absolute error can therefore be derived from counts
    and sums, using one row per key and level regardless of how many duplicates the key has.
    """
    level_stats = (
        drop_null_rows(
            _union_forecast_and_actuals(
                forecast, filter_to_date_range_of(facts, forecast)
            ),
            RECORD_KEY,
        )
        .groupBy(*RECORD_KEY, F.floor(F.coalesce(PREDICTION, ACTUAL)).alias("level"))
        .agg(
            F.count_if("is_forecast").alias("forecast_rows"),
            F.count(PREDICTION).alias("predictions"),
            F.sum(PREDICTION).alias("predicted_sum"),
            F.max(PREDICTION).alias("predicted_max"),
            F.count_if(~F.col("is_forecast")).alias("fact_rows"),
            F.count(ACTUAL).alias("actuals"),
        )
    )
    running_window = Window.partitionBy(*RECORD_KEY).orderBy("level")
    key_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def below_minus_above(value: Column) -> Column:
        return 2 * F.sum(value).over(running_window) - F.sum(value).over(key_window)

    actual_count = F.col("actuals")
    prediction_count = F.col("predictions")
    level = F.col("level").cast("double")
    error = F.col("predicted_sum") * below_minus_above(
        actual_count
    ) - prediction_count * below_minus_above(actual_count * level)
    return level_stats.select(
        "date",
        (
            F.col("forecast_rows")
            * F.greatest(F.sum("fact_rows").over(key_window), F.lit(1))
        ).alias("rows"),
        (prediction_count * F.sum(actual_count).over(key_window)).alias("points"),
        error.alias("error"),
        F.greatest(
            "predicted_max", F.max(F.when(actual_count > 0, level)).over(key_window)
        ).alias("largest"),
    ).filter(F.col("rows") > 0)
