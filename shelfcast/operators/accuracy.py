"""Accuracy metrics for next-day predictions.

A prediction targets the day after its ``date``. A *pair* is a prediction joined to the actual for
that target date, in the columns ``predicted_next_day_units_sold`` and ``actual_units_sold``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_start
from shelfcast.functions.measures import (
    LOW_DEMAND_THRESHOLD,
    abs_error,
    band_start,
    correlation,
    mae,
    mape,
    mape_epsilon,
    rmse,
    stable_stddev,
)
from shelfcast.operators.cleaning import drop_null_rows, filter_to_date_range_of
from shelfcast.operators.ordering import top_k_per_group, with_global_row_number
from shelfcast.operators.series import (
    UNRATED,
    series_date_window,
    aggregate_daily_units,
)
from shelfcast.operators.skew import salted_join
from shelfcast.schema import ACTUAL, RECORD_KEY, PREDICTION, SERIES_KEY

_TARGET_KEY = ("target_date", *SERIES_KEY)

# Grouping columns for each level at which daily predictions are aggregated.
_LEVELS = {
    "series_day": ("store_id", "product_id", "target_date"),
    "series_week": ("store_id", "product_id", "target_week"),
    "product_day": ("product_id", "target_date"),
    "store_day": ("store_id", "target_date"),
    "chain_day": ("target_date",),
}


def with_next_day_actuals(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the ``target_date`` actual and absolute error to each prediction. Both are null if there is no actual."""
    joined = _join_on_target_date(
        predictions, _actuals_in_date_range(predictions, facts), "left"
    )
    return joined.select(
        *RECORD_KEY, "target_date", PREDICTION, ACTUAL, abs_error().alias("abs_error")
    )


def next_day_pairs(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    """Join predictions to next-day actuals, keeping rows where both are non-null."""
    return drop_null_rows(
        with_next_day_actuals(predictions, facts), [PREDICTION, ACTUAL]
    )


def overall_metrics(
    pairs: DataFrame, threshold: int = LOW_DEMAND_THRESHOLD
) -> DataFrame:
    """Return one row with RMSE, MAE, three MAPE variants and the sample counts that explain their differences."""
    actual = F.col(ACTUAL)
    return pairs.agg(
        F.bround(rmse(), 4).alias("rmse"),
        F.bround(mae(), 4).alias("mae"),
        F.bround(mape(), 4).alias("mape_all"),
        F.bround(mape(above=threshold), 4).alias(f"mape_filtered_gt{threshold}"),
        mape_epsilon().alias("mape_epsilon"),
        F.count("*").alias("test_samples"),
        F.count_if(actual == 0).alias("zero_sale_samples"),
        F.count_if(actual < threshold).alias("low_sale_samples"),
    )


def errors_by(pairs: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Compute the pair count, RMSE and MAE per group."""
    return pairs.groupBy(*group_columns).agg(
        F.count("*").alias("n"), rmse().alias("rmse"), mae().alias("mae")
    )


def error_ranking(pairs: DataFrame, group: str) -> DataFrame:
    """Round each group's errors to two decimals and rank the groups, with ``position`` 1 for the lowest RMSE."""
    errors = errors_by(pairs, group).withColumns(
        {"rmse": F.bround("rmse", 2), "mae": F.bround("mae", 2)}
    )
    return with_global_row_number(errors, ["rmse", group]).withColumn(
        "position", F.col("position").cast("int")
    )


def error_report(pairs: DataFrame, threshold: int = LOW_DEMAND_THRESHOLD) -> DataFrame:
    """Compute error metrics and low-demand counts overall, per store and per product in a single pass."""
    actual = F.col(ACTUAL)
    return (
        pairs.select(ACTUAL, PREDICTION, _explode_report_groups())
        .groupBy("level", "group_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(actual == 0).alias("zero_count"),
            F.count_if(actual < threshold).alias("low_count"),
            rmse().alias("rmse"),
            mae().alias("mae"),
            mape(above=threshold).alias("mape_filtered"),
        )
    )


def compare_models(old_df: DataFrame, new_df: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare two models' errors overall, per store and per product, flagging where the new RMSE is lower.

    Both are evaluated on the same keys: those with an actual and a prediction from each model.
    Predictions with duplicate keys are averaged first.
    """
    combined = old_df.select(*RECORD_KEY, F.col(PREDICTION).alias("old"))
    combined = combined.unionByName(
        new_df.select(*RECORD_KEY, F.col(PREDICTION).alias("new")),
        allowMissingColumns=True,
    )
    means = (
        drop_null_rows(combined, RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(F.avg("old").alias("old"), F.avg("new").alias("new"))
    )
    actuals = _actuals_in_date_range(new_df, facts).withColumn(
        "date", F.date_sub("date", 1)
    )
    metrics = [
        metric(ACTUAL, model).alias(f"{model}_{metric.__name__}")
        for model in ("old", "new")
        for metric in (rmse, mae)
    ]
    return (
        drop_null_rows(means, ["old", "new"])
        .join(actuals, list(RECORD_KEY))
        .select("old", "new", ACTUAL, _explode_report_groups())
        .groupBy("level", "group_id")
        .agg(F.count("*").alias("n"), *metrics)
        .withColumn("is_better", F.col("new_rmse") < F.col("old_rmse"))
    )


def errors_by_demand_level(pairs: DataFrame, band_width: int = 50) -> DataFrame:
    """Compute the magnitude and direction of prediction errors per bin of actual sales."""
    actual = F.col(ACTUAL)
    predicted = F.col(PREDICTION)
    return pairs.groupBy(band_start(ACTUAL, band_width).alias("band_start")).agg(
        F.count("*").alias("n"),
        F.avg(actual).alias("mean_actual"),
        F.avg(predicted).alias("mean_predicted"),
        mae().alias("mae"),
        F.count_if(predicted < actual).alias("under_count"),
        F.count_if(predicted > actual).alias("over_count"),
    )


def errors_by_horizon(pairs: DataFrame, forecast_start: date) -> DataFrame:
    """Compute errors per forecast horizon week to show how accuracy degrades. Positive bias means overprediction."""
    horizon_week = (
        F.floor(F.datediff("date", F.lit(forecast_start)) / 7).cast("int") + 1
    )
    return (
        pairs.filter(F.col("date") >= forecast_start)
        .groupBy(horizon_week.alias("horizon_week"))
        .agg(
            F.count("*").alias("n"),
            rmse().alias("rmse"),
            mae().alias("mae"),
            F.avg(F.col(PREDICTION) - F.col(ACTUAL)).alias("bias"),
        )
    )


def prediction_spread(pairs: DataFrame, group: str = "store_id") -> DataFrame:
    """Compute the standard deviations of predictions and actuals, and their correlation, per group.

    A model can match the mean with nearly constant predictions; ``spread_ratio`` is then close to 0.
    """
    return (
        pairs.groupBy(group)
        .agg(
            F.count("*").alias("n"),
            stable_stddev(F.col(ACTUAL)).alias("actual_stddev"),
            stable_stddev(F.col(PREDICTION)).alias("predicted_stddev"),
            correlation(ACTUAL, PREDICTION).alias("correlation"),
        )
        .withColumn("spread_ratio", F.try_divide("predicted_stddev", "actual_stddev"))
    )


def errors_by_aggregation_level(
    pairs: DataFrame, threshold: int = LOW_DEMAND_THRESHOLD
) -> DataFrame:
    """Compute errors after summing actuals and predictions to the week, product, store and chain levels."""
    dimensions = (*SERIES_KEY, "target_date", "target_week")
    level = F.coalesce(
        *(
            F.when(_is_grouping_set(group_columns, dimensions), name)
            for name, group_columns in _LEVELS.items()
        )
    )
    return (
        pairs.withColumn("target_week", week_start("target_date"))
        .groupingSets(list(_LEVELS.values()), *dimensions)
        .agg(
            level.alias("level"),
            F.sum(ACTUAL).alias(ACTUAL),
            F.sum(PREDICTION).alias(PREDICTION),
        )
        .groupBy("level")
        .agg(
            F.count("*").alias("cell_count"),
            rmse().alias("rmse"),
            mae().alias("mae"),
            mape(above=threshold).alias("mape_filtered"),
        )
    )


def errors_by_segment(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute errors per volatility segment. Series missing from ``segments`` are labelled unrated."""
    n = F.col("n")
    return (
        errors_by(pairs, *SERIES_KEY)
        .join(segments.select(*SERIES_KEY, "segment"), list(SERIES_KEY), "left")
        .groupBy(F.coalesce("segment", F.lit(UNRATED)).alias("segment"))
        .agg(
            F.count("*").alias("series_count"),
            F.sum(n).alias("n"),
            F.sqrt(F.sum(n * F.col("rmse") * F.col("rmse")) / F.sum(n)).alias("rmse"),
            (F.sum(n * F.col("mae")) / F.sum(n)).alias("mae"),
        )
    )


def skill_against_naive(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare model errors per store with a naive previous-day baseline, evaluated on the same pairs."""
    has_previous_day = F.datediff("date", F.lag("date").over(series_date_window())) == 1
    actuals = _actuals_in_date_range(predictions, facts).withColumn(
        "naive", F.when(has_previous_day, F.lag(ACTUAL).over(series_date_window()))
    )
    return (
        drop_null_rows(
            _join_on_target_date(predictions, actuals, "inner"), [PREDICTION, "naive"]
        )
        .groupBy("store_id")
        .agg(
            F.count("*").alias("n"),
            rmse().alias("model_rmse"),
            mae().alias("model_mae"),
            rmse(predicted="naive").alias("naive_rmse"),
            mae(predicted="naive").alias("naive_mae"),
        )
        .withColumn("mae_ratio", F.try_divide("model_mae", "naive_mae"))
    )


def largest_errors(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` predictions with the largest absolute error per store."""
    top_errors = top_k_per_group(
        pairs, ["store_id"], [F.desc("abs_error"), "date", "product_id", PREDICTION], k
    )
    return top_errors.select(
        "store_id", "position", "date", "product_id", PREDICTION, ACTUAL, "abs_error"
    )


def errors_against_typical_demand(pairs: DataFrame) -> DataFrame:
    """Compute each series' MAE relative to its mean and median sales.

    The exact median holds a count per distinct actual, which stays small as a series has at most one actual per day.
    """
    series_stats = pairs.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n"),
        mae().alias("mae"),
        F.avg(ACTUAL).alias("mean_actual"),
        F.median(ACTUAL).alias("median_actual"),
    )
    denominators = {
        "mae_to_mean": F.col("mean_actual"),
        "mae_to_median": F.col("median_actual"),
    }
    return series_stats.withColumns(
        {
            name: F.when(units > 0, F.col("mae") / units)
            for name, units in denominators.items()
        }
    )


def _explode_report_groups() -> Column:
    """Explode each row into three report groups: overall, store and product."""
    groups = F.create_map(
        F.lit("all"),
        F.lit("all"),
        F.lit("store"),
        "store_id",
        F.lit("product"),
        "product_id",
    )
    return F.explode(groups).alias("level", "group_id")


def _actuals_in_date_range(predictions: DataFrame, facts: DataFrame) -> DataFrame:
    return aggregate_daily_units(
        filter_to_date_range_of(facts, predictions, days_after=1)
    ).withColumnRenamed("units_sold", ACTUAL)


def _join_on_target_date(
    predictions: DataFrame, actuals: DataFrame, how: str
) -> DataFrame:
    with_target_date = predictions.select(
        *RECORD_KEY, F.date_add("date", 1).alias("target_date"), PREDICTION
    )
    return salted_join(
        with_target_date,
        actuals.withColumnRenamed("date", "target_date"),
        _TARGET_KEY,
        how,
    )


def _is_grouping_set(group_columns: Sequence[str], dimensions: Sequence[str]) -> Column:
    """Return a predicate matching rows of the grouping set that consists of exactly ``group_columns``."""
    return F.grouping_id() == int(
        "".join("0" if name in group_columns else "1" for name in dimensions), 2
    )
