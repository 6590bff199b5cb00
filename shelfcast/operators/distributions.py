"""Exact distribution statistics and correlations for numeric measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SplitDates
from shelfcast.functions.calendar import day_of_week
from shelfcast.functions.measures import band_start, correlation, stable_stddev
from shelfcast.functions.pricing import price_position, promo_from_text
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.ordering import with_running_total
from shelfcast.operators.skew import salted_join
from shelfcast.operators.splits import with_date_splits
from shelfcast.schema import RECORD_KEY, SERIES_KEY, TARGET
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import create_small_table

PLOT_MEASURES = ("price", "discount", "units_sold")

_WHISKER_IQR_MULTIPLIER = 1.5
# Values this close to an IQR fence count as inliers, so floating-point error cannot create outliers.
_FENCE_TOLERANCE = 1e-9


def box_plot(rows: DataFrame, measures: Sequence[str] = PLOT_MEASURES) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each measure.

    Ranks come from a distributed running total over value counts, because ``percentile`` would collect
    all distinct values in a single task.
    """
    numeric_df = drop_null_rows(rows, measures).select(
        [F.col(name).cast("double") for name in measures]
    )
    value_counts = (
        numeric_df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked = with_running_total(value_counts, ["measure", "value"], "count", "through")
    # All measures have the same n rows, so the running total is a multiple of n at each measure boundary.
    n = ranked.agg((F.sum("count") / len(measures)).cast("long")).scalar()
    quartiles = (
        ranked.withColumn("n", n)
        .withColumn("first_rank", (F.col("through") - F.col("count")) % F.col("n"))
        .groupBy("measure", "n")
        .agg(
            _quantile(0.25).alias("q1"),
            _quantile(0.5).alias("median"),
            _quantile(0.75).alias("q3"),
        )
    )
    value = F.col("value")
    fence_offset = (
        _WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1")) + _FENCE_TOLERANCE
    )
    is_inlier = value.between(F.col("q1") - fence_offset, F.col("q3") + fence_offset)
    quartiles_by_measure = F.broadcast(quartiles)
    return (
        ranked.join(quartiles_by_measure, "measure")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(F.when(is_inlier, value)).alias("whisker_low"),
            F.max(F.when(is_inlier, value)).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("count"))).alias(
                "outlier_count"
            ),
        )
    )


def histogram(
    rows: DataFrame, column: str = "units_sold", width: int = 10
) -> DataFrame:
    """Compute the row count, share and cumulative share of each non-empty bin."""
    bins = (
        drop_null_rows(rows, [column])
        .groupBy(band_start(column, width).alias("bin_start"))
        .agg(F.count("*").alias("row_count"))
    )
    bins = with_running_total(bins, ["bin_start"], "row_count", "through")
    total = bins.agg(F.sum("row_count")).scalar()
    return bins.select(
        "bin_start",
        "row_count",
        (F.col("row_count") / total).alias("row_share"),
        (F.col("through") / total).alias("cumulative_share"),
    )


def correlation_matrix(
    rows: DataFrame, measures: Sequence[str] = PLOT_MEASURES
) -> DataFrame:
    """Compute pairwise Pearson correlations over rows where all measures are non-null."""
    cells = [
        F.struct(
            F.lit(measure_a).alias("measure_a"),
            F.lit(measure_b).alias("measure_b"),
            F.count("*").alias("n"),
            correlation(*sorted((measure_a, measure_b))).alias("correlation"),
        )
        for measure_a in measures
        for measure_b in measures
    ]
    return (
        drop_null_rows(rows, measures)
        .agg(F.array(*cells).alias("cells"))
        .select(F.inline("cells"))
    )


def target_correlations(
    features: DataFrame, feature_names: Sequence[str], target: str = TARGET
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target over rows where both are non-null."""
    numeric_df = drop_null_rows(features, [target]).select(
        [F.col(name).cast("double") for name in (target, *feature_names)]
    )
    # Null placeholder rows keep every feature in the output, even for empty input, without affecting the aggregates.
    placeholders = create_small_table(
        features.sparkSession, [(name,) for name in feature_names], "feature string"
    )
    return (
        numeric_df.unpivot(target, list(feature_names), "feature", "value")
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            (F.count(target) - F.count("value")).alias("null_count"),
            correlation("value", target).alias("correlation"),
        )
    )


def feature_drift(
    features: DataFrame, feature_names: Sequence[str], split_dates: SplitDates
) -> DataFrame:
    """Compute each feature's mean shift from the training to the test period, in training standard deviations.

    Tree models cannot extrapolate, so ``leaves_range`` also flags features with test values outside the training range.
    """
    split = F.col("range_split")
    train_test_df = with_date_splits(features, split_dates).filter(split != "unused")
    train, test = (F.when(split == name, F.col("value")) for name in ("train", "test"))
    return (
        train_test_df.select(
            split, *(F.col(name).cast("double") for name in feature_names)
        )
        .unpivot("range_split", list(feature_names), "feature", "value")
        .groupBy("feature")
        .agg(
            F.count(train).alias("train_values"),
            F.count(test).alias("test_values"),
            F.avg(train).alias("train_mean"),
            F.avg(test).alias("test_mean"),
            F.try_divide(F.avg(test) - F.avg(train), stable_stddev(train)).alias(
                "mean_shift"
            ),
            ((F.min(test) < F.min(train)) | (F.max(test) > F.max(train))).alias(
                "leaves_range"
            ),
        )
    )


def demand_by_driver(facts: DataFrame) -> DataFrame:
    """Compute mean demand by weekday, month, promotion, weather and price position.

    ``demand_index`` normalises units sold by the series means of the same rows, so a driver's effect
    is not inflated just because it occurs more often in high-volume series.
    """
    driver_columns = {
        "day_of_week": day_of_week("date"),
        "month": F.month("date"),
        "promo_flag": promo_from_text(F.col("holiday_promotion")),
        "weather": F.col("weather_condition"),
        "price_position": price_position(),
    }
    sales = drop_null_rows(facts, [*RECORD_KEY, "units_sold"]).withColumns(
        driver_columns
    )
    sales = sales.select(*SERIES_KEY, "units_sold", *driver_columns)
    series_means = sales.groupBy(*SERIES_KEY).agg(F.avg("units_sold").alias("usual"))
    return (
        salted_join(sales, materialize(series_means), SERIES_KEY)
        .groupBy(*driver_columns)
        .agg(
            F.count("*").alias("rows"),
            F.sum("units_sold").alias("units"),
            F.sum("usual").alias("usual"),
        )
        .withColumns({name: F.col(name).cast("string") for name in driver_columns})
        .unpivot(
            ["rows", "units", "usual"], list(driver_columns), "driver", "driver_value"
        )
        .groupBy("driver", "driver_value")
        .agg(
            F.sum("rows").alias("row_count"),
            (F.sum("units") / F.sum("rows")).alias("mean_units"),
            F.when(F.sum("usual") > 0, F.sum("units") / F.sum("usual")).alias(
                "demand_index"
            ),
        )
    )


def _quantile(probability: float) -> Column:
    """Compute a linearly interpolated quantile from each value's zero-based ``first_rank`` among ``n`` rows."""
    rank = probability * (F.col("n") - 1)
    lower = F.max(F.when(F.col("first_rank") <= F.floor(rank), F.col("value")))
    upper = F.max(F.when(F.col("first_rank") <= F.ceil(rank), F.col("value")))
    return lower + (upper - lower) * (rank - F.floor(rank))
