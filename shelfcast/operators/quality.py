"""Data quality checks for the daily fact table and forecast files. Failures are returned as rows, not raised."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import ForecastConfig, ForecastLimits
from shelfcast.operators.cleaning import drop_null_rows, filter_by_date, require_columns
from shelfcast.operators.series import series_date_window
from shelfcast.operators.skew import reduce_by_series
from shelfcast.schema import RECORD_KEY, PREDICTION, SERIES_KEY


def duplicate_keys(facts: DataFrame) -> DataFrame:
    """Return keys with multiple rows. ``distinct_rows`` is 1 for exact duplicates and higher for conflicting rows."""
    return (
        facts.groupBy(*facts.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(*RECORD_KEY)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.min("units_sold").alias("min_units"),
            F.max("units_sold").alias("max_units"),
        )
        .filter(F.col("row_count") > 1)
    )


def series_completeness(facts: DataFrame) -> DataFrame:
    """Count the missing days in each series' own date range, and flag whether it covers the table's full range."""
    keys_df = drop_null_rows(facts, RECORD_KEY)
    days_present = F.col("days_present")
    return (
        keys_df.groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("row_count"),
            F.count_distinct("date").alias("days_present"),
        )
        .withColumn(
            "missing_days",
            _days_spanned(F.col("first_date"), F.col("last_date")) - days_present,
        )
        .withColumn(
            "is_complete",
            days_present
            == keys_df.agg(_days_spanned(F.min("date"), F.max("date"))).scalar(),
        )
    )


def missing_day_runs(facts: DataFrame) -> DataFrame:
    """Return one row for each run of consecutive missing dates within a series."""
    dates_df = reduce_by_series(
        drop_null_rows(facts, RECORD_KEY).select(*RECORD_KEY), lambda df: df.distinct()
    )
    dates_df = dates_df.withColumn("previous", F.lag("date").over(series_date_window()))
    return dates_df.select(
        *SERIES_KEY,
        F.date_add("previous", 1).alias("gap_start"),
        F.date_sub("date", 1).alias("gap_end"),
        (F.datediff("date", "previous") - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def id_differences(df: DataFrame, expected_df: DataFrame, column: str) -> DataFrame:
    """Return the ids that are ``missing`` (only in ``expected_df``) or ``unexpected`` (only in ``df``)."""
    observed_ids_df = df.select(
        F.col(column).alias("id_value"), F.lit(False).alias("listed")
    )
    expected_ids_df = expected_df.select(
        F.col(column).alias("id_value"), F.lit(True).alias("listed")
    )
    return (
        drop_null_rows(observed_ids_df.unionByName(expected_ids_df), ["id_value"])
        .groupBy("id_value")
        .agg(
            F.count_if(~F.col("listed")).alias("row_count"),
            F.bool_or("listed").alias("is_listed"),
        )
        .filter(F.col("is_listed") != (F.col("row_count") > 0))
        .select(
            "id_value",
            F.when(F.col("is_listed"), "missing")
            .otherwise("unexpected")
            .alias("status"),
            "row_count",
        )
    )


def store_and_product_differences(
    df: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the union of ``id_differences`` for stores and products, labelled by ``id_kind``."""
    store_diff_df = id_differences(df, stores, "store_id").select(
        F.lit("store").alias("id_kind"), "*"
    )
    product_diff_df = id_differences(df, products, "product_id").select(
        F.lit("product").alias("id_kind"), "*"
    )
    return store_diff_df.unionByName(product_diff_df)


def run_integrity_checks(
    facts: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Check that keys are unique, every store reports every product daily, and the store ids match ``stores``."""
    store_stats_df = (
        facts.groupBy(*RECORD_KEY)
        .count()
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("rows"),
            F.count("*").alias("keys"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .join(
            stores.select("store_id", F.lit(True).alias("listed")), "store_id", "full"
        )
    )
    store_days = F.count("listed") * F.zeroifnull(
        _days_spanned(F.min("first_date"), F.max("last_date"))
    )
    metrics = {
        "duplicate_keys": F.zeroifnull(F.sum(F.col("rows") - F.col("keys"))),
        "row_count": F.zeroifnull(F.sum("rows")),
        "missing_stores": F.count_if(F.col("rows").isNull()),
        "unexpected_stores": F.count_if(F.col("listed").isNull()),
    }
    expected_row_count = F.col("store_days") * products.agg(F.count("*")).scalar()
    return (
        store_stats_df.agg(
            store_days.alias("store_days"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .unpivot("store_days", list(metrics), "check_name", "observed")
        .withColumn(
            "expected",
            F.when(F.col("check_name") == "row_count", expected_row_count).otherwise(0),
        )
        .withColumn("passed", F.col("observed") == F.col("expected"))
        .drop("store_days")
    )


def run_forecast_checks(
    forecast: DataFrame,
    facts: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    config: ForecastConfig = ForecastConfig(),
    limits: ForecastLimits = ForecastLimits(),
) -> DataFrame:
    """Run the acceptance checks on a forecast file. A check fails if its observed value is null."""
    require_columns(forecast, [*RECORD_KEY, PREDICTION], "The forecast")
    prediction = F.col(PREDICTION)
    observed = F.col("observed")
    summary_df = forecast.agg(
        F.count("*").alias("rows"),
        F.count_if(prediction.isNull()).alias("nulls"),
        F.count_if(prediction < 0).alias("negatives"),
        F.min(prediction).alias("lowest"),
        F.max(prediction).alias("highest"),
        F.stddev_samp(prediction).alias("stddev"),
        F.avg(F.when(F.col("date") == config.first_day, prediction)).alias(
            "first_day_mean"
        ),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    actual_mean = (
        filter_by_date(facts, config.first_day).agg(F.avg("units_sold")).scalar()
    )
    checks = {
        "not_empty": (F.col("rows"), observed > 0),
        "null_predictions": (F.col("nulls"), observed == 0),
        "negative_predictions": (F.col("negatives"), observed == 0),
        "min_prediction": (F.col("lowest"), observed > limits.min_prediction),
        "max_prediction": (F.col("highest"), observed < limits.max_prediction),
        "prediction_stddev": (F.col("stddev"), observed > limits.min_stddev),
        "mean_gap": (
            F.abs(F.col("first_day_mean") - actual_mean),
            observed < limits.max_mean_gap,
        ),
        "store_mismatches": (
            _count_id_mismatches(forecast, stores, "store_id"),
            observed == 0,
        ),
        "product_mismatches": (
            _count_id_mismatches(forecast, products, "product_id"),
            observed == 0,
        ),
        "first_date_offset": (
            F.datediff("first_date", F.lit(config.first_day)),
            observed == 0,
        ),
        "last_date_offset": (
            F.datediff("last_date", F.lit(config.last_day)),
            observed == 0,
        ),
    }
    check_results = [
        F.when(F.col("check_name") == name, condition)
        for name, (_, condition) in checks.items()
    ]
    return (
        summary_df.select(
            *(metric.cast("double").alias(name) for name, (metric, _) in checks.items())
        )
        .unpivot([], list(checks), "check_name", "observed")
        .withColumn("passed", F.coalesce(*check_results, F.lit(False)))
    )


def forecast_coverage(
    forecast: DataFrame, facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the days in the period with and without a prediction, for each series that has a forecast or history."""
    is_covered = (
        F.col("date").between(start_date, end_date) & F.col(PREDICTION).isNotNull()
    )
    predicted_df = forecast.select(
        *SERIES_KEY,
        F.when(is_covered, F.col("date")).alias("covered"),
        F.lit(False).alias("past"),
    )
    history_df = (
        facts.filter(F.col("date") < start_date)
        .select(*SERIES_KEY)
        .distinct()
        .withColumn("past", F.lit(True))
    )
    # The size of each collect_set is bounded by the number of days in the period.
    coverage_df = (
        drop_null_rows(
            predicted_df.unionByName(history_df, allowMissingColumns=True), SERIES_KEY
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.bool_or("past").alias("has_history"),
            F.collect_set("covered").alias("covered"),
        )
        .withColumn(
            "missing",
            F.array_except(F.sequence(F.lit(start_date), F.lit(end_date)), "covered"),
        )
    )
    return coverage_df.select(
        *SERIES_KEY,
        "has_history",
        F.size("covered").alias("days_covered"),
        F.size("missing").alias("days_missing"),
        F.array_min("missing").alias("first_missing_date"),
    )


def _days_spanned(start_date: Column, end_date: Column) -> Column:
    return F.datediff(end_date, start_date) + 1


def _count_id_mismatches(df: DataFrame, expected_df: DataFrame, column: str) -> Column:
    return id_differences(df, expected_df, column).agg(F.count("*")).scalar()
