"""Stockout estimation from inventory levels and forecast demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.series import series_date_window
from shelfcast.schema import RECORD_KEY, PREDICTION, SERIES_KEY


def estimate_stockout_dates(facts: DataFrame, forecast: DataFrame) -> DataFrame:
    """Estimate the stockout date of each series with known inventory, assuming no replenishment.

    Stock is the maximum ``inventory_level`` on ``stock_date``, the latest date that has one. Daily demand is the mean
    of the previous day's predictions, floored at 0. ``forecast_days`` counts consecutive days with a prediction,
    starting at ``stock_date``. If no stockout occurs in that period, ``runout_date`` and ``cover_days`` are null.
    """
    latest_stock = F.max(
        F.struct(F.col("date").alias("stock_date"), "inventory_level")
    ).alias("stock")
    stock = (
        drop_null_rows(facts, [*RECORD_KEY, "inventory_level"])
        .groupBy(*SERIES_KEY)
        .agg(latest_stock)
        .select(*SERIES_KEY, "stock.*")
    )
    demand = (
        drop_null_rows(forecast, [*RECORD_KEY, PREDICTION])
        .groupBy(F.date_add("date", 1).alias("date"), *SERIES_KEY)
        .agg(F.greatest(F.avg(PREDICTION), F.lit(0.0)).alias("demand"))
    )
    cumulative_window = series_date_window().rowsBetween(Window.unboundedPreceding, 0)
    days_elapsed = F.datediff("date", "stock_date")
    demand_since_stock_date = F.when(days_elapsed >= 0, F.col("demand"))
    status_columns = {
        "is_covered": (days_elapsed >= 0)
        & (
            F.count(demand_since_stock_date).over(cumulative_window) == days_elapsed + 1
        ),
        "is_out": F.round(F.sum(demand_since_stock_date).over(cumulative_window), 6)
        >= F.col("inventory_level"),
    }
    return (
        stock.join(demand, list(SERIES_KEY), "left")
        .withColumns(status_columns)
        .groupBy(*stock.columns)
        .agg(
            F.count_if("is_covered").cast("int").alias("forecast_days"),
            F.min(F.when(F.col("is_covered") & F.col("is_out"), F.col("date"))).alias(
                "runout_date"
            ),
        )
        .withColumn("cover_days", F.datediff("runout_date", "stock_date"))
    )
