"""Training and test examples for predicting next-week demand, which is less noisy than next-day demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import SplitDates
from shelfcast.operators.series import (
    week_range_window,
    weekly_totals,
    value_at_week_offset,
)

WEEKLY_TARGET = "next_week_units"
WEEKLY_PREDICTION = "predicted_next_week_units"
WEEKLY_FEATURES = (
    "weekly_units",
    "previous_week_rate",
    "month_rate",
    "quarter_rate",
    "week_of_year",
)


def build_weekly_examples(daily: DataFrame) -> DataFrame:
    """Build features and a target for each complete week that is followed by another complete week.

    Rates are units per observed day, so a partial week in the history does not look like a drop in demand.
    """
    columns = {
        "previous_week_rate": value_at_week_offset(
            F.col("weekly_units") / F.col("days_present"), -1
        ),
        "week_of_year": F.weekofyear("week_start"),
        "next_week_days": value_at_week_offset("days_present", 1),
        WEEKLY_TARGET: value_at_week_offset("weekly_units", 1),
    }
    for name, weeks in {"month_rate": 4, "quarter_rate": 13}.items():
        trailing_window = week_range_window(1 - weeks, 0)
        columns[name] = F.sum("weekly_units").over(trailing_window) / F.sum(
            "days_present"
        ).over(trailing_window)
    weeks = weekly_totals(daily).withColumns(columns)
    return weeks.filter(
        (F.col("days_present") == 7) & (F.col("next_week_days") == 7)
    ).drop("next_week_days")


def split_weeks(
    examples: DataFrame, split_dates: SplitDates
) -> tuple[DataFrame, DataFrame]:
    """Split examples into training and test sets. Training target weeks must end within the training period."""
    target_end = F.date_add("week_start", 13)
    in_test_period = F.col("week_start").between(
        split_dates.test_start, split_dates.test_end
    )
    return examples.filter(target_end <= split_dates.train_end), examples.filter(
        in_test_period
    )
