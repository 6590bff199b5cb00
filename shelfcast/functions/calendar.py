"""Calendar features and date predicates."""

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F


class WeekdayNumbering(Enum):
    """Weekday numbering conventions used in feature tables. Each treats days 5 and above as the weekend."""

    ISO = "Monday 0 to Sunday 6; the weekend is Saturday and Sunday"
    MINUS2 = "Sunday -1, Monday 0 to Saturday 5; the weekend is Saturday"
    MINUS1 = "Sunday 0 to Saturday 6; the weekend is Friday and Saturday"


def day_of_week(
    date_col: Column | str, numbering: WeekdayNumbering = WeekdayNumbering.ISO
) -> Column:
    """Return the day-of-week index under the given numbering."""
    if numbering is WeekdayNumbering.ISO:
        return F.weekday(date_col)
    return F.dayofweek(date_col) - (2 if numbering is WeekdayNumbering.MINUS2 else 1)


def is_weekend(
    date_col: Column | str, numbering: WeekdayNumbering = WeekdayNumbering.ISO
) -> Column:
    """Return 1 for weekend days under the given numbering, else 0. A null date yields null, or 0 under ``MINUS1``."""
    flag = (day_of_week(date_col, numbering) >= 5).cast("int")
    return F.coalesce(flag, F.lit(0)) if numbering is WeekdayNumbering.MINUS1 else flag


def calendar_features(
    date_col: Column | str = "date", numbering: WeekdayNumbering = WeekdayNumbering.ISO
) -> dict[str, Column]:
    """Return day-of-week, month, year and weekend flag expressions for ``withColumns``."""
    return {
        "day_of_week": day_of_week(date_col, numbering),
        "month": F.month(date_col),
        "year": F.year(date_col),
        "is_weekend": is_weekend(date_col, numbering),
    }


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(date_col, F.weekday(date_col))


def train_test_label(cutoff: date, date_col: str = "date") -> Column:
    """Label rows ``train`` before the cutoff, ``test`` on or after it, and ``unused`` if the date is null."""
    return (
        F.when(F.col(date_col) < cutoff, "train")
        .when(F.col(date_col) >= cutoff, "test")
        .otherwise("unused")
    )
