"""Lags and rolling means over an ordered window."""

from collections.abc import Iterable
from enum import Enum

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.schema import LAG_COLUMNS

_SHORT_FRAME_ROWS = 4


class MeanFrame(Enum):
    """The window frame of a rolling mean."""

    TRAILING = "this row and those before it, however few"
    PRIOR = "the rows before this one, however few"
    PRIOR_FULL = "the rows before this one, only if all of them have a value"


def unit_lags(
    window: WindowSpec, offsets: Iterable[int] = (1, 2, 3)
) -> dict[str, Column]:
    """Return a ``lag<n>_units`` column, the units sold ``n`` rows earlier, for each offset."""
    return {
        f"lag{offset}_units": F.lag("units_sold", offset).over(window)
        for offset in offsets
    }


def rolling_mean(window: WindowSpec, size: int, frame: MeanFrame) -> Column:
    """Return the mean of non-null ``units_sold`` over a frame of ``size`` rows.

    Spark recomputes a sliding aggregate for every row, so large frames use the difference
    of two running totals instead. This is exact for integer units.
    """
    frame_end = 0 if frame is MeanFrame.TRAILING else -1

    def aggregate_over_frame(agg: Column) -> Column:
        if size <= _SHORT_FRAME_ROWS:
            return agg.over(window.rowsBetween(frame_end - size + 1, frame_end))
        running_total = agg.over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return running_total - F.zeroifnull(
            agg.over(window.rowsBetween(Window.unboundedPreceding, frame_end - size))
        )

    units_sum = aggregate_over_frame(F.sum("units_sold"))
    non_null_count = aggregate_over_frame(F.count("units_sold"))
    return F.when(
        non_null_count >= (size if frame is MeanFrame.PRIOR_FULL else 1),
        units_sum / non_null_count,
    )


def mean_of_lags(frame: MeanFrame = MeanFrame.TRAILING) -> Column:
    """Compute a three-row ``rolling_mean`` from existing lag columns, avoiding a sliding window."""
    if frame is MeanFrame.TRAILING:
        return row_mean("units_sold", *LAG_COLUMNS[:2])
    if frame is MeanFrame.PRIOR:
        return row_mean(*LAG_COLUMNS)
    return sum(F.col(name).cast("double") for name in LAG_COLUMNS) / len(LAG_COLUMNS)


def row_mean(*columns: str) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls, or null if all are null."""
    total = sum(F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in columns)
    non_null_count = sum(F.col(name).isNotNull().cast("int") for name in columns)
    return F.try_divide(total, non_null_count)
