"""Aggregate expressions for forecast error metrics and correlation."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.schema import ACTUAL, PREDICTION

# Daily units below this threshold count as low demand, where percentage errors become very large.
LOW_DEMAND_THRESHOLD = 10


def abs_error(actual: str = ACTUAL, predicted: str = PREDICTION) -> Column:
    """Return the per-row absolute error."""
    return F.abs(F.col(actual).cast("double") - F.col(predicted))


def rmse(actual: str = ACTUAL, predicted: str = PREDICTION) -> Column:
    """Return the root mean squared error."""
    error = abs_error(actual, predicted)
    return F.sqrt(F.avg(error * error))


def mae(actual: str = ACTUAL, predicted: str = PREDICTION) -> Column:
    """Return the mean absolute error."""
    return F.avg(abs_error(actual, predicted))


def mape(
    actual: str = ACTUAL, predicted: str = PREDICTION, above: float | None = None
) -> Column:
    """Return the mean absolute percentage error over non-zero actuals, optionally only those exceeding ``above``."""
    relative_error = F.try_divide(
        abs_error(actual, predicted), F.abs(F.col(actual).cast("double"))
    )
    return 100 * F.avg(
        relative_error
        if above is None
        else F.when(F.col(actual) > above, relative_error)
    )


def mape_epsilon(actual: str = ACTUAL, predicted: str = PREDICTION) -> Column:
    """Return the mean absolute percentage error, using machine epsilon as the denominator for zero actuals."""
    denominator = F.greatest(
        F.abs(F.col(actual).cast("double")), F.lit(sys.float_info.epsilon)
    )
    return 100 * F.avg(abs_error(actual, predicted) / denominator)


def correlation(x_col: str, y_col: str) -> Column:
    """Return the Pearson correlation over rows where both values are non-null, or null if either is constant.

    For a constant column, ``corr`` raises in ANSI mode, or returns noise if rounding error leaves a tiny variance.
    """
    both_non_null = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(both_non_null, F.col(x_col))
    y = F.when(both_non_null, F.col(y_col))
    denominator = F.sqrt(F.regr_sxx(x_col, y_col) * F.regr_syy(x_col, y_col))
    return F.when(
        (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
        F.try_divide(F.regr_sxy(x_col, y_col), denominator),
    )


def stable_stddev(values: Column) -> Column:
    """Return the sample standard deviation, forced to exactly 0 for constant input to avoid rounding error."""
    return F.stddev_samp(values) * (F.min(values) < F.max(values)).cast("int")


def band_start(value_col: str, width: int) -> Column:
    """Round the value down to a multiple of ``width``; negative values round away from zero."""
    return F.floor(F.col(value_col) / width) * width
