"""Prediction intervals for next-day forecasts, using split conformal calibration.

The model is fitted on the earlier training dates, and the interval is calibrated on its errors on the later ones.
Errors are relative to the prediction, so high-volume series get wide intervals and low-volume series narrow ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import COMPACT_TRAINING, TrainingConfig
from shelfcast.models.boosting import DemandModel, fit_model
from shelfcast.schema import PREDICTION, TARGET

_CALIBRATION_SHARE = 0.2


@dataclass(frozen=True)
class IntervalModel:
    """A point forecast model with the relative errors that define its lower and upper interval bounds."""

    point: DemandModel
    below: float
    above: float

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the prediction, ``lower_units`` and ``upper_units`` columns."""
        error_bounds = {"lower_units": self.below, "upper_units": self.above}
        return self.point.predict(df).withColumns(
            {
                name: F.col(PREDICTION) + error * _error_scale()
                for name, error in error_bounds.items()
            }
        )


def fit_intervals(
    train_df: DataFrame,
    config: TrainingConfig = COMPACT_TRAINING,
    quantiles: tuple[float, float] = (0.1, 0.9),
) -> IntervalModel:
    """Fit a model whose interval estimates the given target quantiles and always contains the point prediction."""
    cutoff_date = (
        train_df.select("date")
        .distinct()
        .agg(F.percentile_approx("date", 1 - _CALIBRATION_SHARE))
        .first()[0]
    )
    calibration_df = train_df.filter(F.col("date") > F.lit(cutoff_date))
    if calibration_df.isEmpty():
        raise ValueError(
            "The training rows span too few dates to set some aside for calibration"
        )
    model = fit_model(
        train_df.filter(F.col("date") <= cutoff_date), config.features, config.booster
    )
    relative_error = (F.col(TARGET) - F.col(PREDICTION)) / _error_scale()
    lower, upper = (
        model.predict(calibration_df)
        .agg(F.percentile_approx(relative_error, list(quantiles)))
        .first()[0]
    )
    return IntervalModel(model, min(lower, 0.0), max(upper, 0.0))


def _error_scale() -> Column:
    return F.greatest(F.abs(PREDICTION), F.lit(1.0))
