"""Demand model experiments that run on any daily records, using the configured dates and model size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.config import Config
from shelfcast.models.experiments import compare_lag_updates
from shelfcast.operators.series import aggregate_daily_units
from shelfcast.plans import training
from shelfcast.plans.forecast import store_sequence_forecast
from shelfcast.sources.scratch import scratch_scope
from shelfcast.sources.tables import write_csv

Experiment = Callable[[DataFrame, str, Config], DataFrame]


def _run_error_by_tree_count(
    facts: DataFrame, folder: str, config: Config
) -> DataFrame:
    """Compute the test error after each boosting iteration."""
    return write_csv(
        training.errors_by_tree(facts, config.training), f"{folder}/errors_by_tree"
    )


def _run_tuning(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Tune tree depth and learning rate on the quarter before the test period."""
    return write_csv(
        training.tune_before_test(facts, folder, config.training),
        f"{folder}/candidates",
    )


def _run_backtest(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Backtest the model, refitting it for each test month."""
    return write_csv(
        training.backtest_monthly(facts, config.training), f"{folder}/errors_by_month"
    )


def _run_cutoff_evaluation(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Evaluate the forecast model using the start of the test period as the cutoff."""
    errors = training.evaluate_at_cut(
        facts, config.training.split.test_start, config.forecast
    )
    return write_csv(errors, f"{folder}/errors_after_cut")


def _run_prediction_intervals(
    facts: DataFrame, folder: str, config: Config
) -> DataFrame:
    """Compute prediction intervals for the test period."""
    return write_csv(
        training.predict_ranges(facts, config.training), f"{folder}/ranges"
    )


def _run_frozen_lag_evaluation(
    facts: DataFrame, folder: str, config: Config
) -> DataFrame:
    """Measure the accuracy lost by freezing lag features for the two weeks after the training period."""
    errors = compare_lag_updates(
        aggregate_daily_units(facts),
        config.training.split.train_end,
        settings=config.training.booster,
    )
    return write_csv(errors, f"{folder}/errors_by_horizon")


def _run_segment_models(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Train separate models for the low, medium and high volatility segments."""
    return training.train_by_segment(facts, folder, config.training)


def _run_weekly_model(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Train a model that predicts next week's demand."""
    return training.train_weekly(
        facts, folder, config.training.split, config.training.booster
    )


def _run_sequence_model(facts: DataFrame, folder: str, config: Config) -> DataFrame:
    """Forecast one week from the preceding four weeks with an LSTM."""
    return store_sequence_forecast(facts, folder, config.forecast.first_day)


EXPERIMENTS: dict[str, Experiment] = {
    "trees": _run_error_by_tree_count,
    "tune": _run_tuning,
    "backtest": _run_backtest,
    "cutoff": _run_cutoff_evaluation,
    "intervals": _run_prediction_intervals,
    "lags": _run_frozen_lag_evaluation,
    "segments": _run_segment_models,
    "weekly": _run_weekly_model,
    "sequence": _run_sequence_model,
}


@scratch_scope()
def run_experiment(
    name: str, facts: DataFrame, folder: str, config: Config = Config()
) -> DataFrame:
    """Run one of ``EXPERIMENTS``, write its tables and models under ``folder``, and return its main table."""
    return EXPERIMENTS[name](facts, folder, config)
