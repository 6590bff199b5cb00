"""Evaluation job: build all accuracy reports for next-day predictions from any model."""

from functools import partial

from pyspark.sql import DataFrame

from shelfcast.config import TrainingConfig
from shelfcast.operators import accuracy
from shelfcast.operators.cleaning import require_columns
from shelfcast.schema import RECORD_KEY, PREDICTION, SERIES_KEY
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import write_csv_tables


@scratch_scope()
def store_evaluation(
    predictions: DataFrame,
    facts: DataFrame,
    folder: str,
    config: TrainingConfig = TrainingConfig(),
) -> dict[str, DataFrame]:
    """Overwrite one CSV subfolder of ``folder`` per accuracy report and return the written tables by name.

    The join of predictions to actuals is materialized once and reused by every report.
    """
    require_columns(predictions, [*RECORD_KEY, PREDICTION], "The table of predictions")
    require_columns(facts, [*RECORD_KEY, "units_sold"], "The table of actuals")
    predictions_with_actuals = materialize(accuracy.next_day_pairs(predictions, facts))
    reports = {
        "metrics": partial(accuracy.overall_metrics, threshold=config.mape_threshold),
        **{
            f"errors_by_{group}": partial(accuracy.error_ranking, group=group)
            for group in SERIES_KEY
        },
        "errors_by_demand_level": accuracy.errors_by_demand_level,
        "errors_by_aggregation_level": partial(
            accuracy.errors_by_aggregation_level, threshold=config.mape_threshold
        ),
        "errors_against_typical_demand": accuracy.errors_against_typical_demand,
        "largest_errors": accuracy.largest_errors,
        "prediction_spread": accuracy.prediction_spread,
    }
    table_builders = {
        name: partial(report_fn, predictions_with_actuals)
        for name, report_fn in reports.items()
    }
    return write_csv_tables(facts.sparkSession, table_builders, folder)
