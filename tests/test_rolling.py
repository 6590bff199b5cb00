"""Building the stored rolling features shuffles only the required columns."""

from shelfcast.operators.rolling import build_initial_features
from tests.support import make_facts_df, make_record, rows


def test_deduplicates_records_without_shuffling_unused_columns(spark):
    first = make_record(1, 5, price=None, discount=2.0)
    second = make_record(1, 5, price=2.0, discount=None)
    features_df = build_initial_features(make_facts_df(spark, [first, first, second]))
    assert "discount" not in features_df._jdf.queryExecution().executedPlan().toString()
    assert rows(features_df, "units_sold", "lag1_units") == [(5, None), (5, 5)]
