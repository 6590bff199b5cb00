"""A model version is promoted only if it outperforms the previous model, and earlier versions are preserved."""

from dataclasses import replace

import pytest
from shelfcast.operators.accuracy import compare_models
from shelfcast.sources.tables import read_table
from tests.support import day, make_facts_df, forecast, make_record, rows


def test_compares_models_only_on_shared_keys_with_actuals(spark):
    def make_predictions_df(*values):
        return forecast(
            spark,
            [
                (day(day_number), store, "P0001", units)
                for day_number, store, units in values
            ],
        )

    old_df = make_predictions_df(
        (1, "S001", 10.0),
        (1, "S001", 14.0),
        (1, "S002", 5.0),
        (2, "S001", None),
        (9, "S001", 1.0),
    )
    new_df = make_predictions_df(
        (1, "S001", 11.0),
        (1, "S002", 6.0),
        (2, "S001", 3.0),
        (9, "S001", 1.0),
        (1, None, 1.0),
    )
    sales_df = make_facts_df(
        spark,
        [
            make_record(2, 10),
            make_record(2, 4),
            make_record(2, 5, "S002"),
            make_record(3, 3),
        ],
    )
    assert rows(compare_models(old_df, new_df, sales_df)) == [
        ("all", "all", 2, 2**0.5, 1.0, 1.0, 1.0, True),
        ("product", "P0001", 2, 2**0.5, 1.0, 1.0, 1.0, True),
        ("store", "S001", 1, 2.0, 2.0, 1.0, 1.0, True),
        ("store", "S002", 1, 0.0, 0.0, 1.0, 1.0, False),
    ]
    assert compare_models(old_df.limit(0), new_df, sales_df).isEmpty()
