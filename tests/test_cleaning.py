"""Tests for column validation, record cleaning and date range filtering."""

from datetime import date

import pytest
from shelfcast.operators import cleaning
from shelfcast.sources.tables import create_small_table
from tests.support import day, make_facts_df, make_record, rows


def test_rejects_colliding_column_names(spark):
    df = create_small_table(spark, [], "a int, b int").toDF("Units Sold", "units-sold")
    with pytest.raises(ValueError, match="Units Sold.*units-sold"):
        cleaning.standardise_columns(df)


def test_reports_missing_columns(spark):
    df = create_small_table(spark, [], "price double")
    assert cleaning.split_available_columns(df, ["year", "price"]) == (
        ["price"],
        ["year"],
    )
    with pytest.raises(ValueError, match="The input lacks.*year"):
        cleaning.require_columns(df, ["year", "price"], "The input")


def test_select_valid_records_drops_exact_duplicates_but_keeps_conflicts(spark):
    records = [
        make_record(1, 0),
        make_record(1, 0),
        make_record(1, 0, remark="x"),
        make_record(2, None),
        make_record(3, 5, price=None),
    ]
    assert rows(
        cleaning.select_valid_records(make_facts_df(spark, records)), "date", "remark"
    ) == [(day(1), None), (day(1), "x")]


def test_adjacent_date_ranges_do_not_overlap(spark):
    facts_df = make_facts_df(
        spark, [make_record(day_number, day_number) for day_number in (1, 2, 3, None)]
    )
    assert rows(cleaning.filter_date_range(facts_df, day(1), day(2)), "units_sold") == [
        (1,)
    ]
    assert rows(cleaning.filter_date_range(facts_df, day(2), day(4)), "units_sold") == [
        (2,),
        (3,),
    ]
