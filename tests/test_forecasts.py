"""Tests for forecasts against day-by-day scoring and subsequent actual sales."""

from datetime import date

import numpy as np
import pytest
from shelfcast.operators.series import aggregate_daily_units, fill_calendar
from shelfcast.queries.shared_sql import DAILY_CTE
from shelfcast.sources.tables import read_table, create_small_table
from tests.support import day, make_facts_df, make_record, rows

NEW_YEAR = date(2024, 1, 1)


def test_gap_filling_for_outlier_dates_is_capped_at_window_size(spark):
    daily_df = aggregate_daily_units(
        make_facts_df(
            spark,
            [make_record(sale_date, 5) for sale_date in (date.min, 1, 2, date.max)],
        )
    )
    assert fill_calendar(daily_df, reach=28).count() == 4 + 2 * 28
