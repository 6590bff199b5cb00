"""Synthetic sales data for model training: a base level per series, weekly seasonality, noise and edge-case rows."""

from datetime import date, timedelta
from itertools import product
from random import Random

from shelfcast.schema import FEED_SCHEMA, RAW_SCHEMA
from tests.support import make_arrow_table, make_record, make_report

DAYS = [date(2023, 2, 1) + timedelta(days=offset) for offset in range(360)]
WEEKLY_PATTERN = (0.7, 0.8, 0.8, 0.9, 1.1, 1.5, 1.2)


def build(seed=11):
    """Return the synthetic Arrow tables, keyed by table name."""
    rng = Random(seed)
    history = []
    for series_index, (store_id, product_id) in enumerate(
        product(("S001", "S002", "S003"), ("P0001", "P0002", "P0003", "P0004"))
    ):
        base_level = 10 + 20 * series_index
        noise_stddev = 0.05 * (1 + series_index % 3)
        for sale_date in DAYS:
            units = round(
                base_level
                * WEEKLY_PATTERN[sale_date.weekday()]
                * rng.gauss(1, noise_stddev)
            )
            overrides = {
                "discount": rng.choice([None, 0.0, 5.0]),
                "weather_condition": rng.choice(["Sunny", None]),
            }
            num_copies = rng.choices([0, 1, 2], [1, 98, 1])[0]
            history += [
                make_record(sale_date, units, store_id, product_id, **overrides)
            ] * num_copies
    history += [make_record(sale_date, 20, None) for sale_date in DAYS[230:260]]
    history += [make_record(sale_date, 0, "S004") for sale_date in DAYS[250:260]]
    history += [
        make_record(DAYS[100], None),
        make_record(DAYS[255], -3, price=None),
        make_record(None, 5),
    ]

    feed = [
        make_report(n, n, date(2024, 3, n), 50, weather_condition="never seen")
        for n in range(1, 6)
    ]
    feed += [
        make_report(9, 1, date(2024, 3, 1), None, "S002", price=None),
        make_report(10, 1, None, 5, "S003"),
    ]
    return {
        "daily_facts": make_arrow_table(history, RAW_SCHEMA),
        "fact_feed": make_arrow_table(feed, FEED_SCHEMA),
    }
