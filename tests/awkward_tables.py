"""Small versions of all input tables, with a high proportion of edge cases.

All data here, including the malformed CSV lines, is synthetic.
"""

from datetime import date, timedelta
from itertools import product
from random import Random

import pyarrow as pa
from pyspark.sql.types import StructType

from shelfcast.schema import (
    FEED_SCHEMA,
    RECORD_KEY,
    PREDICTION,
    PREDICTION_FIELD,
    RAW_SCHEMA,
)
from tests.support import (
    HEADER,
    make_arrow_table,
    csv_line,
    make_numbered_lines,
    make_record,
    make_report,
)

STORES = ["S001", "S001 ", "s001", "S002", ""]
# The last two sort one way by code point and the other way in UTF-16.
PRODUCTS = ["P0001", 'P,"2"', "P\N{FULLWIDTH DIGIT THREE}", "P\N{SHOPPING TROLLEY}"]
WEATHER = [
    "Sunny",
    "sunny",
    " Rainy",
    "Névé",
    "Ne\N{COMBINING ACUTE ACCENT}vé",
    "",
    "Hail\nthen sun",
]
PROMOTIONS = [
    "0",
    "1",
    " 1",
    "+1",
    "1.0",
    "Yes",
    "TRUE",
    "true",
    "",
    "99999999999",
    "1\t",
]

HOT_DAY = date(2024, 1, 1)

MALFORMED_LINES = [
    "",
    HEADER,
    csv_line()[:30],
    csv_line(remark="one,too many"),
    csv_line(remark='"never closed'),
    csv_line(remark='half"quoted'),
    csv_line(remark='"closed"early'),
    *(
        csv_line(units=text)
        for text in (
            "n/a",
            "7.5",
            "2147483648",
            "+1",
            " 1",
            "\N{ARABIC-INDIC DIGIT THREE}",
        )
    ),
    *(csv_line(price=text) for text in ("1e3", ".5", "5.", "NaN")),
    *(
        csv_line(when=text)
        for text in ("2023-02-29", "01-07-2023", "2023-7-1", "2023-07-01T00:00")
    ),
]
EDGE_CASE_LINES = [
    "," * 14,
    ",".join(['""'] * 15),
    csv_line(when='"2023-07-02"', units='"-007"', store='" S001"'),
    csv_line(remark='"says ""hi"", twice \\"'),
    csv_line(remark='"' + 'long, ""quoted"" é ' * 2000 + '"'),
    csv_line(remark="carriage\rreturn"),
]


def build_tables(seed=7):
    """Build the input tables as Arrow tables, keyed by name."""
    rng = Random(seed)
    key_fields = [RAW_SCHEMA[name] for name in RECORD_KEY]
    year_schema = StructType([*key_fields, RAW_SCHEMA["units_sold"], PREDICTION_FIELD])
    holdout = _generate_predictions(
        rng,
        _date_range(date(2023, 9, 30), 8) + _date_range(date(2023, 12, 29), 4),
        HOT_DAY - timedelta(1),
    )
    return {
        "daily_facts": make_arrow_table(_generate_daily_facts(rng), RAW_SCHEMA),
        "fact_feed": make_arrow_table(_generate_feed(rng), FEED_SCHEMA),
        "year_forecasts": make_arrow_table(
            _generate_predictions(rng, _date_range(date(2023, 12, 31), 7), HOT_DAY),
            year_schema,
        ),
        "holdout_predictions": make_arrow_table(
            [_with_random_nulls(rng, row, keep=["date"]) for row in holdout],
            StructType([*key_fields, PREDICTION_FIELD]),
        ),
        "upload_lines": pa.table(
            list(zip(*_generate_uploads(rng), strict=True)),
            ["file_name", "line_no", "line_text"],
        ),
        "expected_stores": pa.table({"store_id": ["S001", "S002", "S003"]}),
        "expected_products": pa.table({"product_id": ["P0001", "P0404"]}),
    }


def _date_range(start_date, num_days):
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def _with_random_nulls(rng, row, keep=()):
    return {
        name: None if name not in keep and rng.random() < 0.05 else value
        for name, value in row.items()
    }


def _with_duplicates(rng, records):
    records = records + rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _random_values(rng):
    return {
        "price": rng.choice([9.0, 9.99, 10.5, 250.0]),
        "discount": rng.choice([0.0, 0.0, 0.0, 0.0, 20.0]),
        "inventory_level": rng.randrange(500),
        "competitor_pricing": rng.choice([9.0, 10.25]),
        "holiday_promotion": rng.choice(PROMOTIONS),
        "weather_condition": rng.choice(WEATHER),
        "remark": rng.choice([None, "", "a", "b"]),
    }


def _random_units(rng):
    return rng.choice(
        [-60, -1, 0, 0, 10, 11, 5000, *(rng.randrange(200) for _ in range(20))]
    )


def _generate_daily_facts(rng):
    days = _date_range(date(2023, 9, 20), 18) + _date_range(date(2023, 12, 25), 12)
    keys = [key for key in product(days, STORES, PRODUCTS) if rng.random() < 0.8]
    keys += rng.choices(keys, k=40) + [(HOT_DAY, "S001", "P0001")] * 150
    records = [
        _with_random_nulls(
            rng,
            make_record(day, _random_units(rng), *series_key, **_random_values(rng)),
        )
        for day, *series_key in keys
    ]
    records += [make_record(HOT_DAY, 3)] * 200
    records += [make_record(HOT_DAY, 3, remark=remark) for remark in ("a", "b")]
    records += [make_record(date(2021, 2, 28), 4, "S900", "single day")]
    records += [
        make_record(day, units, "S900", f"always {units}")
        for day in days[:6]
        for units in (-2, 0, 7)
    ]
    records += [
        make_record(
            None,
            None,
            None,
            None,
            price=None,
            competitor_pricing=None,
            weather_condition=None,
        )
    ]
    return _with_duplicates(rng, records)


def _generate_feed(rng):
    days = [
        date(2019, 1, 1),
        date(2023, 9, 30),
        date(2023, 10, 1),
        *_date_range(date(2023, 12, 31), 8),
    ]
    keys = (
        rng.choices(list(product(days, [*STORES, "new"], PRODUCTS)), k=200)
        + [(HOT_DAY, "S002", "P0001")] * 100
    )
    rng.shuffle(keys)
    reports = [
        make_report(
            report_id,
            12 * rng.randrange(4),
            day,
            _random_units(rng),
            *series_key,
            **_random_values(rng),
        )
        for report_id, (day, *series_key) in enumerate(keys)
    ]
    return _with_duplicates(
        rng,
        [
            _with_random_nulls(rng, row, keep=["report_id", "reported_at"])
            for row in reports
        ],
    )


def _generate_predictions(rng, days, hot_day):
    keys = [
        key for key in product(days, [*STORES, "S777"], PRODUCTS) if rng.random() < 0.8
    ]
    keys += (
        rng.choices(keys, k=20)
        + [(hot_day, "S001", "P0001")] * 40
        + [(hot_day, "S002", "P0001")] * 40
    )
    records = []
    for day, *series_key in keys:
        prediction = rng.choice(
            [None, -3.5, 0.0, 10.0, *(rng.uniform(0, 200) for _ in range(8))]
        )
        records.append({**make_record(day, 99, *series_key), PREDICTION: prediction})
    return _with_duplicates(rng, records)


def _generate_uploads(rng):
    def make_sales_lines(days):
        return [
            csv_line(day, rng.randrange(50), store)
            for day in days
            for store in ("S001", "S002")
        ]

    autumn_lines = make_sales_lines(_date_range(date(2023, 9, 20), 20))
    winter_lines = make_sales_lines(_date_range(date(2023, 12, 28), 8))
    quoted_header = ",".join(f'" {name.upper()} "' for name in HEADER.split(","))
    files = {
        "autumn.csv": [HEADER, *autumn_lines, *MALFORMED_LINES, *EDGE_CASE_LINES],
        "2024/q1 é+%20=*.csv.gz": [
            "\N{ZERO WIDTH NO-BREAK SPACE}" + quoted_header,
            *winter_lines,
        ],
        "_copy": [HEADER, *autumn_lines[:5]],
        "": [HEADER, csv_line()],
        "продажи_магазина_за_первый_квартал.csv": [
            HEADER,
            csv_line("31/7/2023"),
            csv_line("31/6/2023"),
            csv_line(),
        ],
        "long" * 75
        + "1": [
            HEADER,
            csv_line("01/07/2023"),
            csv_line("001/7/2023"),
            csv_line("1/7/23"),
            csv_line(),
        ],
        "long" * 75 + "2": [HEADER, csv_line(units="6")],
        "ten columns.csv": [
            ",".join(line.split(",")[9::-1])
            for line in (HEADER, csv_line(), csv_line(price="x"))
        ],
        "extra column.csv": [f"Till,{HEADER}", f"n/a,{csv_line()}", csv_line()],
        "repeated column.csv": [f"{HEADER},DATE", f"{csv_line()},"],
        "only a header.csv": [HEADER],
        "swapped.csv": [HEADER.replace("Price,Discount", "Discount,Price"), csv_line()],
        "colliding.csv": [
            "Units Sold,units_sold,,é",
            "1,2147483648,x,2023-07-01",
            "2,1.5,,7",
        ],
        "broken header.csv": ['"Date', csv_line()],
        "blank header.csv": ["", "1", ""],
    }
    lines = [
        line
        for name, file_lines in files.items()
        for line in make_numbered_lines(name, file_lines)
    ]
    lines += [("no header.csv", 2, csv_line())]
    lines += [
        ("skips.csv", 1, HEADER),
        ("skips.csv", 5, csv_line()),
        ("skips.csv", 3_000_000_000, csv_line()),
    ]
    rng.shuffle(lines)
    return lines
