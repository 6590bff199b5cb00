"""Test helpers for building small tables and comparing results."""

from datetime import date, datetime, timedelta
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.config import BoosterSettings, Config, ForecastConfig, TrainingConfig
from shelfcast.schema import ACTUAL, FEED_SCHEMA, PREDICTION, RAW_SCHEMA
from shelfcast.sources.tables import create_small_table

HEADER = (
    "Date,Store ID,Product ID,Units Sold,Price,Discount,Inventory Level,Competitor Pricing,"
    "Holiday/Promotion,Weather Condition,Category,Sales Area,Units Ordered,Season,Remark"
)

# Training runs one Spark job per level of each tree, so tests of the surrounding pipeline use a small model.
SMALL_BOOSTER = BoosterSettings(trees=3, learning_rate=0.3, max_depth=3)
SMALL_CONFIG = Config(
    "small_",
    training=TrainingConfig(booster=SMALL_BOOSTER),
    forecast=ForecastConfig(booster=SMALL_BOOSTER),
)

# Force small tables through the large-data code paths: shuffle joins, multiple tasks and skewed-series handling.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.shelfcast.hotSeriesRows": "25",
}


class SimulatedCrash(Exception):
    """Raised by tests to simulate a process crash in the middle of a job."""


def day(day_number):
    """Return the date for a 1-based day number, where day 1 is Saturday 2022-01-01."""
    return date(2021, 12, 31) + timedelta(days=day_number)


def make_record(when, units, store="S001", product="P0001", **overrides):
    """Build a daily sales record. ``when`` is a date, a day number (see ``day``), or None."""
    return {
        "date": day(when) if isinstance(when, int) else when,
        "store_id": store,
        "product_id": product,
        "units_sold": units,
        "price": 10.0,
        "competitor_pricing": 9.0,
        "weather_condition": "Sunny",
        **overrides,
    }


def make_report(report_id, hour_offset, *record_args, **overrides):
    """Build a feed report from ``make_record``, timestamped ``hour_offset`` hours after 2024-03-01 00:00."""
    reported_at = datetime(2024, 3, 1) + timedelta(hours=hour_offset)
    return {
        "report_id": report_id,
        "reported_at": reported_at,
        **make_record(*record_args, **overrides),
    }


def csv_line(
    when="2023-07-01", units="5", store="S001", product="P0001", price="9.5", remark=""
):
    return f"{when},{store},{product},{units},{price},0,100,9.9,No,Sunny,Toys,North,3,Summer,{remark}"


def make_arrow_table(records, schema):
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_facts_df(spark, records):
    return spark.createDataFrame(make_arrow_table(records, RAW_SCHEMA), RAW_SCHEMA)


def make_reports_df(spark, records):
    return spark.createDataFrame(make_arrow_table(records, FEED_SCHEMA), FEED_SCHEMA)


def forecast(spark, values):
    return create_small_table(
        spark,
        values,
        f"date date, store_id string, product_id string, {PREDICTION} double",
    )


def make_pairs_df(spark, values):
    return create_small_table(spark, values, f"{ACTUAL} int, {PREDICTION} double")


def upload_lines(spark, values):
    return create_small_table(
        spark, values, "file_name string, line_no bigint, line_text string"
    )


def make_numbered_lines(file_name, lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)]


def write_table(table, output_dir, files=1, prefix="part"):
    """Write an Arrow table to ``files`` Parquet files, distributing the rows round-robin."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for index in range(files):
        row_indices = pa.array(range(index, len(table), files), pa.int64())
        pq.write_table(
            table.take(row_indices), output_dir / f"{prefix}-{index}.parquet"
        )


def run_sql(statement, data_dir=None, **tables):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` or the given Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet") if data_dir else ():
            parquet_path = path / "*.parquet" if path.is_dir() else path
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{parquet_path}')"
            )
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(statement).to_arrow_table()


def rows(table, *columns):
    """Return the rows of a Spark DataFrame or Arrow table as sorted tuples, nulls first."""
    if columns:
        table = table.select(list(columns))
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_nulls_first_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that both tables have the same columns and rows, in any order and within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    actual, expected = _dates_as_numbers(actual), _dates_as_numbers(expected)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    sort_columns = [
        field.name
        for field in sorted(
            actual.schema, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    for actual_row, expected_row in zip(
        rows(actual, *sort_columns), rows(expected, *sort_columns), strict=True
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} instead of {expected_row}"


def _dates_as_numbers(table):
    """Cast date columns to integers, since Spark and DuckDB support dates after the year 9999 and Python does not."""
    return table.cast(
        pa.schema(
            f.with_type(pa.int32()) if pa.types.is_date32(f.type) else f
            for f in table.schema
        )
    )


def _nulls_first_sort_key(row):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _is_close(first, second):
    if isinstance(first, float) and second is not None:
        return isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return first == second
