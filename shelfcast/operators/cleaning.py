"""Column name standardisation, date parsing, null handling and date range filters."""

import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shelfcast.config import ISO_DATE
from shelfcast.functions.csv import parse_date
from shelfcast.functions.names import clean_name
from shelfcast.operators.skew import reduce_by_series
from shelfcast.schema import ESSENTIAL_COLUMNS

logger = logging.getLogger(__name__)


def standardise_columns(df: DataFrame) -> DataFrame:
    """Standardise all column names. Raise ``ValueError`` if any standardised names collide."""
    names = [clean_name(column) for column in df.columns]
    name_counts = Counter(names)
    colliding = [
        column
        for column, name in zip(df.columns, names, strict=True)
        if name_counts[name] > 1
    ]
    if colliding:
        raise ValueError(f"These column names collide once standardised: {colliding}")
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: Sequence[str], table_label: str) -> None:
    """Raise ``ValueError`` listing any missing columns. ``table_label`` identifies the table in the message."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(
            f"{table_label} lacks the columns {missing}; it has {df.columns}"
        )


def split_available_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split ``columns`` into present and missing lists, logging a warning if any are missing."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        logger.warning("Skipping columns that the data lacks: %s", ", ".join(missing))
    return [column for column in columns if column in df.columns], missing


def parse_dates(df: DataFrame, formats: Sequence[str] = (ISO_DATE,)) -> DataFrame:
    """Convert ``date`` to a date column. Blank strings become null; strings matching no format fail the job.

    An ISO date may be followed by a time component.
    """
    require_columns(df, ["date"], "The table")
    if dict(df.dtypes)["date"] != "string":
        return df.withColumn("date", F.col("date").cast("date"))
    date_str = F.trim("date")
    iso_date = F.when(
        date_str.rlike(r"\A[0-9]{4}-[0-9]+-[0-9]"), date_str.try_cast("date")
    )
    candidates = [
        iso_date if pattern == ISO_DATE else parse_date(date_str, pattern)
        for pattern in formats
    ]
    error_message = F.concat(
        F.lit("The date '"),
        date_str,
        F.lit(f"' is in none of the formats {list(formats)}"),
    )
    return df.withColumn(
        "date",
        F.coalesce(*candidates, F.when(date_str != "", F.raise_error(error_message))),
    )


def cast_string_columns(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Cast string columns to the types in ``fields``, matched by name. An invalid cast fails the job."""
    string_columns = {name for name, type_name in df.dtypes if type_name == "string"}
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in fields
        if field.name in string_columns
    }
    return df.withColumns(casts)


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that support predicate pushdown."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def select_valid_records(facts: DataFrame) -> DataFrame:
    """Return deduplicated rows where the key, units sold and both prices are non-null."""
    return reduce_by_series(
        drop_null_rows(facts, ESSENTIAL_COLUMNS), lambda df: df.distinct()
    )


def filter_date_range(df: DataFrame, start: date, end: date) -> DataFrame:
    """Filter to dates from ``start`` (inclusive) to ``end`` (exclusive), so adjacent ranges do not overlap."""
    return df.filter((F.col("date") >= start) & (F.col("date") < end))


def filter_by_date(df: DataFrame, day: date) -> DataFrame:
    """Filter to a single date."""
    return df.filter(F.col("date") == day)


def filter_to_date_range_of(
    df: DataFrame, reference_df: DataFrame, days_after: int = 0
) -> DataFrame:
    """Filter to the date range of ``reference_df``, with the end extended by ``days_after``.

    Applied before a join on dates, this avoids scanning and shuffling years of history that cannot match.
    """
    # Collect the bounds as epoch days, since a Python date cannot be later than 9999-12-31.
    bounds = reference_df.agg(
        F.unix_date(F.min("date")), F.unix_date(F.max("date")) + days_after
    ).first()
    return df.filter(
        F.col("date").between(
            *(F.date_from_unix_date(F.lit(bound)) for bound in bounds)
        )
    )
