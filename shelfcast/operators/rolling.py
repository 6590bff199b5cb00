"""Incremental updates to stored lags, rolling means and targets, without a full rebuild.

Every stored row has a ``next_date``, the date of the next row in its series. A simple filter can therefore
find the last row before a change, and that row's lag columns supply all the earlier history needed.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfcast.functions.lags import mean_of_lags
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.features import history_columns
from shelfcast.operators.reports import (
    PROVENANCE_FIELDS,
    VERSION_COLUMNS,
    upsert_reports,
    mark_as_initial_load,
)
from shelfcast.operators.skew import (
    HotSeries,
    find_hot_series,
    with_series_window_columns,
    salted_join,
)
from shelfcast.schema import (
    FEATURE_SCHEMA,
    RECORD_KEY,
    LAG_COLUMNS,
    ROLLING_MEAN,
    SERIES_KEY,
    TARGET,
)
from shelfcast.sources.scratch import materialize

ROLLING_COLUMNS = (*RECORD_KEY, "units_sold", *LAG_COLUMNS, ROLLING_MEAN, TARGET)
STORED_SCHEMA = StructType(
    [
        *(FEATURE_SCHEMA[name] for name in ROLLING_COLUMNS),
        StructField("next_date", DateType()),
        *PROVENANCE_FIELDS,
    ]
)

_RECORD_COLUMNS = (*RECORD_KEY, "units_sold", "origin", *VERSION_COLUMNS)
# One date per hash bucket is broadcast, which caps the broadcast at 16 MB regardless of the number of series.
_SERIES_BUCKETS = 1 << 19


def build_initial_features(facts: DataFrame) -> DataFrame:
    """Compute rolling features for the distinct records with a non-null key.

    The other columns only distinguish records with the same key and units, so a 64-bit hash is shuffled instead.
    """
    other_columns = [
        facts[name] for name in facts.columns if name not in (*RECORD_KEY, "units_sold")
    ]
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        F.lit(0), *other_columns, *(column.isNull() for column in other_columns)
    )
    records_df = drop_null_rows(facts, RECORD_KEY).select(
        *RECORD_KEY, "units_sold", row_hash.alias("_rest")
    )
    features_df = with_series_window_columns(
        records_df,
        ["date", "units_sold"],
        _window_columns,
        before=len(LAG_COLUMNS),
        after=1,
        distinct=True,
    )
    return (
        mark_as_initial_load(features_df)
        .withColumn(ROLLING_MEAN, mean_of_lags())
        .select(*STORED_SCHEMA.names)
    )


def find_stale_rows(
    stored_df: DataFrame, updates_df: DataFrame
) -> tuple[DataFrame, HotSeries]:
    """Return the materialized stale rows and the hot series.

    A reported series is stale from the last row before its earliest reported date onward.
    """
    hot_series = find_hot_series(stored_df)
    next_date = F.col("next_date")
    first_changes_df = updates_df.groupBy(*SERIES_KEY).agg(
        F.min("date").alias("_first_change")
    )
    # Most rows precede every change in their hash bucket, so a broadcast semi join prunes them before the shuffle.
    bucket = F.pmod(F.xxhash64(*SERIES_KEY), F.lit(_SERIES_BUCKETS))
    bucket_bounds_df = updates_df.groupBy(bucket.alias("_bucket")).agg(
        F.min("date").alias("_first_change")
    )
    is_stale = next_date.isNull() | (next_date >= F.col("_first_change"))
    candidates_df = stored_df.join(
        F.broadcast(bucket_bounds_df),
        (bucket == F.col("_bucket")) & is_stale,
        "left_semi",
    )
    return (
        materialize(
            salted_join(
                candidates_df, first_changes_df, SERIES_KEY, hot=hot_series
            ).filter(is_stale)
        ),
        hot_series,
    )


def recompute_stale_rows(
    stale_df: DataFrame, updates_df: DataFrame, hot_series: HotSeries
) -> DataFrame:
    """Upsert the reports into the rows from ``find_stale_rows`` and recompute their features.

    ``changed`` flags the reported rows and the neighbouring rows whose features depend on them.
    """
    old_df = stale_df.select(*_RECORD_COLUMNS, F.lit(False).alias("_new"))
    new_df = updates_df.withColumn("_new", F.lit(True))
    df = upsert_reports(old_df, new_df, hot_series).unionByName(
        _unpivot_leading_lags(stale_df), allowMissingColumns=True
    )

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            **_window_columns(window),
            "changed": F.max("_new").over(window.rowsBetween(-len(LAG_COLUMNS), 1)),
        }

    order_by = ["date", F.desc_nulls_last("_back"), "units_sold"]
    df = with_series_window_columns(
        df, order_by, build_columns, before=len(LAG_COLUMNS), after=1, hot=hot_series
    )
    df = df.withColumn(ROLLING_MEAN, mean_of_lags())
    return df.filter(F.col("_back").isNull()).select(*STORED_SCHEMA.names, "changed")


def _window_columns(window: WindowSpec) -> dict[str, Column]:
    return {**history_columns(window), "next_date": F.lead("date").over(window)}


def _unpivot_leading_lags(stale_df: DataFrame) -> DataFrame:
    """Unpivot the lag columns of each series' first stale row into rows, with the lag offset in ``_back``."""
    lags_by_offset = F.map_from_arrays(
        F.lit(list(range(1, len(LAG_COLUMNS) + 1))), F.array(*LAG_COLUMNS)
    )
    first_rows_df = stale_df.filter(F.col("date") < F.col("_first_change"))
    return first_rows_df.select(
        *RECORD_KEY, F.explode(lags_by_offset).alias("_back", "units_sold")
    )
