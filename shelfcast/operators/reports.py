"""Deduplication and upserts for the feed of daily reports and corrections.

The latest report per key wins, ordered by ``reported_at`` and then ``report_id``. Stored rows keep
these version columns, so upserts are idempotent and independent of report order and batching.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.skew import HotSeries, salted_join
from shelfcast.schema import FEED_SCHEMA, RECORD_KEY

VERSION_COLUMNS = ("reported_at", "report_id")
PROVENANCE_FIELDS = (
    StructField("origin", StringType()),
    *(FEED_SCHEMA[name] for name in VERSION_COLUMNS),
)


def get_null_key_reports(feed_df: DataFrame) -> DataFrame:
    """Return the reports that cannot be applied because their date, store id or product id is null."""
    return feed_df.filter(
        F.col("date").isNull()
        | F.col("store_id").isNull()
        | F.col("product_id").isNull()
    )


def get_latest_reports(feed_df: DataFrame) -> DataFrame:
    """Return the latest report for each non-null key."""
    latest_df = (
        drop_null_rows(feed_df, RECORD_KEY)
        .groupBy(*RECORD_KEY)
        .agg(_latest_version_struct(feed_df))
    )
    return latest_df.select(*RECORD_KEY, "newest.*").select(*feed_df.columns)


def split_at_median_time(feed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a backlog of reports into two batches at the approximate median of ``reported_at``."""
    reported_at = F.col("reported_at")
    median = feed_df.agg(F.percentile_approx(reported_at, 0.5).cast("string")).first()[
        0
    ]
    cutoff = F.lit(median).cast("timestamp_ntz")
    return feed_df.filter(reported_at <= cutoff), feed_df.filter(reported_at > cutoff)


def mark_as_initial_load(df: DataFrame) -> DataFrame:
    """Mark initial-load rows with origin ``kept``. Their version columns are null, so any report replaces them."""
    null_versions = {
        name: F.lit(None).cast(FEED_SCHEMA[name].dataType) for name in VERSION_COLUMNS
    }
    return df.withColumns({"origin": F.lit("kept"), **null_versions})


def upsert_reports(
    stored_df: DataFrame, updates_df: DataFrame, hot_series: HotSeries | None = None
) -> DataFrame:
    """Upsert the output of ``get_latest_reports`` into stored rows that have ``origin`` and version columns.

    Each reported key ends up with one row: ``updated`` if the key was in the initial load, otherwise
    ``inserted``. All other rows are unchanged, including duplicates.
    """
    unchanged_df = salted_join(
        stored_df, updates_df.select(*RECORD_KEY), RECORD_KEY, "left_anti", hot_series
    )
    return unchanged_df.unionByName(
        resolve_reported_keys(stored_df, updates_df, hot_series)
    )


def resolve_reported_keys(
    stored_df: DataFrame, updates_df: DataFrame, hot_series: HotSeries | None = None
) -> DataFrame:
    """Return the single row that ``upsert_reports`` keeps for each reported key."""
    candidates_df = salted_join(
        stored_df, updates_df.select(*RECORD_KEY), RECORD_KEY, "left_semi", hot_series
    )
    candidates_df = candidates_df.unionByName(
        updates_df.withColumn("origin", F.lit("inserted")).select(*stored_df.columns)
    )
    origin = F.when(F.bool_and(F.col("origin") == "inserted"), "inserted").otherwise(
        "updated"
    )
    resolved_df = candidates_df.groupBy(*RECORD_KEY).agg(
        _latest_version_struct(stored_df.drop("origin")), origin.alias("origin")
    )
    return resolved_df.select(*RECORD_KEY, "newest.*", "origin")


def lateness_by_store(feed_df: DataFrame, allowed_delay_days: int = 1) -> DataFrame:
    """Return reporting delay statistics, in days, and the number of restated keys for each store."""
    reports_df = (
        drop_null_rows(feed_df, RECORD_KEY)
        .select(
            "report_id",
            *RECORD_KEY,
            F.datediff(F.col("reported_at").cast("date"), "date").alias("delay")
        )
        .distinct()
    )
    restated_df = (
        reports_df.groupBy(*RECORD_KEY)
        .count()
        .groupBy("store_id")
        .agg(F.count_if(F.col("count") > 1).alias("restated_keys"))
    )
    # The window runs over pre-aggregated counts, one row per (store, delay), rather than individual reports.
    store_window = Window.partitionBy("store_id")
    delay = F.col("delay")
    reaches_p95 = 100 * F.sum("count").over(store_window.orderBy(delay)) >= 95 * F.sum(
        "count"
    ).over(store_window)
    return (
        reports_df.groupBy("store_id", "delay")
        .count()
        .withColumn("reaches_p95", reaches_p95)
        .groupBy("store_id")
        .agg(
            F.sum("count").alias("report_count"),
            F.sum(
                F.when(delay > allowed_delay_days, F.col("count")).otherwise(0)
            ).alias("late_count"),
            F.max(delay).alias("max_delay_days"),
            F.min(F.when(F.col("reaches_p95"), delay)).alias("p95_delay_days"),
        )
        .join(restated_df, "store_id")
    )


def _latest_version_struct(df: DataFrame) -> Column:
    value_columns = [
        column for column in df.columns if column not in (*RECORD_KEY, *VERSION_COLUMNS)
    ]
    return F.max(F.struct(*VERSION_COLUMNS, *value_columns)).alias("newest")
