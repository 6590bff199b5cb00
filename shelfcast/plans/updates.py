"""Scheduled incremental updates of stored tables from the report feed.

A run writes little beyond the rows it changes (see ``sources.partitioned``). Runs are idempotent: they can be
repeated, or interrupted and restarted, without losing or duplicating data.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.config import Partitioning
from shelfcast.operators import rolling
from shelfcast.operators.reports import (
    PROVENANCE_FIELDS,
    mark_as_initial_load,
    get_null_key_reports,
    get_latest_reports,
    resolve_reported_keys,
)
from shelfcast.operators.skew import salted_join
from shelfcast.schema import FACT_COLUMNS, FACT_SCHEMA, FEED_SCHEMA, RECORD_KEY
from shelfcast.sources import filesystem
from shelfcast.sources.partitioned import PartitionedTable, partition_by_period
from shelfcast.sources.scratch import materialize, scratch_scope


class UpsertTable(ABC):
    """A table loaded from historical data and updated by upserting reports, partitioned by day, week or month."""

    schema: StructType
    keys: tuple[str, ...] = RECORD_KEY
    partitioned_by = "date"

    def __init__(
        self, spark: SparkSession, folder: str, grain: str = Partitioning.history_grain
    ) -> None:
        partitioning = partition_by_period(grain, self.partitioned_by)
        self._table = PartitionedTable(
            spark, f"{folder}/table", self.schema, partitioning, self.keys
        )
        self.set_aside_folder = f"{folder}/set_aside"

    @scratch_scope()
    def merge(self, feed: DataFrame) -> None:
        """Upsert new daily records and corrections. Reports with a null key column are quarantined."""
        set_aside(feed, self.set_aside_folder)
        latest_reports = materialize(get_latest_reports(feed))
        if not latest_reports.isEmpty():
            self._apply(latest_reports)

    def compact(self) -> None:
        """Merge all pending corrections into their partitions to speed up reads."""
        self._table.compact()

    @abstractmethod
    def create(self, facts: DataFrame) -> None:
        """Overwrite the table with an initial load from historical data."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current table, equivalent to a full rebuild from the historical data and all merged reports."""

    @abstractmethod
    def _apply(self, latest_reports: DataFrame) -> None:
        """Write the rows changed by these reports."""


class DailyTable(UpsertTable):
    """Daily records, including duplicates and null keys, with their ``origin`` and ``report_id``."""

    schema = StructType([*FACT_SCHEMA, *PROVENANCE_FIELDS])

    def create(self, facts: DataFrame) -> None:
        self._table.create(mark_as_initial_load(facts))

    def read(self) -> DataFrame:
        return self._table.read().select(*FACT_COLUMNS, "origin", "report_id")

    def _apply(self, latest_reports: DataFrame) -> None:
        existing_rows = self._table.read(self._table.partitions_of(latest_reports))
        self._table.replace(
            materialize(resolve_reported_keys(existing_rows, latest_reports))
        )


class RollingFeatureTable(UpsertTable):
    """Lags, rolling means and targets. Upserting a report also updates the features of neighbouring rows.

    Rows are partitioned by the next row's date, with the last row of each series in ``undated``. A report can
    therefore only affect partitions from its own date onward, and earlier partitions are pruned.
    """

    schema = rolling.STORED_SCHEMA
    keys = (*RECORD_KEY, "next_date")
    partitioned_by = "next_date"

    @scratch_scope()
    def create(self, facts: DataFrame) -> None:
        self._table.create(rolling.build_initial_features(facts))

    def read(self) -> DataFrame:
        return self._table.read().select(*rolling.ROLLING_COLUMNS)

    def _apply(self, latest_reports: DataFrame) -> None:
        snapshot = self._table.snapshot()
        min_partition = min(
            self._table.partitions_of(
                latest_reports.select(F.col("date").alias("next_date"))
            )
        )
        stale, hot = rolling.find_stale_rows(
            snapshot.read(
                name for name in snapshot.partitions if name >= min_partition
            ),
            latest_reports,
        )
        recomputed = materialize(
            rolling.recompute_stale_rows(stale, latest_reports, hot)
        )
        changed_keys = recomputed.filter("changed").select(*RECORD_KEY).distinct()
        new_rows, old_rows = (
            materialize(salted_join(rows, changed_keys, RECORD_KEY, "left_semi", hot))
            for rows in (recomputed, stale)
        )
        self._table.replace(new_rows, removed=old_rows)


def set_aside(feed: DataFrame, folder: str) -> None:
    """Append reports with a null key column to a Parquet folder, deduplicating redelivered reports."""
    spark = feed.sparkSession
    reports = get_null_key_reports(feed).select(*FEED_SCHEMA.names)
    if filesystem.exists(spark, folder):
        if reports.isEmpty():
            return
        reports = reports.distinct().join(
            spark.read.schema(FEED_SCHEMA).parquet(folder), "report_id", "left_anti"
        )
    reports.distinct().write.parquet(folder, "append")
