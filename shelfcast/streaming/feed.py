"""Tables maintained incrementally from the stream of reports and corrections.

Late reports must never be dropped, so a watermark cannot be used to bound a state store. The latest
report per key is stored in a partitioned table instead. A micro-batch updates only the groups it
contains, such as a store-day or a series, and only the results for those groups are recomputed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import Partitioning
from shelfcast.functions.measures import abs_error, mae, rmse
from shelfcast.models.boosting import DemandModel
from shelfcast.operators.charts import units_sold_aggregates
from shelfcast.operators.cleaning import drop_null_rows, filter_to_date_range_of
from shelfcast.operators.features import (
    get_latest_with_lags,
    get_recent_rows,
    with_row_features,
)
from shelfcast.operators.reports import get_latest_reports
from shelfcast.plans.updates import set_aside
from shelfcast.schema import (
    FACT_COLUMNS,
    FEED_SCHEMA,
    RECORD_KEY,
    LAG_COLUMNS,
    PREDICTION,
    ROLLING_MEAN,
    SERIES_KEY,
)
from shelfcast.sources.partitioned import (
    PartitionSpec,
    PartitionedTable,
    partition_by_period,
    partition_by_series,
)
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.streaming.runner import start_micro_batches

Transformation = Callable[[DataFrame], DataFrame]

_STORE_DAY = ("date", "store_id")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def read_feed(
    spark: SparkSession, path: str, max_files_per_batch: int = 10_000
) -> DataFrame:
    """Read reports from a Parquet directory or glob as a stream with ``FEED_SCHEMA``."""
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
    )
    return reader.parquet(path)


@dataclass(frozen=True, eq=False)
class FeedView:
    """A materialized view of the feed that tolerates out-of-order and duplicate reports.

    ``retain`` selects which deduplicated reports to store, ``derive`` computes one result row per
    group (keyed by the ``groups`` columns), and ``present`` transforms the result on read.
    """

    spark: SparkSession
    folder: str
    layout: PartitionSpec
    groups: Sequence[str]
    retain: Transformation = _identity
    derive: Transformation | None = None
    present: Transformation = _identity

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from this folder's checkpoint if one exists."""
        return start_micro_batches(
            feed, lambda batch_df, _: self.update(batch_df), self.folder, interval
        )

    @scratch_scope()
    def update(self, batch_df: DataFrame) -> None:
        """Upsert a batch of reports into the view. This operation is idempotent."""
        set_aside(batch_df, f"{self.folder}/set_aside")
        batch_df = drop_null_rows(batch_df, RECORD_KEY)
        stored_df = self._reports.read(self._reports.partitions_of(batch_df))
        affected_df = stored_df.join(
            batch_df.select(*self.groups).distinct(), list(self.groups), "left_semi"
        )
        merged_df = materialize(
            self.retain(get_latest_reports(batch_df.unionByName(affected_df)))
        )
        self._reports.replace(merged_df)
        if self.derive:
            self._result.replace(materialize(self.derive(merged_df)))

    def read(self) -> DataFrame:
        """Return the current contents of the view."""
        return self.present((self._result if self.derive else self._reports).read())

    @cached_property
    def _reports(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/reports", FEED_SCHEMA, self.layout, self.groups
        )

    @cached_property
    def _result(self) -> PartitionedTable:
        schema = self.derive(self._reports.read([])).schema
        return PartitionedTable(
            self.spark, f"{self.folder}/result", schema, self.layout, self.groups
        )


def current_records(
    spark: SparkSession, folder: str, grain: str = Partitioning.stream_grain
) -> FeedView:
    """Build a view of the latest record for each key, with its source report ID."""
    return FeedView(
        spark,
        folder,
        partition_by_period(grain),
        RECORD_KEY,
        present=lambda rows: rows.select(*FACT_COLUMNS, "report_id"),
    )


def daily_store_totals(
    spark: SparkSession, folder: str, grain: str = Partitioning.stream_grain
) -> FeedView:
    """Build a view of units sold per day and store, where corrections replace earlier values."""

    def aggregate_totals(reports: DataFrame) -> DataFrame:
        return reports.groupBy(*_STORE_DAY).agg(
            F.count("*").alias("product_count"), *units_sold_aggregates()
        )

    return FeedView(
        spark, folder, partition_by_period(grain), _STORE_DAY, derive=aggregate_totals
    )


def forecast_errors_view(
    forecast: DataFrame, folder: str, grain: str = Partitioning.stream_grain
) -> FeedView:
    """Build a view of a published forecast's RMSE and MAE per day and store, against sales reported so far."""

    def compute_errors(reports: DataFrame) -> DataFrame:
        previous_dates_df = reports.select(F.date_sub("date", 1).alias("date"))
        predictions_df = (
            filter_to_date_range_of(forecast, previous_dates_df)
            .groupBy(F.date_add("date", 1).alias("date"), *SERIES_KEY)
            .agg(F.avg(PREDICTION).alias(PREDICTION))
        )
        # Keep groups with no valid actual/prediction pair so that they overwrite stale metrics.
        return (
            reports.join(predictions_df, list(RECORD_KEY), "left")
            .groupBy(*_STORE_DAY)
            .agg(
                F.count(abs_error("units_sold")).alias("n"),
                rmse("units_sold").alias("rmse"),
                mae("units_sold").alias("mae"),
            )
        )

    spark = forecast.sparkSession
    partition_spec = partition_by_period(grain)
    return FeedView(
        spark,
        folder,
        partition_spec,
        _STORE_DAY,
        derive=compute_errors,
        present=lambda rows: rows.filter(F.col("n") > 0),
    )


def series_lags(
    spark: SparkSession, folder: str, buckets: int = Partitioning.series_buckets
) -> FeedView:
    """Build a view of each series' latest value with its lags and rolling mean."""

    def compute_lags(reports: DataFrame) -> DataFrame:
        return get_latest_with_lags(reports, ["date"]).select(
            *SERIES_KEY, "date", "units_sold", *LAG_COLUMNS, ROLLING_MEAN
        )

    return FeedView(
        spark,
        folder,
        partition_by_series(buckets),
        SERIES_KEY,
        retain=_retain_latest_days,
        derive=compute_lags,
    )


def next_day_scores_view(
    spark: SparkSession,
    model_folder: str,
    folder: str,
    buckets: int = Partitioning.series_buckets,
) -> FeedView:
    """Build a view of a saved model's predictions for the day after each series' latest report."""
    model = DemandModel.load(spark, model_folder)

    def predict_next_day(reports: DataFrame) -> DataFrame:
        features_df = with_row_features(
            get_latest_with_lags(reports, ["date"]), model.weather
        )
        return model.predict(features_df).select(
            *SERIES_KEY, "date", "report_id", PREDICTION
        )

    return FeedView(
        spark,
        folder,
        partition_by_series(buckets),
        SERIES_KEY,
        retain=_retain_latest_days,
        derive=predict_next_day,
    )


def _retain_latest_days(reports: DataFrame) -> DataFrame:
    """Keep the latest four dates per series. The feed never deletes a date, so older ones are not needed again."""
    return get_recent_rows(reports, ["date"])
