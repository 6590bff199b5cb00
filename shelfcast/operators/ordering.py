"""Row numbers, running totals and top-k rows, without shuffling a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.sources.scratch import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, output_column: str = "position"
) -> DataFrame:
    """Add a global, 1-based row number in the given sort order. Tied rows get consecutive numbers."""
    partitioned_df = _range_partition_rows(df, order_by)
    row_number = _partition_offset(partitioned_df, F.lit(1)) + F.col("_row") + 1
    return partitioned_df.withColumn(output_column, row_number).drop("_slice", "_row")


def with_running_total(
    df: DataFrame, order_by: SortOrder, value_column: str, output_column: str
) -> DataFrame:
    """Add the cumulative sum of an integer column in the given sort order, including the current row."""
    partitioned_df = _range_partition_rows(df, order_by)
    running_window = (
        Window.partitionBy("_slice")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = _partition_offset(partitioned_df, F.col(value_column)) + F.sum(
        value_column
    ).over(running_window)
    return partitioned_df.withColumn(output_column, running_total).drop(
        "_slice", "_row"
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_column: str = "position",
) -> DataFrame:
    """Return the first ``k`` rows of each group with their row numbers.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit
    before the shuffle, so each task shuffles at most ``k`` rows per group regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(output_column, row_number).filter(F.col(output_column) <= k)


def _range_partition_rows(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort rows into range partitions of similar size, and number the rows within each partition.

    The input partition id is the tiebreaker, so even rows with equal sort keys can span partitions. Spark
    samples the range boundaries, so the result is materialized to keep them consistent across later passes.
    """
    return materialize(
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*order_by, "_source")
        .sortWithinPartitions(*order_by)
        .drop("_source")
        .withColumn("_slice", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK))
    )


def _partition_offset(partitioned_df: DataFrame, value: Column) -> Column:
    """Sum ``value`` over all preceding partitions. Collects at most one total per shuffle partition to the driver."""
    totals = dict(partitioned_df.groupBy("_slice").agg(F.sum(value)).collect())
    ordered_totals = (
        totals.get(partition_id) or 0 for partition_id in range(max(totals, default=0))
    )
    return F.lit(list(accumulate(ordered_totals, initial=0))).cast("array<bigint>")[
        F.col("_slice")
    ]
