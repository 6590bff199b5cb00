"""Skew-safe windows and joins that stay parallel when one series holds a large share of all rows.

A series normally has one row per day, but null ids, a stuck producer or mass duplicates can concentrate rows
under one store and product. Each operator first detects these hot series by scanning the two key
columns. Regular series use the standard plan; hot series are split across tasks, with identical results.
Operators over the same rows can reuse the detection result by passing ``hot``.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.concurrency import shuffle_partitions, estimate_task_count
from shelfcast.operators.ordering import SortOrder, with_global_row_number
from shelfcast.schema import SERIES_KEY

HOT_ROWS_SETTING = "spark.shelfcast.hotSeriesRows"
DEFAULT_HOT_ROWS = 10_000

# A series is hot if it would fill more than this fraction of an average shuffle partition.
_HOT_SHARE_OF_PARTITION = 0.25
# Expected number of sampled rows for a series at the hot row threshold. Determines the sample fraction.
_ROWS_PER_ESTIMATE = 100

WindowColumns = Callable[[WindowSpec], dict[str, Column]]
HotSeries = dict[int, int]


def find_hot_series(rows: DataFrame) -> HotSeries:
    """Map the hash of each hot series to the number of tasks to distribute it across.

    A hot series holds more than ``1 / max_hot_series`` of the rows, so fewer than ``max_hot_series``
    can exist. Sizes are estimated from a sample, which affects only partitioning, never results.
    """
    spark = rows.sparkSession
    max_hot_series = ceil(shuffle_partitions(spark) / _HOT_SHARE_OF_PARTITION)
    # Sample because an exact count would shuffle nearly every row when each file holds only a few days.
    fraction = min(1.0, _ROWS_PER_ESTIMATE / _get_hot_row_threshold(spark))
    sampled_keys = rows.select(*SERIES_KEY).sample(fraction, seed=0)
    series_counts = (
        sampled_keys.groupBy(_series_hash())
        .count()
        .filter(F.col("count") > fraction * _get_hot_row_threshold(spark))
    )
    candidates = series_counts.orderBy(F.desc("count")).limit(max_hot_series).collect()
    if not candidates:
        return {}
    samples_per_task = sampled_keys.count() / max_hot_series
    return {
        series_hash: ceil(count / samples_per_task)
        for series_hash, count in candidates
        if count > samples_per_task
    }


def deduplicate_hot_series(rows: DataFrame) -> DataFrame:
    """Drop duplicate rows from hot series only. All other rows pass through without a shuffle."""
    hot = find_hot_series(rows)
    if not hot:
        return rows
    return rows.filter(~_is_among(hot)).unionByName(
        rows.filter(_is_among(hot)).distinct()
    )


def reduce_by_series(
    rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a function that aggregates or drops rows within a series, keeping task size bounded as the table grows.

    Spark would also run a partial aggregation before the shuffle, holding a whole file split in memory even though most
    rows have nothing to combine with. In a large table, only hot series get that partial aggregation.
    """
    num_tasks = estimate_task_count(rows)
    if num_tasks == 1:
        return reduce_fn(rows)
    if hot := find_hot_series(rows):
        regular_rows = rows.filter(~_is_among(hot)).repartition(num_tasks, *SERIES_KEY)
        return reduce_fn(regular_rows).unionByName(
            reduce_fn(rows.filter(_is_among(hot)))
        )
    return reduce_fn(rows.repartition(num_tasks, *SERIES_KEY))


def with_series_window_columns(
    rows: DataFrame,
    order: SortOrder,
    build_columns: WindowColumns,
    *,
    before: int,
    after: int,
    distinct: bool = False,
    hot: HotSeries | None = None,
) -> DataFrame:
    """Add window columns that use at most ``before`` preceding and ``after`` following rows in a series.

    With ``distinct``, rows are deduplicated first; for regular series this reuses the window's shuffle.
    """
    if hot is None:
        hot = find_hot_series(rows)
    if not hot:
        return _apply_window_by_series(rows, order, build_columns, distinct)
    regular_result = _apply_window_by_series(
        rows.filter(~_is_among(hot)), order, build_columns, distinct
    )
    hot_rows = rows.filter(_is_among(hot))
    if distinct:
        hot_rows = hot_rows.distinct()
    return regular_result.unionByName(
        _apply_window_by_block(hot_rows, order, build_columns, before, after)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    hot: HotSeries | None = None,
    min_tasks: int = 1,
) -> DataFrame:
    """Join possibly skewed rows to a ``lookup`` with few rows per key. Join keys must include the series key.

    Rows of a hot series are salted across several tasks, and that series' lookup rows are replicated for
    each salt value. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Salting discards any existing partitioning by series. ``min_tasks`` sets the minimum parallelism of a salted join.
    """
    if hot is None:
        hot = find_hot_series(rows)
    if not hot:
        return rows.join(lookup, list(join_keys), how)
    scale_factor = max(min_tasks / shuffle_partitions(rows.sparkSession), 1)
    salt_counts = [ceil(num_tasks * scale_factor) for num_tasks in hot.values()]
    salt_count_by_series = F.map_from_arrays(
        F.lit(list(hot)).cast("array<bigint>"), F.lit(salt_counts)
    )
    salt_count = F.when(_is_among(hot), salt_count_by_series[_series_hash()]).otherwise(
        1
    )
    # Hashing the partition id spreads out duplicate rows. Unlike a random salt, it is stable across task retries.
    salt = F.when(
        _is_among(hot),
        F.pmod(F.hash(F.spark_partition_id(), *rows.columns), salt_count),
    ).otherwise(0)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    salted = rows.withColumn("_salt", salt)
    if scale_factor > 1:
        salted = salted.repartition(min_tasks, *join_keys, "_salt")
    return salted.join(replicated_lookup, [*join_keys, "_salt"], how).drop("_salt")


def skew_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an ``inner`` or ``left`` join where either side may be skewed. Join keys must include the series key."""
    hot_left = find_hot_series(left)
    hot_right = find_hot_series(right)
    if not hot_right:
        return salted_join(left, right, join_keys, how, hot_left)
    is_hot = _is_among(hot_right)
    regular_result = salted_join(
        left.filter(~is_hot), right.filter(~is_hot), join_keys, how, hot_left
    )
    left = left.filter(is_hot)
    right = right.filter(is_hot)
    joined = regular_result.unionByName(
        salted_join(right, left, join_keys, "inner", hot_right)
    )
    if how == "inner":
        return joined
    unmatched = salted_join(
        left, right.select(*join_keys).distinct(), join_keys, "left_anti", hot_left
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _get_hot_row_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def _series_hash() -> Column:
    return F.xxhash64(*SERIES_KEY)


def _is_among(hot: HotSeries) -> Column:
    return _series_hash().isin(*hot)


def _apply_window_by_series(
    rows: DataFrame, order: SortOrder, build_columns: WindowColumns, distinct: bool
) -> DataFrame:
    num_tasks = estimate_task_count(rows)
    # Spark coalesces small shuffle partitions but never splits those of a window, however large the table grows.
    is_large = num_tasks > shuffle_partitions(rows.sparkSession)
    rows = (
        rows.repartition(num_tasks, *SERIES_KEY)
        if is_large
        else rows.repartition(*SERIES_KEY)
    )
    if distinct:
        rows = rows.distinct()
    # Ties on the first sort key force full row comparisons. Stores have low cardinality, so lead with the series hash.
    return rows.withColumns(
        build_columns(Window.partitionBy(_series_hash(), *SERIES_KEY).orderBy(*order))
    )


def _apply_window_by_block(
    rows: DataFrame,
    order: SortOrder,
    build_columns: WindowColumns,
    before: int,
    after: int,
) -> DataFrame:
    """Apply the window to blocks of sorted rows, overlapping the blocks so boundary rows have complete frames."""
    block_size = _get_hot_row_threshold(rows.sparkSession)
    position = F.col("_position")
    block_ids = F.sequence(
        F.floor((position - after) / block_size),
        F.floor((position + before) / block_size),
    )
    return (
        with_global_row_number(rows, [*SERIES_KEY, *order], "_position")
        .withColumn("_block", F.explode(block_ids))
        # Near-duplicates compress so well that adaptive execution would coalesce the blocks back into one task.
        .repartition(shuffle_partitions(rows.sparkSession), "_block")
        .withColumns(
            build_columns(Window.partitionBy("_block", *SERIES_KEY).orderBy(position))
        )
        .filter(F.col("_block") == F.floor(position / block_size))
        .drop("_position", "_block")
    )
