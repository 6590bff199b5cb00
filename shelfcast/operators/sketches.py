"""Single-pass approximate aggregations for very large tables. Fixed-size sketches are shuffled instead of raw values.

Sketches are merged in two stages, so that no single task has to merge the sketches of all input partitions.
"""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfcast.concurrency import shuffle_partitions
from shelfcast.operators.cleaning import drop_null_rows
from shelfcast.operators.distributions import PLOT_MEASURES
from shelfcast.schema import RECORD_KEY, SERIES_KEY

# A theta sketch of 2^14 entries is exact up to that many distinct values and has a 0.8% standard error beyond that.
_THETA_LOG_ENTRIES = 14
# A KLL sketch of this size is exact up to that many values and has a rank error of about 0.02% beyond that.
_KLL_SIZE = 16_384
_QUANTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def approx_monthly_key_counts(facts: DataFrame) -> DataFrame:
    """Estimate distinct store, product and series counts per month, and for ``all`` months combined.

    A theta sketch keeps the smallest hashes, so its estimate is independent of duplicates and row order.
    """
    key_columns = {
        "store_count": ["store_id"],
        "product_count": ["product_id"],
        "series_count": SERIES_KEY,
    }
    sketches = [
        F.theta_sketch_agg(F.xxhash64(*key_columns[name]), _THETA_LOG_ENTRIES).alias(
            name
        )
        for name in key_columns
    ]
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, _THETA_LOG_ENTRIES)).alias(name)
        for name in key_columns
    ]
    year_month = F.substring_index(F.col("month").cast("string"), "-", 2)
    return (
        _group_by_partition_bucket(
            drop_null_rows(facts, RECORD_KEY), F.trunc("date", "month").alias("month")
        )
        .agg(F.count("*").alias("row_count"), *sketches)
        .withColumn("time_span", F.explode(F.array(year_month, F.lit("all"))))
        .groupBy("time_span")
        .agg(F.sum("row_count").alias("row_count"), *estimates)
    )


def approx_quantiles_by_group(
    df: DataFrame, group: str, measures: Sequence[str] = PLOT_MEASURES
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each measure per group, as observed values without interpolation."""
    sketches = [
        F.kll_sketch_agg_double(F.col(name).cast("double"), _KLL_SIZE).alias(name)
        for name in measures
    ]
    merged_sketch = F.kll_merge_agg_double("sketch", _KLL_SIZE)
    quantiles = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(_QUANTILES.values()))
    )
    return (
        _group_by_partition_bucket(drop_null_rows(df, [group, *measures]), group)
        .agg(F.count("*").alias("n"), *sketches)
        .unpivot([group, "n"], list(measures), "measure", "sketch")
        .groupBy(group, "measure")
        .agg(F.sum("n").alias("n"), quantiles.alias("quantiles"))
        .select(
            group,
            "measure",
            "n",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of the rows, with estimated counts.

    The sketch error is below a tenth of ``min_share`` and the filter threshold is three quarters of it, so no
    frequent value is missed and no value with less than half of ``min_share`` is returned.
    """
    threshold = 0.75 * min_share
    top_k = F.lit(ceil(2 / min_share))
    max_items_tracked = F.lit(ceil(50 / min_share))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name).cast("string"), max_items_tracked
        ).alias(name)
        for name in columns
    ]
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    return (
        _group_by_partition_bucket(df)
        .agg(F.count("*").alias("_rows"), *sketches)
        .unpivot("_rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("_rows").alias("_rows"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        )
        .select(
            "_rows",
            "column_name",
            F.inline("top").alias("column_value", "estimated_rows"),
        )
        .filter(
            F.col("column_value").isNotNull()
            & (F.col("estimated_rows") >= threshold * F.col("_rows"))
        )
        .drop("_rows")
    )


def _group_by_partition_bucket(df: DataFrame, *group_by: Column | str) -> GroupedData:
    """Group by the given columns and a bucket of input partitions. Each task still keeps one sketch per group."""
    num_buckets = ceil(sqrt(shuffle_partitions(df.sparkSession)))
    return df.withColumn("_bundle", F.spark_partition_id() % num_buckets).groupBy(
        "_bundle", *group_by
    )
