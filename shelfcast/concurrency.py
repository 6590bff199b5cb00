"""Helpers for running independent jobs concurrently and sizing stage parallelism."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from math import ceil
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
TASK_BYTES_SETTING = "spark.shelfcast.storedBytesPerTask"

_DEFAULT_TASK_BYTES = 8 << 20
_UNKNOWN_SIZE = 1 << 62


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the jobs on a pool of ``max_workers`` threads and return their results in submission order.

    Boosting runs many short, sequential stages that leave executors idle in between, so several concurrent
    fits take little longer than one. Each thread inherits the caller's job group and tags.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it to ``repartition`` stops AQE from coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's source tables from query plan statistics."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count that caps source bytes per task at ``spark.shelfcast.storedBytesPerTask`` (8 MiB).

    Rows take tens of times more space in a sort or hash table than in Parquet. If one task is not enough, the count
    is at least the default parallelism. Tables of unknown size are treated as small, leaving partitioning to Spark.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    num_tasks = ceil(
        source_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    )
    return (
        max(num_tasks, spark.sparkContext.defaultParallelism)
        if num_tasks > 1 and source_bytes < _UNKNOWN_SIZE
        else 1
    )
