"""Spark settings that reduce the disk and memory usage of multi-step corpus jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files when each query ends instead of waiting for garbage collection. A job that materializes
    # every step then needs disk space for its largest shuffle rather than for all shuffles combined.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would just be buffered in memory twice.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}


@contextmanager
def frugal_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the low-resource settings to queries run inside the block, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for name, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
