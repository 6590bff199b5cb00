"""Predefined queries: functions of ``(spark, data_dir)`` that run an operator or a job with its standard settings.

``data_dir`` contains one ``<table>.parquet`` per input table. Jobs write to a new folder under the
session's checkpoint directory. Where a result can be expressed in SQL, a constant next to the query holds a
straightforward reference implementation in DuckDB SQL; the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    accuracy,
    dashboards,
    features,
    feed,
    profiling,
    quality,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            uploads,
            profiling,
            quality,
            features,
            accuracy,
            dashboards,
            feed,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
