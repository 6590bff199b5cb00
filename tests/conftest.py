import os
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tests import awkward_tables, seasonal_tables
from tests.support import LARGE_DATA_CONF, make_record, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfcast-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        # The suite runs thousands of jobs that are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    for name, table in awkward_tables.build_tables().items():
        write_table(table, folder / f"{name}.parquet", files=3)
    return str(folder)


@pytest.fixture(scope="session")
def far_dated_dir(tmp_path_factory):
    """Write the edge-case tables, adding predictions with the sentinel dates 0001-01-01 and 9999-12-31."""
    folder = tmp_path_factory.mktemp("far-dated")
    sentinel_records = [
        make_record(day, 1, predicted_next_day_units_sold=5.0)
        for day in (date.min, date.max)
    ]
    for name, table in awkward_tables.build_tables().items():
        if name in ("year_forecasts", "holdout_predictions"):
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(sentinel_records, table.schema)]
            )
        write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def seasonal_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("seasonal")
    for name, table in seasonal_tables.build().items():
        write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, table in awkward_tables.build_tables().items():
        write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)
