"""Every query with a reference SQL statement returns the same rows as that statement does in DuckDB."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfcast.queries import all_queries
from tests.support import LARGE_DATA_CONF, SMALL_CONFIG, assert_same_rows, run_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
CASES = [
    (name, data) for name in SQL_STATEMENTS for data in ("sample", "awkward", "empty")
]
CASES.remove(("run_all_stages", "empty"))
CASES += [
    (name, "far_dated")
    for name in SQL_STATEMENTS
    if QUERIES[name].__module__.endswith("accuracy")
]


def compute(spark, name, data_dir):
    extra_args = [SMALL_CONFIG] if name == "run_all_stages" else []
    return QUERIES[name](spark, data_dir, *extra_args).toArrow()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since query planning dominates the runtime on small datasets."""
    sessions = {
        "sample": spark,
        "awkward": spark.newSession(),
        "empty": spark.newSession(),
        "far_dated": spark,
    }
    for key, value in LARGE_DATA_CONF.items():
        sessions["awkward"].conf.set(key, value)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    parallel_pool = ThreadPoolExecutor(4)
    serial_pool = ThreadPoolExecutor(1)

    def submit_query(name, data):
        # Run ingestion queries serially because they all register the same catalog table.
        pool = (
            serial_pool
            if name in ("ingest_raw_csv", "ingest_csv_by_name", "run_all_stages")
            else parallel_pool
        )
        return pool.submit(
            compute, sessions[data], name, request.getfixturevalue(f"{data}_dir")
        )

    yield {
        (case["name"], case["data"]): submit_query(**case) for case in selected_cases
    }
    for pool in (parallel_pool, serial_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(request, results, name, data):
    expected = run_sql(SQL_STATEMENTS[name], request.getfixturevalue(f"{data}_dir"))
    assert_same_rows(results[name, data].result(), expected)
    assert len(expected) or data != "awkward"


def test_run_all_stages_raises_on_empty_tables(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows"):
        QUERIES["run_all_stages"](spark, empty_dir)
