"""Streaming results converge to the batch results regardless of arrival order, batch boundaries and restarts."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.operators.reports import get_null_key_reports
from shelfcast.queries import feed as statements
from shelfcast.schema import FEED_SCHEMA, RECORD_KEY
from shelfcast.sources.partitioned import PartitionedTable
from shelfcast.sources.tables import read_table, write_parquet
from shelfcast.streaming import csv_folder, feed
from tests.support import (
    HEADER,
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    csv_line,
    day,
    forecast,
    make_report,
    make_reports_df,
    rows,
    run_sql,
    write_table,
)


def process_available_batches(view, input_dir):
    view.start(
        feed.read_feed(view.spark, str(input_dir), max_files_per_batch=1)
    ).awaitTermination()


def ingest_shuffled_feed(view, data_dir, input_dir):
    """Ingest the feed in random order as three overlapping batches, restarting the stream before the last one."""
    reports = run_sql("SELECT * FROM fact_feed ORDER BY report_id", data_dir)
    num_reports = len(reports)
    reports = reports.take(Random(3).sample(range(num_reports), num_reports))
    write_table(
        reports.slice(0, 2 * num_reports // 3), input_dir, files=2, prefix="early"
    )
    process_available_batches(view, input_dir)
    write_table(reports.slice(num_reports // 2), input_dir, prefix="late")
    process_available_batches(view, input_dir)
    return view.read()


@pytest.mark.parametrize(
    ("make_view", "statement"),
    [
        (feed.current_records, statements.STREAM_FEED_TO_TABLE_SQL),
        (feed.daily_store_totals, statements.STREAM_DAILY_STORE_ACTUALS_SQL),
        (feed.series_lags, statements.STREAM_SERIES_LAGS_SQL),
    ],
    ids=["records", "totals", "lags"],
)
def test_views_match_sql_for_out_of_order_feed(
    spark, awkward_dir, tmp_path, make_view, statement
):
    result = ingest_shuffled_feed(
        make_view(spark, str(tmp_path / "view")), awkward_dir, tmp_path / "inbox"
    )
    assert_same_rows(result, run_sql(statement, awkward_dir))
    null_key_df = get_null_key_reports(
        read_table(spark, awkward_dir, "fact_feed")
    ).distinct()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "view" / "set_aside")), null_key_df
    )


def test_forecast_errors_match_sql_for_out_of_order_feed(spark, awkward_dir, tmp_path):
    view = feed.forecast_errors_view(
        read_table(spark, awkward_dir, "year_forecasts"), str(tmp_path / "view")
    )
    result = ingest_shuffled_feed(view, awkward_dir, tmp_path / "inbox")
    assert_same_rows(
        result, run_sql(statements.STREAM_FORECAST_ERRORS_SQL, awkward_dir)
    )


def test_correction_to_null_deletes_stored_forecast_error(spark, tmp_path):
    view = feed.forecast_errors_view(
        forecast(spark, [(day(1), "S001", "P0001", 10.0)]), str(tmp_path)
    )
    view.update(make_reports_df(spark, [make_report(1, 1, 2, 14)]))
    assert rows(view.read()) == [(day(2), "S001", 1, 4.0, 4.0)]
    view.update(make_reports_df(spark, [make_report(2, 2, 2, None)]))
    assert rows(view.read()) == []


@pytest.mark.parametrize(
    ("make_view", "expected"),
    [
        (
            feed.daily_store_totals,
            {(day(2), "S001", f"P{number}") for number in range(40)},
        ),
        (
            feed.series_lags,
            {(day(day_number), "S001", "P7") for day_number in (1, 2, 3)},
        ),
    ],
    ids=["store days", "series"],
)
def test_batch_recomputes_only_affected_groups(spark, tmp_path, make_view, expected):
    view = make_view(spark, str(tmp_path))
    recomputed_keys = set()
    records = [
        (day_number, 5, store, f"P{number}")
        for day_number in (1, 2, 3)
        for store in ("S001", "S002")
        for number in range(40)
    ]
    view.update(
        make_reports_df(
            spark,
            [
                make_report(report_id, 1, *record)
                for report_id, record in enumerate(records)
            ],
        )
    )

    def derive_spy(current_df):
        recomputed_keys.update(rows(current_df, *RECORD_KEY))
        return view.derive(current_df)

    replace(view, derive=derive_spy).update(
        make_reports_df(spark, [make_report(999, 2, 2, 50, "S001", "P7")])
    )
    assert recomputed_keys == expected


def test_batch_is_replayed_after_crash_between_report_and_total_writes(
    spark, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    view = feed.daily_store_totals(spark, str(tmp_path / "view"))
    input_dir = tmp_path / "inbox"
    write_table(
        make_arrow_table(
            [make_report(1, 1, 1, 10), make_report(2, 1, 1, 4, product="P0002")],
            FEED_SCHEMA,
        ),
        input_dir,
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace", crash)
        process_available_batches(view, input_dir)
    process_available_batches(view, input_dir)
    assert rows(view.read()) == [(day(1), "S001", 2, 14, 7.0)]


def test_csv_files_load_exactly_once_across_restarts(spark, tmp_path, monkeypatch):
    def write_and_crash(df, folder):
        write_parquet(df, folder)
        raise SimulatedCrash

    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    loader = csv_folder.CsvFolderLoader(spark, str(input_dir), str(tmp_path / "loaded"))
    (input_dir / "a.csv").write_text(
        "\n".join([HEADER, csv_line(units="3"), csv_line(units="n/a")])
    )
    loader.start().awaitTermination()

    (input_dir / "b.csv").write_text(
        "\n".join([HEADER, csv_line(units="4"), csv_line(units="4")])
    )
    (input_dir / "c.csv").write_text(HEADER)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(csv_folder, "write_parquet", write_and_crash)
        loader.start().awaitTermination()
    loader.start().awaitTermination()

    assert rows(loader.files()) == [
        ("a.csv", 1, 1, 3),
        ("b.csv", 2, 0, 8),
        ("c.csv", 0, 0, 0),
    ]
    assert rows(loader.rows(), "file_name", "line_no") == [
        ("a.csv", 2),
        ("b.csv", 2),
        ("b.csv", 3),
    ]
