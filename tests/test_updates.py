"""Table merges are order-independent, idempotent and recoverable after a crash."""

import pyarrow.parquet as pq
import pytest

from shelfcast.operators.lookup import join_lookup
from shelfcast.plans.updates import DailyTable, RollingFeatureTable
from shelfcast.queries.feed import REFRESH_FEATURE_TABLE_SQL, UPSERT_DAILY_FACTS_SQL
from shelfcast.schema import FEED_SCHEMA, RECORD_KEY, RAW_SCHEMA
from shelfcast.sources import filesystem
from shelfcast.sources.filesystem import write_text
from shelfcast.sources.partitioned import PartitionedTable, partition_by_period
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_same_rows,
    make_facts_df,
    make_record,
    make_report,
    make_reports_df,
    rows,
    run_sql,
)

# Dates cluster around month boundaries so that adjacent rows fall in different partitions.
HISTORY = [
    *(
        make_record(day, day)
        for day in (1, 30, 31, 32, 59, 60, 61, 62, 63, 120, 150, 200)
    ),
    make_record(31, 5),
    make_record(None, 8),
    *(make_record(day, 2 * day, "S002") for day in (-400, -399)),
]
OLDER_UPDATES = [
    make_report(1, 1, 31, 100),
    make_report(2, 1, 240, 7),
    make_report(3, 1, 1, 1, None),
    make_report(4, 1, 240, 9, "S002"),
]
NEWER_UPDATES = [
    make_report(5, 2, 31, None),
    make_report(6, 1, 240, 70),
    make_report(7, 2, -5, 3),
    make_report(8, 2, 5, 3, "new"),
]


def recompute_with_sql(statement, feed, history=HISTORY):
    return run_sql(
        statement,
        daily_facts=make_arrow_table(history, RAW_SCHEMA),
        fact_feed=make_arrow_table(feed, FEED_SCHEMA),
    )


def create_table(table_cls, spark, table_dir):
    table = table_cls(spark, str(table_dir))
    table.create(make_facts_df(spark, HISTORY))
    return table


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (DailyTable, UPSERT_DAILY_FACTS_SQL),
        (RollingFeatureTable, REFRESH_FEATURE_TABLE_SQL),
    ],
    ids=["records", "features"],
)
def test_out_of_order_and_repeated_merges_match_full_recompute(
    spark, tmp_path, kind, statement
):
    table = create_table(kind, spark, tmp_path)
    for batch in (NEWER_UPDATES, OLDER_UPDATES, OLDER_UPDATES):
        table.merge(make_reports_df(spark, batch))
    assert_same_rows(
        table.read(), recompute_with_sql(statement, OLDER_UPDATES + NEWER_UPDATES)
    )
    assert rows(spark.read.parquet(table.set_aside_folder), "report_id") == [(3,)]


@pytest.mark.parametrize(
    ("kind", "statement", "rows_written"),
    [
        (DailyTable, UPSERT_DAILY_FACTS_SQL, 1),
        (RollingFeatureTable, REFRESH_FEATURE_TABLE_SQL, 10),
    ],
    ids=["records", "features"],
)
def test_single_report_writes_one_change_file_and_compaction_preserves_rows(
    spark, tmp_path, kind, statement, rows_written
):
    history = [
        make_record(day, day, store)
        for day in range(1, 91)
        for store in ("S001", "S002", "S003", "S004")
    ]
    table = kind(spark, str(tmp_path))
    feed = [
        make_report(1, 1, 45, 100),
        make_report(2, 1, 46, 7),
        make_report(3, 1, 91, 5),
    ]
    table.create(make_facts_df(spark, history))
    files_before = set(tmp_path.glob("table/**/*.parquet"))
    table.merge(make_reports_df(spark, feed[:1]))
    (change_file,) = files_before ^ set(tmp_path.glob("table/**/*.parquet"))
    assert (
        change_file.parent.name == "part=2022-02-01.changes.0"
        and pq.read_metadata(change_file).num_rows == rows_written
    )

    table.merge(make_reports_df(spark, feed[1:]))
    assert_same_rows(table.read(), recompute_with_sql(statement, feed, history))
    table.compact()
    assert_same_rows(table.read(), recompute_with_sql(statement, feed, history))
    assert not any("changes" in path for path in table.read().inputFiles())


def test_refresh_prunes_partitions_before_earliest_report(spark, tmp_path):
    table = create_table(RollingFeatureTable, spark, tmp_path)
    january_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("table/*/part=2022-01-01*/*.parquet")
    }
    for path in january_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    table.merge(make_reports_df(spark, [OLDER_UPDATES[3]]))
    for path, content in january_files.items():
        path.write_bytes(content)
    assert january_files
    assert_same_rows(
        table.read(), recompute_with_sql(REFRESH_FEATURE_TABLE_SQL, [OLDER_UPDATES[3]])
    )


def test_partition_stays_empty_after_last_row_is_deleted(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), RAW_SCHEMA, partition_by_period("month"), RECORD_KEY
    )
    initial_df = make_facts_df(spark, [make_record(1, 1)])
    updated_df = make_facts_df(spark, [make_record(1, 2)])
    table.create(initial_df)
    table.replace(updated_df)
    table.replace(updated_df.limit(0), removed=updated_df)
    assert table.read().isEmpty()


def test_crash_before_commit_leaves_table_unchanged_and_retry_leaves_no_orphans(
    spark, tmp_path, monkeypatch
):
    def write_partial_text_and_crash(spark, path, text):
        write_text(spark, path, text[: len(text) // 2])
        raise SimulatedCrash

    table = create_table(DailyTable, spark, tmp_path / "stopped")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(filesystem, "write_text", write_partial_text_and_crash)
        table.merge(make_reports_df(spark, OLDER_UPDATES))
    assert_same_rows(table.read(), recompute_with_sql(UPSERT_DAILY_FACTS_SQL, []))
    table.merge(make_reports_df(spark, OLDER_UPDATES))
    assert_same_rows(
        table.read(), recompute_with_sql(UPSERT_DAILY_FACTS_SQL, OLDER_UPDATES)
    )

    create_table(DailyTable, spark, tmp_path / "unbroken").merge(
        make_reports_df(spark, OLDER_UPDATES)
    )
    recovered_entries, baseline_entries = (
        {path.name for path in tmp_path.glob(f"{run}/table/*/*")}
        for run in ("stopped", "unbroken")
    )
    assert recovered_entries == baseline_entries


def test_opening_table_with_different_partition_granularity_raises(spark, tmp_path):
    create_table(DailyTable, spark, tmp_path)
    with pytest.raises(ValueError, match="partitioned by month_of, not week_of"):
        DailyTable(spark, str(tmp_path), "week")


def test_large_change_set_replaces_rows_by_key_and_only_null_keys_use_lookup_join(
    spark, tmp_path, as_if_large, monkeypatch
):
    join_input_counts = []

    def join_lookup_spy(stored_df, *args, **kwargs):
        join_input_counts.append(stored_df.count())
        return join_lookup(stored_df, *args, **kwargs)

    table = PartitionedTable(
        spark, str(tmp_path), RAW_SCHEMA, partition_by_period("month"), RECORD_KEY
    )
    unchanged_records = [
        *(make_record(day, day) for day in range(2, 30)),
        make_record(2, 2, None),
    ]
    changes = [make_record(1, 100), make_record(1, 200, None)]
    table.create(
        make_facts_df(
            spark,
            [
                *unchanged_records,
                make_record(1, 1),
                make_record(1, 2),
                make_record(1, 3, None),
            ],
        )
    )
    table.replace(make_facts_df(spark, changes))
    monkeypatch.setattr("shelfcast.sources.partitioned.join_lookup", join_lookup_spy)
    assert_same_rows(table.read(), make_facts_df(spark, unchanged_records + changes))
    assert join_input_counts == [2]
