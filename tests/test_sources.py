"""Tests for file I/O, catalog tables and the scratch folder."""

import gzip
import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from shelfcast.operators.uploads import validate_lines
from shelfcast.plans.ingest import NothingLoadedError, ingest_uploads, load_raw_folder
from shelfcast.sources import csv_files, tables
from shelfcast.sources.csv_files import land_files, read_lines
from shelfcast.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
    stores_only_result,
)
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_line,
    make_numbered_lines,
    rows,
    upload_lines,
)


def test_each_landed_chunk_is_csv_with_header(spark, tmp_path):
    land_files(
        upload_lines(spark, make_numbered_lines("a.csv", ["h", "1", "2", "3"])),
        str(tmp_path / "raw"),
        lines_per_piece=2,
    )
    chunks = sorted(
        path.read_text().split() for path in tmp_path.glob("raw/piece=*/*/part-*")
    )
    assert chunks == [["h", "1", "2"], ["h", "3"]]


def test_large_upload_is_split_into_multiple_chunks_per_task(spark, tmp_path):
    lines_df = spark.range(1, 320_001).selectExpr(
        "'huge.csv' AS file_name", "id AS line_no", "string(id) AS line_text"
    )
    land_files(lines_df, str(tmp_path / "raw"))
    assert len(list(tmp_path.glob("raw/piece=*/*/part-*"))) == 16
    assert (
        read_lines(spark, str(tmp_path / "raw"))
        .filter("line_text = string(line_no)")
        .count()
        == 320_000
    )


def test_line_numbers_are_preserved_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    long_file_lines = [f"line {number}" for number in range(600)]
    short_file_lines = ["first", "", "last"]
    (tmp_path / "q 1").mkdir()
    (tmp_path / "q 1" / "long+.csv").write_text("\n".join(long_file_lines))
    (tmp_path / "short.csv.gz").write_bytes(
        gzip.compress("\r\n".join(short_file_lines).encode())
    )
    assert rows(read_lines(spark, str(tmp_path))) == make_numbered_lines(
        "q 1/long+.csv", long_file_lines
    ) + make_numbered_lines("short.csv.gz", short_file_lines)


def test_large_file_is_parsed_in_parallel_without_broadcast(spark, as_if_large):
    line_text = F.when(F.col("id") == 1, HEADER).otherwise(csv_line())
    lines_df = (
        spark.range(1, 40_000)
        .select(F.lit("huge.csv"), "id", line_text)
        .toDF("file_name", "line_no", "line_text")
    )
    partition_sizes = [
        count
        for _, count in validate_lines(lines_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 39_998 and max(partition_sizes) < 0.7 * sum(
        partition_sizes
    )


def test_load_fails_and_preserves_existing_table_when_all_lines_are_rejected(
    spark, tmp_path
):
    def ingest(*lines):
        output_args = [
            f"{tmp_path}/raw",
            f"{tmp_path}/table",
            "strict_",
            f"{tmp_path}/rejected",
        ]
        return ingest_uploads(
            upload_lines(spark, make_numbered_lines("a.csv", lines)),
            *output_args,
            must_load=True,
        )

    ingest(HEADER, csv_line())
    with pytest.raises(NothingLoadedError, match="'bad_header': 2"):
        ingest("Day", "1", "2")
    assert (
        spark.table("strict_raw_facts").count(),
        spark.read.parquet(f"{tmp_path}/rejected").count(),
    ) == (1, 2)


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_lines(spark, str(tmp_path / "absent"))
    for folder in (tmp_path / "absent", tmp_path):
        with pytest.raises(FileNotFoundError, match="no Parquet files"):
            tables.read_nonempty_parquet(spark, str(folder))


def test_ingestion_is_idempotent(spark, tmp_path):
    lines_df = upload_lines(
        spark,
        make_numbered_lines(
            "a.csv", [HEADER, csv_line(), csv_line(units="n/a"), csv_line()]
        ),
    )
    for _ in range(2):
        result = ingest_uploads(
            lines_df, str(tmp_path / "raw"), str(tmp_path / "table"), "again_"
        )
    assert (result.table_name, result.loaded, result.rejected) == (
        "again_raw_facts",
        2,
        1,
    )
    assert rows(spark.table("again_raw_facts"), "line_no", "units_sold") == [
        (2, 5),
        (4, 5),
    ]


def test_invalid_lines_are_quarantined_with_first_rejection_reason(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    quarantine_dir = str(tmp_path / "quarantine")
    raw_dir.mkdir()
    # These malformed lines are synthetic test data.
    (raw_dir / "a.csv").write_text(
        "\n".join([HEADER, csv_line(), "", csv_line(units="x", price="y")])
    )
    (raw_dir / "b.csv").write_text("Day,Shop\n1")
    load_raw_folder(
        spark, str(raw_dir), str(tmp_path / "table"), "quarantined_", quarantine_dir
    )
    assert rows(spark.read.parquet(quarantine_dir).drop("line_text")) == [
        ("a.csv", 3, "bad_shape", None),
        ("a.csv", 4, "bad_value", "units_sold"),
        ("b.csv", 2, "bad_header", None),
    ]


def test_register_table_resolves_relative_path(spark, tmp_path):
    folder = os.path.relpath(tmp_path / "table")
    tables.write_parquet(spark.range(3), folder)
    assert tables.register_table(spark, "relative", folder).count() == 3


def test_register_table_does_not_replace_managed_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("precious")
    with pytest.raises(ValueError, match="not an external table"):
        tables.register_table(spark, "precious", str(tmp_path))
    assert spark.table("precious").count() == 3


@pytest.mark.parametrize(
    "write", [tables.write_parquet, tables.write_csv, tables.write_json, land_files]
)
def test_write_overwrites_previous_output_but_not_unrelated_files(
    spark, tmp_path, write
):
    lines_df = upload_lines(spark, make_numbered_lines("a.csv", [HEADER]))
    unrelated_file = tmp_path / "note.txt"
    for _ in range(2):
        write(lines_df, str(tmp_path))
    unrelated_file.write_text("keep")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="no earlier output"):
            write(lines_df, str(target))
    assert unrelated_file.read_text() == "keep"


@pytest.mark.parametrize(
    ("table", "quarantine"),
    [("out", "out"), ("out/_table", "out"), ("raw/table", "out")],
)
def test_rejects_overlapping_upload_table_and_quarantine_paths(
    spark, tmp_path, table, quarantine
):
    with pytest.raises(ValueError, match="separate folders"):
        load_raw_folder(
            spark,
            f"{tmp_path}/raw",
            f"{tmp_path}/{table}",
            "shared_",
            f"{tmp_path}/{quarantine}",
        )


def test_id_range_is_padded_to_first_id_width_without_truncation(spark):
    assert rows(tables.read_ids(spark, "P0009..P0010", "product_id"), "product_id") == [
        ("P0009",),
        ("P0010",),
    ]
    assert rows(tables.read_ids(spark, "S99..S100", "store_id")) == [
        ("S100",),
        ("S99",),
    ]
    with pytest.raises(ValueError, match="ends before"):
        tables.read_ids(spark, "S2..S1", "store_id")


def test_csv_round_trip_preserves_edge_case_strings(spark, awkward_dir, tmp_path):
    df = tables.read_table(spark, awkward_dir, "daily_facts")
    assert_same_rows(tables.write_csv(df, str(tmp_path / "csv")), df)


def test_csv_output_round_trips_through_read_source(spark, tmp_path):
    values = ["Hail\nthen sun", "a\r\nb", "\r", "\0", "", None, ' "quoted", \\', "#"]
    df = tables.create_small_table(
        spark, [(value, value) for value in values], "a string, b string"
    )
    assert_same_rows(tables.write_csv(df, str(tmp_path / "csv")), df)
    assert_same_rows(tables.read_source(spark, f"csv:{tmp_path}/csv"), df)


def test_read_source_supports_multiline_fields_in_external_csv(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x\ny",1\n')
    assert rows(
        tables.read_source(spark, str(tmp_path / "a.csv"), multi_line=True)
    ) == [("x\ny", "1")]


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Date,Units Sold,Price\n2022-01-01,3,9.5\n")
    inferred_df = tables.read_csv(spark, str(tmp_path / "a.csv"), infer=True)
    assert inferred_df.dtypes == [
        ("Date", "date"),
        ("Units Sold", "int"),
        ("Price", "double"),
    ]


def test_write_json_includes_null_fields(spark, tmp_path):
    tables.write_json(
        tables.create_small_table(spark, [(1.5, None)], "rmse double, mape double"),
        str(tmp_path / "json"),
    )
    text = "".join(path.read_text() for path in (tmp_path / "json").glob("part-*"))
    assert json.loads(text) == {"rmse": 1.5, "mape": None}


def test_scratch_scope_removes_only_tables_created_inside_it(spark):
    def create_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = create_scratch_file()
    with scratch_scope():
        scoped_file = create_scratch_file()
        assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.exists()


def test_stores_only_result_removes_intermediate_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("shelfcast/*"))
    with scratch_scope():
        assert (
            stores_only_result(
                lambda: materialize(spark.range(3)).filter("id > 0")
            )().count()
            == 2
        )
        assert len(set(checkpoint_dir.glob("shelfcast/*")) - paths_before) == 1
    assert set(checkpoint_dir.glob("shelfcast/*")) == paths_before


def test_ingestion_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("shelfcast/*"))
    ingest_uploads(
        upload_lines(spark, make_numbered_lines("a.csv", [HEADER])),
        f"{tmp_path}/raw",
        f"{tmp_path}/table",
        "tidy_",
    )
    assert set(checkpoint_dir.glob("shelfcast/*")) == paths_before


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


def test_label_is_computed_once_per_upload(spark, tmp_path, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_label = csv_files._label
    counting_udf = F.udf(
        lambda text: call_count.add(1) or text, "string", useArrow=False
    )
    monkeypatch.setattr(csv_files, "_label", lambda: counting_udf(original_label()))
    columns = (
        "concat(id % 2, '.csv') AS file_name",
        "id div 2 + 1 AS line_no",
        "string(id) AS line_text",
    )
    lines_df = spark.range(200).selectExpr(*columns)
    csv_files.land_files(lines_df, f"{tmp_path}/raw")
    assert call_count.value == 2
    assert rows(csv_files.read_lines(spark, f"{tmp_path}/raw")) == rows(lines_df)
