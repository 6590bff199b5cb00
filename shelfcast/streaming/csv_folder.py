"""Exactly-once ingestion of CSV files as they arrive in a folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.config import InputFormat
from shelfcast.operators.uploads import validate_lines, get_accepted_rows
from shelfcast.sources import filesystem
from shelfcast.sources.csv_files import index_blocks, number_lines, scan_text
from shelfcast.sources.tables import create_small_table, write_parquet
from shelfcast.streaming.runner import start_micro_batches

_COUNTS = ("loaded_rows", "rejected_rows", "total_units")
_LEDGER_SCHEMA = (
    "file_name string, loaded_rows bigint, rejected_rows bigint, total_units bigint"
)


@dataclass(frozen=True)
class CsvFolderLoader:
    """Appends rows from the files in ``raw_folder`` to a table in ``folder`` and records per-file counts in a ledger.

    Each micro-batch overwrites its own partition of both tables, so replaying a batch is idempotent.
    """

    spark: SparkSession
    raw_folder: str
    folder: str
    layout: InputFormat = InputFormat()

    def start(
        self, interval: str | None = None, max_files_per_batch: int = 10_000
    ) -> StreamingQuery:
        """Start ingesting new files. Files must be complete when they appear, via a move or an atomic upload."""
        # By default Spark would skip a file that arrives with a modification time over a week old.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=max_files_per_batch, maxFileAge="36500d"
        )
        return start_micro_batches(
            scan_text(reader, self.raw_folder), self._load, self.folder, interval
        )

    def rows(self) -> DataFrame:
        """Return the rows loaded so far."""
        return self.spark.read.parquet(f"{self.folder}/table").drop("batch")

    def files(self) -> DataFrame:
        """Return the loaded and rejected row counts and the total units loaded for each file processed so far."""
        if not filesystem.exists(self.spark, f"{self.folder}/ledger"):
            return create_small_table(self.spark, [], _LEDGER_SCHEMA)
        ledger_df = self.spark.read.schema(_LEDGER_SCHEMA).parquet(
            f"{self.folder}/ledger"
        )
        return ledger_df.groupBy("file_name").agg(
            *(F.sum(name).alias(name) for name in _COUNTS)
        )

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        # A micro-batch is partitioned only once, so row IDs are stable across repeated scans.
        blocks_df = index_blocks(batch_df, self.raw_folder)
        validated_df = validate_lines(
            number_lines(batch_df, blocks_df, self.raw_folder), self.layout
        )
        loaded_df = write_parquet(
            get_accepted_rows(validated_df), f"{self.folder}/table/batch={batch_id}"
        )
        line_counts_df = blocks_df.groupBy("file_name").agg(
            F.sum("data_lines").alias("lines")
        )
        load_stats_df = loaded_df.groupBy("file_name").agg(
            F.count("*").alias("loaded_rows"), F.sum("units_sold").alias("total_units")
        )
        ledger_df = line_counts_df.join(load_stats_df, "file_name", "left").fillna(0)
        ledger_df = ledger_df.withColumn(
            "rejected_rows", F.col("lines") - F.col("loaded_rows")
        )
        write_parquet(
            ledger_df.select("file_name", *_COUNTS),
            f"{self.folder}/ledger/batch={batch_id}",
        )
