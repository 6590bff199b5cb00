"""Ingestion job: load uploaded CSV files into a typed catalog table."""

import logging
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import Config, InputFormat
from shelfcast.operators.uploads import (
    validate_lines,
    get_accepted_rows,
    get_rejected_lines,
)
from shelfcast.sources import filesystem
from shelfcast.sources.csv_files import land_files, read_lines
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.tables import register_table, write_parquet

logger = logging.getLogger(__name__)

RAW_TABLE = "raw_facts"


@dataclass(frozen=True)
class IngestResult:
    """The catalog name of the loaded table and the counts of loaded and rejected lines."""

    table_name: str
    loaded: int
    rejected: int


class NothingLoadedError(ValueError):
    """Raised when every uploaded line is rejected, which suggests a misconfigured layout rather than corrupt lines."""


def ingest_uploads(
    lines: DataFrame,
    raw_folder: str,
    table_folder: str,
    table_prefix: str = Config.table_prefix,
    quarantine_folder: str | None = None,
    layout: InputFormat = InputFormat(),
    *,
    must_load: bool = False,
) -> IngestResult:
    """Land uploaded lines as CSV files and load them. Idempotent: a rerun overwrites both the files and the table."""
    land_files(lines, raw_folder)
    return load_raw_folder(
        lines.sparkSession,
        raw_folder,
        table_folder,
        table_prefix,
        quarantine_folder,
        layout,
        must_load=must_load,
    )


@scratch_scope()
def load_raw_folder(
    spark: SparkSession,
    raw_folder: str,
    table_folder: str,
    table_prefix: str = Config.table_prefix,
    quarantine_folder: str | None = None,
    layout: InputFormat = InputFormat(),
    *,
    must_load: bool = False,
) -> IngestResult:
    """Write the valid lines of a CSV folder to Parquet and register the table in the catalog. Each line is parsed once.

    With ``must_load``, raise ``NothingLoadedError`` if every line is rejected. The quarantine output is still written,
    and any existing table is left unchanged.
    """
    # With overlapping folders, an output could overwrite the other or the uploads, or be read as input by the next run.
    for parent, child in permutations(
        filter(None, (raw_folder, table_folder, quarantine_folder)), 2
    ):
        if filesystem.contains(spark, parent, child):
            raise ValueError(
                f"Uploads, table and quarantine need separate folders, but {child} lies in {parent}"
            )
    validated = validate_lines(read_lines(spark, raw_folder), layout)
    observation = Observation()
    if quarantine_folder:
        text_if_rejected = F.when(F.col("reason").isNotNull(), F.col("line_text"))
        validated = materialize(validated.withColumn("line_text", text_if_rejected))
        write_parquet(get_rejected_lines(validated), quarantine_folder)
    if (
        must_load
        and get_accepted_rows(validated).isEmpty()
        and (reason_counts := dict(validated.groupBy("reason").count().collect()))
    ):
        raise NothingLoadedError(
            f"No line in {raw_folder} fits the configured layout; rejected: {reason_counts}"
        )

    observed = validated.observe(
        observation, F.count("*").alias("lines"), F.count("reason").alias("rejected")
    )
    write_parquet(get_accepted_rows(observed), table_folder)
    rejected = observation.get["rejected"]
    loaded = observation.get["lines"] - rejected
    table_name = table_prefix + RAW_TABLE
    register_table(spark, table_name, table_folder)
    logger.log(
        logging.WARNING if rejected else logging.INFO,
        "%s: %d lines loaded, %d did not",
        table_name,
        loaded,
        rejected,
    )
    return IngestResult(table_name, loaded, rejected)


@scratch_scope()
def quarantine(lines: DataFrame, folder: str) -> DataFrame:
    """Write and return the lines that fail validation, with the rejection reason."""
    return write_parquet(get_rejected_lines(validate_lines(lines)), folder)
