"""Table readers and writers for Parquet and CSV folders, JSON reports and the catalog."""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.concurrency import run_concurrently
from shelfcast.sources import filesystem

logger = logging.getLogger(__name__)

# RFC 4180 with a header. Whitespace is significant: "S001 " and "S001" are different stores.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads any field equal to nullValue as null, so use a sentinel that never appears in the data.
_UNUSED_SENTINEL = uuid.uuid4().hex

_ID_RANGE = re.compile(
    r"(?P<prefix>[A-Za-z_-]*)(?P<first>[0-9]+)\.\.(?P=prefix)(?P<last>[0-9]+)"
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_nonempty_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, raising an error if it has no files or no rows."""
    try:
        df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(
                f"There are no Parquet files in {folder}"
            ) from error
        raise
    if df.isEmpty():
        raise ValueError(f"The Parquet files in {folder} hold no rows")
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    infer: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read trusted CSV files. Without a schema, columns are strings unless ``infer`` adds a schema inference pass.

    With ``multi_line`` a quoted field may span lines, but files are not splittable. ``write_csv`` output is always
    read in this mode and round-trips exactly: an empty field is null and a quoted empty field is an empty string.

    Use ``csv_files.read_lines`` instead for uploads that may be malformed.
    """
    reader = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST", multiLine=multi_line)
    if schema or filesystem.exists(spark, f"{path}/_SUCCESS"):
        reader = reader.options(
            multiLine=True, lineSep="\n", nullValue=_UNUSED_SENTINEL
        )
    return (
        reader.csv(path, schema=schema)
        if schema
        else reader.csv(path, inferSchema=infer, enforceSchema=False)
    )


def read_source(
    spark: SparkSession, source: str, *, multi_line: bool = False
) -> DataFrame:
    """Read ``table:NAME`` from the catalog, ``csv:PATH`` or ``*.csv`` as untyped CSV, and anything else as Parquet."""
    if source.startswith("table:"):
        return spark.table(source.removeprefix("table:"))
    if is_csv(source):
        return read_csv(spark, source.removeprefix("csv:"), multi_line=multi_line)
    return spark.read.parquet(source)


def is_csv(source: str) -> bool:
    """Return whether ``read_source`` reads the source as CSV."""
    return source.startswith("csv:") or (
        source.endswith(".csv") and not source.startswith("table:")
    )


def read_ids(spark: SparkSession, source: str, column: str) -> DataFrame:
    """Expand a range such as ``P0001..P0020``, zero-padded like the first ID, or else read the table at ``source``."""
    range_match = _ID_RANGE.fullmatch(source)
    if not range_match:
        return read_source(spark, source)
    first = int(range_match["first"])
    last = int(range_match["last"])
    if last < first:
        raise ValueError(f"The range {source} ends before it starts")
    padded_id = F.format_string(
        f"{range_match['prefix']}%0{len(range_match['first'])}d", "id"
    )
    return spark.range(first, last + 1).select(padded_id.alias(column))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that the planner knows its size."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet folder, log its row count and return the stored table."""
    _write(rows, folder, format="parquet", partitionBy=list(partition_by) or None)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def write_csv(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a folder of CSV files with headers, log its row count and return the stored table."""
    _write(rows, folder, format="csv", **_CSV_OPTIONS)
    return read_csv(rows.sparkSession, folder, rows.schema)


def write_csv_tables(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]], folder: str
) -> dict[str, DataFrame]:
    """Build and write tables concurrently, each to ``<folder>/<name>``, and return the stored tables by name."""

    def build_and_write(name: str) -> DataFrame:
        return write_csv(builders[name](), f"{folder}/{name}")

    return dict(
        zip(
            builders,
            run_concurrently(
                spark, [partial(build_and_write, name) for name in builders]
            ),
            strict=True,
        )
    )


def write_json(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite a JSON Lines folder, keeping null fields, and return the stored table."""
    _write(rows, folder, format="json", ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(folder)


def register_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Register a Parquet folder in the catalog as an external table, replacing any external table of that name."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; choose another name"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    _, location = filesystem.resolve_path(spark, folder)
    return spark.catalog.createTable(name, path=location.toString(), source="parquet")


def register_view(spark: SparkSession, data_dir: str, name: str) -> str:
    """Register a table from ``data_dir`` as a session-scoped temporary view and return the view name."""
    view_name = f"shelfcast_{name}"
    read_table(spark, data_dir, name).createOrReplaceTempView(view_name)
    return view_name


def _write(rows: DataFrame, folder: str, **options) -> None:
    filesystem.require_replaceable(rows.sparkSession, folder)
    observation = Observation()
    observed_df = rows.observe(observation, F.count("*").alias("rows"))
    observed_df.write.save(
        folder, mode="overwrite", partitionOverwriteMode="static", **options
    )
    logger.info("Wrote %d rows to %s", observation.get["rows"], folder)
