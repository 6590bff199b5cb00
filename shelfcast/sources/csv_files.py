"""Read and write folders of CSV files as numbered lines: ``file_name``, ``line_no`` and ``line_text``.

Uploads are landed under ``piece=<n>/file=<label>/``. Each is split into chunks so that large files are
written in parallel, and every chunk repeats the header, making it a standalone CSV file. The label is
a short, path-safe identifier for the upload; a sidecar table maps labels to the original file names.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.concurrency import shuffle_partitions
from shelfcast.operators.lookup import fits_broadcast, join_lookup
from shelfcast.sources import filesystem
from shelfcast.sources.scratch import materialize, scratch_scope

_PIECES_PER_TASK = 4
_MIN_PIECE_LINES = 10_000
_MAX_PIECE_LINES = 1_000_000

_LANDED_PATH = r"/piece=(\d+)/file=([^/]*)/[^/]*\z"
# For uploads with line number gaps, this table stores the original numbers that cannot be derived from position.
_SKIPS = "_numbering/skips"
_NAMES = "_numbering/names"
_LABEL_CHARACTERS = 40

_MIN_SPLITS = "spark.sql.files.minPartitionNum"


@scratch_scope()
def land_files(
    lines: DataFrame, folder: str, lines_per_piece: int | None = None
) -> None:
    """Overwrite ``folder`` with CSV files built from ``lines``, leaving the text unchanged.

    Each chunk is named by its offset in data lines. An upload with no line 1
    gets an empty header.
    """
    filesystem.require_replaceable(lines.sparkSession, folder)
    lines_per_piece = lines_per_piece or _compute_chunk_size(lines)
    line_no = F.col("line_no")
    line_offset = F.greatest(line_no - 2, F.lit(0))
    lines = lines.filter(line_no >= 1).withColumn(
        "piece", line_offset - line_offset % lines_per_piece
    )
    chunks = materialize(
        lines.groupBy("file_name", "piece").agg(
            (F.max(line_no) - F.col("piece") - 1 > F.count_if(line_no > 1)).alias(
                "skips_lines"
            )
        )
    )
    names = materialize(chunks.select(_label().alias("file"), "file_name").distinct())
    first_lines = lines.filter(line_no == 1).select("file_name", "line_text")
    headers = chunks.join(first_lines, "file_name", "left").select(
        "file_name",
        "piece",
        F.lit(1).alias("line_no"),
        F.coalesce("line_text", F.lit("")).alias("line_text"),
    )
    data_lines = lines.filter(line_no > 1).select(*headers.columns)
    (
        _with_labels(headers.unionByName(data_lines), names)
        .repartition(shuffle_partitions(lines.sparkSession), "piece", "file")
        .sortWithinPartitions("piece", "file", "line_no")
        .select("piece", "file", _require_single_line("line_text"))
        .write.partitionBy("piece", "file")
        .save(
            folder,
            format="text",
            mode="overwrite",
            partitionOverwriteMode="static",
            lineSep="\r\n",
        )
    )
    names.write.parquet(f"{folder}/{_NAMES}")
    _write_line_number_gaps(data_lines, chunks.filter("skips_lines"), folder)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a CSV file, or all files under a folder, as numbered lines, whether or not ``land_files`` wrote them.

    Line endings and byte-order marks are stripped.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(
            f"There are no CSV files to read: {folder} does not exist"
        )
    # Line numbering needs two scans with identical file splits. Pin the minimum partition count, because Spark
    # defaults to the current number of cores and would compute different splits after losing an executor.
    spark.conf.set(
        _MIN_SPLITS,
        spark.conf.get(_MIN_SPLITS, None) or spark.sparkContext.defaultParallelism,
    )
    text_df = scan_text(spark.read, folder)
    return number_lines(text_df, index_blocks(text_df, folder), folder)


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each line of text along with its source file path and block start offset."""
    text_df = reader.schema("value string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    value = F.col("value")
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.when(value.endswith("\r"), F.left(value, F.length(value) - 1))
        .otherwise(value)
        .alias("line_text"),
    )


def index_blocks(text_df: DataFrame, folder: str) -> DataFrame:
    """Materialize an index of the scanned blocks, with each block's ``file_name`` and ``data_lines`` count.

    Row IDs are consecutive within a block, so adding the block's ``shift`` gives each row's position in the file.
    """
    size = F.col("size")
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = (
        text_df.select("path", "block", F.monotonically_increasing_id().alias("row_id"))
        .groupBy("path", "block")
        .agg(F.count("*").alias("size"), F.max("row_id").alias("last_id"))
        .withColumn("shift", F.sum(size).over(file_window) - F.col("last_id"))
        .withColumn(
            "data_lines", size - (F.sum(size).over(file_window) == size).cast("int")
        )
    )
    return materialize(_with_file_and_chunk(blocks.drop("size", "last_id"), folder))


def number_lines(text_df: DataFrame, blocks: DataFrame, folder: str) -> DataFrame:
    """Assign a file name and line number to each line, using the ``index_blocks`` output for the same scan."""
    spark = text_df.sparkSession
    position = F.col("row_id") + F.col("shift")
    lines = (
        join_lookup(
            text_df.withColumn("row_id", F.monotonically_increasing_id()),
            blocks,
            ["path", "block"],
        )
        .filter((position > 1) | (F.col("piece") == 0))
        .select("file_name", (F.col("piece") + position).alias("line_no"), "line_text")
    )
    if not filesystem.exists(spark, f"{folder}/{_SKIPS}"):
        return lines
    line_mapping = spark.read.parquet(f"{folder}/{_SKIPS}")
    return lines.join(line_mapping, ["file_name", "line_no"], "left").select(
        "file_name", F.coalesce("uploaded_as", "line_no").alias("line_no"), "line_text"
    )


def _compute_chunk_size(lines: DataFrame) -> int:
    """Return a chunk size that gives each task several chunks to balance the load, clamped to a sensible file size."""
    target_size = lines.count() // (
        _PIECES_PER_TASK * shuffle_partitions(lines.sparkSession)
    )
    return min(max(target_size, _MIN_PIECE_LINES), _MAX_PIECE_LINES)


def _require_single_line(column: str) -> Column:
    error_message = F.concat(
        F.lit("A line of "), F.col("file_name"), F.lit(" holds a line break")
    )
    return (
        F.when(F.col(column).contains("\n"), F.raise_error(error_message))
        .otherwise(F.col(column))
        .alias(column)
    )


def _write_line_number_gaps(
    data_lines: DataFrame, chunks: DataFrame, folder: str
) -> None:
    if chunks.isEmpty():
        return
    chunk_window = Window.partitionBy("file_name", "piece").orderBy("line_no")
    line_mapping = data_lines.join(chunks, ["file_name", "piece"], "left_semi").select(
        "file_name",
        F.col("line_no").alias("uploaded_as"),
        (F.col("piece") + 1 + F.row_number().over(chunk_window)).alias("line_no"),
    )
    line_mapping.filter(F.col("line_no") != F.col("uploaded_as")).write.parquet(
        f"{folder}/{_SKIPS}"
    )


def _label() -> Column:
    """Build a label from a sanitised file name prefix, for readability, and a hash, for uniqueness."""
    safe_prefix = F.regexp_replace(
        F.left("file_name", F.lit(_LABEL_CHARACTERS)), "[^A-Za-z0-9_.-]", "_"
    )
    return F.concat_ws("-", safe_prefix, F.left(F.sha2("file_name", 256), F.lit(32)))


def _with_labels(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Add file labels with a broadcast join where possible, as it is much cheaper than hashing on every row."""
    return (
        join_lookup(lines, names, ["file_name"])
        if fits_broadcast(names)
        else lines.withColumn("file", _label())
    )


def _with_file_and_chunk(blocks: DataFrame, folder: str) -> DataFrame:
    """Add ``file_name`` and ``piece``. Landed chunks use their upload's name; other files use their relative path."""
    spark = blocks.sparkSession
    root = filesystem.resolve_path(spark, folder)[1].toUri().getPath().rstrip("/")
    encoded_path = F.regexp_replace("path", r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    rel_path = F.when(path == root, F.substring_index(path, "/", -1)).otherwise(
        F.substr(path, F.lit(len(root) + 2))
    )
    if not filesystem.exists(spark, f"{folder}/{_NAMES}"):
        return blocks.withColumns({"file_name": rel_path, "piece": F.lit(0)})

    labelled_df = blocks.withColumn("file", F.regexp_extract(path, _LANDED_PATH, 2))
    joined_df = labelled_df.join(
        spark.read.parquet(f"{folder}/{_NAMES}"), "file", "left"
    ).drop("file")
    chunk = F.when(F.col("file_name").isNull(), 0).otherwise(
        F.regexp_extract(path, _LANDED_PATH, 1).cast("long")
    )
    return joined_df.withColumns(
        {"file_name": F.coalesce("file_name", rel_path), "piece": chunk}
    )
