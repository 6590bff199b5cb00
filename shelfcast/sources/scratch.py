"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held only on an executor, so losing one costs a few tasks and never the job.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from shelfcast.concurrency import shuffle_partitions, estimate_source_bytes
from shelfcast.sources import filesystem

_SUMMARISED_BYTES_PER_TASK = 2 << 20

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Local sessions fall back to a temporary folder deleted on exit."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def unique_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a ``unique_folder_path`` that is deleted when the enclosing ``scratch_scope``, if any, exits."""
    return _new_scoped_folder(_scope.get(), spark)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics: in a join Spark broadcasts
    the table if it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession), partition_by)


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize an aggregate of stored tables, coalesced to one partition per few megabytes of source data.

    This keeps a small aggregate to a few files, even with thousands of shuffle partitions that Spark may not coalesce.
    """
    num_partitions = min(
        estimate_source_bytes(rows) // _SUMMARISED_BYTES_PER_TASK + 1,
        shuffle_partitions(rows.sparkSession),
    )
    return materialize(rows.coalesce(num_partitions))


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that each partition reads back with the same rows in the same order."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables that ``materialize`` wrote inside a block or decorated job when it exits.

    Any result needed afterwards must be written elsewhere before the scope exits.
    """
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stores_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result_df = job(*args, **kwargs)
            return _write_and_read_back(
                result_df, _new_scoped_folder(outer_scope, result_df.sparkSession)
            )

    return wrapper


def _new_scoped_folder(scope: ExitStack | None, spark: SparkSession) -> str:
    folder = unique_folder_path(spark, "scratch")
    if scope:
        fs, path = filesystem.resolve_path(spark, folder)
        scope.callback(fs.delete, path, True)
    return folder


def _write_and_read_back(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
