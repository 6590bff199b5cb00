"""Run a streaming query that processes each micro-batch with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfcast.sources.scratch import scratch_scope


def start_micro_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, triggering every ``interval`` or, if unset, with ``availableNow``.

    The checkpoint is stored under ``folder``. Spark replays an uncommitted batch after a restart, so
    ``process_batch`` must be idempotent.
    """
    writer = stream_df.writeStream.foreachBatch(scratch_scope()(process_batch))
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint")
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
