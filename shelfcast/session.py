"""Spark session setup for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

JOB_SETTINGS = {
    # Gradient boosting checkpoints the full training set; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``JOB_SETTINGS``. Values in ``settings`` take precedence.

    Cluster-specific configuration, such as the master, memory, the number of shuffle partitions
    and ``spark.checkpoint.dir``, is left to spark-submit.
    """
    defaults = (
        {}
        if SparkSession.getActiveSession()
        else {"spark.app.name": app_name, **JOB_SETTINGS}
    )
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
