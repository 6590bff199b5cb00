"""Helpers for small files on any Hadoop-compatible file system."""

import json
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Glob for Spark output in a table folder: part files, partitions, markers, checksums and staging directories.
_TABLE_ENTRIES = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` itself or is nested under it."""
    folder_uri, path_uri = (
        resolve_path(spark, p)[1].toString().rstrip("/") + "/" for p in (folder, path)
    )
    return path_uri.startswith(folder_uri)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, or return an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def require_replaceable(
    spark: SparkSession, folder: str, own_entries: str = _TABLE_ENTRIES
) -> None:
    """Raise unless the folder is missing, empty or contains only previous output matching the ``own_entries`` glob.

    Spark deletes a folder recursively when overwriting it, so a mistyped path could cause data loss.
    """
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    output_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(own_entries)
    is_file = fs.getFileStatus(hadoop_path).isFile()
    if is_file or len(fs.listStatus(hadoop_path, output_filter)) < len(
        fs.listStatus(hadoop_path)
    ):
        raise FileExistsError(
            f"{folder} holds files that are no earlier output; choose another folder"
        )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_state(spark: SparkSession, path: str, state: dict) -> None:
    """Atomically replace a small JSON state on any file system. Concurrent writers are not supported.

    Writes alternate between ``<path>-0.json`` and ``<path>-1.json``, so a crash leaves the previous state intact.
    """
    generation = _read_latest_state(spark, path)[0] + 1
    write_text(spark, f"{path}-{generation % 2}.json", json.dumps([generation, state]))


def read_published_state(spark: SparkSession, path: str) -> dict:
    """Return the last state successfully written by ``publish_state``, or an empty dict if there is none."""
    return _read_latest_state(spark, path)[1]


def _read_latest_state(spark: SparkSession, path: str) -> tuple[int, dict]:
    states = [(0, {})]
    for slot in (0, 1):
        with suppress(json.JSONDecodeError):
            states.append(tuple(json.loads(read_text(spark, f"{path}-{slot}.json"))))
    return max(states)
