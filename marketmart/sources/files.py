"""Helpers for paths and small JSON records on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import threading
import uuid

from pyspark.sql import SparkSession

_PUBLISH_LOCK = threading.Lock()


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files and directories matching the glob ``path``."""
    file_system, pattern = resolve_hadoop_path(spark, path)
    statuses = file_system.globStatus(pattern) or []
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def read_record(spark: SparkSession, path: str) -> dict:
    """Read the JSON record written to ``path`` by ``create_record``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_record(spark: SparkSession, path: str, record: dict) -> bool:
    """Write a JSON record to a temp file and rename it to ``path``. Return False if it exists."""
    file_system, target_path = resolve_hadoop_path(spark, path)
    if file_system.exists(target_path):
        return False
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    with _PUBLISH_LOCK:
        created = not file_system.exists(target_path) and file_system.rename(
            temp_path, target_path
        )
    if not created and not file_system.exists(target_path):
        raise OSError(f"could not create {path}")
    return created
