"""Intermediate tables in the cluster's shared scratch directory, where they survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from marketmart.sources.files import resolve_hadoop_path

# The v2 writer delta-encodes sorted IDs, dates and timestamps.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "written_in_block", default=None
)


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="marketmart-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if spark.conf.get("spark.master").partition("[")[0] == "local":
        return f"file://{_local_temp_dir().name}"
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return the result with its lineage truncated.

    The result is stored as Parquet, so later reads benefit from column pruning and joins are
    planned from its actual size rather than an estimate.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "intermediate")
    if (tracked_paths := _scoped_scratch_paths.get()) is not None:
        tracked_paths.append(path)
    df.write.options(**PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the directories that ``materialize`` created inside the block."""
    tracked_paths: list[str] = []
    token = _scoped_scratch_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
