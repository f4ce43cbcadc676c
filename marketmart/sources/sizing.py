"""Spark tuning that keeps the data volume per task bounded as tables grow.

Settings are applied to the session because DataFrames are evaluated lazily, after the job that
built them has returned. None of them affects query results.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# A price row takes about 14 bytes in Parquet and ten times that in a sort or a hash table, so
# Spark's default 128 MB split would need over a gigabyte of memory per task.
SCAN_BYTES = 32 << 20

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def tune_partition_sizes(spark: SparkSession, table_bytes: int) -> None:
    """Configure the session to scan and shuffle a large table in more, smaller partitions.

    Partition sizes are only ever reduced. This is a no-op for tables of only a few splits.
    """
    if table_bytes <= 4 * SCAN_BYTES:
        return
    for key, max_bytes in (
        (_MAX_PARTITION_BYTES_KEY, SCAN_BYTES),
        (_ADVISORY_PARTITION_SIZE_KEY, SCAN_BYTES // 2),
    ):
        if _parse_byte_size(spark.conf.get(key)) > max_bytes:
            spark.conf.set(key, max_bytes)
    # Shuffle data is about twice its Parquet size. AQE coalesces the partitions of smaller shuffles.
    num_partitions = 4 * table_bytes // SCAN_BYTES
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITION_NUM_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITION_NUM_KEY, num_partitions)


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task keep one file open per output partition, unless a limit is already configured.

    Otherwise Spark buffers all of a task's rows to sort them by partition. It still falls back to
    sorting the remaining rows once the limit on open files is reached.
    """
    if spark.conf.get(_MAX_CONCURRENT_WRITERS_KEY, None) is None:
        spark.conf.set(_MAX_CONCURRENT_WRITERS_KEY, 40)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << 10 * ["", *"kmgtp"].index(unit)
