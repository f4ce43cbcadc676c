"""DataFrame helpers shared by the operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from marketmart.llm.arrays import MEGABYTE, iter_text_slices
from marketmart.sources.scratch import (
    materialize,
    new_scratch_path,
    short_lived_intermediates,
)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<input_dir>/<name>.parquet`` and apply ``limit_arrow_batch_size``."""
    return limit_arrow_batch_size(spark.read.parquet(f"{input_dir}/{name}.parquet"))


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes, unless a limit is already configured.

    Several copies of each batch are held off-heap during the round trip to a Python worker.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "5800k")
    return df


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return Path(directory) / name


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str,
    chunk_bytes: int = MEGABYTE,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, in size-bounded chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_or_empty(column))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions.

    Passing this number explicitly when repartitioning stops adaptive query execution (AQE) from
    coalescing partitions that are small but expensive to process.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and return it with its lineage truncated."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    result_path = new_scratch_path(spark, "result")
    with short_lived_intermediates(spark), _shuffle_cleanup_enabled(spark):
        df = build_df()
        df.write.parquet(result_path)
    return spark.read.schema(df.schema).parquet(result_path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily have Spark delete each query's shuffle files as soon as the query finishes.

    Materializing a table truncates its lineage, so those files are never needed again. Without
    cleanup they would fill the executors' disks until the driver's next garbage collection.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
