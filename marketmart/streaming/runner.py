"""Read staging tables as file streams and apply each micro-batch exactly once."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketmart.sources import files
from marketmart.sources.staging import Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Transaction, Warehouse

# Target number of micro-batches for a backlog; more are used if they would exceed the file limit.
BATCHES = 3
MAX_FILES_PER_BATCH = 1000


class InputFileChangedError(RuntimeError):
    """Raised when an input file has changed after a stream has read it."""


def _schema_ddl(table: Table) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in table.columns.items())


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: Table,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path`` using the table's declared schema."""
    reader = spark.readStream.schema(_schema_ddl(table)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def preview_stream_input(
    staging: Staging, source: Table, inbox: str | None = None
) -> DataFrame:
    """Batch-read the current input of ``arrivals``, for planning the target table's layout.

    Corrupt or missing files are skipped here. The stream still fails when it reaches them.
    """
    reader = staging.spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    return reader.schema(_schema_ddl(source)).parquet(inbox or staging.path(source))


def arrivals(
    staging: Staging,
    source: Table,
    warehouse: Warehouse,
    target: Table,
    inbox: str | None = None,
) -> DataFrame:
    """Return a file stream over the ``inbox`` directory, or over the staging table by default.

    A stream reads each file only once. If the staging table is a single file that has changed
    since the stream for ``target`` read it, raise ``InputFileChangedError`` to avoid missing rows.
    """
    spark = staging.spark
    path = inbox or staging.path(source)
    if not inbox:
        staging.require(source)
    if inbox or files.is_folder(spark, path):
        n_files = len(spark.read.format("binaryFile").load(path).inputFiles())
        files_per_batch = min(math.ceil(n_files / BATCHES), MAX_FILES_PER_BATCH) or 1
        return read_file_stream(spark, path, source, files_per_batch)
    fingerprint = staging.fingerprint(source)
    with warehouse.change() as txn:
        if txn.mark(target, "streamed_file", fingerprint) != fingerprint:
            raise InputFileChangedError(
                f"{path} has changed; add rows as new files of a folder"
            )
        txn.set_marks(target, streamed_file=fingerprint)
    # The streaming file source accepts a single file only as a glob pattern.
    return read_file_stream(
        spark, f"{staging.folder}/{{{source.name}}}.parquet", source
    )


def start_foreach_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that maintains ``table``, with one transaction per micro-batch.

    The batch ID is committed to the table's metadata in the same transaction, so a batch that
    Spark replays after a failure is not applied twice. With a trigger interval ``every``, such as
    ``"1 minute"``, the query keeps running; otherwise it stops after processing the files available
    at startup. A full reload of the table clears its metadata, including the stream ID that
    locates the checkpoint, so its stream restarts from the beginning.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.change() as txn:
            if batch_id > txn.mark(table, "last_batch", -1):
                process_batch(txn, batch_df)
                txn.set_marks(table, last_batch=batch_id)
            else:
                # A stateful query must still compute the batch to advance its state.
                batch_df.write.format("noop").mode("append").save()

    with warehouse.change() as txn:
        if not txn.mark(table, "stream_id"):
            txn.set_marks(table, stream_id=uuid.uuid4().hex)
    checkpoint_dir = (
        f"{warehouse.root}/_streams/{table.name}-{txn.mark(table, 'stream_id')}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_batch_once)
        .trigger(**trigger)
        .start()
    )
