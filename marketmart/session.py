"""Spark session configuration and a helper for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per symbol, so keep it in RocksDB instead of on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Builds and micro-batches exceed the default 100-class codegen cache, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a Python call site for every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with ``SPARK_CONF``. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("marketmart")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(overrides or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently, so small jobs use cores left idle by large ones.

    Tasks inherit the caller's job group, and results are returned in task order. An exception is
    raised only after all tasks have finished.
    """
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(copy_context().run, task) for task in wrapped_tasks]
    return [future.result() for future in futures]
