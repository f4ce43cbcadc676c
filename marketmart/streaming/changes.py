"""Streaming jobs for change feeds, whose records can be out of order or duplicated.

Each micro-batch reuses the batch job's transformation, which already handles both cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketmart.operators.versions import END_OF_TIME
from marketmart.plans.companies import apply_moves, get_or_load_company_dimension
from marketmart.plans.event_versions import (
    HISTORY_COLUMNS,
    ensure_events,
    replay_history,
    versions_of,
)
from marketmart.sources.staging import HEADQUARTERS_MOVES, PRICE_CORRECTIONS, Staging
from marketmart.sources.tables import DIM_COMPANY, DIM_EVENT
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming.runner import (
    start_foreach_batch,
    arrivals,
    preview_stream_input,
)


def start_headquarters_moves(
    moves: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies headquarters moves to the company dimension."""
    return start_foreach_batch(moves, warehouse, DIM_COMPANY, apply_moves, every)


def start_event_history(
    corrections: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies price corrections to the event dimension's version history."""
    return start_foreach_batch(corrections, warehouse, DIM_EVENT, replay_history, every)


def stream_headquarters_scd1(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each company's headquarters to its latest streamed move (SCD Type 1)."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_load_company_dimension(staging, warehouse)
    moves = arrivals(staging, HEADQUARTERS_MOVES, warehouse, DIM_COMPANY, inbox)
    start_headquarters_moves(moves, warehouse).awaitTermination()
    return warehouse.read(DIM_COMPANY).select("symbol", "headquarters", "move_id")


def stream_event_scd2(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
    load_date: dt.date | None = None,
    open_end: dt.date = END_OF_TIME,
) -> DataFrame:
    """Build SCD Type 2 event history from streamed corrections, inserting late ones in order."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    pending_corrections = preview_stream_input(staging, PRICE_CORRECTIONS, inbox)
    ensure_events(staging, warehouse, load_date, open_end, pending_corrections)
    corrections = arrivals(staging, PRICE_CORRECTIONS, warehouse, DIM_EVENT, inbox)
    start_event_history(corrections, warehouse).awaitTermination()
    return versions_of(warehouse.snapshot()).select(*HISTORY_COLUMNS)
