"""Test that streaming output is independent of micro-batch boundaries, ordering and failures."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marketmart import sql_statements
from marketmart.sources.staging import STOCK_PRICES, Staging
from marketmart.sources.tables import DIM_EVENT
from marketmart.sources.warehouse import Warehouse
from marketmart.streaming import deliveries, runner
from tests.odd_rows import EDGE_CASE_ROWS, correction, price
from tests.support import (
    DATED_JOBS,
    STAGING_TABLES,
    assert_matches_sql,
    assert_rows_equal,
    overlapped,
    collect_rows,
    write_table,
)

SOURCE_TABLE_BY_JOB = {
    "stream_price_events": "stock_prices",
    "stream_fact_stock_append": "stock_prices",
    "stream_price_dedup": "stock_prices",
    "stream_symbol_measures": "stock_prices",
    "stream_monthly_volume": "stock_prices",
    "stream_headquarters_scd1": "headquarters_moves",
    "stream_event_scd2": "price_corrections",
}


def append_staging_file(staging_dir: Path, table_name: str, rows) -> None:
    """Write ``rows`` as a new Parquet file in the staging table's directory."""
    (table,) = [table for table in STAGING_TABLES if table.name == table_name]
    table_dir = staging_dir / f"{table_name}.parquet"
    write_table(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)


def delete_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    (commits_dir,) = Path(warehouse.root).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@overlapped
def stop_and_resume(spark, odd_dir, tmp_path_factory, name):
    staging_dir = tmp_path_factory.mktemp(name)
    warehouse = Warehouse(spark, staging_dir / "warehouse")
    for table_name, rows in EDGE_CASE_ROWS.items():
        append_staging_file(
            staging_dir,
            table_name,
            rows[1::2] if table_name == SOURCE_TABLE_BY_JOB[name] else rows,
        )
    DATED_JOBS[name](spark, staging_dir, warehouse.root)
    delete_last_checkpoint_commit(warehouse)
    append_staging_file(
        staging_dir,
        SOURCE_TABLE_BY_JOB[name],
        EDGE_CASE_ROWS[SOURCE_TABLE_BY_JOB[name]][::2],
    )
    result = DATED_JOBS[name](spark, staging_dir, warehouse.root)
    assert_matches_sql(result, sql_statements.load()[name], odd_dir)


def test_failed_batch_is_written_exactly_once_after_restart(spark, warehouse, tmp_path):
    for start in range(runner.BATCHES):
        append_staging_file(
            tmp_path,
            "stock_prices",
            EDGE_CASE_ROWS["stock_prices"][start :: runner.BATCHES],
        )
    stream_df = runner.arrivals(
        Staging(spark, tmp_path), STOCK_PRICES, warehouse, STOCK_PRICES
    )

    def write_batch(txn, batch_df):
        txn.append(STOCK_PRICES, batch_df)

    def fail_in_second_batch(txn, batch_df):
        write_batch(txn, batch_df)
        if txn.mark(STOCK_PRICES, "last_batch") == 0:
            raise RuntimeError("an outage made up for the test")

    with pytest.raises(StreamingQueryException):
        query = runner.start_foreach_batch(
            stream_df, warehouse, STOCK_PRICES, fail_in_second_batch
        )
        query.awaitTermination()
    assert warehouse.snapshot().mark(STOCK_PRICES, "last_batch") == 0

    stream_df = runner.arrivals(
        Staging(spark, tmp_path), STOCK_PRICES, warehouse, STOCK_PRICES
    )
    runner.start_foreach_batch(
        stream_df, warehouse, STOCK_PRICES, write_batch
    ).awaitTermination()
    assert warehouse.snapshot().mark(STOCK_PRICES, "last_batch") == runner.BATCHES - 1
    assert_rows_equal(warehouse.read(STOCK_PRICES), EDGE_CASE_ROWS["stock_prices"])


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    append_staging_file(tmp_path, "stock_prices", [])
    stream_df = runner.read_file_stream(
        spark, f"{tmp_path}/stock_prices.parquet", STOCK_PRICES
    )
    query = deliveries.start_event_detection(
        stream_df, warehouse, every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_table(
            tmp_path / "new.parquet", STOCK_PRICES, [price("A", "2023-1-2", 10.0, 11.0)]
        )
        (tmp_path / "new.parquet").rename(
            tmp_path / "stock_prices.parquet" / "new.parquet"
        )
        # The first call may return after a trigger that listed the directory before the rename.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(warehouse.read(deliveries.LIVE_EVENTS), "event_name") == [
        ("A",)
    ]


def test_rejected_prices_are_quarantined_unmodified(spark, odd_dir, warehouse):
    deliveries.stream_fact_stock_append(spark, odd_dir, warehouse.root)
    quarantined_df = warehouse.read(deliveries.QUARANTINED_PRICES)
    rejected_df = DATED_JOBS["fact_stock_reconciliation"](spark, odd_dir).filter(
        "outcome <> 'loaded'"
    )
    assert_rows_equal(
        quarantined_df.groupBy("reason").count(),
        collect_rows(rejected_df, "outcome", "row_count"),
    )
    assert set(collect_rows(quarantined_df.drop("reason"))) <= set(
        EDGE_CASE_ROWS["stock_prices"]
    )


def test_late_arriving_correction_rebuilds_scd_type2_history(
    spark, warehouse, tmp_path
):
    append_staging_file(
        tmp_path, "stock_prices", [price("A", "2023-01-02", 10.0, 11.0)]
    )

    def apply_correction(
        correction_id: int, close: float, issued_at: str
    ) -> list[tuple]:
        row = correction(correction_id, "A", "2023-01-02", 10.0, close, issued_at)
        append_staging_file(tmp_path, "price_corrections", [row])
        DATED_JOBS["stream_event_scd2"](spark, tmp_path, warehouse.root)
        return collect_rows(
            warehouse.read(DIM_EVENT), "version_no", "correction_id", "event_id"
        )

    assert apply_correction(30, 11.0, "2024-04-01") == [(1, None, 1)]
    assert apply_correction(10, 12.0, "2024-02-01") == [
        (1, None, 1),
        (2, 10, 3),
        (3, 30, 4),
    ]
    assert apply_correction(20, 11.0, "2024-03-01") == [
        (1, None, 1),
        (2, 10, 3),
        (3, 20, 7),
    ]
