"""End-to-end incremental loads from delivered CSV files into the warehouse tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketmart.operators.joins import semi_join, anti_join
from marketmart.operators.versions import END_OF_TIME
from marketmart.plans.calendar import utc_today
from marketmart.plans.companies import get_or_load_company_dimension
from marketmart.plans.event_versions import ensure_events, post_prices
from marketmart.plans.events import shown_events
from marketmart.plans.ingest import LOADED_FILES, read_deliveries, load_feed
from marketmart.plans.labor import (
    append_labor_markets,
    append_locations,
    state_labor_dimension,
    stored_locations,
)
from marketmart.plans.listings import list_companies
from marketmart.plans.price_updates import update_prices
from marketmart.plans.stock_fact import ensure_stock_fact
from marketmart.session import run_concurrently
from marketmart.sources.feeds import (
    COMPANY_FEED,
    FILE_KEY,
    LABOR_FEED,
    FILE_LOAD_COLUMNS,
    PRICE_FEED,
    Feed,
)
from marketmart.sources.staging import Staging
from marketmart.sources.tables import (
    DIM_COMPANY,
    DIM_EVENT,
    DIM_LOCATION,
    DIM_STATE_LABOR,
    FACT_STOCK,
    Table,
)
from marketmart.sources.warehouse import Transaction, Warehouse


def claim_unposted_rows(txn: Transaction, feed: Feed, target: Table) -> DataFrame:
    """Return the feed's staged rows not yet posted to ``target``, and record them as posted.

    Files whose header differs from the declared one are skipped, since their fields may mean
    something else. Records that arrive before their header are deferred until it is loaded. A full
    reload of ``target`` clears its metadata markers, so all files are posted again.
    """
    ledger = _posted_files_table(target)
    if not txn.mark(target, "has_ledger"):
        txn.clear(ledger)
        txn.set_marks(target, has_ledger=True)
    loaded_files = txn.read(LOADED_FILES).filter(col("feed") == feed.name)
    valid_files = loaded_files.filter("header_as_declared")
    valid_files = valid_files.union(
        semi_join(loaded_files.filter("header IS NULL"), valid_files, FILE_KEY)
    )
    claimed_files = txn.append(
        ledger, anti_join(valid_files, txn.read(ledger), list(FILE_LOAD_COLUMNS))
    )
    return semi_join(txn.read(feed.table), claimed_files, list(FILE_LOAD_COLUMNS))


def _posted_files_table(target: Table) -> Table:
    return Table(f"{target.name}_posted_files", FILE_LOAD_COLUMNS)


def load_location_dimension(staging: Staging, warehouse: Warehouse) -> None:
    """Stage the delivered labor files and append them to the location dimension only."""
    stored_locations(staging, warehouse)
    with warehouse.change() as txn:
        load_feed(txn, LABOR_FEED, read_deliveries(txn, staging, LABOR_FEED, None))
        append_locations(txn, claim_unposted_rows(txn, LABOR_FEED, DIM_LOCATION))


def fact_stock_post_delivery(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage the delivered price files and append each record to the stock fact exactly once.

    Stored risk metrics are refreshed as well.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_stock_fact(staging, warehouse)
    with warehouse.change() as txn:
        load_feed(txn, PRICE_FEED, read_deliveries(txn, staging, PRICE_FEED, csv_dir))
        update_prices(
            txn, staging.companies(), claim_unposted_rows(txn, PRICE_FEED, FACT_STOCK)
        )
    return txn.read(FACT_STOCK).drop("correction_id", "issued_at", "trade_year")


def event_post_delivery(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
    change_date: dt.date | None = None,
    load_date: dt.date | None = None,
    open_end: dt.date = END_OF_TIME,
) -> DataFrame:
    """Stage the delivered price files and apply each record to the event dimension exactly once.

    A price move on a date that already has an event creates its next version, effective from
    ``change_date`` (today by default).
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    ensure_events(staging, warehouse, load_date or change_date, open_end)
    with warehouse.change() as txn:
        load_feed(txn, PRICE_FEED, read_deliveries(txn, staging, PRICE_FEED, csv_dir))
        new_prices = claim_unposted_rows(txn, PRICE_FEED, DIM_EVENT)
        post_prices(txn, new_prices, "load_no", change_date or utc_today())
    return shown_events(txn)


def company_post_delivery(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage the delivered company files and insert new symbols into the company dimension.

    New companies are linked to the hierarchy and propagated to all existing dependent tables.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_load_company_dimension(staging, warehouse)
    with warehouse.change() as txn:
        load_feed(
            txn, COMPANY_FEED, read_deliveries(txn, staging, COMPANY_FEED, csv_dir)
        )
        list_companies(
            txn,
            claim_unposted_rows(txn, COMPANY_FEED, DIM_COMPANY).drop(
                *FILE_LOAD_COLUMNS
            ),
        )
        if txn.has(FACT_STOCK):
            update_prices(txn, staging.companies())
    return txn.read(DIM_COMPANY).select(
        "company_id", "symbol", "long_name", "headquarters"
    )


def labor_post_delivery(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Stage the delivered labor files and append each record to both labor dimensions exactly once.

    Returns the labor market dimension, with its averages updated to include the new records.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    labor = staging.labor()
    run_concurrently(
        spark,
        lambda: stored_locations(staging, warehouse),
        lambda: warehouse.ensure(DIM_STATE_LABOR, lambda: state_labor_dimension(labor)),
    )
    with warehouse.change() as txn:
        load_feed(txn, LABOR_FEED, read_deliveries(txn, staging, LABOR_FEED, csv_dir))

        def load_labor_markets() -> None:
            new_rows = claim_unposted_rows(txn, LABOR_FEED, DIM_STATE_LABOR)
            posted_files = txn.read(_posted_files_table(DIM_STATE_LABOR))
            posted_rows = semi_join(
                txn.read(LABOR_FEED.table), posted_files, list(FILE_LOAD_COLUMNS)
            ).drop(*FILE_LOAD_COLUMNS)
            append_labor_markets(txn, new_rows, labor.unionByName(posted_rows))

        run_concurrently(
            spark,
            lambda: append_locations(
                txn, claim_unposted_rows(txn, LABOR_FEED, DIM_LOCATION)
            ),
            load_labor_markets,
        )
    return txn.read(DIM_STATE_LABOR)
