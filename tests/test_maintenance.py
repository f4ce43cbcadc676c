"""Test the warehouse state that jobs produce: stable IDs, reports and idempotent reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from marketmart.sources.tables import DIM_COMPANY, FACT_COMPANY_UNEMPLOYMENT, FACT_STOCK
from marketmart.sources.warehouse import Warehouse
from tests.support import (
    DATED_JOBS,
    assert_same_tables,
    overlapped,
)

JANUARY = dt.date(2024, 1, 1)
JUNE = dt.date(2024, 6, 1)


@pytest.fixture
def run(spark, odd_dir, warehouse):
    return lambda name, **options: DATED_JOBS[name](
        spark, odd_dir, warehouse.root, **options
    )


@overlapped
def run_twice(spark, odd_dir, name):
    warehouse = Warehouse(spark)
    DATED_JOBS[name](spark, odd_dir, warehouse.root)
    first_snapshot = warehouse.snapshot()
    DATED_JOBS[name](spark, odd_dir, warehouse.root)
    assert_same_tables(warehouse.snapshot(), first_snapshot)


@pytest.mark.parametrize(
    "name",
    [
        "ingest_price_files",
        "ingest_file_report",
        "dim_industry_load",
        "hierarchy_insert_if_absent",
        "company_append_listings",
        "company_headquarters_scd1",
        "fact_stock_post_delivery",
        "event_post_delivery",
        "company_post_delivery",
        "labor_post_delivery",
    ],
)
def test_job_is_idempotent(run_twice, name):
    run_twice(name=name)
