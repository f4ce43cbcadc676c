"""Audit the warehouse tables for inconsistencies left by individual maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from marketmart.operators.constraints import find_duplicate_ids
from marketmart.operators.joins import lookup_join, semi_join, anti_join
from marketmart.operators.shaping import union_all
from marketmart.plans.build import WarehouseBuild
from marketmart.plans.calendar import utc_today
from marketmart.plans.companies import company_append_listings
from marketmart.plans.price_history import RECEIVED_PRICES, find_new_rows
from marketmart.plans.prices import filter_calendar_prices
from marketmart.quality.integrity import orphan_counts
from marketmart.sources import tables
from marketmart.sources.staging import Staging
from marketmart.sources.warehouse import Snapshot, Warehouse

AUDIT_FINDINGS = tables.Table(
    "audit_findings", {"finding": "string", "key_text": "string", "row_count": "bigint"}
)

# Maps each finding to (company column, referenced dimension table, referenced column).
_DIMENSION_LOOKUPS = {
    "unmatched_industry": ("industry", tables.DIM_INDUSTRY, "industry_name"),
    "unmatched_sector": ("sector", tables.DIM_SECTOR, "sector_name"),
    "unmatched_exchange": ("exchange_name", tables.DIM_EXCHANGE, "exchange_name"),
}


def compute_audit_findings(snapshot: Snapshot, staged_prices: DataFrame) -> DataFrame:
    """Return the ``row_count`` per ``finding`` and ``key_text``.

    - ``linked`` by industry and ``unlinked`` by symbol: companies with and without an industry id.
    - ``unmatched_industry``, ``_sector``, ``_exchange``: companies with no matching dimension row.
    - ``unloaded_prices``: a company's received or staged in-calendar prices minus its fact rows.
    - ``repeated_id``, ``orphan_key``: rows with a duplicate id or an orphaned foreign key.
    """
    companies = snapshot.read(tables.DIM_COMPANY)
    industries = snapshot.read(tables.DIM_INDUSTRY)
    industry_counts = (
        companies.dropna(subset="industry_id").groupBy("industry_id").count()
    )
    findings = [
        (
            "linked",
            lookup_join(industry_counts, industries, ["industry_id"]).select(
                "industry_name", "count"
            ),
        ),
        ("unlinked", companies.filter("industry_id IS NULL").groupBy("symbol").count()),
        ("orphan_key", orphan_counts(snapshot)),
    ]
    for finding, (column, dimension, join_key) in _DIMENSION_LOOKUPS.items():
        value_counts = companies.groupBy(col(column).alias(join_key)).count()
        findings.append(
            (finding, anti_join(value_counts, snapshot.read(dimension), [join_key]))
        )
    for table in tables.STAR_SCHEMA:
        duplicates = find_duplicate_ids(snapshot.read(table), table.key)
        findings.append(
            ("repeated_id", duplicates.select(lit(table.name), "row_count"))
        )

    received = snapshot.read(RECEIVED_PRICES)
    expected_prices = filter_calendar_prices(
        received.unionByName(find_new_rows(staged_prices, received))
    )
    negated_fact_counts = (
        snapshot.read(tables.FACT_STOCK).groupBy("symbol").agg(-count("*"))
    )
    signed_counts = expected_prices.groupBy("symbol").count().union(negated_fact_counts)
    findings.append(
        ("unloaded_prices", semi_join(signed_counts, companies, ["symbol"]))
    )

    labeled_dfs = [
        df.select(lit(name), "*").toDF(*AUDIT_FINDINGS.columns) for name, df in findings
    ]
    grouped = union_all(labeled_dfs).groupBy("finding", "key_text")
    return grouped.agg(F.sum("row_count").alias("row_count")).filter("row_count > 0")


def warehouse_stored_audit(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Audit for unlinked companies, missing dimension members, unloaded prices and key violations.

    Writes ``audit_findings`` and leaves other tables unchanged. An empty warehouse is first built
    from all staged prices, and the new listings are appended to it.
    """
    staging = Staging(spark, input_dir, with_listing_prices=True)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.version():
        WarehouseBuild(staging, warehouse, utc_today()).run()
        company_append_listings(spark, input_dir, warehouse.root)
    snapshot = warehouse.snapshot()
    return warehouse.store(
        AUDIT_FINDINGS, lambda: compute_audit_findings(snapshot, staging.prices())
    )
