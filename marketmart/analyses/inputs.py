"""Report data sources: the staging tables, or a warehouse including its incremental updates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from marketmart.operators.joins import lookup_join
from marketmart.plans import hierarchy
from marketmart.plans.companies import build_company_dimension, dimension_to_profiles
from marketmart.plans.price_history import read_corrected_prices
from marketmart.plans.prices import filter_calendar_prices, build_fact_rows
from marketmart.sources import tables
from marketmart.sources.staging import Staging
from marketmart.sources.warehouse import Snapshot, Warehouse


class StagedInputs(Staging):
    """Report inputs derived from staging, so reports can run without a warehouse."""

    def calendar_prices(self) -> DataFrame:
        """Return in-calendar prices in the stock fact schema, including those with no company."""
        return filter_calendar_prices(self.prices())

    def all_profiles(self) -> DataFrame:
        """Return the union of company profiles and new listings."""
        return self.companies().unionByName(self.new_listings())

    def industries(self) -> DataFrame:
        """Return each ``industry_name`` with its parent ``sector_name``."""
        return hierarchy.extract_industries(self.companies())

    def linked_companies(self, with_ids: bool = False) -> DataFrame:
        """Return companies with their ``exact_industry`` and resolved ``industry_name``."""
        if not with_ids:
            return hierarchy.linked_companies(self.companies())
        dim_company = build_company_dimension(self.companies())
        return hierarchy.with_industry_links(
            dim_company, self.companies(), self.industries()
        )


class StoredInputs:
    """Report inputs read from one warehouse snapshot. If ``strict``, missing tables raise."""

    def __init__(self, snapshot: Snapshot, strict: bool = True) -> None:
        self.snapshot, self.strict = snapshot, strict

    def companies(self) -> DataFrame:
        """Return the company dimension with profile column names."""
        return dimension_to_profiles(self._read(tables.DIM_COMPANY))

    all_profiles = companies

    def prices(self) -> DataFrame:
        """Return all ingested prices with corrections applied, including non-fact rows."""
        self._read(tables.FACT_STOCK)
        return read_corrected_prices(self.snapshot)

    def calendar_prices(self) -> DataFrame:
        """Return the stock fact table."""
        return self._read(tables.FACT_STOCK)

    def labor(self) -> DataFrame:
        """Return the location dimension."""
        return self._read(tables.DIM_LOCATION)

    def labor_on(self, report_date: dt.date) -> DataFrame:
        """Return the labor reports for ``report_date``."""
        return self.labor().filter(col("report_date") == report_date)

    def industries(self) -> DataFrame:
        """Return the stored industry-to-sector hierarchy."""
        self._read(tables.DIM_INDUSTRY)
        industries_with_sector = hierarchy.read_industries_with_sector(self.snapshot)
        return industries_with_sector.select("industry_name", "sector_name")

    def linked_companies(self, with_ids: bool = True) -> DataFrame:
        """Return the company dimension with ``industry_name`` looked up by ``industry_id``."""
        companies = self._read(tables.DIM_COMPANY)
        industries = self._read(tables.DIM_INDUSTRY)
        with_exact_industry = hierarchy.with_industry_links(
            companies, self.companies(), industries
        )
        linked = lookup_join(
            with_exact_industry.drop("industry_name"), industries, ["industry_id"]
        )
        is_linked = col("industry_name").isNotNull()
        return linked.withColumn(
            "exact_industry", when(is_linked, col("exact_industry"))
        )

    def _read(self, table: tables.Table) -> DataFrame:
        if self.strict and not self.snapshot.has(table):
            raise LookupError(
                f"the warehouse {self.snapshot.root} has no table {table.name}"
            )
        return self.snapshot.read(table)


ReportInputs = StagedInputs | StoredInputs


def load_report_inputs(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None
) -> ReportInputs:
    """Load inputs from the warehouse if ``warehouse_dir`` is set, otherwise from staging."""
    if warehouse_dir:
        return StoredInputs(Warehouse(spark, warehouse_dir).snapshot())
    return StagedInputs(spark, input_dir)


def get_fact_with_company_attributes(
    inputs: ReportInputs, *attributes: str
) -> DataFrame:
    """Return the stock fact rows enriched with the given company ``attributes``."""
    return build_fact_rows(inputs.calendar_prices(), inputs.companies(), *attributes)
