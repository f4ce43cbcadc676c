"""Compute business reports from a single warehouse snapshot and persist them as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    try_divide,
)

from marketmart.analyses.inputs import StoredInputs
from marketmart.analyses.market import rank_period_volumes
from marketmart.analyses.monthly import aggregate_symbol_months
from marketmart.analyses.profiles import summarize_industries
from marketmart.analyses.symbols import volume_sensitivity, weighted_prices
from marketmart.functions.numbers import wide_sum
from marketmart.operators.shaping import union_all
from marketmart.plans.calendar import utc_today
from marketmart.plans.refresh import refresh_warehouse
from marketmart.plans.unemployment_fact import bucket_growth
from marketmart.session import run_concurrently
from marketmart.sources import tables
from marketmart.sources.scratch import materialize
from marketmart.sources.warehouse import Snapshot, Warehouse

BUSINESS_REPORTS = tables.Table(
    "business_reports",
    {
        "report": "string",
        "item": "string",
        "value": "double",
        "is_highest": "boolean",
        "is_lowest": "boolean",
    },
)
INDUSTRY_SUMMARY = tables.Table(
    "industry_summary",
    {
        "sector_name": "string",
        "industry_name": "string",
        "number_of_companies": "bigint",
        "average_employees": "double",
    },
)


def compute_business_metrics(snapshot: Snapshot, top_n: int = 10) -> DataFrame:
    """Return one ``value`` per ``report`` and ``item`` (period, symbol, sector or rate bucket)."""

    def to_metric_rows(
        df: DataFrame, report: Column | str, item_column: str, value_column: str
    ) -> DataFrame:
        return df.select(
            lit(report).alias("report"),
            col(item_column).cast("string").alias("item"),
            col(value_column).cast("double").alias("value"),
        )

    prices = snapshot.read(tables.FACT_STOCK)
    sector_profiles = snapshot.read(tables.DIM_ECONOMIC_SECTOR)
    unemployment = snapshot.read(tables.FACT_COMPANY_UNEMPLOYMENT)
    rate = col("unemployment_rate")
    mean_rate = try_divide(wide_sum(rate, 2).cast("double"), count(rate)).alias("rate")
    sector_rates = unemployment.dropna(subset="sector").groupBy("sector").agg(mean_rate)
    top_growth = (
        unemployment.dropna(subset=["symbol", "revenue_growth"])
        .groupBy("symbol")
        .agg(F.max("revenue_growth").alias("growth"))
        .orderBy(desc("growth"), "symbol")
        .limit(top_n)
    )
    periods = rank_period_volumes(aggregate_symbol_months(prices))
    volume_report_name = concat("grain", lit("_volume"))
    buckets = bucket_growth(unemployment).toDF("bucket", "growth")
    return union_all(
        [
            to_metric_rows(periods, volume_report_name, "period_start", "total_volume"),
            to_metric_rows(weighted_prices(prices), "vwap", "symbol", "vwap"),
            to_metric_rows(
                volume_sensitivity(prices), "price_volume", "symbol", "correlation"
            ),
            to_metric_rows(
                sector_profiles,
                "sector_market_cap",
                "sector_name",
                "average_market_cap",
            ),
            to_metric_rows(sector_rates, "sector_unemployment", "sector", "rate"),
            to_metric_rows(buckets, "bucket_growth", "bucket", "growth"),
            to_metric_rows(top_growth, "top_growth", "symbol", "growth"),
        ]
    )


def with_extreme_flags(metrics: DataFrame) -> DataFrame:
    """Flag each report's highest and lowest values, including ties.

    The set of reports is small and fixed, so the per-report extremes are safe to broadcast.
    """
    agg_exprs = F.max("value").alias("max"), F.min("value").alias("min")
    extremes = metrics.groupBy("report").agg(*agg_exprs)
    flags = {
        name: coalesce(col("value") == col(bound), lit(False))
        for name, bound in (("is_highest", "max"), ("is_lowest", "min"))
    }
    return (
        metrics.join(broadcast(extremes), "report")
        .withColumns(flags)
        .drop("max", "min")
    )


def warehouse_stored_reports(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute the business reports from the current state of the warehouse tables.

    Writes ``business_reports`` and ``industry_summary``. Staging is read only to build and refresh
    an empty warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.version():
        refresh_warehouse(input_dir, warehouse, utc_today())
    snapshot = warehouse.snapshot()
    with warehouse.change() as txn:
        metrics, _ = run_concurrently(
            spark,
            lambda: materialize(compute_business_metrics(snapshot)),
            lambda: txn.replace(
                INDUSTRY_SUMMARY, summarize_industries(StoredInputs(snapshot, False))
            ),
        )
        txn.replace(BUSINESS_REPORTS, with_extreme_flags(metrics))
    return txn.read(BUSINESS_REPORTS).select("report", "item", "value")
