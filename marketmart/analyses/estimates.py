"""Approximate aggregations using mergeable sketches, for when an exact shuffle is too expensive."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
    year,
)

from marketmart.analyses.inputs import (
    get_fact_with_company_attributes,
    load_report_inputs,
)
from marketmart.functions.dates import explode_periods
from marketmart.functions.prices import FACT_PRICE_COLUMNS
from marketmart.plans.prices import drop_null_keys

# The rank error of an approximate quantile is at most row count / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4000

# 2**14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14

MOVE_QUANTILES = {"move_p50": 0.5, "move_p95": 0.95, "move_p99": 0.99}


def _filter_traded_prices(prices: DataFrame) -> DataFrame:
    return drop_null_keys(prices).filter(col("volume") > 0)


def approx_sector_median_cap(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate each sector's median market cap in a single pass without sorting."""
    median = percentile_approx("market_cap", 0.5, QUANTILE_ACCURACY).cast("double")
    return (
        load_report_inputs(spark, input_dir, warehouse_dir)
        .companies()
        .groupBy("sector")
        .agg(count("market_cap").alias("cap_count"), median.alias("median_market_cap"))
    )


def estimate_move_quantiles(fact: DataFrame) -> DataFrame:
    """Return the count and approximate quantiles of price moves per ``sector`` and year."""
    quantiles = percentile_approx(
        "move", list(MOVE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        fact.withColumn("move", FACT_PRICE_COLUMNS.move())
        .filter(col("move").isNotNull())
        .groupBy("sector", year("trade_date").alias("trade_year"))
        .agg(count("*").alias("move_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[i] for i, name in enumerate(MOVE_QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_price_move_quantiles(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate median and tail daily price moves per sector and year to assess event thresholds."""
    return estimate_move_quantiles(
        get_fact_with_company_attributes(
            load_report_inputs(spark, input_dir, warehouse_dir), "sector"
        )
    )


def estimate_active_symbols(prices: DataFrame) -> DataFrame:
    """Count positive-volume rows and estimate their distinct symbols per month, quarter and year.

    HLL sketches are built at monthly grain only, then merged for quarters and years.
    """
    # Hash the symbol first because the HLL sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), DISTINCT_PRECISION)
    monthly_sketches = (
        _filter_traded_prices(prices)
        .groupBy(trunc("trade_date", "month").alias("month"))
        .agg(count("*").alias("rows"), sketch.alias("symbols"))
    )
    return (
        monthly_sketches.select(explode_periods("month"), "rows", "symbols")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("symbols")).alias("active_symbols"),
        )
    )


def approx_active_symbols(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct symbols traded in each month, quarter and year."""
    return estimate_active_symbols(
        load_report_inputs(spark, input_dir, warehouse_dir).prices()
    )


def find_high_volume_symbols(prices: DataFrame, share: float) -> DataFrame:
    """Return the symbols that account for at least ``share`` of a year's volume.

    Spark's frequency sketches count rows and cannot be weighted by volume. Yearly sums per symbol
    benefit from map-side partial aggregation just as well, and the result is exact.
    """
    symbol_totals = (
        _filter_traded_prices(prices)
        .groupBy(year("trade_date").alias("trade_year"), "symbol")
        .agg(F.sum("volume").alias("estimated_volume"))
    )
    # Safe to broadcast: there is one row per year, and years have at most four digits.
    year_totals = symbol_totals.groupBy("trade_year").agg(
        F.sum("estimated_volume").alias("year_volume")
    )
    threshold = col("year_volume") * lit(Decimal(str(share)))
    return symbol_totals.join(broadcast(year_totals), "trade_year").filter(
        col("estimated_volume") >= threshold
    )


def approx_heavy_symbols(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    share: float = 0.002,
) -> DataFrame:
    """Find the symbols that dominate each year's trading volume (heavy hitters)."""
    return find_high_volume_symbols(
        load_report_inputs(spark, input_dir, warehouse_dir).prices(), share
    )
