"""Volatility and risk tier reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    stddev_samp,
    try_divide,
    when,
    year,
)

from marketmart.analyses.inputs import load_report_inputs
from marketmart.functions.prices import STAGED_PRICE_COLUMNS, risk_level
from marketmart.operators.clipping import compute_sigma_clip_bounds
from marketmart.operators.joins import lookup_join
from marketmart.plans.prices import drop_null_keys
from marketmart.plans.risk import risk_levels


def compute_risk_exposure(companies: DataFrame, risks: DataFrame) -> DataFrame:
    """Aggregate market cap by exchange and ``risk_level``, joining ``risks`` on symbol."""
    listed_companies = companies.filter(col("exchange_name").isNotNull())
    tier_totals = (
        lookup_join(listed_companies, risks.select("symbol", "risk_level"), ["symbol"])
        .fillna({"risk_level": "Unrated"})
        .groupBy("exchange_name", "risk_level")
        .agg(
            count("*").alias("company_rows"),
            F.sum("market_cap").alias("total_market_cap"),
        )
    )
    exchange_total = F.sum("total_market_cap").over(Window.partitionBy("exchange_name"))
    return tier_totals.withColumn(
        "cap_share", try_divide("total_market_cap", exchange_total)
    )


def exchange_risk_exposure(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each exchange's listed market cap by risk tier."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return compute_risk_exposure(
        inputs.companies(), risk_levels(inputs.prices(), "symbol")
    )


def count_risk_transitions(prices: DataFrame) -> DataFrame:
    """Count symbols by year, previous year's risk tier and current risk tier."""
    prices_with_year = drop_null_keys(prices).withColumn(
        "trade_year", year("trade_date")
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_year")
    transitions = risk_levels(prices_with_year, "symbol", "trade_year").select(
        "trade_year",
        lag("trade_year").over(symbol_window).alias("previous_year"),
        lag("risk_level").over(symbol_window).alias("from_level"),
        col("risk_level").alias("to_level"),
    )
    return (
        transitions.filter(col("previous_year") == col("trade_year") - 1)
        .groupBy("trade_year", "from_level", "to_level")
        .agg(count("*").alias("symbol_count"))
    )


def risk_level_yearly_transitions(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count symbols by year-over-year risk tier transition."""
    return count_risk_transitions(
        load_report_inputs(spark, input_dir, warehouse_dir).prices()
    )


def compute_sigma_clipped_risks(
    prices: DataFrame, deviations: float, passes: int
) -> DataFrame:
    """Compute each symbol's volatility and risk tier after sigma clipping its price changes."""
    changes = prices.select(
        "symbol",
        STAGED_PRICE_COLUMNS.close,
        STAGED_PRICE_COLUMNS.change().alias("change"),
    ).dropna()
    bounds = compute_sigma_clip_bounds(changes, "symbol", "change", deviations, passes)
    is_inlier = col("change").between(col("low"), col("high"))
    clipped_stddev = stddev_samp(when(is_inlier, col("change")))
    return (
        lookup_join(changes, bounds, ["symbol"], "inner")
        .groupBy("symbol")
        .agg(
            count_if(is_inlier).alias("kept_rows"),
            count_if(~is_inlier).alias("removed_rows"),
            try_divide(
                clipped_stddev, avg(when(is_inlier, col(STAGED_PRICE_COLUMNS.close)))
            ).alias("volatility"),
        )
        .withColumn("risk_level", risk_level(col("volatility")))
    )


def risk_volatility_clipped(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    deviations: float = 3.0,
    passes: int = 10,
) -> DataFrame:
    """Report volatility per symbol, excluding outliers so bad prices cannot skew the risk tier."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return compute_sigma_clipped_risks(inputs.prices(), deviations, passes)
