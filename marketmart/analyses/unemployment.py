"""Reports on unemployment trends and their relationship to the stock market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    regr_count,
    sequence,
    trunc,
    try_divide,
)

from marketmart.analyses.inputs import load_report_inputs
from marketmart.analyses.monthly import (
    merge_totals,
    mean_percent_change,
    aggregate_listed_symbol_months,
)
from marketmart.functions.dates import month_index
from marketmart.functions.numbers import correlation
from marketmart.operators.joins import lookup_join


def compute_area_monthly_rates(labor: DataFrame) -> DataFrame:
    """Compute the mean unemployment rate per area and month as ``monthly_rate``."""
    return (
        labor.dropna(subset=["state_area", "report_date", "unemployment_rate"])
        .groupBy("state_area", trunc("report_date", "month").alias("month_start"))
        .agg(avg("unemployment_rate").alias("monthly_rate"))
    )


def compute_overall_monthly_rates(labor: DataFrame) -> DataFrame:
    """Compute the monthly unemployment rate across all areas.

    Reports with a null ``unemployment`` or ``labor_force`` count are excluded.
    """
    total_unemployed = F.sum("unemployment").cast("double")
    return (
        labor.dropna(subset=["report_date", "unemployment", "labor_force"])
        .groupBy(trunc("report_date", "month").alias("month_start"))
        .agg(
            try_divide(100 * total_unemployed, F.sum("labor_force")).alias(
                "unemployment_rate"
            ),
            count("*").alias("labor_rows"),
        )
    )


def compute_area_trends(labor: DataFrame) -> DataFrame:
    """Return each area's monthly rate with its prior-year rate and trailing 12-month average."""
    area_window = Window.partitionBy("state_area").orderBy("month_no")
    trailing_window = area_window.rangeBetween(-11, 0)
    rates = compute_area_monthly_rates(labor).withColumn(
        "month_no", month_index("month_start")
    )
    return rates.withColumns(
        {
            "year_ago_rate": F.max("monthly_rate").over(
                area_window.rangeBetween(-12, -12)
            ),
            "trailing_rate": avg("monthly_rate").over(trailing_window),
            "trailing_months": count("*").over(trailing_window).cast("int"),
        }
    ).drop("month_no")


def area_unemployment_trend(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare each area's unemployment rate year over year and against its trailing average."""
    return compute_area_trends(
        load_report_inputs(spark, input_dir, warehouse_dir).labor()
    )


def join_market_and_unemployment(
    symbol_months: DataFrame, labor: DataFrame
) -> DataFrame:
    """Left join monthly market volume and mean percent change to the overall unemployment rate."""
    market_totals = symbol_months.groupBy("month_start").agg(
        *merge_totals("total_volume"), mean_percent_change().alias("avg_percent_change")
    )
    rates = compute_overall_monthly_rates(labor)
    return market_totals.join(rates, "month_start", "left").fillna({"labor_rows": 0})


def market_vs_unemployment_monthly(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare the market's monthly price change and volume with the overall unemployment rate."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return join_market_and_unemployment(
        aggregate_listed_symbol_months(inputs), inputs.labor()
    )


def compute_lag_correlations(
    symbol_months: DataFrame, labor: DataFrame, max_lag: int
) -> DataFrame:
    """Correlate each ``sector``'s monthly price change with unemployment rate changes.

    Uses the month-over-month change in the overall rate, 0 to ``max_lag`` months later.
    """
    rates = compute_overall_monthly_rates(labor).select(
        month_index("month_start").alias("month_no"),
        col("unemployment_rate").alias("rate"),
    )
    previous_rates = rates.select(col("month_no") + 1, "rate").toDF(
        "month_no", "rate_before"
    )
    rate_changes = rates.join(previous_rates, "month_no").select(
        "month_no", (col("rate") - col("rate_before")).alias("rate_change")
    )
    lagged_price_changes = (
        symbol_months.filter(col("sector").isNotNull())
        .groupBy("sector", "month_start")
        .agg(mean_percent_change().alias("price_change"))
        .withColumn("lag_months", explode(sequence(lit(0), lit(max_lag))))
        .withColumn("month_no", month_index("month_start") + col("lag_months"))
    )
    corr_cols = col("price_change"), col("rate_change")
    return (
        lookup_join(lagged_price_changes, rate_changes, ["month_no"])
        .groupBy("sector", "lag_months")
        .agg(
            regr_count(*corr_cols).cast("int").alias("month_count"),
            correlation(*corr_cols).alias("correlation"),
        )
    )


def sector_unemployment_lag_correlation(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    max_lag: int = 6,
) -> DataFrame:
    """Test whether a sector's share prices lead unemployment by up to ``max_lag`` months."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return compute_lag_correlations(
        aggregate_listed_symbol_months(inputs, "sector"), inputs.labor(), max_lag
    )
