"""Trading reports at the market, sector and industry levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    rank,
    trunc,
    try_divide,
    when,
    year,
)

from marketmart.analyses.inputs import (
    get_fact_with_company_attributes,
    load_report_inputs,
)
from marketmart.analyses.monthly import (
    merge_totals,
    mean_percent_change,
    aggregate_listed_symbol_months,
)
from marketmart.functions.dates import explode_periods
from marketmart.functions.prices import FACT_PRICE_COLUMNS
from marketmart.operators.grouping import top_n_per_group
from marketmart.operators.joins import lookup_join
from marketmart.plans.calendar import build_time_dimension
from marketmart.plans.prices import build_fact_rows, get_latest_prices


def rank_period_volumes(symbol_months: DataFrame) -> DataFrame:
    """Compute total and max volume per month, quarter and year, ranked by total within each grain.

    Quarters and years are rolled up from the monthly totals, which are only a few hundred rows.
    """
    volume_cols = ("total_volume", "max_row_volume")
    period_totals = (
        symbol_months.groupBy("month_start")
        .agg(*merge_totals(*volume_cols))
        .select(explode_periods("month_start"), *volume_cols)
        .groupBy("grain", "period_start")
        .agg(*merge_totals(*volume_cols))
    )
    rank_window = Window.partitionBy("grain").orderBy(desc_nulls_last("total_volume"))
    return period_totals.withColumn("volume_rank", rank().over(rank_window))


def peak_trading_volume(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find the peak trading volumes by month, quarter and year."""
    return rank_period_volumes(
        aggregate_listed_symbol_months(
            load_report_inputs(spark, input_dir, warehouse_dir)
        )
    )


def summarize_daily_trading(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return trading totals and calendar attributes for each date that has fact rows."""
    daily_totals = fact.groupBy(col("trade_date").alias("date")).agg(
        count("*").alias("row_count"),
        count_if(FACT_PRICE_COLUMNS.change() > 0).alias("advances"),
        count_if(FACT_PRICE_COLUMNS.change() < 0).alias("declines"),
        F.sum("volume").alias("total_volume"),
    )
    return calendar.join(daily_totals, "date").select(
        *calendar.columns, *daily_totals.columns[1:]
    )


def trading_calendar_activity(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Join daily volume, advances and declines to the calendar for slicing by week or weekday."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return summarize_daily_trading(
        get_fact_with_company_attributes(inputs), build_time_dimension(spark)
    )


def summarize_sector_months(symbol_months: DataFrame) -> DataFrame:
    """Summarize trading by ``sector`` and month."""
    return symbol_months.groupBy("sector", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        count("*").alias("symbol_count"),
        F.sum("total_volume").alias("total_volume"),
        mean_percent_change().alias("avg_percent_change"),
        try_divide(F.sum("turnover"), F.sum("total_volume")).alias("vwap"),
    )


def sector_monthly_performance(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report each sector's symbol count, volume, VWAP and mean percent change by month."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return summarize_sector_months(aggregate_listed_symbol_months(inputs, "sector"))


def compute_sector_event_rates(symbol_months: DataFrame) -> DataFrame:
    """Compute event counts and rates by ``sector`` and quarter, over rows with a non-null move."""
    event_count = F.sum("events")
    return (
        symbol_months.filter(col("priced_rows") > 0)
        .groupBy("sector", trunc("month_start", "quarter").alias("quarter_start"))
        .agg(
            *merge_totals("priced_rows", "high_events"),
            (event_count - F.sum("high_events")).alias("moderate_events"),
            (event_count / F.sum("priced_rows")).alias("event_share"),
        )
    )


def event_impact_by_sector_quarter(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the frequency of moderate and high-impact price events by sector and quarter."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return compute_sector_event_rates(aggregate_listed_symbol_months(inputs, "sector"))


def compute_volume_rollup(
    fact: DataFrame, linked_companies: DataFrame, hierarchy: DataFrame
) -> DataFrame:
    """Roll up yearly row counts, symbol counts and volume by industry, sector and market.

    Only symbols linked to an industry are included. Each is assigned to exactly one industry, so
    its yearly totals are additive at every level.
    """
    symbol_industries = linked_companies.groupBy("symbol").agg(
        F.min("industry_name").alias("industry_name")
    )
    symbol_hierarchy = lookup_join(
        symbol_industries, hierarchy, ["industry_name"], "inner"
    )
    symbol_years = fact.groupBy("symbol", year("trade_date").alias("trade_year")).agg(
        count("*").alias("rows"), F.sum("volume").alias("volume")
    )
    group_cols = ["trade_year", "sector_name", "industry_name"]
    level_name = (
        when(col("industry_name").isNotNull(), "industry")
        .when(col("sector_name").isNotNull(), "sector")
        .otherwise("market")
    )
    totals = (
        symbol_years.join(symbol_hierarchy, "symbol")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.sum("rows").alias("row_count"),
            count("*").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return totals.select(
        "trade_year", level_name.alias("rollup_level"), *totals.columns[1:]
    )


def hierarchy_volume_rollup(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Roll up yearly trading volume from industry to sector to the whole market."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return compute_volume_rollup(
        inputs.calendar_prices(), inputs.linked_companies(), inputs.industries()
    )


def find_top_movers(fact: DataFrame, n: int) -> DataFrame:
    """Return each day's top ``n`` gainers and losers. Expects one fact row per symbol and day."""
    pct_change = col("price_change_percentage")
    movers = (
        fact.withColumn(
            "price_change_percentage", FACT_PRICE_COLUMNS.reported_percent_change()
        )
        .filter(pct_change != 0)
        .withColumn("direction", when(pct_change > 0, "up").otherwise("down"))
    )
    ranked = top_n_per_group(
        movers, ["trade_date", "direction"], [F.abs(pct_change).desc(), "symbol"], n
    )
    return ranked.select("trade_date", "direction", "rank_no", "symbol", pct_change)


def daily_top_movers(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None, n: int = 5
) -> DataFrame:
    """List each trading day's top ``n`` gainers and losers, using the latest price records."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return find_top_movers(
        build_fact_rows(get_latest_prices(inputs.prices()), inputs.companies()), n
    )
