"""Reports on the price history of each symbol.

A symbol may have any number of rows per day, so data is reduced to daily grain first. This bounds
every window and array by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    collect_set,
    count,
    covar_pop,
    datediff,
    explode_outer,
    greatest,
    inline,
    lit,
    regr_count,
    row_number,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from marketmart.analyses.inputs import ReportInputs, load_report_inputs
from marketmart.functions.numbers import correlation, slope
from marketmart.functions.prices import FACT_PRICE_COLUMNS
from marketmart.plans.calendar import is_weekend
from marketmart.plans.prices import SYMBOL_DAY, join_totals_to_companies


def _run_for_listed_symbols(
    inputs: ReportInputs, report_fn: Callable[..., DataFrame], *args: int
) -> DataFrame:
    """Run a report on all symbols, then filter to listed ones so the join reuses its partitioning."""
    return join_totals_to_companies(
        report_fn(inputs.calendar_prices(), *args), inputs.companies()
    )


def weighted_prices(fact: DataFrame) -> DataFrame:
    """Return each symbol's volume-weighted average opening price (VWAP) and total volume."""
    return fact.groupBy("symbol").agg(
        FACT_PRICE_COLUMNS.vwap().alias("vwap"), F.sum("volume").alias("total_volume")
    )


def vwap_by_symbol(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute each symbol's volume-weighted average opening price over its whole history."""
    return _run_for_listed_symbols(
        load_report_inputs(spark, input_dir, warehouse_dir), weighted_prices
    )


def volume_sensitivity(fact: DataFrame) -> DataFrame:
    """Return the correlation and regression slope of percent change on volume for each symbol."""
    pct_change = col("change")
    volume = col("volume")
    return (
        fact.withColumn("change", FACT_PRICE_COLUMNS.reported_percent_change())
        .groupBy("symbol")
        .agg(
            regr_count(pct_change, volume).alias("pair_count"),
            correlation(pct_change, volume).alias("correlation"),
            slope(pct_change, volume).alias("slope"),
        )
    )


def price_volume_relationship(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Measure how each symbol's daily percent price change relates to its trading volume."""
    return _run_for_listed_symbols(
        load_report_inputs(spark, input_dir, warehouse_dir), volume_sensitivity
    )


def traded_dates(fact: DataFrame) -> DataFrame:
    """Collect each symbol's distinct trade dates into a sorted ``dates`` array."""
    return fact.groupBy("symbol").agg(
        sort_array(collect_set("trade_date")).alias("dates")
    )


def find_calendar_gaps(symbol_dates: DataFrame) -> DataFrame:
    """Find gaps between consecutive ``traded_dates`` and count the market days missing in each.

    A market day is a weekday on which any symbol traded. Their cumulative count is computed once,
    so the size of a gap is the difference between the counts at its endpoints.
    """
    is_market_day = (~is_weekend("trade_date")).cast("int")
    # At most one row per calendar day, so the unpartitioned window and the broadcasts stay small.
    cumulative_days = broadcast(
        symbol_dates.select(explode_outer("dates").alias("trade_date"))
        .distinct()
        .withColumn("through", F.sum(is_market_day).over(Window.orderBy("trade_date")))
        .withColumn("before", col("through") - is_market_day)
    )
    zipped_dates = arrays_zip("dates", F.slice("dates", 2, size("dates")))
    date_pairs = symbol_dates.select(
        "symbol", inline(zipped_dates).alias("last_seen", "next_seen")
    )
    missing_days = col("end.before") - col("start.through")
    return (
        date_pairs.filter(datediff("next_seen", "last_seen") > 1)
        .join(
            cumulative_days.alias("start"), col("last_seen") == col("start.trade_date")
        )
        .join(cumulative_days.alias("end"), col("next_seen") == col("end.trade_date"))
        .filter(missing_days > 0)
        .select(*date_pairs.columns, missing_days.cast("int").alias("missing_days"))
    )


def price_calendar_gaps(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find ranges of market days that are missing from each symbol's price history."""
    return find_calendar_gaps(
        _run_for_listed_symbols(
            load_report_inputs(spark, input_dir, warehouse_dir), traded_dates
        )
    )


def trailing_measures(fact: DataFrame, days: int) -> DataFrame:
    """Compute row count, VWAP and volatility per symbol and date over a rolling ``days`` window."""
    price_change = FACT_PRICE_COLUMNS.change()
    daily_stats = fact.groupBy(*SYMBOL_DAY).agg(
        count("*").alias("rows"),
        F.sum(FACT_PRICE_COLUMNS.turnover()).alias("turnover"),
        F.sum(col("volume").cast("double")).alias("volume"),
        F.sum(FACT_PRICE_COLUMNS.close).alias("close_sum"),
        count(FACT_PRICE_COLUMNS.close).alias("closes"),
        count(price_change).alias("changes"),
        F.sum(price_change).alias("change_sum"),
        try_divide(F.sum(price_change), count(price_change)).alias("mean_change"),
        (var_pop(price_change) * count(price_change)).alias("squares"),
    )
    sum_cols = (
        "rows",
        "turnover",
        "volume",
        "close_sum",
        "closes",
        "changes",
        "change_sum",
        "squares",
    )
    window_aggs = {name: F.sum(name) for name in sum_cols} | {
        "days": count("mean_change"),
        "sum_by_mean": covar_pop("change_sum", "mean_change"),
        "count_by_mean": covar_pop("changes", "mean_change"),
    }
    rolling_window = (
        Window.partitionBy("symbol").orderBy("day_no").rangeBetween(1 - days, 0)
    )
    rolling_stats = daily_stats.withColumn("day_no", unix_date("trade_date")).select(
        *SYMBOL_DAY,
        *[agg.over(rolling_window).alias(name) for name, agg in window_aggs.items()],
    )

    # Between-day sum of squares: squared deviations of daily means from the pooled mean, weighted
    # by row count. Covariances avoid the catastrophic cancellation of subtracting sums of squares.
    pooled_mean = try_divide("change_sum", "changes")
    ss_between = col("days") * (col("sum_by_mean") - pooled_mean * col("count_by_mean"))
    ss_total = greatest(col("squares") + ss_between, lit(0.0))
    stddev = when(col("changes") > 1, sqrt(ss_total / (col("changes") - 1)))
    return rolling_stats.select(
        *SYMBOL_DAY,
        col("rows").alias("row_count"),
        try_divide("turnover", "volume").alias("vwap"),
        try_divide(stddev, try_divide("close_sum", "closes")).alias("volatility"),
    )


def rolling_vwap_volatility(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    days: int = 30,
) -> DataFrame:
    """Compute each symbol's VWAP and volatility over a rolling window of calendar days."""
    return _run_for_listed_symbols(
        load_report_inputs(spark, input_dir, warehouse_dir), trailing_measures, days
    )


def volume_spikes(fact: DataFrame, baseline_days: int, factor: int) -> DataFrame:
    """Return the days on which a symbol's volume exceeds ``factor`` times its baseline.

    The baseline is the mean volume over the symbol's previous ``baseline_days`` trading days.
    """
    daily_stats = (
        fact.filter(col("volume").isNotNull())
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("volume").alias("day_volume"),
            F.max(FACT_PRICE_COLUMNS.move()).alias("largest_move"),
        )
    )
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    with_baseline = daily_stats.withColumns(
        {
            "baseline_total": F.sum("day_volume").over(
                symbol_window.rowsBetween(-baseline_days, -1)
            ),
            "day_no": row_number().over(symbol_window),
        }
    )
    baseline_total = col("baseline_total")
    # Cross-multiply as decimals so the comparison is exact and cannot overflow.
    is_spike = (baseline_total > 0) & (
        col("day_volume") * Decimal(baseline_days) > baseline_total * Decimal(factor)
    )
    return with_baseline.filter((col("day_no") > baseline_days) & is_spike).select(
        *SYMBOL_DAY,
        "day_volume",
        (baseline_total / baseline_days).alias("baseline_volume"),
        "largest_move",
    )


def volume_spike_days(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    baseline_days: int = 20,
    factor: int = 3,
) -> DataFrame:
    """Find days when a symbol's volume spikes above its recent average, with the largest move."""
    inputs = load_report_inputs(spark, input_dir, warehouse_dir)
    return _run_for_listed_symbols(inputs, volume_spikes, baseline_days, factor)
