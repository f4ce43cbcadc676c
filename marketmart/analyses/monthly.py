"""Aggregates per symbol and month, which the period and sector reports roll up.

Pre-aggregating prices keeps the join to companies small and avoids skew from hot symbols, even when
the company table is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, trunc, try_divide

from marketmart.analyses.inputs import ReportInputs
from marketmart.functions.prices import (
    FACT_PRICE_COLUMNS,
    HIGH_IMPACT_MOVE,
    SIGNIFICANT_MOVE,
)
from marketmart.plans.prices import join_totals_to_companies


def aggregate_symbol_months(fact: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute totals and any ``extra_aggs`` per symbol and month. Spark prunes unused ones."""
    price_move = FACT_PRICE_COLUMNS.move()
    return fact.groupBy(
        "symbol", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("row_count"),
        F.sum("volume").alias("total_volume"),
        F.max("volume").alias("max_row_volume"),
        F.sum(FACT_PRICE_COLUMNS.turnover()).alias("turnover"),
        count(price_move).alias("priced_rows"),
        F.sum(FACT_PRICE_COLUMNS.percent_change()).alias("percent_change_sum"),
        count_if(price_move > SIGNIFICANT_MOVE).alias("events"),
        count_if(price_move > HIGH_IMPACT_MOVE).alias("high_events"),
        *extra_aggs,
    )


def aggregate_listed_symbol_months(inputs: ReportInputs, *attributes: str) -> DataFrame:
    """Compute monthly totals for symbols with a matching company, adding its ``attributes``."""
    symbol_months = aggregate_symbol_months(inputs.calendar_prices())
    return join_totals_to_companies(symbol_months, inputs.companies(), *attributes)


def merge_totals(*col_names: str) -> list[Column]:
    """Re-aggregate the columns under the same names: max for ``max_*`` columns, otherwise sum."""
    return [
        (F.max if name.startswith("max_") else F.sum)(name).alias(name)
        for name in col_names
    ]


def mean_percent_change() -> Column:
    """Return an aggregate expression for the row-weighted mean percent change of symbol-months."""
    return try_divide(F.sum("percent_change_sum"), F.sum("priced_rows"))
