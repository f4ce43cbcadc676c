"""Streaming jobs for the raw price feed, where ``trade_date`` is an unparsed string."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last_day, lit, month, year
from pyspark.sql.streaming import StreamingQuery

from marketmart.analyses.monthly import merge_totals, aggregate_symbol_months
from marketmart.functions.prices import STAGED_PRICE_COLUMNS, risk_level
from marketmart.operators.joins import lookup_join
from marketmart.operators.shaping import union_all
from marketmart.plans.events import DEFAULT_RULES, EventRules, with_event_names
from marketmart.plans.prices import (
    SYMBOL_DAY,
    filter_calendar_prices,
    date_rejection_reason,
    drop_null_keys,
    load_outcome,
    join_totals_to_companies,
    rename_to_fact_columns,
)
from marketmart.plans.stock_fact import company_names, with_price_change
from marketmart.session import run_concurrently
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import STOCK_PRICES, Staging, with_parsed_date
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Transaction, Warehouse
from marketmart.streaming.runner import start_foreach_batch, arrivals

LIVE_EVENTS = Table(
    "live_events",
    {
        "event_name": "string",
        "event_date": "date",
        "impact": "string",
        "open_price": "double",
        "close_price": "double",
        "absolute_change": "double",
    },
)
LIVE_FACT_STOCK = Table(
    "live_fact_stock",
    {
        "symbol": "string",
        "long_name": "string",
        "trade_date": "date",
        "opening_price": "double",
        "closing_price": "double",
        "price_change": "double",
        "price_change_percentage": "double",
        "volume": "bigint",
    },
)
QUARANTINED_PRICES = Table(
    "quarantined_prices", {**STOCK_PRICES.columns, "reason": "string"}
)
DISTINCT_PRICES = Table(
    "distinct_prices",
    {
        "symbol": "string",
        "trade_date": "date",
        "open_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "trade_month": "int",
    },
    partition_by=("trade_month",),
)
SYMBOL_MEASURES = Table(
    "symbol_measures",
    {
        "symbol": "string",
        "row_count": "bigint",
        "vwap": "double",
        "volatility": "double",
        "risk_level": "string",
    },
)
MONTHLY_VOLUME = Table(
    "monthly_volume",
    {
        "sector": "string",
        "month_start": "date",
        "row_count": "bigint",
        "late_rows": "bigint",
        "total_volume": "bigint",
        "max_row_volume": "bigint",
    },
)


def start_event_detection(
    raw_prices: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    rules: EventRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a query that appends significant price moves to ``live_events``."""
    moves = rules.significant_moves(with_parsed_date(raw_prices, "trade_date"))

    def append_events(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(LIVE_EVENTS, rules.describe(with_event_names(batch_df)))

    return start_foreach_batch(moves, warehouse, LIVE_EVENTS, append_events, every)


def start_fact_append(
    raw_prices: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid rows to ``live_fact_stock`` and rejected rows to ``quarantined_prices``.

    The company lookup is materialized once, when the stream starts.
    """
    company_lookup = materialize(
        company_names(companies).withColumn("has_company", lit(True))
    )

    def append_facts(txn: Transaction, batch_df: DataFrame) -> None:
        parsed_df = with_parsed_date(
            batch_df.withColumn("date_text", col("trade_date")), "trade_date"
        )
        outcome = load_outcome(col("has_company").isNotNull(), date_rejection_reason())
        classified_df = lookup_join(parsed_df, company_lookup, ["symbol"]).withColumn(
            "reason", outcome
        )
        is_valid = col("reason") == "loaded"
        facts_df = with_price_change(
            rename_to_fact_columns(classified_df.filter(is_valid))
        )
        rejected_df = classified_df.filter(~is_valid).withColumn(
            "trade_date", col("date_text")
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(LIVE_FACT_STOCK, facts_df),
            lambda: txn.append(QUARANTINED_PRICES, rejected_df),
        )

    return start_foreach_batch(
        raw_prices, warehouse, LIVE_FACT_STOCK, append_facts, every
    )


def start_deduplication(
    raw_prices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates price rows and appends new ones to ``distinct_prices``.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state.
    Each batch is compared with the target table instead, reading only the batch's month
    partitions and shuffling only the stored rows that match its symbol and date keys.
    """

    def append_new_rows(txn: Transaction, batch_df: DataFrame) -> None:
        batch_keys = materialize(batch_df.select(*SYMBOL_DAY, "trade_month").distinct())
        # Safe to collect: four-digit years bound the number of distinct months.
        months = [
            row[0] for row in batch_keys.select("trade_month").distinct().collect()
        ]
        stored_df = txn.read(DISTINCT_PRICES).filter(col("trade_month").isin(months))
        matched_df = lookup_join(
            stored_df, batch_keys, SYMBOL_DAY, "left_semi"
        ).withColumn("seen", lit(True))
        merged_df = (
            union_all([batch_df, matched_df])
            .groupBy(batch_df.columns)
            .agg(F.max("seen").alias("seen"))
        )
        new_df = merged_df.filter(col("seen").isNull())
        txn.append(DISTINCT_PRICES, new_df.hint("rebalance", "trade_month"))

    prices = drop_null_keys(with_parsed_date(raw_prices, "trade_date"))
    trade_month = year("trade_date") * 100 + month("trade_date")
    prices_with_month = prices.withColumn("trade_month", trade_month).select(
        *DISTINCT_PRICES.columns
    )
    return start_foreach_batch(
        prices_with_month, warehouse, DISTINCT_PRICES, append_new_rows, every
    )


def start_symbol_measures(
    raw_prices: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert ``symbol_measures`` from a few running sums per symbol held in the state store."""
    measures = (
        raw_prices.filter(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("row_count"),
            STAGED_PRICE_COLUMNS.vwap().alias("vwap"),
            STAGED_PRICE_COLUMNS.volatility().alias("volatility"),
        )
        .withColumn("risk_level", risk_level(col("volatility")))
    )

    def upsert_measures(txn: Transaction, updates_df: DataFrame) -> None:
        txn.upsert(SYMBOL_MEASURES, materialize(updates_df), ["symbol"])

    return start_foreach_batch(
        measures, warehouse, SYMBOL_MEASURES, upsert_measures, every
    )


def start_monthly_volume(
    raw_prices: DataFrame,
    companies: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Update ``monthly_volume`` incrementally by merging each batch's totals into it.

    The target table is the only state. Each batch is pre-aggregated by symbol before the join
    to companies, which a single streaming aggregation could not do.
    """
    group_keys = ("sector", "month_start")
    agg_exprs = merge_totals("row_count", "late_rows", "total_volume", "max_row_volume")
    is_late = col("received_at").cast("date") > last_day("trade_date")

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        symbol_months = aggregate_symbol_months(
            filter_calendar_prices(batch_df), count_if(is_late).alias("late_rows")
        )
        by_sector = join_totals_to_companies(
            symbol_months, companies, "sector"
        ).groupBy(*group_keys)
        batch_totals = materialize(by_sector.agg(*agg_exprs))
        txn.rewrite_keys(
            MONTHLY_VOLUME,
            batch_totals.select(*group_keys),
            lambda stored_df: stored_df.unionByName(batch_totals)
            .groupBy(*group_keys)
            .agg(*agg_exprs),
        )

    prices = with_parsed_date(raw_prices, "trade_date")
    return start_foreach_batch(prices, warehouse, MONTHLY_VOLUME, merge_batch, every)


def stream_price_events(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Detect significant price moves as price files arrive, and append them to a table."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_prices = arrivals(staging, STOCK_PRICES, warehouse, LIVE_EVENTS, inbox)
    start_event_detection(raw_prices, warehouse).awaitTermination()
    return warehouse.read(LIVE_EVENTS)


def stream_fact_stock_append(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Load streamed prices as fact rows, quarantining those with no company or valid date."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_prices = arrivals(staging, STOCK_PRICES, warehouse, LIVE_FACT_STOCK, inbox)
    start_fact_append(raw_prices, staging.companies(), warehouse).awaitTermination()
    return warehouse.read(LIVE_FACT_STOCK)


def stream_price_dedup(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Deduplicate the price stream, dropping resent rows and keeping restatements."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_prices = arrivals(staging, STOCK_PRICES, warehouse, DISTINCT_PRICES, inbox)
    start_deduplication(raw_prices, warehouse).awaitTermination()
    return warehouse.read(DISTINCT_PRICES).drop("trade_month")


def stream_symbol_measures(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update each symbol's VWAP, volatility and risk level from the price stream."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_prices = arrivals(staging, STOCK_PRICES, warehouse, SYMBOL_MEASURES, inbox)
    start_symbol_measures(raw_prices, warehouse).awaitTermination()
    return warehouse.read(SYMBOL_MEASURES)


def stream_monthly_volume(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    inbox: str | None = None,
) -> DataFrame:
    """Update monthly volume by sector, attributing late-arriving rows to their trade month."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    raw_prices = arrivals(staging, STOCK_PRICES, warehouse, MONTHLY_VOLUME, inbox)
    start_monthly_volume(raw_prices, staging.companies(), warehouse).awaitTermination()
    return warehouse.read(MONTHLY_VOLUME)
