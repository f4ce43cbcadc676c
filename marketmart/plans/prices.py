"""Filter staged prices for the stock fact and deduplicate them to the latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from marketmart.functions.prices import FACT_PRICE_COLUMNS, STAGED_PRICE_COLUMNS
from marketmart.operators.grouping import max_row_per_key
from marketmart.operators.joins import lookup_join
from marketmart.plans.calendar import is_in_calendar
from marketmart.sources.staging import Staging
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Warehouse

LATEST_PRICES = Table(
    "latest_prices",
    {
        "symbol": "string",
        "trade_date": "date",
        "open_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "deliveries": "bigint",
        "days_late": "int",
    },
)

SYMBOL_DAY = ("symbol", "trade_date")


def get_symbol_attributes(companies: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per symbol with the minimum non-null value of each attribute.

    Profiles can be duplicated or conflicting, so joining them directly would fan out price rows.
    """
    listed = companies.filter(col("symbol").isNotNull())
    if not attributes:
        return listed.select("symbol").distinct()
    return listed.groupBy("symbol").agg(
        *[F.min(name).alias(name) for name in attributes]
    )


def rename_to_fact_columns(prices: DataFrame) -> DataFrame:
    """Rename the price columns from their staging names to those of the stock fact."""
    return prices.withColumnsRenamed(
        {
            STAGED_PRICE_COLUMNS.open: FACT_PRICE_COLUMNS.open,
            STAGED_PRICE_COLUMNS.close: FACT_PRICE_COLUMNS.close,
        }
    )


def filter_calendar_prices(prices: DataFrame) -> DataFrame:
    """Return prices with a symbol and a date in the calendar, using the fact's column names."""
    return rename_to_fact_columns(drop_null_keys(prices)).filter(
        is_in_calendar(col("trade_date"))
    )


def join_totals_to_companies(
    totals: DataFrame, companies: DataFrame, *attributes: str
) -> DataFrame:
    """Inner join per-symbol totals of ``filter_calendar_prices`` to company ``attributes``.

    Equivalent to aggregating ``build_fact_rows``, but avoids joining individual price rows.
    """
    joined = totals.join(get_symbol_attributes(companies, *attributes), "symbol")
    return joined.select(*totals.columns, *attributes)


def build_fact_rows(
    prices: DataFrame, companies: DataFrame, *attributes: str
) -> DataFrame:
    """Return prices that match a company and a calendar date, with the company's ``attributes``.

    ``prices`` may be staged prices or the stored stock fact.
    """
    symbol_attributes = get_symbol_attributes(companies, *attributes)
    return lookup_join(
        filter_calendar_prices(prices), symbol_attributes, ["symbol"], "inner"
    )


def date_rejection_reason() -> Column:
    """Return the reason ``trade_date`` excludes a price from the stock fact, or null if valid."""
    trade_date = col("trade_date")
    return when(trade_date.isNull(), "no_date").when(
        ~is_in_calendar(trade_date), "outside_calendar"
    )


def load_outcome(has_company: Column, date_error: Column) -> Column:
    """Return ``loaded`` if a price qualifies as a fact row, else its first rejection reason."""
    return (
        when(col("symbol").isNull(), "null_symbol")
        .when(~has_company, "unknown_symbol")
        .otherwise(coalesce(date_error, lit("loaded")))
    )


def drop_null_keys(prices: DataFrame) -> DataFrame:
    """Drop rows with a null ``symbol`` or ``trade_date``."""
    return prices.filter(col("symbol").isNotNull() & col("trade_date").isNotNull())


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Deduplicate to the latest record per symbol and day, counting versions in ``deliveries``."""
    order_columns = ["received_at", "volume", "close_price", "open_price"]
    latest = max_row_per_key(
        drop_null_keys(prices),
        SYMBOL_DAY,
        order_columns,
        count("*").alias("deliveries"),
    )
    days_late = datediff(col("received_at").cast("date"), "trade_date")
    return latest.withColumn("days_late", days_late).select(*LATEST_PRICES.columns)


def price_latest_version(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated price table with the latest record per symbol and day."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return warehouse.store(LATEST_PRICES, lambda: get_latest_prices(staging.prices()))
