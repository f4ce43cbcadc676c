"""Staging table checks: unique keys, column constraints, foreign keys and load reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from marketmart.operators.constraints import (
    count_violations,
    decimal_range,
    max_length,
    non_zero,
    not_null,
    find_orphan_keys,
    find_duplicate_keys,
    valid_date,
)
from marketmart.operators.shaping import union_all
from marketmart.plans.calendar import is_in_calendar
from marketmart.plans.exchanges import offered_exchanges
from marketmart.plans.hierarchy import extract_industries
from marketmart.plans.prices import (
    date_rejection_reason,
    load_outcome,
    get_symbol_attributes,
)
from marketmart.sources.staging import COMPANIES, LABOR_STATS, STOCK_PRICES, Staging


def _union_check_results(results: dict[str, DataFrame], *columns: str) -> DataFrame:
    labeled_dfs = [
        df.withColumn("check_name", lit(name)) for name, df in results.items()
    ]
    return union_all(labeled_dfs).select("check_name", *columns)


def check_unique_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List duplicate natural keys that would violate a table's grain or a unique constraint."""
    staging = Staging(spark, input_dir)

    def find_duplicates(df: DataFrame, *key_columns: str) -> DataFrame:
        key_aliases = ["key_text", "key_date"][: len(key_columns)]
        return find_duplicate_keys(
            df.select(*key_columns).toDF(*key_aliases), key_aliases
        )

    results = {
        "company_symbol": find_duplicates(staging.companies(), "symbol"),
        "price_symbol_day": find_duplicates(staging.prices(), "symbol", "trade_date"),
        "labor_area_day": find_duplicates(staging.labor(), "state_area", "report_date"),
        "exchange_code": find_duplicates(
            offered_exchanges(staging.companies()), "exchange_code"
        ),
    }
    return _union_check_results(results, "key_text", "key_date", "row_count")


def check_column_constraints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations of the not-null, length, date, precision and non-zero divisor rules."""
    staging = Staging(spark, input_dir)
    dimension_columns = ("sector", "industry", "exchange_name")
    rules = {
        COMPANIES: [
            *[not_null(column) for column in dimension_columns],
            *[max_length(column, 255) for column in dimension_columns],
            decimal_range("revenue_growth", 5, 2),
        ],
        STOCK_PRICES: [
            max_length("symbol", 50),
            valid_date("trade_date"),
            non_zero("open_price"),
        ],
        LABOR_STATS: [
            max_length("state_area", 255),
            max_length("fips_code", 10),
            valid_date("report_date"),
            decimal_range("unemployment_rate", 5, 2),
        ],
    }
    return union_all(
        [
            count_violations(table.name, staging.raw(table), rules[table])
            for table in rules
        ]
    )


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """List foreign key values with no matching company, calendar date, area or industry."""
    staging = Staging(spark, input_dir)
    companies = staging.companies()
    areas = staging.raw(LABOR_STATS).select("state_area")
    industries = extract_industries(companies).select("industry_name")
    outside_calendar = staging.prices().filter(~is_in_calendar(col("trade_date")))
    results = {
        "price_company": find_orphan_keys(
            staging.raw(STOCK_PRICES), "symbol", companies.select("symbol")
        ),
        "price_calendar": outside_calendar.groupBy(
            col("trade_date").cast("string")
        ).count(),
        "company_area": find_orphan_keys(companies, "city", areas),
        "company_industry": find_orphan_keys(companies, "industry", industries),
    }
    columns = ("key_text", "row_count")
    return _union_check_results(
        {name: df.toDF(*columns) for name, df in results.items()}, *columns
    )


def reconcile_prices(prices: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the row count, distinct symbol count and total volume per load outcome."""
    known_symbols = get_symbol_attributes(companies).withColumn(
        "has_company", lit(True)
    )
    totals = prices.groupBy("symbol", date_rejection_reason().alias("fault")).agg(
        count("*").alias("rows"), F.sum("volume").alias("volume")
    )
    outcome = load_outcome(col("has_company").isNotNull(), col("fault"))
    return (
        totals.join(known_symbols, "symbol", "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            count_distinct("symbol").alias("symbol_count"),
            F.sum("volume").alias("total_volume"),
        )
    )


def fact_stock_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile staged prices with the stock fact, counting loaded rows and rejects by reason."""
    staging = Staging(spark, input_dir)
    return reconcile_prices(staging.prices(), staging.companies())
