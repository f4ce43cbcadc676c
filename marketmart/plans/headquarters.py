"""SCD type 2 history of company headquarters. The company dimension keeps only the latest value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from marketmart.operators.joins import lookup_join, semi_join
from marketmart.operators.shaping import conform_to_schema, union_all
from marketmart.operators.versions import ScdType2Spec, is_valid_on
from marketmart.plans.delivery import load_location_dimension
from marketmart.plans.prices import get_symbol_attributes
from marketmart.session import run_concurrently
from marketmart.sources.staging import HEADQUARTERS_MOVES, Staging
from marketmart.sources.tables import DIM_LOCATION, Table
from marketmart.sources.warehouse import Warehouse

HEADQUARTERS_HISTORY = Table(
    "headquarters_history",
    {
        "stay_id": "bigint",
        "symbol": "string",
        "version_no": "int",
        "headquarters": "string",
        "move_id": "bigint",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
    },
    key="stay_id",
)


def build_headquarters_history(companies: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the SCD type 2 headquarters history for each symbol.

    The first version uses the profile's city and has a null ``valid_from``. The current version
    has a null ``valid_to``. Moves for unknown symbols and moves to the same city are ignored.
    """
    initial_cities = get_symbol_attributes(companies, "city")
    matched_moves = (
        semi_join(moves, companies, ["symbol"])
        .withColumnRenamed("new_city", "city")
        .withColumn("valid_from", col("changed_at").cast("date"))
    )
    changes = union_all([initial_cities, matched_moves]).withColumn(
        "stay_id", lit(None).cast("bigint")
    )
    scd_spec = ScdType2Spec("stay_id", ("symbol",), ("city",), open_end=None)
    versions = scd_spec.replay(changes, ("changed_at", "move_id"), next_id=1)
    return conform_to_schema(
        versions.withColumnRenamed("city", "headquarters"), HEADQUARTERS_HISTORY.columns
    )


def company_headquarters_history(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the headquarters history of every company for point-in-time joins from fact tables."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    companies = staging.companies()
    moves = staging.raw(HEADQUARTERS_MOVES)
    return warehouse.store(
        HEADQUARTERS_HISTORY, lambda: build_headquarters_history(companies, moves)
    )


def sector_rates_as_of(
    history: DataFrame, companies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Average the unemployment rate of headquarters areas per sector, as of each report date.

    Versions are pre-aggregated before the join to avoid a row per symbol and report date.
    """
    rates = (
        locations.dropna(subset=["state_area", "report_date", "unemployment_rate"])
        .groupBy(col("state_area").alias("headquarters"), "report_date")
        .agg(avg("unemployment_rate").alias("rate"))
    )
    has_moved = (col("version_no") > 1).alias("moved")
    symbol_count = col("count")
    version_counts = (
        lookup_join(history, get_symbol_attributes(companies, "sector"), ["symbol"])
        .groupBy("headquarters", "sector", "valid_from", "valid_to", has_moved)
        .count()
    )
    return (
        lookup_join(version_counts, rates, ["headquarters"], "inner")
        .filter(is_valid_on(col("report_date")))
        .groupBy("sector", "report_date")
        .agg(
            F.sum(symbol_count).alias("symbol_count"),
            F.sum(symbol_count * col("moved").cast("int")).alias("moved_symbols"),
            (F.sum(symbol_count * col("rate")) / F.sum(symbol_count)).alias(
                "avg_unemployment_rate"
            ),
        )
    )


def sector_unemployment_as_of(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report unemployment by sector over time, using each company's point-in-time headquarters.

    The headquarters history and location dimension are first refreshed from the moves feed and
    the delivered labor files.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    history, _ = run_concurrently(
        spark,
        lambda: company_headquarters_history(spark, input_dir, warehouse.root),
        lambda: load_location_dimension(staging, warehouse),
    )
    return sector_rates_as_of(
        history, staging.companies(), warehouse.read(DIM_LOCATION)
    )
