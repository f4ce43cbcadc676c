"""Reports on company profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    posexplode,
    sort_array,
    struct,
)

from marketmart.analyses.inputs import ReportInputs, load_report_inputs
from marketmart.functions.text import match_key
from marketmart.operators.components import connected_components
from marketmart.operators.grouping import flag_extremes, top_n_per_group
from marketmart.operators.joins import lookup_join
from marketmart.plans.sectors import KEY_COMPANIES, largest_companies


def summarize_industries(inputs: ReportInputs) -> DataFrame:
    """Return the number of linked companies and their mean headcount per sector and industry."""
    return (
        inputs.linked_companies()
        .groupBy("industry_name")
        .agg(
            count("*").alias("number_of_companies"),
            avg("fulltime_employees").alias("average_employees"),
        )
        .join(inputs.industries(), "industry_name")
        .select(
            "sector_name", "industry_name", "number_of_companies", "average_employees"
        )
        .orderBy("sector_name", "industry_name")
    )


def sector_industry_summary(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the linked company count and mean headcount by sector and industry."""
    return summarize_industries(load_report_inputs(spark, input_dir, warehouse_dir))


def sector_market_cap_extremes(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sum market cap by sector and flag the highest and lowest totals."""
    sector_totals = (
        load_report_inputs(spark, input_dir, warehouse_dir)
        .companies()
        .filter(col("sector").isNotNull())
        .groupBy("sector")
        .agg(
            count("*").alias("company_rows"),
            F.sum("market_cap").alias("total_market_cap"),
        )
    )
    return flag_extremes(sector_totals, "total_market_cap")


def top_companies_per_sector(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    n: int = KEY_COMPANIES,
) -> DataFrame:
    """List each sector's ``n`` largest companies, which are used to build its sector profile."""
    return largest_companies(
        load_report_inputs(spark, input_dir, warehouse_dir).companies(), n
    )


def find_fastest_growing(companies: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` symbols by revenue growth, keeping each one's highest-growth profile."""
    growth = col("revenue_growth")
    valid_profiles = companies.filter(col("symbol").isNotNull() & growth.isNotNull())
    deduplicated = top_n_per_group(
        valid_profiles, ["symbol"], [growth.desc(), asc_nulls_last("long_name")], 1
    )
    top_n = deduplicated.orderBy(growth.desc(), "symbol").limit(n)
    # Only the top n rows are collected into a single partition for ranking.
    sorted_rows = sort_array(
        collect_list(struct(-growth, "symbol", "long_name", growth))
    )
    return (
        top_n.agg(sorted_rows.alias("leaders"))
        .select(posexplode("leaders").alias("position", "leader"))
        .select((col("position") + 1).alias("rank_no"), "leader.*")
        .select("rank_no", "symbol", "long_name", "revenue_growth")
    )


def top_revenue_growth(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None, n: int = 10
) -> DataFrame:
    """List the ``n`` companies with the highest revenue growth."""
    return find_fastest_growing(
        load_report_inputs(spark, input_dir, warehouse_dir).companies(), n
    )


def resolve_company_entities(profiles: DataFrame) -> DataFrame:
    """Cluster symbols by company name; return each with its cluster's smallest symbol and size.

    Symbols that share a normalized name are linked to the smallest of them rather than pairwise,
    so even a very common name produces only one edge per symbol.
    """
    symbol_names = (
        profiles.filter(col("symbol").isNotNull())
        .select("symbol", match_key("long_name").alias("name"))
        .distinct()
    )
    min_symbols = (
        symbol_names.filter(col("name") != "")
        .groupBy("name")
        .agg(F.min("symbol").alias("anchor"))
    )
    edges = lookup_join(symbol_names, min_symbols, ["name"], "inner").select(
        "symbol", "anchor"
    )
    components = connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = components.groupBy("group_symbol").agg(
        (count("*") + 1).alias("group_size")
    )
    symbol_groups = (
        symbol_names.select("symbol")
        .distinct()
        .join(components, "symbol", "left")
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
    )
    return lookup_join(symbol_groups, group_sizes, ["group_symbol"]).fillna(
        {"group_size": 1}
    )


def company_identity_groups(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group symbols of the same company across share classes, renames and ticker changes."""
    return resolve_company_entities(
        load_report_inputs(spark, input_dir, warehouse_dir).all_profiles()
    )
