"""Load the sector and industry dimensions and link companies to their industries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from marketmart.functions.text import clean_name, match_key
from marketmart.operators.joins import lookup_join, semi_join
from marketmart.operators.shaping import conform_to_schema
from marketmart.operators.updates import update_from
from marketmart.plans.companies import (
    to_company_attributes,
    get_or_load_company_dimension,
)
from marketmart.session import run_concurrently
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import Staging
from marketmart.sources.tables import DIM_COMPANY, DIM_INDUSTRY, DIM_SECTOR
from marketmart.sources.warehouse import Transaction, Snapshot, Warehouse


def extract_sectors(companies: DataFrame) -> DataFrame:
    """Return the distinct non-null ``sector_name`` values. Spellings are not normalized."""
    return companies.select(col("sector").alias("sector_name")).dropna().distinct()


def extract_industries(companies: DataFrame) -> DataFrame:
    """Return each ``industry_name`` that has a sector, with its minimum ``sector_name``."""
    classified = companies.select(
        col("industry").alias("industry_name"), "sector"
    ).dropna()
    return classified.groupBy("industry_name").agg(F.min("sector").alias("sector_name"))


def insert_new_sectors(txn: Transaction, companies: DataFrame) -> None:
    """Insert the sectors that are missing from the sector dimension."""
    txn.insert_if_absent(DIM_SECTOR, extract_sectors(companies), ["sector_name"])


def insert_new_industries(txn: Transaction, companies: DataFrame) -> None:
    """Insert the industries missing from the dimension. Their sectors must already be loaded."""
    sectors = txn.read(DIM_SECTOR).select("sector_name", "sector_id")
    industries = lookup_join(
        extract_industries(companies), sectors, ["sector_name"], "inner"
    )
    txn.insert_if_absent(DIM_INDUSTRY, industries, ["industry_name"])


def insert_new_hierarchy_members(txn: Transaction, companies: DataFrame) -> None:
    """Insert missing sectors and industries. Existing members keep their id and parent."""
    insert_new_sectors(txn, companies)
    insert_new_industries(txn, companies)


def read_industries_with_sector(snapshot: Snapshot) -> DataFrame:
    """Read the industry dimension joined to its sector names."""
    sectors = snapshot.read(DIM_SECTOR).select("sector_id", "sector_name")
    return lookup_join(snapshot.read(DIM_INDUSTRY), sectors, ["sector_id"])


def with_industry_links(
    df: DataFrame, companies: DataFrame, industries: DataFrame
) -> DataFrame:
    """Add industry columns by matching each row's cleaned ``long_name`` to company profiles.

    ``exact_industry`` requires an exact match on both name and industry, so it misses most names
    changed by cleaning. ``industry_name``, the final link, ignores case and leading or trailing
    spaces. Both take the minimum of the candidates that exist in ``industries``.
    """
    candidates = companies.select("long_name", col("industry").alias("industry_name"))
    exact_matches = (
        semi_join(candidates, industries, ["industry_name"])
        .groupBy("long_name")
        .agg(F.min("industry_name").alias("exact_industry"))
    )

    industry_key = match_key("industry_name").alias("_industry")
    canonical_names = industries.groupBy(industry_key).agg(
        F.min("industry_name").alias("industry_name")
    )
    normalized_candidates = candidates.select(
        match_key(clean_name("long_name")).alias("_name"), industry_key
    )
    normalized_matches = (
        lookup_join(normalized_candidates, canonical_names, ["_industry"], "inner")
        .groupBy("_name")
        .agg(F.min("industry_name").alias("industry_name"))
    )

    exact_linked = lookup_join(df, exact_matches, ["long_name"]).withColumn(
        "_name", match_key("long_name")
    )
    return lookup_join(exact_linked, normalized_matches, ["_name"]).drop("_name")


def linked_companies(companies: DataFrame) -> DataFrame:
    """Return the profiles with cleaned names and both industry links, without writing tables."""
    attributes = to_company_attributes(companies)
    return with_industry_links(attributes, companies, extract_industries(companies))


def with_industry_ids(
    df: DataFrame, companies: DataFrame, industries: DataFrame
) -> DataFrame:
    """Set ``industry_id`` on each company row to the id of its matched ``industry_name``."""
    linked = with_industry_links(df.drop("industry_id"), companies, industries)
    with_ids = lookup_join(
        linked, industries.select("industry_name", "industry_id"), ["industry_name"]
    )
    return conform_to_schema(with_ids, dict(df.dtypes) | {"industry_id": "bigint"})


def backfill_industry_ids(txn: Transaction, profiles: DataFrame) -> None:
    """Backfill null ``industry_id`` values by matching names to the dimension and ``profiles``."""
    match_columns = ["long_name", "industry"]
    companies = txn.read(DIM_COMPANY)
    candidates = companies.select(*match_columns).union(profiles.select(*match_columns))
    unlinked = companies.filter("industry_id IS NULL").select("company_id", "long_name")
    linked = with_industry_ids(unlinked, candidates, txn.read(DIM_INDUSTRY))
    updates = materialize(linked.select("company_id", "industry_id").dropna())
    if not updates.isEmpty():
        keys = updates.select("company_id")
        txn.rewrite_keys(
            DIM_COMPANY, keys, lambda df: update_from(df, updates, keys.columns)
        )


def _load_hierarchy(staging: Staging, warehouse: Warehouse) -> Snapshot:
    with warehouse.change() as txn:
        insert_new_hierarchy_members(txn, staging.companies())
    return txn


def dim_sector_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the sector dimension: one row per sector."""
    with Warehouse(spark, warehouse_dir).change() as txn:
        insert_new_sectors(txn, Staging(spark, input_dir).companies())
    return txn.read(DIM_SECTOR)


def dim_industry_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the industry dimension: one row per industry, with a foreign key to its sector."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    return read_industries_with_sector(_load_hierarchy(staging, warehouse))


def hierarchy_insert_if_absent(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the new listings' sectors and industries if they are not already in the hierarchy.

    Returns all members, with ``is_new`` set on those inserted from the listings in this run.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    _load_hierarchy(staging, warehouse)
    with warehouse.change() as txn:
        is_new_sector = col("sector_id") >= txn.next_id(DIM_SECTOR)
        is_new_industry = col("industry_id") >= txn.next_id(DIM_INDUSTRY)
        insert_new_hierarchy_members(txn, staging.new_listings())
    sectors = txn.read(DIM_SECTOR).select(
        lit("sector"), "sector_name", "sector_id", lit(None), is_new_sector
    )
    industries = read_industries_with_sector(txn).select(
        lit("industry"), "industry_name", "industry_id", "sector_name", is_new_industry
    )
    members = sectors.union(industries)
    return members.toDF(
        "member_level", "member_name", "member_id", "parent_sector", "is_new"
    )


def company_industry_link(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write each company's ``industry_id`` and return its exact and final industry matches."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    companies = staging.companies()
    run_concurrently(
        spark,
        lambda: _load_hierarchy(staging, warehouse),
        lambda: get_or_load_company_dimension(staging, warehouse),
    )
    with warehouse.change() as txn:
        industries = txn.read(DIM_INDUSTRY)
        txn.rewrite(
            DIM_COMPANY, lambda df: with_industry_ids(df, companies, industries)
        )
    dim_company = txn.read(DIM_COMPANY)
    exact_linked = with_industry_links(dim_company, companies, industries).drop(
        "industry_name"
    )
    return lookup_join(exact_linked, industries, ["industry_id"]).select(
        "symbol", "long_name", "exact_industry", "industry_name"
    )
