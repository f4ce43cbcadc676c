"""Company dimension: initial load, new listings, relocations, manual edits and the traded flag."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, md5

from marketmart.functions.text import clean_name
from marketmart.operators.grouping import top_n_per_group
from marketmart.operators.numbering import number_rows
from marketmart.operators.shaping import (
    add_missing_columns,
    conform_to_schema,
    create_literal_df,
)
from marketmart.operators.updates import (
    apply_scd_type1,
    update_from,
    update_where_exists,
)
from marketmart.sources.staging import (
    COMPANIES,
    HEADQUARTERS_MOVES,
    STOCK_PRICES,
    Staging,
)
from marketmart.sources.tables import DIM_COMPANY, Table
from marketmart.sources.warehouse import Transaction, Warehouse

COMPANY_EDITS = Table(
    "company_edits",
    {"company_id": "bigint", "headquarters": "string", "matched_rows": "bigint"},
)

_NAMES = ("short_name", "long_name")

# The business summary is too long to be a sort key, so its hash is used instead.
_ID_ORDER = (
    "symbol",
    "short_name",
    "long_name",
    "sector",
    "industry",
    "exchange_name",
    "city",
    "fulltime_employees",
    "market_cap",
    "revenue_growth",
    "summary_digest",
    "ebitda",
)


def to_company_attributes(companies: DataFrame) -> DataFrame:
    """Map profiles to dimension attributes: clean names and rename city to headquarters."""
    cleaned_names = {name: clean_name(name) for name in _NAMES}
    raw_names = {f"delivered_{name}": col(name) for name in _NAMES}
    return companies.withColumns(cleaned_names | raw_names).withColumnRenamed(
        "city", "headquarters"
    )


def dimension_to_profiles(dimension: DataFrame) -> DataFrame:
    """Map dimension rows back to profiles: restore raw names and rename headquarters to city."""
    raw_names = {name: col(f"delivered_{name}") for name in _NAMES}
    profiles = dimension.withColumns(raw_names).withColumnRenamed(
        "headquarters", "city"
    )
    return profiles.select(*COMPANIES.columns)


def build_company_dimension(companies: DataFrame) -> DataFrame:
    """Build one dimension row per profile, including duplicates, not yet linked to an industry."""
    with_digest = companies.withColumn("summary_digest", md5("long_business_summary"))
    numbered = number_rows(
        with_digest, DIM_COMPANY.key, [asc_nulls_last(c) for c in _ID_ORDER]
    )
    return conform_to_schema(to_company_attributes(numbered), DIM_COMPANY.columns)


def get_or_load_company_dimension(staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Return the company dimension, loading it from staging first if it does not exist."""
    return warehouse.ensure(
        DIM_COMPANY, lambda: build_company_dimension(staging.companies())
    )


def build_listing_candidates(listings: DataFrame) -> DataFrame:
    """Deduplicate listings to one dimension row per symbol, keeping the largest market cap."""
    tie_breakers = dict.fromkeys(["long_name", "city", *listings.columns])
    order_by = [desc_nulls_last("market_cap"), *map(asc_nulls_last, tie_breakers)]
    deduplicated = top_n_per_group(
        listings.filter(col("symbol").isNotNull()), ["symbol"], order_by, 1
    )
    return to_company_attributes(deduplicated.drop("rank_no"))


def apply_moves(change: Transaction, moves: DataFrame) -> None:
    """Overwrite each company's headquarters with the latest move for its symbol (SCD type 1)."""
    updates = moves.withColumnsRenamed(
        {"new_city": "headquarters", "changed_at": "moved_at"}
    )
    change.rewrite_keys(
        DIM_COMPANY,
        updates.select("symbol").dropna(),
        lambda target: apply_scd_type1(
            target, updates, ["symbol"], ["moved_at", "move_id"]
        ),
    )


def with_has_prices_flag(dimension: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``has_prices``, false by default, and set it where the symbol has any price row."""
    flagged = add_missing_columns(
        dimension, {"has_prices": "boolean"}, has_prices=False
    )
    return update_where_exists(
        flagged, prices, ["symbol"], {"has_prices": True}
    ).fillna({"has_prices": False})


def dim_company_load(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the company dimension, with surrogate keys and consistently capitalized names."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = warehouse.store(
        DIM_COMPANY, lambda: build_company_dimension(staging.companies())
    )
    attribute_cols = (
        "sector",
        "industry",
        "exchange_name",
        "headquarters",
        "fulltime_employees",
    )
    return dimension.select(
        "company_id", "symbol", *_NAMES, *attribute_cols, "long_business_summary"
    )


def company_append_listings(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert one row for each newly listed symbol that is not yet in the company dimension.

    Returns the dimension, with ``is_new`` set on the rows inserted by this run.
    """
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_load_company_dimension(staging, warehouse)
    with warehouse.change() as txn:
        is_new = col("company_id") >= txn.next_id(DIM_COMPANY)
        txn.insert_if_absent(
            DIM_COMPANY, build_listing_candidates(staging.new_listings()), ["symbol"]
        )
    return txn.read(DIM_COMPANY).select(
        "company_id", "symbol", "long_name", "headquarters", is_new.alias("is_new")
    )


def company_headquarters_scd1(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the headquarters change feed to the company dimension as SCD type 1 updates."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_load_company_dimension(staging, warehouse)
    with warehouse.change() as txn:
        apply_moves(txn, staging.raw(HEADQUARTERS_MOVES))
    return txn.read(DIM_COMPANY).select(
        "company_id", "symbol", "headquarters", "move_id"
    )


def company_mark_traded(
    spark: SparkSession, input_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag the companies that have at least one price record in staging."""
    staging = Staging(spark, input_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    get_or_load_company_dimension(staging, warehouse)
    with warehouse.change() as txn:
        txn.rewrite(
            DIM_COMPANY,
            lambda target: with_has_prices_flag(target, staging.raw(STOCK_PRICES)),
        )
    return txn.read(DIM_COMPANY).select("symbol", "exchange_name", "has_prices")


def company_manual_edit(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None = None,
    *,
    company_ids: Sequence[int],
    headquarters: str,
) -> DataFrame:
    """Set the headquarters for ``company_ids`` and return all rows with old and new values.

    ``company_edits`` logs how many rows each edit matched. Unknown IDs update no rows.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    original_dimension = get_or_load_company_dimension(
        Staging(spark, input_dir), warehouse
    )
    edit_records = [
        {"company_id": company_id, "headquarters": headquarters}
        for company_id in set(company_ids)
    ]
    edits = create_literal_df(spark, COMPANY_EDITS.columns, edit_records).drop(
        "matched_rows"
    )
    with warehouse.change() as txn:
        matches = txn.read(DIM_COMPANY).filter(
            col("company_id").isin(list(company_ids))
        )
        matches = matches.groupBy("company_id").agg(count("*").alias("matched_rows"))
        txn.append(COMPANY_EDITS, edits.join(matches, "company_id", "left").fillna(0))
        txn.rewrite_keys(
            DIM_COMPANY,
            edits.select("company_id"),
            lambda target: update_from(target, edits, ["company_id"]),
        )
    previous_values = original_dimension.selectExpr(
        "company_id", "symbol", "headquarters AS previous_headquarters"
    )
    return previous_values.join(
        txn.read(DIM_COMPANY).select(*edits.columns), "company_id"
    )
