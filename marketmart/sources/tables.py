"""Schemas, keys and constraints for the warehouse's ten dimension tables and two fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Constraint violations are reported, not enforced on write.

    ``columns`` maps names to SQL types, ``key`` is the surrogate key, and ``foreign_keys`` maps a
    column to the table whose surrogate key it references.
    """

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    partition_by: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, Table] = field(default_factory=dict)


DIM_TIME = Table(
    "dim_time",
    {
        "time_id": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "week_of_year": "int",
        "day_of_week": "int",
        "month_name": "string",
        "day_name": "string",
        "is_weekend": "boolean",
    },
    key="time_id",
    not_null=("date",),
)

DIM_SECTOR = Table(
    "dim_sector",
    {"sector_id": "bigint", "sector_name": "string", "sector_description": "string"},
    key="sector_id",
    unique=("sector_name",),
    not_null=("sector_name",),
    max_lengths={"sector_name": 255},
)

DIM_INDUSTRY = Table(
    "dim_industry",
    {"industry_id": "bigint", "industry_name": "string", "sector_id": "bigint"},
    key="industry_id",
    unique=("industry_name",),
    not_null=("industry_name",),
    max_lengths={"industry_name": 255},
    foreign_keys={"sector_id": DIM_SECTOR},
)

DIM_COMPANY = Table(
    "dim_company",
    {
        "company_id": "bigint",
        "industry_id": "bigint",
        "symbol": "string",
        "short_name": "string",
        "long_name": "string",
        "sector": "string",
        "industry": "string",
        "exchange_name": "string",
        "headquarters": "string",
        "fulltime_employees": "int",
        "long_business_summary": "string",
        "market_cap": "bigint",
        "ebitda": "bigint",
        "revenue_growth": "double",
        "delivered_short_name": "string",
        "delivered_long_name": "string",
        "move_id": "bigint",
        "moved_at": "timestamp_ntz",
    },
    key="company_id",
    # Each of these is the natural key of another dimension.
    not_null=("sector", "industry", "exchange_name"),
    foreign_keys={"industry_id": DIM_INDUSTRY},
)

DIM_LOCATION = Table(
    "dim_location",
    {
        "location_id": "bigint",
        "fips_code": "string",
        "state_area": "string",
        "country": "string",
        "population": "int",
        "labor_force": "int",
        "unemployment_rate": "double",
        "report_date": "date",
        "unemployment": "int",
    },
    key="location_id",
    max_lengths={"fips_code": 10, "state_area": 255, "country": 255},
)

DIM_STATE_LABOR = Table(
    "dim_state_labor",
    {
        "state_id": "bigint",
        "state_name": "string",
        "labor_force_size": "int",
        "employment_level": "int",
        "unemployment_level": "int",
        "unemployment_rate": "decimal(5,2)",
        "avg_labor_force": "int",
        "avg_employment_level": "int",
        "avg_unemployment_level": "int",
        "avg_unemployment_rate": "decimal(5,2)",
    },
    key="state_id",
    max_lengths={"state_name": 255},
)

DIM_ECONOMIC_SECTOR = Table(
    "dim_economic_sector",
    {
        "sector_id": "bigint",
        "sector_name": "string",
        "sector_description": "string",
        "sector_code": "string",
        "sector_impact": "string",
        "primary_industries": "string",
        "regulatory_body": "string",
        "economic_impact": "string",
        "key_companies": "string",
        "average_market_cap": "double",
        "average_ebitda": "double",
        "employment_impact": "string",
    },
    key="sector_id",
    unique=("sector_name", "sector_code"),
    not_null=("sector_name",),
    max_lengths={"sector_name": 255, "sector_code": 100},
)

DIM_EXCHANGE = Table(
    "dim_exchange",
    {
        "exchange_id": "bigint",
        "exchange_name": "string",
        "exchange_code": "string",
        "exchange_location": "string",
        "established_year": "int",
        "exchange_ceo": "string",
        "market_cap": "bigint",
        "number_of_listed_companies": "int",
        "website_url": "string",
        "exchange_description": "string",
    },
    key="exchange_id",
    unique=("exchange_name", "exchange_code"),
    not_null=("exchange_name",),
    max_lengths={"exchange_name": 255},
)

DIM_EVENT = Table(
    "dim_event",
    {
        "event_id": "bigint",
        "event_date": "date",
        "event_name": "string",
        "event_type": "string",
        "event_description": "string",
        "impact": "string",
        "open_price": "double",
        "close_price": "double",
        "absolute_change": "double",
        "valid_from": "date",
        "valid_to": "date",
        "is_current": "boolean",
        "version_no": "int",
        "volume": "bigint",
        "received_at": "timestamp_ntz",
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "event_year": "int",
    },
    key="event_id",
    partition_by=("event_year",),
    max_lengths={"event_name": 255},
)

DIM_RISK = Table(
    "dim_risk",
    {
        "risk_id": "bigint",
        "symbol": "string",
        "risk_type": "string",
        "risk_description": "string",
        "risk_level": "string",
        "related_sector": "string",
        "impact_description": "string",
        "volatility": "double",
    },
    key="risk_id",
    not_null=("risk_type",),
    max_lengths={"symbol": 50, "related_sector": 255},
)

FACT_STOCK = Table(
    "fact_stock",
    {
        "fact_id": "bigint",
        "symbol": "string",
        "long_name": "string",
        "trade_date": "date",
        "opening_price": "double",
        "closing_price": "double",
        "price_change": "double",
        "price_change_percentage": "double",
        "volume": "bigint",
        "average_daily_volume": "bigint",
        "vwap": "double",
        "load_no": "int",
        "correction_id": "bigint",
        "issued_at": "timestamp_ntz",
        "trade_year": "int",
    },
    key="fact_id",
    partition_by=("trade_year",),
)

FACT_COMPANY_UNEMPLOYMENT = Table(
    "fact_company_unemployment",
    {
        "fact_id": "bigint",
        "company_id": "bigint",
        "state_id": "bigint",
        "symbol": "string",
        "state_area": "string",
        "market_cap": "bigint",
        "sector": "string",
        "unemployment_rate": "decimal(5,2)",
        "revenue_growth": "decimal(5,2)",
    },
    key="fact_id",
    max_lengths={"sector": 255},
    foreign_keys={"company_id": DIM_COMPANY, "state_id": DIM_LOCATION},
)

DIMENSIONS = (
    DIM_TIME,
    DIM_SECTOR,
    DIM_INDUSTRY,
    DIM_COMPANY,
    DIM_LOCATION,
    DIM_STATE_LABOR,
    DIM_ECONOMIC_SECTOR,
    DIM_EXCHANGE,
    DIM_EVENT,
    DIM_RISK,
)
FACTS = (FACT_STOCK, FACT_COMPANY_UNEMPLOYMENT)
STAR_SCHEMA = DIMENSIONS + FACTS
