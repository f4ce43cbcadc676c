"""Schemas and readers for the staging tables and change feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, explode, xxhash64

from marketmart.functions.dates import parse_date
from marketmart.operators.shaping import conform_to_schema, union_all
from marketmart.sources.files import exists, size
from marketmart.sources.sizing import tune_partition_sizes
from marketmart.sources.tables import Table

COMPANIES = Table(
    "companies",
    {
        "symbol": "string",
        "short_name": "string",
        "long_name": "string",
        "sector": "string",
        "industry": "string",
        "exchange_name": "string",
        "city": "string",
        "fulltime_employees": "int",
        "long_business_summary": "string",
        "market_cap": "bigint",
        "ebitda": "bigint",
        "revenue_growth": "double",
    },
)

NEW_LISTINGS = Table("new_listings", COMPANIES.columns)

STOCK_PRICES = Table(
    "stock_prices",
    {
        "symbol": "string",
        "trade_date": "string",
        "open_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "received_at": "timestamp_ntz",
    },
)

# Early-arriving facts: prices for symbols that traded before their company profile arrived.
LISTING_PRICES = Table("listing_prices", STOCK_PRICES.columns)

LABOR_STATS = Table(
    "labor_stats",
    {
        "fips_code": "string",
        "state_area": "string",
        "report_date": "string",
        "population": "int",
        "labor_force": "int",
        "employment": "int",
        "unemployment": "int",
        "unemployment_rate": "double",
    },
)

HEADQUARTERS_MOVES = Table(
    "headquarters_moves",
    {
        "move_id": "bigint",
        "symbol": "string",
        "new_city": "string",
        "changed_at": "timestamp_ntz",
    },
)

PRICE_CORRECTIONS = Table(
    "price_corrections",
    {
        "correction_id": "bigint",
        "symbol": "string",
        "trade_date": "string",
        "open_price": "double",
        "close_price": "double",
        "volume": "bigint",
        "issued_at": "timestamp_ntz",
    },
)

LANDING_RECORDS = Table(
    "landing_records",
    {
        "record_id": "bigint",
        "feed": "string",
        "file_name": "string",
        "record_no": "int",
        "record_text": "string",
    },
)

LATER_LANDING_RECORDS = Table("later_landing_records", LANDING_RECORDS.columns)


class MissingColumnsError(ValueError):
    """Raised when a staging table is missing required columns."""


def with_parsed_date(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column as a date, with null for invalid values.

    The single-element ``explode`` ensures each row is parsed once. With a plain projection, the
    optimizer would inline the parsing into every downstream filter on the date.
    """
    return df.withColumn(column, explode(array(parse_date(col(column)))))


class Staging:
    """Reader for a directory with one ``<name>.parquet`` file or directory per staging table.

    If ``with_listing_prices`` is set, any listing prices are unioned into the stock prices.
    """

    def __init__(
        self, spark: SparkSession, root: str, with_listing_prices: bool = False
    ) -> None:
        self.spark = spark
        self.folder = str(root).rstrip("/")
        self._with_listing_prices = with_listing_prices
        self._opened: dict[Table, DataFrame] = {}

    def has(self, table: Table) -> bool:
        """Return whether the table exists in the staging directory."""
        return exists(self.spark, self.path(table))

    def path(self, table: Table) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{table.name}.parquet"

    def raw(self, table: Table) -> DataFrame:
        """Read the table's declared columns, leaving dates as strings.

        The file schema is validated first, since a missing Parquet column would be read as nulls.
        """
        return union_all(
            [self._open(source_table) for source_table in self._parts(table)]
        )

    def _parts(self, table: Table) -> list[Table]:
        include_listing_prices = (
            table is STOCK_PRICES
            and self._with_listing_prices
            and self.has(LISTING_PRICES)
        )
        return [table, LISTING_PRICES] if include_listing_prices else [table]

    def _open(self, table: Table) -> DataFrame:
        if table not in self._opened:
            df = self.spark.read.parquet(self.path(table))
            missing_columns = [name for name in table.columns if name not in df.columns]
            if missing_columns:
                raise MissingColumnsError(
                    f"{self.path(table)} lacks {', '.join(missing_columns)}"
                )
            tune_partition_sizes(self.spark, size(self.spark, self.path(table)))
            self._opened[table] = conform_to_schema(df, table.columns)
        return self._opened[table]

    def require(self, *tables: Table) -> None:
        """Fail fast if any of the tables or their declared columns are missing."""
        for table in tables:
            self.raw(table)

    def companies(self) -> DataFrame:
        """Read the company profiles."""
        return self.raw(COMPANIES)

    def new_listings(self) -> DataFrame:
        """Read the incremental batch of company profiles."""
        return self.raw(NEW_LISTINGS)

    def prices(self) -> DataFrame:
        """Read the daily prices with ``trade_date`` parsed as a date."""
        return with_parsed_date(self.raw(STOCK_PRICES), "trade_date")

    def labor(self) -> DataFrame:
        """Read the labor reports with ``report_date`` parsed as a date."""
        return with_parsed_date(self.raw(LABOR_STATS), "report_date")

    def labor_on(self, report_date: dt.date) -> DataFrame:
        """Read the labor reports for one date. The year filter is pushed down to the Parquet scan."""
        year_df = self.raw(LABOR_STATS).filter(
            col("report_date").contains(f"{report_date.year:04d}-")
        )
        return with_parsed_date(year_df, "report_date").filter(
            col("report_date") == report_date
        )

    def fingerprint(self, *tables: Table) -> str:
        """Return a hash that changes when a file in these tables is added, removed or rewritten."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load(
            [
                self.path(source_table)
                for table in tables
                for source_table in self._parts(table)
            ]
        )
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return files_df.agg(F.hex(digest)).first()[0]
