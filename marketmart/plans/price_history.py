"""History of all received prices and corrections, including rows not loaded into the fact table.

The history keeps incremental loads exact: a staged row is new if it is missing from the history,
regardless of its timestamp. It is also used to backfill prices for late-arriving companies and to
recompute risk ratings, so staging does not need to retain rows it has already delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, shiftleft, shiftright, xxhash64

from marketmart.operators.bags import surplus
from marketmart.operators.grouping import max_row_per_key
from marketmart.operators.joins import semi_join, anti_join
from marketmart.operators.updates import update_sparse
from marketmart.plans.prices import SYMBOL_DAY, drop_null_keys
from marketmart.sources.scratch import materialize
from marketmart.sources.staging import PRICE_CORRECTIONS, STOCK_PRICES, with_parsed_date
from marketmart.sources.tables import Table
from marketmart.sources.warehouse import Transaction, Snapshot

CORRECTION_ORDER = ("issued_at", "correction_id")

# received_at is null for prices loaded from CSV deliveries.
RECEIVED_PRICES = Table(
    "received_prices", {**STOCK_PRICES.columns, "trade_date": "date"}
)
RECEIVED_CORRECTIONS = Table(
    "received_corrections", {**PRICE_CORRECTIONS.columns, "trade_date": "date"}
)


def find_new_rows(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the multiset difference ``staged - stored``, preserving genuine duplicates.

    Both sides are first aggregated to a checksum per ``received_at`` date, so only rows from
    mismatched dates are shuffled. The calendar bounds the size of the broadcast date list.
    """
    received_date = col("received_at").cast("date")

    def compute_checksums(df: DataFrame) -> DataFrame:
        # Sum the hash's 32-bit halves separately to stay exact without slow decimal arithmetic.
        row_hash = xxhash64(*staged.columns)
        hash_sums = [
            F.sum(shiftright(half, 32)) for half in (row_hash, shiftleft(row_hash, 32))
        ]
        return df.groupBy(received_date.alias("_day")).agg(
            count("*").alias("rows"), *hash_sums
        )

    changed_dates = (
        compute_checksums(staged).subtract(compute_checksums(stored)).select("_day")
    )
    broadcast_dates = broadcast(materialize(changed_dates))
    join_condition = received_date.eqNullSafe(col("_day"))
    filtered_dfs = (
        df.join(broadcast_dates, join_condition, "left_semi") for df in (staged, stored)
    )
    return surplus(*filtered_dfs, staged.columns)


def ingest_corrections(txn: Transaction, corrections: DataFrame) -> DataFrame:
    """Append new corrections with non-null keys; return the latest per affected symbol and day."""
    valid = drop_null_keys(with_parsed_date(corrections, "trade_date"))
    existing = txn.read(RECEIVED_CORRECTIONS)
    txn.append(
        RECEIVED_CORRECTIONS, anti_join(valid.distinct(), existing, ["correction_id"])
    )
    return _latest_per_symbol_day(
        valid.unionByName(semi_join(existing, valid, SYMBOL_DAY))
    )


def get_latest_corrections(
    snapshot: Snapshot, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the latest correction per symbol and day, optionally filtered to ``symbols``."""
    received = snapshot.read(RECEIVED_CORRECTIONS)
    return _latest_per_symbol_day(
        received if symbols is None else semi_join(received, symbols, ["symbol"])
    )


def read_corrected_prices(snapshot: Snapshot) -> DataFrame:
    """Read the received prices with the latest corrections applied."""
    return apply_corrections(
        snapshot.read(RECEIVED_PRICES), get_latest_corrections(snapshot)
    )


def apply_corrections(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Update prices by symbol and day from the output of ``get_latest_corrections``."""
    return update_sparse(prices, corrections.drop(*CORRECTION_ORDER), SYMBOL_DAY)


def _latest_per_symbol_day(corrections: DataFrame) -> DataFrame:
    return max_row_per_key(corrections, SYMBOL_DAY, CORRECTION_ORDER)
