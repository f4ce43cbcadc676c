"""Daily and aggregate price metrics shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_samp, try_divide, when

from marketmart.functions.numbers import to_hundredths

# Exclusive lower bounds for a price move to count as an event and as a high-impact event.
SIGNIFICANT_MOVE = 0.005
HIGH_IMPACT_MOVE = 0.05

# Exclusive lower bounds on volatility for the moderate and high risk tiers.
MODERATE_VOLATILITY = 0.01
HIGH_VOLATILITY = 0.02


@dataclass(frozen=True)
class PriceColumns:
    """Metric expressions over a table's open, close and ``volume`` columns.

    Division by zero always returns null, so a single bad price cannot fail a load.
    """

    open: str
    close: str

    def change(self) -> Column:
        """Return the close price minus the open price."""
        return col(self.close) - col(self.open)

    def move(self) -> Column:
        """Return the absolute price change as a fraction of the open price."""
        return try_divide(F.abs(self.change()), self.open)

    def percent_change(self) -> Column:
        """Return the signed price change as a percentage of the open price."""
        return try_divide(100 * self.change(), self.open)

    def reported_percent_change(self) -> Column:
        """Return ``percent_change`` rounded to two decimals, as stored in the stock fact table."""
        return to_hundredths(self.percent_change())

    def turnover(self) -> Column:
        """Return the traded value: volume times the open price."""
        return col("volume") * col(self.open)

    def vwap(self) -> Column:
        """Compute a group's VWAP from open prices. Volume with a null open stays in the divisor."""
        return try_divide(F.sum(self.turnover()), F.sum(col("volume").cast("double")))

    def volatility(self) -> Column:
        """Compute a group's sample standard deviation of price change divided by its mean close."""
        return try_divide(stddev_samp(self.change()), avg(self.close))


STAGED_PRICE_COLUMNS = PriceColumns("open_price", "close_price")
FACT_PRICE_COLUMNS = PriceColumns("opening_price", "closing_price")


def impact(
    move: Column, significant: float = SIGNIFICANT_MOVE, high: float = HIGH_IMPACT_MOVE
) -> Column:
    """Classify a price move into an impact tier."""
    return (
        when(move > high, "High Impact")
        .when(move > significant, "Moderate Impact")
        .otherwise("Low Impact")
    )


def risk_level(volatility: Column) -> Column:
    """Classify volatility into a risk tier. Null volatility is treated as low risk."""
    return (
        when(volatility > HIGH_VOLATILITY, "High")
        .when(volatility > MODERATE_VOLATILITY, "Moderate")
        .otherwise("Low")
    )
