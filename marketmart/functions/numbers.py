"""Decimal rounding and statistical aggregates that handle degenerate groups safely.

Ties always round away from zero (HALF_UP).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    covar_pop,
    lit,
    rint,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def to_decimal(value: Column, precision: int, scale: int) -> Column:
    """Cast to decimal, rounding the decimal representation (1.005 gives 1.01); null on overflow."""
    return value.try_cast(f"decimal({precision},{scale})")


def to_hundredths(value: Column) -> Column:
    """Round a double to two decimals, first removing floating-point error past the tenth decimal.

    Decimal arithmetic is several times slower than ``rint`` and only matters near a rounding tie,
    so it is used only for near-ties and very large values.
    """
    scaled = value * 100
    rounded = rint(scaled)
    use_fast_path = (F.abs(scaled - rounded) < 0.499) & (F.abs(scaled) < 1e9)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, rounded / 100 + 0.0).otherwise(
        F.round(F.round(value, 10), 2)
    )


def wide_sum(value: Column, scale: int = 0) -> Column:
    """Sum integers or decimals of ``scale`` exactly, widening the type to avoid overflow."""
    return F.sum(value.cast(f"decimal({20 + scale},{scale})"))


def _rounded_divide(dividend: Column, divisor: Column) -> Column:
    """Round ``dividend / divisor`` exactly to the nearest integer. The divisor must be positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return call_function("div", dividend * 2 + rounding_offset, divisor * 2)


def integer_mean(integer: Column) -> Column:
    """Compute a group's exact mean, rounded to the nearest integer."""
    return _rounded_divide(wide_sum(integer), F.count(integer))


def decimal_mean(total: Column, count: Column, scale: int) -> Column:
    """Divide a decimal total by its count, rounding to ``scale`` decimal places.

    Decimal division would first round the quotient to a few extra places. That double rounding
    could round up a mean that is just below a tie.
    """
    unscaled_mean = _rounded_divide(total * 10**scale, count)
    return unscaled_mean * lit(Decimal(1).scaleb(-scale))


def has_variation(value: Column | str) -> Column:
    """Check whether a group's values differ. Variance can be nonzero from floating-point error."""
    return F.min(value) < F.max(value)


def _complete_pairs(y: Column, x: Column) -> tuple[Column, Column]:
    return when(x.isNotNull(), y), when(y.isNotNull(), x)


def correlation(y: Column, x: Column) -> Column:
    """Compute a group's Pearson's r over non-null pairs; null if either column is constant."""
    y, x = _complete_pairs(y, x)
    r = try_divide(covar_pop(y, x), sqrt(var_pop(y)) * sqrt(var_pop(x)))
    return when(
        has_variation(y) & has_variation(x), when(F.abs(r) > 1, signum(r)).otherwise(r)
    )


def slope(y: Column, x: Column) -> Column:
    """Compute a group's least-squares slope of y on x; null for constant x, 0 for constant y."""
    y, x = _complete_pairs(y, x)
    ols_slope = try_divide(covar_pop(y, x), var_pop(x))
    return when(has_variation(x), when(has_variation(y), ols_slope).otherwise(0.0))
