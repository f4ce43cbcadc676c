"""Date parsing and calendar period expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, lit, month, struct, trunc, when, year

GRAINS = ("month", "quarter", "year")

# A plain cast is too lenient: it also accepts "2020", "2020-05" and "2020-05-06 junk".
_DATE_PATTERN = r"^ *(?!0000)[0-9]{4}-[0-9][0-9]?-[0-9][0-9]? *\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-m-d`` date, allowing zero padding and surrounding spaces; null if invalid."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col)


def explode_periods(date_col: Column | str) -> Column:
    """Explode a date into ``grain`` and ``period_start`` rows for its month, quarter and year."""
    periods = [
        struct(lit(grain).alias("grain"), trunc(date_col, grain).alias("period_start"))
        for grain in GRAINS
    ]
    return inline(array(*periods))
