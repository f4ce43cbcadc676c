"""Calendar dimension. Prices outside its date range are excluded from the stock fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    dayofweek,
    lit,
    month,
    quarter,
    rpad,
    weekday,
    weekofyear,
    year,
)

FIRST_DAY = dt.date(2000, 1, 1)
LAST_DAY = dt.date(2030, 12, 31)

# Month and day names are padded to the width of "September" and "Wednesday".
_NAME_WIDTH = 9


def utc_today() -> dt.date:
    """Return the current date in UTC."""
    return dt.datetime.now(dt.UTC).date()


def is_in_calendar(date_col: Column) -> Column:
    """Return whether the date is in the calendar. It has no gaps, so no join is needed."""
    return date_col.between(FIRST_DAY, LAST_DAY)


def build_time_dimension(
    spark: SparkSession, start_date: dt.date = FIRST_DAY, end_date: dt.date = LAST_DAY
) -> DataFrame:
    """Build one row per day in the inclusive range, using ISO weeks and Sunday as weekday 0."""
    date_col = date_add(lit(start_date), col("id").cast("int"))
    return spark.range((end_date - start_date).days + 1, numPartitions=1).select(
        (col("id") + 1).alias("time_id"),
        date_col.alias("date"),
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
        quarter(date_col).alias("quarter"),
        weekofyear(date_col).alias("week_of_year"),
        (dayofweek(date_col) - 1).alias("day_of_week"),
        rpad(date_format(date_col, "MMMM"), _NAME_WIDTH, " ").alias("month_name"),
        rpad(date_format(date_col, "EEEE"), _NAME_WIDTH, " ").alias("day_name"),
        is_weekend(date_col).alias("is_weekend"),
    )


def is_weekend(date_col: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(date_col) >= 5
