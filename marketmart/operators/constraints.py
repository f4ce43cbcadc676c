"""Data quality checks that find constraint violations.

The functions that list violations share the ``VIOLATION_COLUMNS`` schema, so their results can be
stored in a single report.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from marketmart.functions.dates import parse_date
from marketmart.operators.joins import split_by_bloom_filter, anti_join

VIOLATION_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "rule_name": "string",
    "value": "string",
    "row_count": "bigint",
}


class ColumnConstraint(NamedTuple):
    """A row-level constraint on one column; ``broken`` is true for rows that violate it."""

    column: str
    name: str
    broken: Column

    def labels(self, table_name: str) -> list[Column]:
        """Return the literal columns that identify this constraint in a report."""
        label_values = {
            "table_name": table_name,
            "column_name": self.column,
            "rule_name": self.name,
        }
        return [lit(value).alias(label) for label, value in label_values.items()]


def not_null(column: str) -> ColumnConstraint:
    """Require non-null values. Nulls pass every other constraint."""
    return ColumnConstraint(column, "not_null", col(column).isNull())


def max_length(column: str, limit: int) -> ColumnConstraint:
    """Require strings of at most ``limit`` code points."""
    return ColumnConstraint(column, "max_length", length(column) > limit)


def valid_date(column: str) -> ColumnConstraint:
    """Require strings that parse as valid calendar dates."""
    text = col(column)
    return ColumnConstraint(
        column, "valid_date", text.isNotNull() & parse_date(text).isNull()
    )


def decimal_range(column: str, precision: int, scale: int) -> ColumnConstraint:
    """Require numbers that fit ``decimal(precision, scale)`` after rounding to ``scale``."""
    overflow_threshold = (10 ** (precision + 1) - 5) / 10 ** (scale + 1)
    return ColumnConstraint(
        column, "decimal_range", F.abs(column) >= overflow_threshold
    )


def non_zero(column: str) -> ColumnConstraint:
    """Require non-zero numbers, so the column is safe to use as a divisor."""
    return ColumnConstraint(column, "non_zero", col(column) == 0)


def count_violations(
    table_name: str, df: DataFrame, rules: Sequence[ColumnConstraint]
) -> DataFrame:
    """Return one row per rule with its ``violations`` count (possibly 0), using a single scan."""
    counts = [
        struct(*rule.labels(table_name), count_if(rule.broken).alias("violations"))
        for rule in rules
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def find_invalid_values(
    table_name: str, df: DataFrame, rules: Sequence[ColumnConstraint]
) -> DataFrame:
    """List each value that violates a rule, with its row count."""
    violation_exprs = [
        when(rule.broken, struct(*rule.labels(table_name), _as_value(rule.column)))
        for rule in rules
    ]
    invalid_df = df.filter(greatest(lit(False), *[rule.broken for rule in rules]))
    violations_df = invalid_df.select(inline(array_compact(array(*violation_exprs))))
    return violations_df.groupBy(*violations_df.columns).agg(
        count("*").alias("row_count")
    )


def find_duplicate_values(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """List each value that occurs more than once in a column that should be unique."""
    labels = ColumnConstraint(column, "unique", lit(True)).labels(table_name)
    return find_duplicate_keys(df, [column]).select(
        *labels, _as_value(column), "row_count"
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``, ignoring keys with a null in any column."""
    return _count_keys(df, keys).filter(col("row_count") > 1)


def find_duplicate_ids(df: DataFrame, key: str) -> DataFrame:
    """Like ``find_duplicate_keys``, but optimized for a mostly sequential integer key.

    Ids are first aggregated into a bitmap of 64-bit words. Only a word with more rows than set bits
    contains a duplicate, so the ids in other words need not be counted individually.
    """
    ids_df = df.select(key, shiftright(key, 6).alias("word")).filter(
        col(key).isNotNull()
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key, 64).cast("int")
    )
    words_df = ids_df.groupBy("word").agg(
        (count("*") > bit_count(bit_or(bit_mask))).alias("crowded")
    )
    candidates_df, _ = split_by_bloom_filter(
        ids_df, words_df.filter("crowded"), ["word"]
    )
    return find_duplicate_keys(candidates_df, [key])


def find_orphan_keys(
    df: DataFrame, column: str, parent_keys_df: DataFrame
) -> DataFrame:
    """Count rows per non-null ``column`` value missing from the single-column ``parent_keys_df``."""
    return anti_join(_count_keys(df, [column]), parent_keys_df.toDF(column), [column])


def _count_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(count("*").alias("row_count"))
    )


def _as_value(column: str) -> Column:
    return col(column).cast("string").alias("value")
