"""Strict parsing of CSV records and field values.

``from_csv`` and ``cast`` are permissive: they accept records truncated inside quotes, ``NaN`` and
``1e3``. Ingestion must reject these, so each value is validated against a regex before casting.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from marketmart.functions.dates import parse_date

# One RFC 4180 field. Possessive quantifiers prevent JVM stack overflows on long strings.
_FIELD_PATTERN = r'(?:"[^"]*+")++|[^",\r\n]*+'
_RECORD_PATTERN = rf"^(?:(?:{_FIELD_PATTERN}),)*+(?:{_FIELD_PATTERN})\z"
_INTEGER_PATTERN = r"^-?[0-9]+\z"
_DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"


def split_record(record: Column) -> Column:
    """Split a CSV record into unquoted fields, returning null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        content = field.substr(lit(2), length(field) - 2)
        is_quoted = field.startswith('"')
        return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)

    is_simple_record = ~(
        record.contains('"') | record.contains("\n") | record.contains("\r")
    )
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(is_simple_record, split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), transform(fields, unquote)
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line ends inside a quoted field and so may start a multiline record."""
    return line.rlike(rf'^(?:(?:{_FIELD_PATTERN}),)*+(?:"[^"]*+")*+"[^"]*+\z')


def parse_value(text: Column, data_type: str) -> Column:
    """Parse text as a string, date, int, bigint or double, returning null if empty or invalid."""
    if data_type == "string":
        return when(text != "", text)
    if data_type == "date":
        return parse_date(text)
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast("double")
        return when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) <= sys.float_info.max), number
        )
    raise ValueError(f"cannot parse fields of type {data_type}")
