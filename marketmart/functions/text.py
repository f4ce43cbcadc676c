"""Name normalization and matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    lower,
    regexp_extract_all,
    substr,
    substring,
    transform,
    trim,
    upper,
    when,
)

_WORD_OR_SEPARATOR_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
_WORD_START_PATTERN = r"^[\p{L}\p{N}]"


def title_case(text: Column | str) -> Column:
    """Capitalize each alphanumeric token: ``a&b CO-OP`` becomes ``A&B Co-Op``.

    ``initcap`` is unsuitable because it treats only spaces as word boundaries.
    """

    def capitalize_token(token: Column) -> Column:
        capitalized = concat(
            upper(substring(token, 1, 1)), lower(substr(token, lit(2)))
        )
        return when(token.rlike(_WORD_START_PATTERN), capitalized).otherwise(token)

    tokens = regexp_extract_all(text, lit(_WORD_OR_SEPARATOR_PATTERN), 0)
    return array_join(transform(tokens, capitalize_token), "")


def clean_name(name: Column | str) -> Column:
    """Trim and title-case a name to match the warehouse display format."""
    return title_case(trim(name))


def match_key(text: Column | str) -> Column:
    """Build a match key that ignores case and surrounding spaces."""
    return upper(trim(text))
