"""Column expressions for strict RFC 4180 CSV parsing.

Spark's CSV reader silently repairs malformed quoting, whereas validation needs to detect every
line that violates the standard.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Possessive quantifiers keep matching linear in the length of the line.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# Accepted formats for missing values, numbers and years in input files.
MISSING_TOKENS = ("", "NA")
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
_BIGINT = r"\A-?[0-9]{1,18}\z"
_YEAR = r"\A[0-9]{4}\z"


def split_record(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_RECORD), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def is_missing(text: Column) -> Column:
    """Check whether the text represents a missing numeric value."""
    return text.isin(*MISSING_TOKENS)


def is_decimal(text: Column) -> Column:
    """Check whether the text is digits with an optional minus sign and fractional part."""
    return text.rlike(_DECIMAL)


def is_bigint(text: Column) -> Column:
    """Check whether the text is an integer of at most 18 digits, which always fits in 64 bits."""
    return text.rlike(_BIGINT)


def is_year(text: Column) -> Column:
    """Check whether the text is a four-digit year."""
    return text.rlike(_YEAR)
