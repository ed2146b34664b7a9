"""Strict parsers for text fields and formatting helpers for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    conv,
    encode,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

ROUTE_SEPARATOR = " -> "

# Field validation patterns. Spark's casts alone would also accept dates without a time,
# time zone suffixes, "1.5f", hexadecimal floats and padded ids.
_LEADING_DATE_TIME = r"^(?!0000)\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}"
_DECIMAL_NUMBER = r"^\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_DECIMAL_INTEGER = r"^[+-]?\d++\z"


def parse_time(text: Column) -> Column:
    """Parse the timestamp at the start of a field; return null if it is missing or invalid."""
    return regexp_extract(text, _LEADING_DATE_TIME, 0).try_cast("timestamp_ntz")


def parse_coordinate(text: Column) -> Column:
    """Parse a finite decimal number; return null if invalid."""
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < math.inf), number)


def parse_id(text: Column) -> Column:
    """Parse a 64-bit decimal integer; return null if invalid."""
    return when(text.rlike(_DECIMAL_INTEGER), text.try_cast("long"))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def string_key(text: Column | str) -> Column:
    """Compute the unsigned 32-bit polynomial hash (base 31) of a string's UTF-16 code units."""
    code_units = regexp_extract_all(F.hex(encode(text, "UTF-16BE")), lit(".{4}"), 0)
    return aggregate(
        code_units,
        lit(0).cast("long"),
        lambda acc, code_unit: (acc * 31 + conv(code_unit, 16, 10).cast("long"))
        % 2**32,
    )


def two_decimals(number: Column) -> Column:
    """Format a number with exactly two decimal places, rounding half up."""
    return number.cast("decimal(20,2)").cast("string")


def format_route(stops: Column | str) -> Column:
    """Format an array of stops as ``A -> B -> C``."""
    return array_join(stops, ROUTE_SEPARATOR)
