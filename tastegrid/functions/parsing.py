"""Strict parsing of comma-separated fields.

A plain cast is too lenient for input files: it accepts ``3.5f``, ``NaN`` and hexadecimal floats.
Each field is therefore validated against a regex first, and parses to null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, split, when

from tastegrid.functions.numbers import is_finite

# Field validation patterns. Leading and trailing spaces and tabs are allowed.
INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
DECIMAL_PATTERN = r"\A[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
DECIMAL_LIST_CHARS_PATTERN = r"\A[-+.,eE0-9 \t]*\z"


def strip_carriage_return(line_col: str) -> Column:
    """Remove the single trailing carriage return left by a CRLF line ending."""
    return expr(
        rf"if(endswith({line_col}, '\r'), left({line_col}, length({line_col}) - 1), {line_col})"
    )


def parse_id(field: Column) -> Column:
    """Parse a signed 64-bit integer, returning null if invalid."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_number(field: Column) -> Column:
    """Parse a finite decimal such as ``4``, ``.5`` or ``3e0``, returning null if invalid."""
    number = field.try_cast("double")
    return when(field.rlike(DECIMAL_PATTERN) & is_finite(number), number)


def parse_numbers(line_col: str) -> Column:
    """Parse a line into an array of doubles. A malformed field nulls its element or the array.

    Within the allowed character set, a cast accepts exactly the decimal grammar, so a wide line
    needs one regex match rather than one per field. An element can still overflow to infinity.
    """
    numbers = split(line_col, ",").try_cast("array<double>")
    return when(col(line_col).rlike(DECIMAL_LIST_CHARS_PATTERN), numbers)
