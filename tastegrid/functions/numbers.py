"""Column expressions for ratings and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, regexp_replace, rint, when

from tastegrid import defaults


def is_finite(column: str | Column) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(column) < float("inf")


def rated_indicator(
    rating_col: str = "rating", threshold: float = defaults.MIN_RATING
) -> Column:
    """Return 1.0 if the rating is at least ``threshold``, or 0.0 if it is lower or null."""
    return when(col(rating_col) >= threshold, 1.0).otherwise(0.0)


def rounded_sort_key(column: str) -> Column:
    """Return a sort key that treats values as equal if they match at the ranking precision.

    Uses ``rint`` to stay in floating point; ``round`` would allocate a decimal for every row.
    """
    return rint(col(column) * 10.0**defaults.RANK_DECIMALS)


def format_six_decimals(column: str) -> Column:
    """Format a number to six decimal places, dropping the sign if it rounds to zero."""
    return regexp_replace(format_string("%.6f", column), r"^-(?=0\.0+$)", "")
