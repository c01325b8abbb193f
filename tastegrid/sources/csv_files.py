"""Parsers for the three CSV input formats: ratings, catalog and dense matrix.

All parsers take numbered lines (see ``sources.lines``). Fields are split at every comma; quotes
are treated as ordinary characters.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    inline,
    lit,
    size,
    split,
    struct,
)

from tastegrid.functions import parsing, vectors
from tastegrid.operators.matrix import DenseMatrix
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.storage.scratch import materialize

HEADER = "header"
ACCEPTED = "accepted"


class MalformedInputError(ValueError):
    """Raised when a file read in strict mode contains lines that cannot be parsed."""


def mark_headers(lines: DataFrame, header: bool = True) -> DataFrame:
    """Strip carriage returns and flag the first line and its duplicates as ``is_header``."""
    lines = _strip_carriage_returns(lines)
    is_header = col("line") == lit(_get_first_line(lines)) if header else lit(False)
    return lines.withColumn("is_header", is_header)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Return ``line_no, line`` without the header, including repeats in concatenated exports."""
    return mark_headers(lines).filter("NOT is_header").drop("is_header")


def validate_ratings(lines: DataFrame, header: bool = True) -> DataFrame:
    """Return every line with its parsed ``user_id, product_id, rating`` and a ``status``.

    The status is ``header``, ``accepted`` or the first applicable rejection reason. Fields after
    the third are ignored.
    """
    fields = col("fields")
    parsed = struct(
        size(fields).alias("n_fields"),
        parsing.parse_id(get(fields, 0)).alias("user_id"),
        parsing.parse_id(get(fields, 1)).alias("product_id"),
        parsing.parse_number(get(fields, 2)).alias("rating"),
    )
    status_expr = f"""CASE
        WHEN is_header THEN '{HEADER}'
        WHEN n_fields < 3 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_user_id'
        WHEN product_id IS NULL THEN 'bad_product_id'
        WHEN rating IS NULL THEN 'bad_rating'
        ELSE '{ACCEPTED}' END AS status"""
    # ``inline`` blocks predicate pushdown, so downstream filters do not re-parse the line.
    return (
        mark_headers(lines, header)
        .withColumn("fields", split("line", ",", 4))
        .select("line_no", "line", "is_header", inline(array(parsed)))
        .selectExpr("line_no", "line", "user_id", "product_id", "rating", status_expr)
    )


def get_accepted_ratings(validated_df: DataFrame) -> DataFrame:
    """Return ``line_no, user_id, product_id, rating`` for lines passing ``validate_ratings``."""
    return validated_df.filter(col("status") == ACCEPTED).drop("line", "status")


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return ``line_no, line, reason`` for lines failing ``validate_ratings``."""
    rejected_df = validated_df.filter(~col("status").isin(HEADER, ACCEPTED))
    return rejected_df.selectExpr("line_no", "line", "status AS reason")


def parse_ratings(lines: DataFrame, header: bool = True) -> DataFrame:
    """Parse lines into typed ratings with their ``line_no``, dropping malformed lines."""
    return get_accepted_ratings(validate_ratings(lines, header))


def parse_catalog(lines: DataFrame) -> DataFrame:
    """Parse a catalog file into ``line_no, product_id, product_name``, keeping names verbatim."""
    fields = split("line", ",", 3)
    products = drop_headers(lines).select(
        "line_no",
        parsing.parse_id(get(fields, 0)).alias("product_id"),
        get(fields, 1).alias("product_name"),
    )
    return products.dropna()


def parse_matrix(lines: DataFrame) -> DenseMatrix:
    """Parse a dense matrix, keeping lines with as many finite numbers as the first line has fields.

    A row's ``user_idx`` is the position of its line among all lines, so a rejected line leaves a
    gap and does not shift the indices of later users.
    """
    lines = _strip_carriage_returns(lines)
    num_cols = (_get_first_line(lines) or "").count(",") + 1
    # ``explode`` blocks predicate pushdown, so the validity filter does not re-parse the line.
    cells = explode(array(parsing.parse_numbers("line"))).alias("cells")
    rows = _add_row_index(lines).select("user_idx", cells)
    rows = materialize(
        rows.filter(vectors.is_valid_vector("cells", num_cols)), "matrix"
    )
    return DenseMatrix(rows, rows.count(), num_cols)


def _strip_carriage_returns(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line", parsing.strip_carriage_return("line"))


def _get_first_line(lines: DataFrame) -> str | None:
    # Finding the line number first lets the scan skip the text of nearly all other lines.
    (min_line_no,) = lines.select(F.min("line_no")).first()
    return (
        None
        if min_line_no is None
        else lines.filter(col("line_no") == min_line_no).first().line
    )


def _add_row_index(lines: DataFrame) -> DataFrame:
    """Add the zero-based row index ``user_idx``. Shuffles only if the line numbers have gaps."""
    min_line_no, max_line_no, count = lines.selectExpr(
        "min(line_no)", "max(line_no)", "count(*)"
    ).first()
    if count and max_line_no - min_line_no + 1 == count:
        return lines.withColumn("user_idx", col("line_no") - min_line_no)
    return add_cumulative_offsets(lines, ["line_no"], name="user_idx")[0]
