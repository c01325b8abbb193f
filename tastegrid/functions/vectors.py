"""Column expressions for short vectors stored as ``array<double>``.

Arithmetic is unrolled element by element because Spark generates code for plain expressions but
interprets higher-order functions such as ``zip_with``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, expr, lit


def is_valid_vector(vector_col: str, length: int) -> Column:
    """Return true if the array contains exactly ``length`` finite numbers."""
    # ``array_contains`` returns null rather than false if the array contains a null.
    return expr(
        f"""size({vector_col}) = {length} AND array_contains({vector_col}, double('NaN')) IS FALSE
        AND array_min({vector_col}) > double('-inf') AND array_max({vector_col}) < double('inf')"""
    )


def zeros(length: int) -> Column:
    """Return a zero vector of the given length."""
    return array_repeat(lit(0.0), length)


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Return the dot product, or null if either vector is null or too short."""
    return expr(
        " + ".join(
            f"get({left_col}, {i}) * get({right_col}, {i})" for i in range(length)
        )
    )


def divide_by_scalar(vector_col: str, divisor: str, length: int) -> Column:
    """Divide each element of the vector by a scalar."""
    return _array_expr(f"{vector_col}[{i}] / {divisor}" for i in range(length))


def weighted_sum(weight: str, vector_col: str, length: int) -> Column:
    """Aggregate the element-wise sum of ``weight * vector_col``, ignoring null vectors."""
    return _array_expr(
        f"coalesce(sum({weight} * {vector_col}[{i}]), 0D)" for i in range(length)
    )


def _array_expr(element_exprs: Iterable[str]) -> Column:
    return expr(f"array({', '.join(element_exprs)})")
