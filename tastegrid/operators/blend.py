"""Linear blending of two predictions."""

from pyspark.sql import DataFrame

# Relative tolerance below which the inputs are treated as constant or collinear.
SINGULARITY_TOLERANCE = 1e-12


def fit_blend(examples: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Regress ``rating`` on two columns, returning ``n, intercept``, both weights and ``rmse``.

    The least squares solution is computed in closed form from a single aggregation of means and
    covariances. If it is not unique, every column except ``n`` is null.
    """
    moments = examples.selectExpr(
        "count(*) AS n",
        f"avg({first_col}) AS mean_a",
        f"avg({second_col}) AS mean_b",
        "avg(rating) AS mean_y",
        f"var_pop({first_col}) AS aa",
        f"var_pop({second_col}) AS bb",
        "var_pop(rating) AS yy",
        f"covar_pop({first_col}, {second_col}) AS ab",
        f"covar_pop({first_col}, rating) AS ay",
        f"covar_pop({second_col}, rating) AS by",
    )
    is_nonsingular = f"""aa > {SINGULARITY_TOLERANCE} * mean_a * mean_a AND bb > {SINGULARITY_TOLERANCE} * mean_b * mean_b
        AND aa * bb - ab * ab > {SINGULARITY_TOLERANCE} * aa * bb"""
    weights = moments.selectExpr(
        "*",
        f"if({is_nonsingular}, aa * bb - ab * ab, NULL) AS determinant",
        "(ay * bb - by * ab) / determinant AS weight_a",
        "(by * aa - ay * ab) / determinant AS weight_b",
        "yy - weight_a * ay - weight_b * by AS mse",
    )
    return weights.selectExpr(
        "n",
        "mean_y - weight_a * mean_a - weight_b * mean_b AS intercept",
        f"weight_a AS {first_col}_weight",
        f"weight_b AS {second_col}_weight",
        "sqrt(if(mse < 0, 0D, mse)) AS rmse",
    )
