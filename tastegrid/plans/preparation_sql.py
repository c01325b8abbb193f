"""DuckDB SQL reference queries for the jobs in ``plans.preparation``."""

from tastegrid.plans import inputs_sql as sql


def axis_index_ctes(log_table: str, order_by: str) -> str:
    """Build the ``user_axis`` and ``product_axis`` CTEs, indexing IDs by their first valid row."""
    return ", ".join(
        f"""{axis}_axis AS (
            SELECT {axis}_id AS id, row_number() OVER (ORDER BY min({order_by})) - 1 AS idx,
                   min({order_by}) AS first_seq
            FROM {log_table} WHERE {sql.IS_VALID_RATING} GROUP BY {axis}_id)"""
        for axis in ("user", "product")
    )


LATEST_RATINGS = sql.build_query(
    sql.CURRENT_RATINGS_CTE, "SELECT user_id, product_id, rating, seq FROM known"
)

USER_HISTORIES = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    """SELECT user_id, list(product_id ORDER BY product_id) AS product_ids,
           list(rating ORDER BY product_id) AS ratings
    FROM known GROUP BY user_id""",
)

USER_MEANS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    "SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating FROM known GROUP BY user_id",
)

TEST_PAIRS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    f"SELECT user_id, product_id FROM known WHERE {sql.SPLIT_HASH} % 10 >= 7",
)

MATRIX_AXES = sql.build_query(
    axis_index_ctes("ratings", "seq"),
    "SELECT 'user' AS axis, * FROM user_axis UNION ALL SELECT 'product', * FROM product_axis",
)

SPARSE_MATRIX = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    axis_index_ctes("ratings", "seq"),
    """SELECT u.idx AS user_idx, p.idx AS product_idx, rating, (rating >= 0.5)::DOUBLE AS weight
    FROM known JOIN user_axis u ON u.id = user_id JOIN product_axis p ON p.id = product_id""",
)

RATED_MASK = sql.build_query(
    sql.MATRIX_FILE_CTES,
    "SELECT user_no, product_no, (rating >= 0.5)::DOUBLE AS weight FROM matrix_cells",
)
