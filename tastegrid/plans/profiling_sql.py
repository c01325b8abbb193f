"""DuckDB SQL reference queries for the jobs in ``plans.profiling``."""

from tastegrid.plans import inputs_sql as sql

DATASET_COUNTS = f"""
    SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
           count(DISTINCT product_id) AS n_products,
           count(DISTINCT (user_id, product_id)) AS n_cells,
           (SELECT count(product_id) FROM products) AS n_catalog_rows
    FROM ratings WHERE {sql.IS_VALID_RATING}"""

LOG_AUDIT = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    "once AS (SELECT DISTINCT * FROM ratings)",
    f"""SELECT (SELECT count(*) FROM ratings) AS n_rows,
           (SELECT count(*) - count(DISTINCT seq) FROM ratings) AS n_redelivered,
           (SELECT count(*) FROM once WHERE user_id IS NULL OR product_id IS NULL) AS n_missing_id,
           (SELECT count(*) FROM once WHERE user_id IS NOT NULL AND product_id IS NOT NULL
                AND isfinite(rating) IS NOT TRUE) AS n_bad_rating,
           (SELECT count(*) FROM once WHERE {sql.IS_VALID_RATING}) - count(*) AS n_superseded,
           count(*) AS n_current,
           count(*) FILTER (rating < 0.5 OR rating > 5) AS n_off_scale,
           (SELECT count(*) FROM known ANTI JOIN products USING (product_id)) AS n_unknown_product
    FROM known""",
)

PRODUCT_POPULARITY = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.CATALOG_CTE,
    """SELECT product_id, product_name, count(rating) AS n_ratings, avg(rating) AS mean_rating,
           rank() OVER (ORDER BY count(rating) DESC) AS popularity_rank
    FROM catalog FULL JOIN known USING (product_id) GROUP BY product_id, product_name""",
)

USER_PAIR_COUNTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.edges(),
    "audiences AS (SELECT count(*) AS n FROM known GROUP BY product_id)",
    """SELECT count(DISTINCT user_id) AS n_users, n_users * (n_users - 1) // 2 AS n_pairs,
           (SELECT coalesce(sum(n * (n - 1) // 2), 0)::BIGINT FROM audiences) AS n_co_ratings,
           (SELECT count(DISTINCT user_id) FROM active) AS n_eligible_users,
           (SELECT count(*) // 2 FROM edges) AS n_qualifying_pairs
    FROM known""",
)
