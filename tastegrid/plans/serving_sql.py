"""DuckDB SQL reference queries for the jobs in ``plans.serving``."""

from tastegrid.plans import inputs_sql as sql

SERVED_LISTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.latest("fresh", "new_ratings"),
    """asking AS (
        SELECT 3::BIGINT AS user_id UNION SELECT user_id FROM score_requests
        UNION SELECT user_id FROM new_ratings)""",
    """own AS (
        SELECT user_id, product_id, coalesce(fresh.rating, known.rating) AS rating
        FROM known FULL JOIN fresh USING (user_id, product_id))""",
    sql.edges(askers="own"),
    sql.neighbors(),
    sql.recommendation_ctes(),
    sql.CATALOG_CTE,
    """SELECT user_id,
           CASE WHEN user_id IN (SELECT user_id FROM fresh) THEN 'fresh'
                WHEN user_id IN (SELECT user_id FROM known) THEN 'stored'
                ELSE 'unknown' END AS source,
           coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS product_ids,
           coalesce(list(product_name ORDER BY rank) FILTER (rank > 0), []) AS product_names
    FROM asking LEFT JOIN recommended USING (user_id) LEFT JOIN catalog USING (product_id)
    WHERE user_id IS NOT NULL GROUP BY user_id""",
)
