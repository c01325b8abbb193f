"""DuckDB SQL reference queries for the final output of the jobs in ``plans.streams``."""

from tastegrid.plans import inputs_sql as sql
from tastegrid.plans.similarity_sql import UNDIRECTED_EDGES_SELECT

INGESTED_RATINGS = sql.build_query(
    sql.parsed_ratings_ctes("rating_lines", header=False), "FROM accepted"
)

DAILY_PRODUCT_RATINGS = f"""
    SELECT product_id, rated_at::DATE AS rated_on, count(*) AS n_ratings, avg(rating) AS mean_rating
    FROM (SELECT DISTINCT * FROM ratings WHERE {sql.IS_VALID_RATING} AND rated_at IS NOT NULL)
    GROUP BY product_id, rated_on"""

MERGED_USER_GRAPH = sql.build_query(
    sql.MERGED_RATINGS_CTES, sql.edges(), UNDIRECTED_EDGES_SELECT
)

ANSWERED_REQUESTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    """asked AS (
        SELECT DISTINCT request_id, user_id, product_id FROM score_requests
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL)""",
    sql.prediction_ctes(),
    "SELECT request_id, user_id, product_id, prediction FROM predicted",
)

DAILY_LIVE_ERROR = """
    SELECT requested_at::DATE AS requested_on, count(*) AS n,
           sqrt(avg(pow(shown_rating - rating, 2))) AS rmse
    FROM (SELECT DISTINCT * FROM score_requests WHERE isfinite(shown_rating))
    JOIN (SELECT DISTINCT * FROM ratings WHERE isfinite(rating)) USING (user_id, product_id)
    WHERE rated_at BETWEEN requested_at AND requested_at + INTERVAL 168 HOURS
    GROUP BY requested_on"""
