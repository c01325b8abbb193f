"""DuckDB SQL reference queries for the jobs in ``plans.recommendations``."""

from tastegrid.plans import inputs_sql as sql
from tastegrid.plans.evaluation_sql import ERROR_BY_SIZE
from tastegrid.plans.similarity_sql import TRANSPOSED_RATINGS_CTES, USER_NEIGHBORS

LIST_CTES = f"""{sql.NEIGHBORHOOD_CTES}, {sql.recommendation_ctes()},
    lists AS (
        SELECT user_id,
               coalesce(list(product_id ORDER BY rank) FILTER (rank > 0), []) AS product_ids,
               coalesce(list(product_name ORDER BY rank) FILTER (rank > 0), []) AS product_names
        FROM (SELECT DISTINCT user_id FROM known)
        LEFT JOIN recommended USING (user_id) LEFT JOIN catalog USING (product_id)
        GROUP BY user_id)"""

_HOLDOUT_PAIRS = """SELECT DISTINCT user_id, product_id FROM holdout_ratings
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL"""

USER_BASED_PREDICTIONS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    f"asked AS ({_HOLDOUT_PAIRS})",
    sql.prediction_ctes(),
    "SELECT user_id, product_id, prediction, n_support FROM predicted",
)

PRODUCT_BASED_PREDICTIONS = sql.build_query(
    TRANSPOSED_RATINGS_CTES,
    sql.NEIGHBORHOOD_CTES,
    f"asked(product_id, user_id) AS ({_HOLDOUT_PAIRS})",
    sql.prediction_ctes(),
    "SELECT product_id AS user_id, user_id AS product_id, prediction, n_support FROM predicted",
)

TOP_PRODUCTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(),
    "FROM recommended",
)

TOP_UNRATED_PRODUCTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(unrated=True),
    "FROM recommended",
)

NAMED_LISTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.CATALOG_CTE,
    LIST_CTES,
    "SELECT user_id, product_names FROM lists",
)

REQUESTING_USER_LISTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.CATALOG_CTE,
    LIST_CTES,
    """SELECT user_id, product_ids FROM lists
    WHERE user_id = 3 OR user_id IN (SELECT user_id FROM score_requests)""",
)

TUNED_TOP_PRODUCTS = sql.build_query(
    f"best AS MATERIALIZED (SELECT k FROM ({ERROR_BY_SIZE}) ORDER BY round(rmse, 9), k LIMIT 1)",
    sql.CURRENT_RATINGS_CTE,
    sql.edges(),
    sql.neighbors("(FROM best)"),
    sql.recommendation_ctes(),
    "SELECT *, (FROM best) AS k FROM recommended",
)

BACKFILLED_LISTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(unrated=True),
    """chart AS (
        SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id) AS place
        FROM known GROUP BY product_id)""",
    """users AS (
        SELECT user_id, count(rating) + 10 AS depth
        FROM known FULL JOIN (SELECT DISTINCT user_id FROM score_requests) USING (user_id)
        WHERE user_id IS NOT NULL GROUP BY user_id)""",
    """offers AS (
        SELECT user_id, product_id, 'neighbors' AS source, rank AS turn FROM recommended
        UNION ALL
        SELECT user_id, product_id, 'popular', 5 + place
        FROM (SELECT user_id, unnest(range(1, depth + 1)) AS place FROM users)
        JOIN chart USING (place)
        ANTI JOIN known USING (user_id, product_id)
        ANTI JOIN recommended USING (user_id, product_id))""",
    """SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY turn))::INT AS rank,
           product_id, source
    FROM offers QUALIFY rank <= 5""",
)

EXPLANATIONS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(),
    """shares AS (
        SELECT t.user_id, t.product_id, neighbor_id, count(*) OVER pair AS n_support,
               similarity * rating / sum(similarity) OVER pair AS contribution
        FROM recommended t JOIN neighbors n ON n.user_id = t.user_id
        JOIN known r ON r.user_id = neighbor_id AND r.product_id = t.product_id
        WINDOW pair AS (PARTITION BY t.user_id, t.product_id))""",
    f"""SELECT user_id, product_id,
           {sql.rank_expr("user_id, product_id", "contribution", "neighbor_id")} AS neighbor_rank,
           neighbor_id, contribution, n_support
    FROM shares QUALIFY neighbor_rank <= 3""",
)

RERANKED_LISTS = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(50, unrated=True),
    sql.FACTOR_CTES,
    """scored AS (
        SELECT user_id, product_id, score AS knn_score,
               list_dot_product(u.features, p.features) AS als_score
        FROM recommended
        JOIN user_vectors u USING (user_id) JOIN product_vectors p USING (product_id))""",
    f"""SELECT user_id, {sql.rank_expr("user_id", "als_score", "product_id")} AS rank, product_id,
           knn_score, als_score
    FROM scored QUALIFY rank <= 5""",
)

CHANGED_LISTS = f"""
    SELECT user_id, coalesce(before.product_ids, []) AS old_product_ids,
           now.product_ids AS new_product_ids
    FROM ({sql.build_query(sql.MERGED_RATINGS_CTES, sql.CATALOG_CTE, LIST_CTES, "FROM lists")}) now
    LEFT JOIN ({sql.build_query(sql.CURRENT_RATINGS_CTE, sql.CATALOG_CTE, LIST_CTES, "FROM lists")}) before USING (user_id)
    WHERE old_product_ids <> new_product_ids"""

EXPIRY_LOSSES = sql.build_query(
    sql.latest("every", "ratings"),
    "marked AS (SELECT *, coalesce(rated_at < DATE '2023-04-01', false) AS expired FROM every)",
    "known AS (FROM marked WHERE NOT expired)",
    sql.CATALOG_CTE,
    LIST_CTES,
    f"""moves AS (
        SELECT user_id, count(*) - count(now.rank) AS n_lost, count(*) - count(was.rank) AS n_gained
        FROM ({USER_NEIGHBORS}) was FULL JOIN neighbors now USING (user_id, neighbor_id)
        GROUP BY user_id)""",
    """SELECT user_id, count(*) FILTER (expired) AS n_expired,
           count(*) FILTER (NOT expired) AS n_kept, coalesce(n_lost, 0) AS n_neighbors_lost,
           coalesce(n_gained, 0) AS n_neighbors_gained, coalesce(product_ids, []) AS product_ids
    FROM marked LEFT JOIN lists USING (user_id) LEFT JOIN moves USING (user_id) GROUP BY ALL""",
)
