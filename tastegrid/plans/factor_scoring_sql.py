"""DuckDB reference queries for the ``plans.factor_scoring`` jobs."""

from tastegrid.plans import inputs_sql as sql

_FEATURE_COLUMNS = ", ".join(f"features[{i}] AS x{i}" for i in range(1, 16))
_DOT_PRODUCT = " + ".join(f"u.x{i} * p.x{i}" for i in range(1, 16))
_ALL_CELLS_CTES = f"""{sql.CURRENT_RATINGS_CTE}, {sql.FACTOR_CTES},
    u AS MATERIALIZED (SELECT user_id, {_FEATURE_COLUMNS} FROM user_vectors),
    p AS MATERIALIZED (SELECT product_id, {_FEATURE_COLUMNS} FROM product_vectors),
    cells AS (
        SELECT user_id, product_id, rating, score
        FROM (SELECT user_id, product_id, {_DOT_PRODUCT} AS score FROM u JOIN p ON true)
        LEFT JOIN known USING (user_id, product_id))"""

RECONSTRUCTION_ERROR = sql.build_query(
    _ALL_CELLS_CTES,
    """SELECT (SELECT count(*) FROM user_vectors) AS n_users,
           (SELECT count(*) FROM product_vectors) AS n_products, count(rating) AS n_rated,
           sqrt(avg(pow(coalesce(rating, 0) - score, 2))) AS rmse
    FROM cells""",
)

REQUESTED_SCORES = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.FACTOR_CTES,
    """SELECT user_id, product_id, list_dot_product(u.features, p.features) AS score,
           coalesce(rating >= 0.5, false)::DOUBLE AS weight
    FROM (SELECT DISTINCT user_id, product_id FROM score_requests
          WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
    LEFT JOIN known USING (user_id, product_id)
    LEFT JOIN user_vectors u USING (user_id) LEFT JOIN product_vectors p USING (product_id)""",
)

_PENALISED_SCORE = "score - if(rating >= 0.5, 5, 0)"
BEST_PRODUCTS = sql.build_query(
    _ALL_CELLS_CTES,
    f"""SELECT user_id, product_id, score FROM cells
    QUALIFY {sql.rank_expr("user_id", _PENALISED_SCORE, "product_id")} = 1""",
)

BEST_UNRATED_PRODUCTS = sql.build_query(
    _ALL_CELLS_CTES,
    f"""SELECT user_id, {sql.rank_expr("user_id", "score", "product_id")} AS rank, product_id, score
    FROM cells WHERE rating IS NULL QUALIFY rank <= 5""",
)

SIMILAR_PRODUCTS = sql.build_query(
    sql.FACTOR_CTES,
    "nonzero AS (FROM product_vectors WHERE len([x FOR x IN features IF x <> 0]) > 0)",
    """pairs AS (
        SELECT a.product_id, b.product_id AS similar_id,
               list_cosine_similarity(a.features, b.features) AS similarity
        FROM nonzero a JOIN nonzero b ON a.product_id <> b.product_id)""",
    f"""SELECT product_id, {sql.rank_expr("product_id", "similarity", "similar_id")} AS rank,
           similar_id, similarity
    FROM pairs QUALIFY rank <= 5""",
)
