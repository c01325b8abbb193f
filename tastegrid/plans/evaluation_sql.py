"""DuckDB reference queries for the ``plans.evaluation`` jobs."""

from tastegrid.plans import inputs_sql as sql

PREDICTIONS_BY_SIZE_CTES = sql.prediction_ctes("range(10, 201, 10)")
ERROR_CURVE_SELECT = f"""SELECT k, count(rating) AS n_test, {sql.RMSE} AS rmse
    FROM sizes LEFT JOIN predicted USING (k) GROUP BY k"""

SHOWN_RATING_ERROR = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    """SELECT count(*) AS n, avg(pow(shown_rating - rating, 2)) AS mse, sqrt(mse) AS rmse
    FROM (SELECT DISTINCT * FROM score_requests WHERE isfinite(shown_rating))
    JOIN known USING (user_id, product_id)""",
)

ERROR_BY_SIZE = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.HOLDOUT_CTE,
    PREDICTIONS_BY_SIZE_CTES,
    ERROR_CURVE_SELECT,
)


def _overlap_error_sql(min_common: int) -> str:
    return sql.build_query(
        sql.CURRENT_RATINGS_CTE,
        sql.edges(min_common),
        sql.neighbors(),
        sql.HOLDOUT_CTE,
        sql.prediction_ctes(),
        f"""SELECT {min_common} AS min_common,
               (SELECT count(DISTINCT user_id) FROM neighbors) AS n_users, {sql.RMSE} AS rmse
        FROM predicted""",
    )


ERROR_BY_OVERLAP = " UNION ALL ".join(
    f"({_overlap_error_sql(min_common)})" for min_common in (5, 10, 20, 40)
)


def _fold_error_sql(fold: int) -> str:
    return sql.build_query(
        sql.latest("every", "ratings"),
        f"known AS (FROM every WHERE {sql.SPLIT_HASH} % 5 <> {fold})",
        f"asked AS (FROM every WHERE {sql.SPLIT_HASH} % 5 = {fold})",
        sql.NEIGHBORHOOD_CTES,
        sql.prediction_ctes(),
        f"SELECT {fold} AS fold, count(*) AS n_test, {sql.RMSE} AS rmse FROM predicted",
    )


ERROR_BY_FOLD = " UNION ALL ".join(f"({_fold_error_sql(fold)})" for fold in range(5))

ERROR_BY_MONTH = sql.build_query(
    sql.latest("known", "(FROM ratings WHERE rated_at < '2024-07-01')"),
    sql.latest("asked", "(FROM ratings WHERE rated_at >= '2024-07-01')"),
    sql.NEIGHBORHOOD_CTES,
    sql.prediction_ctes(),
    f"""SELECT date_trunc('month', rated_at)::DATE AS month_start, count(*) AS n_test,
           count(*) FILTER (source = 'unknown_user') AS n_unknown, {sql.RMSE} AS rmse
    FROM predicted GROUP BY month_start""",
)

ERROR_BY_SOURCE = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.HOLDOUT_CTE,
    sql.prediction_ctes(),
    f"""SELECT source, count(*) AS n_test, {sql.RMSE} AS rmse, avg(abs(prediction - rating)) AS mae
    FROM predicted GROUP BY source""",
)


def _ranking_quality_sql(min_support: int) -> str:
    return sql.build_query(
        sql.CURRENT_RATINGS_CTE,
        sql.NEIGHBORHOOD_CTES,
        sql.HOLDOUT_CTE,
        sql.recommendation_ctes(unrated=True, min_support=min_support),
        """relevant AS (
            SELECT user_id, product_id FROM asked SEMI JOIN known USING (user_id) WHERE rating >= 4
            EXCEPT SELECT user_id, product_id FROM known)""",
        """per_user AS (
            SELECT count(*) AS n, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
            FROM relevant LEFT JOIN recommended USING (user_id, product_id) GROUP BY user_id)""",
        f"""SELECT {min_support} AS min_support, count(*) AS n_users,
               avg(hits / 5) AS precision_at_5, avg(hits / n) AS recall_at_5,
               avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(n, 5))])) AS ndcg_at_5
        FROM per_user""",
    )


RANKING_QUALITY = " UNION ALL ".join(
    f"({_ranking_quality_sql(min_support)})" for min_support in (1, 5, 20)
)

PRODUCT_EXPOSURE = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(),
    """SELECT product_id, count(rank) AS n_lists, count(*) FILTER (rank = 1) AS n_first,
           count(rating) AS n_already_rated
    FROM (SELECT DISTINCT product_id FROM known)
    LEFT JOIN recommended USING (product_id) LEFT JOIN known USING (user_id, product_id)
    GROUP BY product_id""",
)

USER_INFLUENCE = sql.build_query(
    sql.CURRENT_RATINGS_CTE,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(),
    """departures AS (
        SELECT user_id, abs(rating - avg(rating) OVER raters) / count(*) OVER raters AS departure
        FROM known WINDOW raters AS (PARTITION BY product_id))""",
    """backers AS (
        SELECT n.neighbor_id, count(*) OVER (PARTITION BY l.user_id, l.product_id) AS n_backers
        FROM recommended l JOIN neighbors n ON n.user_id = l.user_id
        JOIN known r ON r.user_id = n.neighbor_id AND r.product_id = l.product_id)""",
    """SELECT d.user_id, count(*) AS n_ratings, avg(departure) AS deviation,
        (SELECT count(*) FROM neighbors WHERE neighbor_id = d.user_id) AS n_followers,
        (SELECT count(*) FROM backers WHERE neighbor_id = d.user_id) AS n_backed,
        (SELECT count(*) FROM backers WHERE neighbor_id = d.user_id AND n_backers = 1) AS n_sole
    FROM departures d GROUP BY d.user_id""",
)
