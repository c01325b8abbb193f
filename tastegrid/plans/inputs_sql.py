"""Building blocks for the DuckDB reference queries that define each job's expected result.

They implement the definitions literally and are not designed to scale. Each block is a list of
common table expressions (CTEs); ``build_query`` prepends blocks to a final SELECT.
"""

IS_VALID_RATING = "user_id IS NOT NULL AND product_id IS NOT NULL AND isfinite(rating)"

_HASH_RESIDUE = (
    "((7919 * user_id::HUGEINT + 104729 * product_id::HUGEINT + 42) % 1000003)"
)
SPLIT_HASH = f"({_HASH_RESIDUE} * {_HASH_RESIDUE} % 1000003)"


def build_query(*parts: str) -> str:
    """Build a query from CTE blocks followed by a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {', '.join(ctes)}\n{select}"


def latest(cte_name: str, source: str, order: str = "seq") -> str:
    """Build a CTE that keeps the latest valid row for each user-product pair."""
    return f"""{cte_name} AS (
        SELECT * FROM {source} WHERE {IS_VALID_RATING}
        QUALIFY row_number() OVER (PARTITION BY user_id, product_id ORDER BY {order} DESC) = 1)"""


def split_lines_cte(table: str) -> str:
    """Build the ``<table>_split`` CTE, which splits each line into ``fields``.

    Strips a trailing carriage return and sets ``is_first`` on every line equal to the first.
    """
    return rf"""{table}_split AS (
        SELECT line_no, line, string_split(line, ',') AS fields,
               line = first_value(line) OVER (ORDER BY line_no) AS is_first
        FROM (SELECT line_no, regexp_replace(line, '\r$', '') AS line FROM {table}))"""


def cast_to_id(field: str) -> str:
    """Build an expression that casts ``field`` to a 64-bit integer, or null if invalid."""
    trimmed = f"trim({field}, ' ' || chr(9))"
    return f"if(regexp_full_match({trimmed}, '[+-]?[0-9]+'), try_cast({trimmed} AS BIGINT), NULL)"


def cast_to_number(field: str) -> str:
    """Build an expression that casts ``field`` to a finite double, or null if invalid."""
    trimmed = f"trim({field}, ' ' || chr(9))"
    number = f"try_cast({trimmed} AS DOUBLE)"
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    return f"if(regexp_full_match({trimmed}, '{pattern}') AND isfinite({number}), {number}, NULL)"


def parsed_ratings_ctes(table: str, header: bool) -> str:
    """Build CTEs for the ``parsed`` lines of a ratings file and the valid, ``accepted`` subset."""
    return f"""{split_lines_cte(table)},
    parsed AS (
        SELECT line_no, line, len(fields) AS n_fields, {cast_to_id("fields[1]")} AS user_id,
               {cast_to_id("fields[2]")} AS product_id, {cast_to_number("fields[3]")} AS rating
        FROM {table}_split WHERE NOT (is_first AND {header})),
    accepted AS (SELECT line_no, user_id, product_id, rating FROM parsed WHERE {IS_VALID_RATING})"""


def edges(min_common: int = 10, min_norm: float = 0.0, askers: str = "active") -> str:
    """Build CTEs for cosine similarity ``edges`` from the users in ``askers`` to ``active`` users.

    Active users have at least ``min_common`` ratings in ``known``. By default they are compared
    with each other.
    """
    return f"""active AS (
        FROM known QUALIFY count(*) OVER (PARTITION BY user_id) >= {min_common}),
    edges AS (
        SELECT a.user_id, b.user_id AS neighbor_id,
               if(sqrt(least(sum(a.rating * a.rating), sum(b.rating * b.rating))) <= {min_norm}, 0,
                  sum(a.rating * b.rating)
                  / (sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating))))
                   AS similarity,
               count(*) AS n_common
        FROM {askers} a JOIN active b ON a.product_id = b.product_id AND a.user_id <> b.user_id
        GROUP BY a.user_id, b.user_id HAVING count(*) >= {min_common})"""


def neighbors(k: int | str = 200) -> str:
    """Build the ``neighbors`` CTE with each user's ``k`` nearest neighbors in ``edges``."""
    return f"""neighbors AS (
        SELECT user_id, {rank_expr("user_id", "similarity", "neighbor_id")} AS rank, neighbor_id,
               similarity, n_common
        FROM edges QUALIFY rank <= {k})"""


def rank_expr(partition_by: str, score: str, tie_breaker: str) -> str:
    """Build a window expression that ranks rows within a partition by descending score.

    Scores are rounded to nine decimal places, and ties go to the lower ``tie_breaker``.
    """
    order_by = f"round({score}, 9) DESC, {tie_breaker}"
    return f"(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}))::INT"


def prediction_ctes(k_values: str = "[200]") -> str:
    """Build CTEs for ``predicted``: a prediction per ``asked`` row and neighborhood size ``k``."""
    return f"""means AS (SELECT user_id, avg(rating) AS mean FROM known GROUP BY user_id),
    sizes AS (SELECT unnest({k_values})::INT AS k),
    votes AS (
        SELECT q.user_id, q.product_id, s.k, count(*) AS n_support,
               sum(n.similarity * (r.rating - m.mean)) / nullif(sum(abs(n.similarity)), 0) AS shift
        FROM (SELECT DISTINCT user_id, product_id FROM asked) q
        JOIN neighbors n ON n.user_id = q.user_id
        JOIN known r ON r.user_id = n.neighbor_id AND r.product_id = q.product_id
        JOIN means m ON m.user_id = n.neighbor_id
        JOIN sizes s ON n.rank <= s.k
        GROUP BY q.user_id, q.product_id, s.k),
    predicted AS (
        SELECT a.*, s.k, coalesce(m.mean + v.shift, m.mean, 0) AS prediction,
               coalesce(v.n_support, 0) AS n_support,
               CASE WHEN m.mean IS NULL THEN 'unknown_user'
                    WHEN v.shift IS NULL THEN 'user_mean' ELSE 'neighbors' END AS source
        FROM asked a JOIN sizes s ON true
        LEFT JOIN means m ON m.user_id = a.user_id
        LEFT JOIN votes v ON v.user_id = a.user_id AND v.product_id = a.product_id AND v.k = s.k)"""


def recommendation_ctes(n: int = 5, unrated: bool = False, min_support: int = 1) -> str:
    """Build CTEs for ``recommended``: each user's top ``n`` products by neighbor ratings."""
    return f"""scores AS (
        SELECT n.user_id, r.product_id, sum(n.similarity * r.rating) / sum(n.similarity) AS score
        FROM neighbors n JOIN known r ON r.user_id = n.neighbor_id
        GROUP BY n.user_id, r.product_id
        HAVING sum(n.similarity) <> 0 AND count(*) >= {min_support}),
    recommended AS (
        SELECT user_id, {rank_expr("user_id", "score", "product_id")} AS rank, product_id, score
        FROM scores ANTI JOIN (FROM known WHERE {unrated}) USING (user_id, product_id)
        QUALIFY rank <= {n})"""


RMSE = "sqrt(avg(pow(prediction - rating, 2)))"

CURRENT_RATINGS_CTE = latest("known", "ratings")
MERGED_RATINGS_CTES = f"""{latest("stored", "ratings")}, {latest("batch", "new_ratings")},
    known AS (
        SELECT user_id, product_id, coalesce(batch.rating, stored.rating) AS rating,
               stored.rating AS previous_rating
        FROM stored FULL JOIN batch USING (user_id, product_id))"""
NEIGHBORHOOD_CTES = f"{edges()}, {neighbors()}"
HOLDOUT_CTE = f"asked AS (FROM holdout_ratings WHERE {IS_VALID_RATING})"

CATALOG_CTE = """catalog AS (
    SELECT product_id, product_name FROM products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) = 1)"""

CATALOG_FILE_CTES = f"""{split_lines_cte("product_lines")},
    entries AS (
        SELECT line_no, {cast_to_id("fields[1]")} AS product_id, fields[2] AS product_name
        FROM product_lines_split WHERE NOT is_first AND len(fields) > 1 AND product_id IS NOT NULL),
    last_entries AS (
        FROM entries
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY line_no DESC) = 1)"""

MATRIX_FILE_CTES = f"""{split_lines_cte("matrix_lines")},
    matrix_rows AS (
        SELECT row_number() OVER (ORDER BY line_no) AS user_no,
               first_value(len(fields)) OVER (ORDER BY line_no) AS n_products,
               [{cast_to_number("field")} FOR field IN fields] AS cells
        FROM matrix_lines_split),
    matrix AS (FROM matrix_rows WHERE len(cells) = n_products AND list_count(cells) = n_products),
    matrix_cells AS (
        FROM (SELECT user_no, unnest(range(1, n_products + 1)) AS product_no,
                     unnest(cells) AS rating, (SELECT count(*) FROM matrix) AS n_users, n_products
              FROM matrix)
        WHERE rating <> 0)"""

_IS_COMPLETE_VECTOR = (
    "len(features) = 15 AND len([x FOR x IN features IF isfinite(x)]) = 15"
)
FACTOR_CTES = f"""user_vectors AS MATERIALIZED (FROM user_factors WHERE {_IS_COMPLETE_VECTOR}),
    product_vectors AS MATERIALIZED (FROM product_factors WHERE {_IS_COMPLETE_VECTOR})"""
