"""DuckDB reference queries for the ``plans.end_to_end`` jobs that need no factorization."""

from tastegrid.plans import inputs_sql as sql
from tastegrid.plans.evaluation_sql import PREDICTIONS_BY_SIZE_CTES, ERROR_CURVE_SELECT
from tastegrid.plans.preparation_sql import axis_index_ctes
from tastegrid.plans.recommendations_sql import LIST_CTES

_TRAIN_TEST_CTES = f"""{sql.parsed_ratings_ctes("rating_lines", header=True)},
    {sql.latest("every", "accepted", "line_no")},
    known AS (FROM every WHERE {sql.SPLIT_HASH} % 10 < 7),
    asked AS (FROM every WHERE {sql.SPLIT_HASH} % 10 >= 7)"""

_PANEL_CELLS_CTES = f"""{sql.parsed_ratings_ctes("panel_lines", header=False)},
    {sql.latest("known", "accepted", "line_no")},
    {axis_index_ctes("accepted", "line_no")},
    cells AS (
        SELECT u.idx AS user_idx, u.id AS user_id, p.idx AS product_idx,
               coalesce(rating, 0) AS rating
        FROM user_axis u JOIN product_axis p ON true
        LEFT JOIN known ON user_id = u.id AND product_id = p.id)"""

NAMED_LISTS_FROM_FILES = sql.build_query(
    _TRAIN_TEST_CTES,
    sql.CATALOG_FILE_CTES,
    "catalog AS (FROM last_entries)",
    LIST_CTES,
    "FROM lists",
)

ERROR_CURVE_FROM_FILE = sql.build_query(
    _TRAIN_TEST_CTES,
    sql.NEIGHBORHOOD_CTES,
    PREDICTIONS_BY_SIZE_CTES,
    ERROR_CURVE_SELECT,
)

DENSE_MATRIX = sql.build_query(
    _PANEL_CELLS_CTES,
    """SELECT user_idx, user_id, list(rating ORDER BY product_idx) AS cells
    FROM cells GROUP BY user_idx, user_id""",
)

WRITTEN_MATRIX_CELLS = sql.build_query(
    _PANEL_CELLS_CTES,
    """SELECT user_idx + 1 AS user_no, product_idx + 1 AS product_no, rating
    FROM cells WHERE rating <> 0""",
)

STREAMED_LISTS = sql.build_query(
    sql.parsed_ratings_ctes("rating_lines", header=False),
    sql.latest("known", "accepted", "line_no"),
    sql.CATALOG_FILE_CTES,
    sql.NEIGHBORHOOD_CTES,
    sql.recommendation_ctes(),
    """SELECT user_id, rank, product_id, score, product_name
    FROM recommended LEFT JOIN last_entries USING (product_id)""",
)
