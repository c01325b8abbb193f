"""DuckDB reference queries for the ``plans.ingest`` jobs."""

from tastegrid.plans import inputs_sql as sql

LINES_WITHOUT_HEADERS = sql.build_query(
    sql.split_lines_cte("rating_lines"),
    "SELECT line_no, line FROM rating_lines_split WHERE NOT is_first",
)

ACCEPTED_RATINGS = sql.build_query(
    sql.parsed_ratings_ctes("rating_lines", header=True), "FROM accepted"
)

REJECTED_LINES = sql.build_query(
    sql.parsed_ratings_ctes("rating_lines", header=True),
    """SELECT line_no, line,
           CASE WHEN n_fields < 3 THEN 'too_few_fields'
                WHEN user_id IS NULL THEN 'bad_user_id'
                WHEN product_id IS NULL THEN 'bad_product_id' ELSE 'bad_rating' END AS reason
    FROM parsed ANTI JOIN accepted USING (line_no)""",
)

ACCEPTED_PRODUCTS = sql.build_query(sql.CATALOG_FILE_CTES, "FROM entries")

NONZERO_MATRIX_CELLS = sql.build_query(sql.MATRIX_FILE_CTES, "FROM matrix_cells")

MERGED_RATINGS = sql.build_query(
    sql.MERGED_RATINGS_CTES,
    """SELECT *, CASE WHEN previous_rating IS NULL THEN 'inserted'
                      WHEN previous_rating <> rating THEN 'updated' ELSE 'unchanged' END AS change
    FROM known""",
)

MERGED_CATALOG = sql.build_query(
    sql.CATALOG_CTE,
    sql.CATALOG_FILE_CTES,
    """SELECT product_id, coalesce(e.product_name, c.product_name) AS product_name,
           CASE WHEN c.product_id IS NULL THEN 'inserted'
                WHEN e.product_id IS NULL OR e.product_name = c.product_name THEN 'unchanged'
                ELSE 'updated' END AS change
    FROM catalog c FULL JOIN last_entries e USING (product_id)""",
)
